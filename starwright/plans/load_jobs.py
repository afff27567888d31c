"""Jobs that run the daily warehouse load over the source extracts and order lines.

Each job creates a fresh warehouse below the session's shared scratch folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import midnight
from ..session import new_path
from ..sources import tables
from ..operators.facts import FACT_KEYS, hot_keys_by
from .sales import snapshot_days
from .warehouse import Warehouse


def _sources(spark: SparkSession, source_dir: str):
    return (
        tables.customer_snapshots(spark, source_dir),
        tables.product_snapshots(spark, source_dir),
        tables.order_lines(spark, source_dir),
    )


def backfill(spark: SparkSession, source_dir: str) -> Warehouse:
    """Run the daily load for every extract day in order, from an empty warehouse."""
    customers, products, lines = _sources(spark, source_dir)
    wh = Warehouse.open(spark, new_path(spark, "warehouse"))
    hot = hot_keys_by(lines, FACT_KEYS)
    for day in snapshot_days(customers):
        wh.run_daily(customers, products, lines, day, hot=hot)
    return wh


def seeded(spark: SparkSession, source_dir: str, through=None) -> Warehouse:
    """A warehouse brought in one pass to the state of the loads up to ``through``."""
    customers, products, lines = _sources(spark, source_dir)
    days = snapshot_days(customers)
    wh = Warehouse.open(spark, new_path(spark, "warehouse"))
    wh.seed_from_history(customers, products, lines, through or days[-1])
    return wh


def backfilled_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after the daily loads of all extract days, run one by one."""
    return backfill(spark, source_dir).fact()


def rebuild_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily load and rebuilt order day, the fact rows gained and lost, to size backfills."""
    return backfill(spark, source_dir).rebuild_impact()


def backfilled_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product-pair table the series of daily loads leaves (one-pass rebuild)."""
    return seeded(spark, source_dir).pairs()


def backfilled_order_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order dimension the series of daily loads leaves, numbered window by window."""
    return seeded(spark, source_dir).order_dimension()


def last_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load of the last extract day on the warehouse the earlier loads left.

    The earlier loads are reproduced in one pass; the last day then runs as a
    normal daily load and its rebuilt fact rows are returned.
    """
    customers, products, lines = _sources(spark, source_dir)
    days = snapshot_days(customers)
    wh = Warehouse.open(spark, new_path(spark, "warehouse"))
    wh.seed_from_history(customers, products, lines, days[-2])
    return wh.run_daily(customers, products, lines, days[-1])


def resume_plan(runs: DataFrame, extract_days: list[dt.date]):
    """Loads a restart must run: extract days after the last succeeded load, with windows."""
    done = runs.where(F.col("status") == "succeeded").orderBy(F.col("load_date").desc(), F.col("run_id").desc()).first()
    after = done["load_date"] if done is not None else None
    start = done["window_end"] if done is not None else None
    plan = []
    for day in extract_days:
        if after is not None and day <= after:
            continue
        end = midnight(day + dt.timedelta(days=1))
        plan.append((day, start, end))
        start = end
    return after, done, plan


def resume(spark: SparkSession, source_dir: str) -> Warehouse:
    """Rebuild the state the run log says was reached, then run the remaining days."""
    customers, products, lines = _sources(spark, source_dir)
    runs = tables.load_runs(spark, source_dir)
    days = snapshot_days(customers)
    after, done, plan = resume_plan(runs, days)
    wh = Warehouse.open(spark, new_path(spark, "warehouse"))
    if after is not None:
        wh.seed_from_history(customers, products, lines, after, window_end=done["window_end"])
    hot = hot_keys_by(lines, FACT_KEYS)
    for day, _, _ in plan:
        wh.run_daily(customers, products, lines, day, hot=hot)
    return wh


def resumed_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restart the daily loads after a stop and report the loads the restart ran.

    The restart point is the latest load day with a succeeded run in the run
    log; failed or unfinished runs are redone. The warehouse as those loads
    left it is rebuilt in one pass, then each remaining extract day runs as a
    daily load and is logged with its status.
    """
    wh = resume(spark, source_dir)
    performed = wh.control().where((F.col("status") == "succeeded") & (~F.col("run_id").contains("-seed-")))
    return performed.select("load_date", "window_start", "window_end")
