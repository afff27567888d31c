"""Star-schema facts: point-in-time lookups, calendar lookup, fact and pair builds.

Order lines are far more numerous than dimension rows, and a few keys can carry a
large share of them (one customer may place a tenth of all lines). Lookups on
such keys are salted: a hot key's lines spread over many join tasks, and only
that key's few dimension rows are copied to each. Nothing is broadcast by hand
except the calendar, whose size follows from its date range; Spark may still
broadcast a small dimension on its own size estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key

HOT_SHARE = 0.01          # a key holding at least this share of lines is split off
HOT_SAMPLE_ROWS = 200_000  # lines sampled to find hot keys
TASKS_A_DAY = 4           # tasks that the orders of one day can spread over
FACT_KEYS = ["customer_number", "product_code", "order_number"]  # join keys of the fact build


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE, sample_rows: int = HOT_SAMPLE_ROWS, seed: int = 11) -> list:
    """Keys that hold at least ``share`` of the rows, estimated from a sample.

    At most ``1 / share`` keys can qualify, so the list is bounded whatever the
    table size.
    """
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    sampled = df.select(key).sample(False, fraction, seed) if fraction < 1.0 else df.select(key)
    n = max(1, int(total * fraction))
    rows = (
        sampled.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") >= F.lit(share * n))
        .collect()
    )
    return [r[key] for r in rows]


def hot_keys_by(df: DataFrame, keys: Sequence[str], share: float = HOT_SHARE, sample_rows: int = HOT_SAMPLE_ROWS, seed: int = 11) -> dict:
    """Hot values of several key columns from one sampled pass.

    Only the plan depends on the answer, never the result, so raw (not yet
    deduplicated) rows serve; each key column yields at most ``1 / share``
    values.
    """
    total = df.count()
    if total == 0:
        return {k: [] for k in keys}
    fraction = min(1.0, sample_rows / total)
    sampled = df.select(*keys)
    if fraction < 1.0:
        sampled = sampled.sample(False, fraction, seed)
    n = max(1, int(total * fraction))
    pairs = sampled.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).cast("string").alias("v")) for k in keys])).alias("p")
    ).select("p.k", "p.v")
    rows = (
        pairs.where(F.col("v").isNotNull())
        .groupBy("k", "v")
        .count()
        .where(F.col("count") >= F.lit(share * n))
        .collect()
    )
    out = {k: [] for k in keys}
    for r in rows:
        out[r["k"]].append(r["v"])
    types = {f.name: f.dataType for f in df.schema.fields}
    for k in keys:
        if out[k]:
            cast = df.sparkSession.createDataFrame([(v,) for v in out[k]], "v string").select(F.col("v").cast(types[k]))
            out[k] = [r[0] for r in cast.collect()]
    return out


def skew_aware_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    residual: Column | None = None,
    hot: Sequence | None = None,
    salts: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on ``key`` (plus a residual condition) that spreads hot keys.

    Rows of hot keys get a salt from a hash of the row, and only the hot keys'
    dimension rows are copied once per salt (at most ``1 / HOT_SHARE`` keys, so
    the copy is bounded); the join runs on ``(key, salt)`` in one pass over the
    facts, and a hot key's rows spread over ``salts`` tasks instead of one.
    The residual is part of the join condition, so a left join keeps fact rows
    it does not match. ``residual`` refers to columns by their plain names; the
    dimension's columns other than ``key`` must not clash with the facts'.
    """
    if how not in ("inner", "left"):
        raise ValueError(how)
    if hot is None:
        hot = hot_keys(facts, key)
    f, d = facts.alias("_f"), dim.alias("_d")
    if hot:
        if salts is None:
            salts = max(2, min(512, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))))
        is_hot = F.col(key).isin(list(hot))
        f = facts.withColumn(
            "_salt", F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts))).otherwise(F.lit(0))
        ).alias("_f")
        d = dim.withColumn(
            "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
        ).alias("_d")
    cond = F.col(f"_f.{key}") == F.col(f"_d.{key}")
    if hot:
        cond = cond & (F.col("_f._salt") == F.col("_d._salt"))
    if residual is not None:
        cond = cond & residual
    j = f.join(d, cond, how)
    return j.select(*[F.col(f"_f.{c}") for c in facts.columns], *[F.col(f"_d.{c}") for c in dim.columns if c != key])


def valid_at(time_col: str, effective: str = "effective_date", expiry: str = "expiry_date") -> Column:
    """``effective <= t < expiry`` with dates counting as their midnight."""
    t = F.col(time_col)
    return (F.col(effective).cast("timestamp_ntz") <= t) & (t < F.col(expiry).cast("timestamp_ntz"))


def asof_lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    take: Sequence[str],
    time_col: str = "order_date",
    hot: Sequence | None = None,
) -> DataFrame:
    """Attach ``take`` from the dimension version valid at ``time_col``.

    Rows with no valid version drop out. Plans as an equi-join on the natural
    key with a range residual, never as a range scan.
    """
    versions = dim.select(
        key,
        *[F.col(c) for c in take],
        F.col("effective_date").alias("_eff"),
        F.col("expiry_date").alias("_exp"),
    )
    j = skew_aware_join(facts, versions, key, valid_at(time_col, "_eff", "_exp"), hot=hot)
    return j.select(*facts.columns, *take)


def calendar_bounds_ok(calendar_days: int, limit: int = 1_000_000) -> bool:
    return calendar_days <= limit


def date_lookup(facts: DataFrame, calendar: DataFrame, time_col: str, take: Sequence[str] = ("date_sk",), calendar_days: int | None = None) -> DataFrame:
    """Join each row to the calendar day of ``time_col``; days outside it drop out.

    The calendar has one row per day of a fixed range, so its size is known in
    advance; it is broadcast when that size is within bounds.
    """
    cal = calendar.select(F.col("date").alias("_cal_date"), *take)
    if calendar_days is not None and calendar_bounds_ok(calendar_days):
        cal = F.broadcast(cal)
    j = facts.join(cal, F.to_date(F.col(time_col)) == F.col("_cal_date"), "inner")
    return j.select(*facts.columns, *take)


def distinct_by_order(lines: DataFrame, hot: dict) -> DataFrame:
    """``lines`` without copies, dealt by order number, so that joining the orders moves them no second time.

    An order with a large share of the lines (``hot``, see :func:`hot_keys_by`)
    would fill one task; then copies are found by whole lines instead.
    """
    return lines.distinct() if hot.get("order_number") else lines.repartition("order_number").distinct()


def build_fact(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_order: DataFrame,
    calendar: DataFrame | None = None,
    calendar_days: int | None = None,
    hot: dict | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sales fact rows: order, customer, product and date keys valid at order time.

    ``lines`` are distinct order lines. A line without a valid customer or
    product version, or outside the calendar, produces no row. ``hot`` maps
    ``customer_number`` and ``product_code`` to their hot values (see
    :func:`hot_keys_by`); it is estimated from ``lines`` when not given. Columns
    of ``dim_order`` listed in ``keep`` are added at the end.
    """
    base = lines.select("order_number", "customer_number", "product_code", "order_date", "order_amount")
    if hot is None:
        hot = hot_keys_by(base, FACT_KEYS)
    # orders come first, as the lines may be dealt by order already
    with_order = skew_aware_join(
        base, dim_order.select("order_number", "order_sk", *keep), "order_number", hot=hot.get("order_number", [])
    ).drop("order_number")
    with_customer = asof_lookup(with_order, dim_customer, "customer_number", ["customer_sk"], hot=hot.get("customer_number", []))
    with_customer = with_customer.drop("customer_number")
    with_product = asof_lookup(with_customer, dim_product, "product_code", ["product_sk"], hot=hot.get("product_code", []))
    if calendar is not None:
        dated = date_lookup(with_product, calendar, "order_date", ["date_sk"], calendar_days)
        day_key = F.col("date_sk").cast("int")
    else:
        dated = with_product
        day_key = date_key(F.col("order_date"))
    return dated.select(
        F.col("order_sk").cast("long"),
        F.col("customer_sk").cast("long"),
        F.col("product_sk").cast("long"),
        day_key.alias("order_date_sk"),
        F.col("order_amount").cast("decimal(18,2)"),
        F.to_date("order_date").alias("order_date"),
        *keep,
    )


def product_pairs(fact: DataFrame, hot: Sequence | None = None) -> DataFrame:
    """Each unordered pair of an order's fact rows with different products.

    Oriented so ``product_sk1 < product_sk2``; rows with the same product never
    pair, no pair is produced twice and nothing is counted. One shuffle gathers
    the rows of each order, and its pairs are formed in place. Where the fact
    has the day an order belongs to (``home_day``), the orders of a day go to
    few tasks, so the pairs can be stored by day as they come. Where it has the
    column ``fresh``, two rows for which that is false are not paired.

    Orders with a large share of rows (``hot``, estimated when not given) are
    joined with themselves instead, salted like any hot join key: each row of
    the left side goes to one salt and the right side is copied to all, so
    every pair still appears once.
    """
    if hot is None:
        hot = hot_keys(fact, "order_sk")
    fresh = ["fresh"] if "fresh" in fact.columns else []
    line = F.struct("product_sk", "order_amount", "order_date_sk", "customer_sk", "order_date", *fresh)
    lines = fact.where(F.col("order_sk").isNotNull() & ~F.col("order_sk").isin(list(hot)))
    order = ["order_sk"]
    if "home_day" in fact.columns:
        lines = lines.withColumn("_place", F.pmod(F.xxhash64("order_sk"), F.lit(TASKS_A_DAY)).cast("int")).repartition("home_day", "_place")
        order = ["home_day", "_place", "order_sk"]
    orders = lines.groupBy(*order).agg(F.collect_list(line).alias("lines"))
    firsts = orders.select("order_sk", "lines", F.explode("lines").alias("a"))
    both = firsts.select("order_sk", "a", F.explode("lines").alias("b")).where("a.product_sk < b.product_sk")
    both = both.where("a.fresh or b.fresh") if fresh else both
    pairs = both.select(
        F.col("a.order_date_sk").alias("date_sk"), "a.customer_sk", "order_sk", F.col("a.product_sk").alias("product_sk1"),
        F.col("a.order_amount").alias("amount1"), F.col("b.product_sk").alias("product_sk2"), F.col("b.order_amount").alias("amount2"), "a.order_date",
    )
    return pairs.unionByName(_hot_pairs(fact.where(F.col("order_sk").isin(list(hot))), hot)) if hot else pairs


def _hot_pairs(fact: DataFrame, hot: Sequence) -> DataFrame:
    fresh = F.col("fresh") if "fresh" in fact.columns else F.lit(True)
    a = fact.select(
        "order_sk",
        F.col("product_sk").alias("product_sk1"),
        F.col("order_amount").alias("amount1"),
        F.col("order_date_sk").alias("date_sk"),
        "customer_sk",
        "order_date",
        fresh.alias("fresh1"),
    )
    b = fact.select("order_sk", F.col("product_sk").alias("product_sk2"), F.col("order_amount").alias("amount2"), fresh.alias("fresh2"))
    together = (F.col("product_sk1") < F.col("product_sk2")) & (F.col("fresh1") | F.col("fresh2"))
    j = skew_aware_join(a, b, "order_sk", together, hot=hot)
    return j.select("date_sk", "customer_sk", "order_sk", "product_sk1", "amount1", "product_sk2", "amount2", "order_date")
