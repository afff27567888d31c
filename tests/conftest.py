import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "customer_snapshot",
    "product_snapshot",
    "sales_order",
    "order_feed",
    "order_export",
    "legacy_dim_customer",
    "load_runs",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starwright-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return Named(cur.fetchall(), names)


class Named(list):
    """Rows that also remember their column names."""

    def __init__(self, rows, names):
        super().__init__(rows)
        self.names = names


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows):
    names = getattr(expected_rows, "names", None)
    if names is not None:
        assert df.columns == names, f"columns {df.columns} != {names}"
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want


def rows_of(df):
    return [tuple(r) for r in df.collect()]
