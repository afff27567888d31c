"""File streams over a folder of source tables, and idempotent per-batch sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..session import new_path
from ..sources.storage import is_missing

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_draining(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query that takes the files present and stops, with its state on disk.

    Spark's default keeps every state row in executor memory, which the distinct
    lines of a long stream outgrow. A state store that the session names stays,
    and so does the one an older checkpoint was written with.
    """
    chosen = spark.conf.get(STATE_STORE, None)
    if chosen is None:
        spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)


def stored_batch(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """The rows of a micro-batch, written once and read back in the session ``spark``.

    The session of a stream with state plans without adaptive execution, so each
    further step there would run in as many tasks as the state has partitions.
    """
    path = new_path(spark, "micro-batch")
    batch.write.mode("overwrite").parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


def table_stream(spark: SparkSession, source_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``source_dir`` as they appear.

    A table is ``<name>.parquet``, one file or a folder of part files, plus any
    files or folders ``<name>-*.parquet`` that arrive later.

    The schema is taken from the files present now (a stream needs it up front);
    each micro-batch takes at most ``max_files`` new files.
    """
    pattern = f"{source_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    schema = spark.read.parquet(pattern).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(pattern)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``root/batch=<id>``, replacing an earlier attempt.

    A replayed batch after a failure writes the same folder again, so the sink
    holds each batch exactly once.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """Rows of all committed batches (optionally only those before ``before``)."""
    stored = schema if "batch" in schema.fieldNames() else T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        df = spark.read.schema(stored).parquet(root)
    except AnalysisException as exc:
        if not is_missing(exc):
            raise
        return spark.createDataFrame([], stored)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "batch") -> DataFrame:
    """Keep, per key, the row of the latest batch."""
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
