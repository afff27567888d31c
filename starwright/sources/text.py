"""Delimited staging text: headerless, unquoted, tab between fields, ``\\N`` for null.

Rows survive such files only if no text value holds the field or line
separators, so :func:`scrub_delimiters` replaces them first. Files are written
and read as whole lines and split by column expressions, which keeps empty
strings apart from nulls (the CSV reader folds the two together).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters replaced inside text values: tab, carriage return, line feed, \u0001.
SCRUBBED = "\t\r\n\u0001"
NULL_TOKEN = "\\N"


def scrub_delimiters(df: DataFrame, replacement: str = " ") -> DataFrame:
    """Replace tab, CR, LF and \\u0001 by ``replacement`` in every string column."""
    if len(replacement) != 1:
        raise ValueError("replacement must be one character")
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.translate(F.col(f.name), SCRUBBED, replacement * len(SCRUBBED)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_text(df: DataFrame, path: str, sep: str = "\t", null: str = NULL_TOKEN, mode: str = "overwrite") -> None:
    """Write rows as delimited lines; nulls become ``null``."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null)) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)


def read_text(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", null: str = NULL_TOKEN) -> DataFrame:
    """Read delimited lines with a declared schema; ``null`` fields and bad values are null."""
    parts = F.split(F.col("value"), "\\Q" + sep + "\\E", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        value = F.when(raw == F.lit(null), F.lit(None)).otherwise(raw)
        cols.append(value.try_cast(f.dataType).alias(f.name))
    return spark.read.text(path).select(*cols)
