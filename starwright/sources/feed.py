"""Parser for tab-separated order export files.

Each input row is one raw line. A line is cleaned (one trailing carriage return
dropped), classified as blank, header or data, and data lines are checked field
by field; the first failing check gives the reject reason, in this order:

    fields     not exactly six tab-separated fields
    null       a field is ``\\N`` or empty
    number     order, customer or product id is not an integer of digits
    timestamp  a date is not a valid ``yyyy-MM-dd HH:mm:ss`` calendar time
    amount     the amount is not digits with an optional point and 1-2 decimals

Fields are trimmed of spaces before the checks. Everything is column
expressions, so parsing runs inside whole-stage code generation, per line,
with no shuffle until duplicates are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import AMOUNT, ORDER_LINE_COLUMNS

HEADER_FIRST_FIELD = "order_number"
NULL_TOKEN = "\\N"
_DIGITS = r"^[0-9]+\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"
_AMOUNT = r"^[0-9]+(\.[0-9]{1,2})?\z"


def _timestamp(text: Column) -> Column:
    parts = F.split(text, "[- :]")
    return F.when(
        text.rlike(_TIMESTAMP),
        F.try_make_timestamp_ntz(*[F.get(parts, i).try_cast("int") for i in range(6)]),
    )


def parse_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` (blank, header, good, rejected), ``reason`` and typed fields.

    Built as three narrow projections (split and trim, type, classify) so each
    expression stays small enough for generated code.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    split = feed.select("*", text.alias("_text")).select("*", F.split(F.col("_text"), "\t", -1).alias("_fields"))
    trimmed = split.select(
        "*",
        F.size("_fields").alias("_n"),
        *[F.trim(F.get(F.col("_fields"), i)).alias(f"_f{i}") for i in range(6)],
    )
    f = [F.col(f"_f{i}") for i in range(6)]
    typed = trimmed.select(
        "*",
        *[F.when(x.rlike(_DIGITS), x.try_cast("long")).alias(name) for x, name in zip(f[:3], ORDER_LINE_COLUMNS[:3])],
        _timestamp(f[3]).alias("order_date"),
        _timestamp(f[4]).alias("entry_date"),
        F.when(f[5].rlike(_AMOUNT), f[5].try_cast(AMOUNT)).alias("order_amount"),
    )
    any_null = F.lit(False)
    for x in f:
        any_null = any_null | F.coalesce((x == F.lit(NULL_TOKEN)) | (x == F.lit("")), F.lit(False))
    reason = (
        F.when(F.col("_n") != 6, "fields")
        .when(any_null, "null")
        .when(F.col("order_number").isNull() | F.col("customer_number").isNull() | F.col("product_code").isNull(), "number")
        .when(F.col("order_date").isNull() | F.col("entry_date").isNull(), "timestamp")
        .when(F.col("order_amount").isNull(), "amount")
    )
    kind = (
        F.when(F.trim(F.col("_text")) == "", "blank")
        .when(F.col("_f0") == HEADER_FIRST_FIELD, "header")
        .when(reason.isNull(), "good")
        .otherwise("rejected")
    )
    classified = typed.select("*", kind.alias("kind"), reason.alias("_reason"))
    return classified.select(
        *feed.columns,
        "kind",
        F.when(F.col("kind") == "rejected", F.col("_reason")).alias("reason"),
        *ORDER_LINE_COLUMNS,
    )


def good_records(parsed: DataFrame) -> DataFrame:
    """Distinct typed order lines of the good lines."""
    return parsed.where(F.col("kind") == "good").select(*ORDER_LINE_COLUMNS).distinct()


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: one per bad line, with the first failing check."""
    return parsed.where(F.col("kind") == "rejected").select("line_id", "file_name", "line_number", "reason")


def file_summary(parsed: DataFrame) -> DataFrame:
    """Per export file: lines, headers, blanks, good lines, rejects and distinct good records."""
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("headers"),
        F.count_if(F.col("kind") == "blank").alias("blanks"),
        F.count_if(F.col("kind") == "good").alias("good"),
        F.count_if(F.col("kind") == "rejected").alias("rejected"),
    )
    distinct_good = (
        parsed.where(F.col("kind") == "good")
        .select("file_name", *ORDER_LINE_COLUMNS)
        .distinct()
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("distinct_good"))
    )
    j = counts.join(distinct_good, "file_name", "left")
    return j.select(
        "file_name",
        *[F.col(c).cast("long") for c in ("lines", "headers", "blanks", "good", "rejected")],
        F.coalesce("distinct_good", F.lit(0)).cast("long").alias("distinct_good"),
    )


def new_lines(staged: DataFrame, records: DataFrame) -> DataFrame:
    """Records not yet staged (all six columns compared, nulls equal), each once.

    These are the rows an idempotent merge appends: merging the same records
    twice appends nothing the second time.
    """
    cols = list(ORDER_LINE_COLUMNS)
    cond = None
    for c in cols:
        eq = records[c].eqNullSafe(staged[c])
        cond = eq if cond is None else cond & eq
    return records.select(*cols).distinct().join(staged.select(*cols), cond, "left_anti").select(*cols)
