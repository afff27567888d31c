"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Every stage takes ``(spark, docs, source_dir)`` and returns the documents it
keeps, with the same columns; the last one returns token ids instead of texts.
``run`` stores each stage's result before the next one reads it, so a lost
executor costs part of one stage only. Null and empty texts pass no quality rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import bpe, decontaminate, minhash, personal, quality
from starwright.llm.common import let
from starwright.sources.storage import stage
from starwright.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the base rule and the cutoffs fitted on labelled ones."""
    rows = stage(docs.select(F.struct("*").alias("row"), quality.measures(F.col("text")).alias("m")), "measured")
    cutoffs = quality.fit_cutoffs(rows.select("row.doc_id", "m"), read_table(spark, source_dir, "labels"))
    return rows.where(quality.kept(F.col("m"), cutoffs)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows included: the first in the table."""
    rows = stage(docs.select(F.monotonically_increasing_id().alias("n"), F.struct("*").alias("row")), "numbered")
    groups = minhash.near_duplicates(rows.select("n", "row.text"), "n")
    copies = stage(groups.where(~F.col("kept")).select(F.col("doc_id").alias("n")), "copies")
    return rows.join(copies, "n", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of ten words of a benchmark item."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = decontaminate.longest_matches(rows, read_table(spark, source_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets and ``n_chars`` brought up to date."""
    text = F.col("text")
    found = personal.spans(F.coalesce(text, F.lit("")), personal.fit(docs))
    clean = docs.withColumn("text", let(found, lambda spans: personal.redacted(text, spans)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids (``ids``) and their number (``n_tokens``) in place of each text."""
    return bpe.encode(docs, bpe.load_ranks()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte-level tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, source_dir), "pipeline")
    return docs
