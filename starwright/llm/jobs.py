"""Queries: each applies one operator to whole tables of a folder and returns its full result."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import stage
from ..sources.tables import read_table
from . import (
    audit,
    bpe,
    chat,
    decontaminate,
    language,
    likelihood,
    merkle,
    minhash,
    pages,
    personal,
    pieces,
    quality,
    toxicity,
)
from .common import fold


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every text, decode it again, and return token count and digests of both."""
    ranks = bpe.load_ranks()
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    tokens = bpe.encode(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        "ids",
    )
    return bpe.decode(tokens, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 percent; the smallest id of each is kept."""
    return minhash.near_duplicates(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in passages of ten words copied from benchmark items."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontaminate.longest_matches(docs, read_table(spark, source_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    hit = decontaminate.words_hit(F.col("matches"))
    return (
        found.select("doc_id", "n_words", hit.alias("n_hit"), items.alias("items"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every text, and whether it passes the base rule and the fitted cutoffs."""
    docs = read_table(spark, source_dir, "documents")
    measured = stage(docs.select("doc_id", quality.measures(F.col("text")).alias("m")), "measures")
    cutoffs = quality.fit_cutoffs(measured, read_table(spark, source_dir, "labels"))
    m = F.col("m")
    return measured.select(
        "doc_id",
        m["words"]["n"].alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["lines"]["repeated"].alias("n_dup_lines"),
        m["words"]["repeated"].alias("n_repeat_words"),
        quality.base_failed(m).alias("base_failed"),
        quality.kept(m, cutoffs).alias("kept"),
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every text: strict finds by kind, and all spans with those the trees accept."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    judge = personal.fit(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", personal.strict_spans(text).alias("strict"), personal.spans(text, judge).alias("spans"))

    def listed(spans: Column, kind: str | None = None) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind) if kind else s["kind"], s["start"], s["end"]))

    strict = F.concat(*(listed(F.col("strict")[k], k) for k in personal.KINDS))
    return found.select(
        "doc_id",
        *(F.size(F.col("strict")[k]).cast("long").alias(f"n_{k}") for k in personal.KINDS),
        F.sha2(F.array_join(strict, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(listed(F.col("spans")), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each text is toxic, learned from the labels of four fifths of the documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    scorer = toxicity.fit(docs, read_table(spark, source_dir, "labels").where(~held_out))
    return toxicity.score(docs, scorer).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def piece_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of greedy word pieces of every text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return pieces.count_pieces(docs, pieces.load_vocabulary())


def speaker_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation rendered once for each speaker, with the spans to learn from."""
    return chat.perspectives(read_table(spark, source_dir, "conversations"))


def text_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every text, learned from the labelled texts of two thirds of the documents."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    field = language.fit(docs.where(~held_out).select("lang", "text"))
    found = language.identify(docs.select("doc_id", "text"), field)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudo-likelihood of every text under a network trained on all of them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    lexicon = likelihood.Lexicon(likelihood.count_words(docs))
    encoded = likelihood.encode(docs, lexicon)
    return likelihood.score(encoded, likelihood.train(encoded, lexicon.counts), lexicon)


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle leaf and proof of every document, and whether a lower-cased text of every fifth id is found out."""
    docs = read_table(spark, source_dir, "documents")
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [merkle.framed(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.when(fold(F.col("doc_id"), 5) == 0, merkle.digest(*fields, merkle.framed(text)))
    leaves = docs.select("doc_id", "source", merkle.digest(*fields, merkle.framed(F.col("text"))).alias("leaf"), tampered.alias("found"))
    proved = merkle.manifest(leaves, "source", "doc_id", "leaf")
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest(F.col("path")).alias("proof_sha256"),
        merkle.folded(F.coalesce("found", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove at each step of each of their 120 orders, by language."""
    counts = audit.failure_counts(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return audit.all_orders(counts)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.main_text(read_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
