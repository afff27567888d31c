"""How five text filters interact: what each removes, alone and in every order.

Each document gets a mask of the filters that it fails. Documents are then only
counted by language and mask, and all 120 orders are read off those few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .transducer import measured

FILTERS = "ABCDE"
ALL = 2 ** len(FILTERS)


def failure_mask(repeated: Column) -> Column:
    """Bits of the filters a document fails, the first filter lowest.

    Under 200 words; fewer than half of the words distinct; more than 3 percent
    of the characters capitals; any symbol; ``repeated``, the text of another document.
    """
    words, chars = F.col("n_words"), F.col("n_code_points")
    fails = [words < 200, 100 * F.col("n_distinct") < 50 * words, 100 * F.col("n_capitals") > 3 * chars, F.col("n_symbols") > 0, repeated]
    return sum((f.cast("int") * 2**i for i, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by language (``part``) and mask of failed filters.

    A text fails the last filter if a smaller doc_id has the same text. A null
    doc_id is smaller than all others, and rows that share their text's smallest
    doc_id all pass. Null texts are empty, null languages an empty string. A document is good
    or toxic if any of its label rows says so.
    """
    text = F.coalesce("text", F.lit(""))
    rows = measured(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), text.alias("text")))
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    kind = ["digest", "part", "good", "toxic", "mask"]
    marked = rows.join(marks, "doc_id", "left").select(
        "doc_id", "digest", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"),
        failure_mask(F.lit(False)).alias("mask"),
    )
    # copies are counted before they meet, so the text with the most copies is a few rows here
    counted = (
        marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
        .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    )
    same_text = Window.partitionBy("digest")
    first = F.struct(F.col("first.doc_id"))
    originals = F.when(first == F.min(first).over(same_text), F.col("first.n")).otherwise(0)
    split = counted.withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct(F.col("mask"), F.col("originals").alias("n")),
            F.struct((F.col("mask") + 2 ** FILTERS.index("E")).alias("mask"), (F.col("n") - F.col("originals")).alias("n")),
        )).alias("c"),
    )
    return split.groupBy("part", "c.mask").agg(
        F.sum("c.n").alias("n"), F.sum(F.col("c.n") * F.col("good")).alias("good"), F.sum(F.col("c.n") * F.col("toxic")).alias("toxic")
    )


def all_orders(counts: DataFrame) -> DataFrame:
    """Effect of every filter at every step of every order, one row each, for each part."""
    sums = [
        F.sum(F.when(F.col("mask") == m, F.col(c)).otherwise(0)).alias(f"{c}{m}") for c in ("n", "good", "toxic") for m in range(ALL)
    ]
    parts = counts.groupBy("part").agg(*sums).select(
        "part", *(F.array(*(F.col(f"{c}{m}") for m in range(ALL))).alias(c) for c in ("n", "good", "toxic"))
    )
    steps = [
        ("".join(order), i + 1, 2 ** FILTERS.index(f), sum(2 ** FILTERS.index(b) for b in order[:i]))
        for order in permutations(FILTERS)
        for i, f in enumerate(order)
    ]
    table = F.from_json(
        F.lit("[" + ",".join('{"o":"%s","s":%d,"f":%d,"b":%d}' % s for s in steps) + "]"), "array<struct<o:string,s:int,f:int,b:int>>"
    )
    step = F.col("step_of")

    def total(column: str, chosen) -> Column:
        """Sum of the counts of the masks that ``chosen`` accepts."""
        weighed = F.transform(F.col(column), lambda n, m: n * chosen(m).cast("long"))
        return F.aggregate(weighed, F.lit(0).cast("long"), lambda a, b: a + b)

    def fails(m: Column) -> Column:
        return m.bitwiseAND(step["f"]) != 0

    def still_there(m: Column) -> Column:
        return m.bitwiseAND(step["b"]) == 0

    def removed(m: Column) -> Column:
        return fails(m) & still_there(m)

    # of the orders, an equal share has each failed filter of a document first
    orders = len(steps) // len(FILTERS)
    shares = F.transform(F.col("n"), lambda n, m: F.when(fails(m), n * (F.lit(orders) / F.bit_count(m)).cast("long")).otherwise(0))
    return parts.select("*", F.explode(table).alias("step_of")).select(
        "part",
        step["o"].alias("filter_order"),
        step["s"].alias("step"),
        total("n", lambda m: still_there(m) & ~fails(m)).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda m: fails(m) & ~still_there(m)).alias("redundant"),
        total("n", lambda m: m == step["f"]).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        F.aggregate(shares, F.lit(0).cast("long"), lambda a, b: a + b).alias("shapley"),
    )
