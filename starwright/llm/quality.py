"""Quality rules whose cutoffs come with a guarantee on good documents.

Each rule measures a text and rejects it above a cutoff. Cutoffs are chosen for
each stratum (class of text length) from labelled documents. One part of them,
the tuning part, says which cutoff is most useful. The others are held out: a
cutoff may only be used if an exact binomial test on them shows that it rejects
at most a given share of good documents. Cutoffs are tested from the most
lenient to the strictest, stopping at the first failure, and the error level is
divided by the number of rules and strata. So, with confidence ``1 - ERROR``, no
stratum loses more than ``RISK`` of its good documents to all rules together.
Where there are too few labels to show it, a rule stays off.

Everything is DataFrame operations; each text is handled within its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import fold, let

BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 5
RISK, ERROR = 0.05, 0.05
#: Upper ends of the classes of text length, in words.
STRATA = (100, 400)
#: A good document rejected weighs as much as this many bad ones.
COST = 20
#: Candidate cutoffs, from 0.02 to about 5 in steps of 12 percent.
GRID = [round(0.02 * 1.12**k, 5) for k in range(50)]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def repeated_words(ws: Column) -> Column:
    """Words inside five-word windows that a text holds twice or more (windows compared by 64-bit hash)."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(p: Column) -> Column:
            same = lambda e, j: F.coalesce(F.get(p, j)["h"] == e["h"], F.lit(False))
            return F.filter(p, lambda e, j: same(e, j - 1) | same(e, j + 1))

        starts = F.sort_array(F.transform(let(placed, repeats), lambda e: e["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n")),
            lambda s: s["n"],
        )

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return let(ws, lambda w: F.when(F.size(w) < WINDOW, 0).otherwise(count(w))).cast("long")


def measures(text: Column) -> Column:
    """Counts of one text as a struct; all 0 for a null or blank text."""
    t = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return F.struct(
        let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n"),
            F.size(F.array_distinct(w)).cast("long").alias("distinct"),
            repeated_words(w).alias("repeated"),
        )).alias("words"),
        F.length(F.translate(t, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.translate(t, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.length(t) - F.length(F.translate(t, "!", ""))).cast("long").alias("n_exclaims"),
        (F.length(t) - F.length(F.regexp_replace(t, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")
        )).alias("lines"),
    )


def base_failed(m: Column) -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    n = m["words"]["n"]
    return (n < 10) | (100 * m["words"]["repeated"] > 20 * n)


def rules(m: Column) -> dict[str, Column]:
    """The rules' values; higher is worse."""
    n = F.greatest(m["words"]["n"], F.lit(1))
    return {
        "marks": (m["n_symbols"] + m["n_exclaims"]) / n,
        "capitals": m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)),
        "sameness": 1 - m["words"]["distinct"] / n,
        "lines": m["lines"]["repeated"] / F.greatest(m["lines"]["n"], F.lit(1)),
    }


def stratum(m: Column) -> Column:
    return sum((F.when(m["words"]["n"] > end, 1).otherwise(0) for end in STRATA), F.lit(0))


def _log_factorial(n: Column) -> Column:
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` of ``n`` at rate ``p``; 1 from the mean on, where no test succeeds."""
    point = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    ratio = k * (1 - p) / ((n - k + 1) * p)
    # terms fall at least by this ratio, so the rest is below the precision of a double
    terms = F.when(k == 0, 0).otherwise(F.least(k, F.ceil(-40 / F.log(ratio)))).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), terms),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, j: F.struct(
            (s["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"), (s["sum"] + s["term"]).alias("sum")
        ),
        lambda s: s["sum"],
    )
    return F.when(k >= n * p, 1.0).otherwise(F.least(point * total, F.lit(1.0)))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> list[tuple]:
    """(rule, stratum, cutoff) of each rule that holds the guarantee, at most one for each rule and stratum.

    ``measured`` has (doc_id, m), ``labels`` (doc_id, quality), 1 for good. Rows
    without id or label are not used. Counts are made over all labelled documents.
    """
    m = F.col("m")
    values = F.array(*(F.struct(F.lit(k).alias("rule"), v.alias("value")) for k, v in rules(m).items()))
    level = F.size(F.filter(F.array(*map(F.lit, GRID)), lambda g: g < F.col("r.value")))
    counts = (
        measured.where(~base_failed(m))
        .join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
        .select(stratum(m).alias("stratum"), "quality", (fold(F.col("doc_id"), 3) == 0).alias("tuning"), F.explode(values).alias("r"))
        .groupBy("r.rule", "stratum", level.alias("level"))
        .agg(
            F.count_if((F.col("quality") == 1) & ~F.col("tuning")).alias("good"),
            F.count_if((F.col("quality") == 1) & F.col("tuning")).alias("tuned_good"),
            F.count_if((F.col("quality") == 0) & F.col("tuning")).alias("tuned_bad"),
        )
    )
    grid = measured.sparkSession.createDataFrame(
        [(r, s, k) for r in rules(m) for s in range(len(STRATA) + 1) for k in range(len(GRID) + 1)], "rule string, stratum int, level int"
    )
    part = Window.partitionBy("rule", "stratum")
    above = part.orderBy(F.desc("level"))
    tests = len(rules(m)) * (len(STRATA) + 1)
    rejected = [F.sum(c).over(above).alias(c) for c in ("good", "tuned_good", "tuned_bad")]
    tested = (
        grid.join(counts, ["rule", "stratum", "level"], "left").na.fill(0)
        .select("rule", "stratum", "level", F.sum("good").over(part).alias("n"), *rejected)
        .where("level > 0")
        .withColumn("p", binomial_tail(F.col("good"), F.col("n"), risk / len(rules(m))))
        .withColumn("holds", F.max("p").over(above) <= error / tests)
        .withColumn("gain", F.col("tuned_bad") - COST * F.col("tuned_good"))
        .where("holds and gain > 0")
        .groupBy("rule", "stratum")
        .agg(F.max(F.struct("gain", "level")).alias("best"))
    )
    return [(r["rule"], r["stratum"], GRID[r["best"]["level"] - 1]) for r in tested.orderBy("rule", "stratum").collect()]


def kept(m: Column, cutoffs: list[tuple]) -> Column:
    """Whether a measured text passes the base rule and all cutoffs."""
    value = rules(m)
    failed = base_failed(m)
    for rule, level, cutoff in cutoffs:
        failed = failed | ((stratum(m) == level) & (value[rule] > cutoff))
    return ~failed
