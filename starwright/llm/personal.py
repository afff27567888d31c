"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns find e-mail and IP addresses, card numbers with a right check
digit and phone numbers in international form. Loose patterns then propose
overlapping candidates for each kind: addresses that spell out their signs,
numbers in any grouping. Boosted trees judge a candidate by its format and its
surroundings. They learn from the strict finds, but do not see the signs that
those depend on (the @, the +), so they also know the same data without them. A
threshold for each kind is set on the candidates of all texts.

Everything is DataFrame operations: patterns, features and trees are column
expressions within the row of a text, so nothing is shuffled to score a table.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stage
from .common import let

_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Kind: (sign a text must hold, pattern). Possessive, so that long runs need neither stack nor retries.
STRICT = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NUMBER = r"(?<![0-9])[0-9](?:[ ().,/_-]{0,2}[0-9])++"
_AT, _DOT = r" ?(?:@|[(\[] ?at ?[)\]]) ?", r"(?: ?[(\[] ?dot ?[)\]] ?|\.)"
LOOSE = {
    "email": (r"@|[(\[] ?at ?[)\]]", rf"(?:(?<![\p{{L}}0-9._%+-])|\G)[\p{{L}}0-9._%+-]++{_AT}[\p{{L}}0-9-]++(?:{_DOT}[\p{{L}}0-9-]++)++"),
    "card": (r"[0-9][ ().,/_-]{0,2}[0-9]", _NUMBER),
    "phone": (r"[0-9][ ().,/_-]{0,2}[0-9]", _NUMBER),
}
KINDS = tuple(STRICT)
#: The least precision of the candidates that a kind's threshold accepts.
PRECISION = 0.99


def find(text: Column, sign: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in code points."""

    def place(parts: Column) -> Column:
        def add(s: Column, i: Column) -> Column:
            start = s["at"] + F.length(parts["gaps"][i])
            end = start + F.length(parts["values"][i])
            span = F.struct(start.alias("start"), end.alias("end"), parts["values"][i].alias("value"))
            return F.struct(end.alias("at"), F.array_append(s["found"], span).alias("found"))

        empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
        count = F.size(parts["values"])
        steps = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda s: s["found"])

    parts = F.struct(
        F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(sign), let(parts, place)).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(number: Column) -> Column:
    """Whether the last digit of a digit string is its check digit."""

    def total(n: Column) -> Column:
        def add(s: Column, i: Column) -> Column:
            d = F.substring(n, F.length(n) - i, F.lit(1)).cast("int")
            return s + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

        return F.aggregate(F.sequence(F.lit(0), F.length(n) - 1), F.lit(0), add)

    return F.when(number == "", False).otherwise(let(number, total) % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    size = F.length(digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"),
        "card": F.when(size.between(13, 19), luhn(digits(value))).otherwise(False),
        "phone": size.between(9, 15),
    }[kind]


def strict_spans(text: Column) -> Column:
    """Struct of the spans that the strict patterns find, by kind."""
    text = F.coalesce(text, F.lit(""))

    def valid(kind: str) -> Column:
        return F.filter(find(text, *STRICT[kind]), lambda s: _valid(kind, s["value"])).alias(kind)

    return F.struct(*map(valid, KINDS))


def features(kind: str, text: Column, span: Column) -> Column:
    """Format and surroundings of a candidate as numbers."""
    value, number = span["value"], digits(span["value"])
    before = F.substring(text, F.greatest(span["start"] - 11, F.lit(1)), F.least(span["start"], F.lit(12)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    yes = lambda c: F.when(c, 1.0).otherwise(0.0)
    return F.array(
        F.lit(float(KINDS.index(kind))),
        F.length(number).cast("double"),
        F.length(F.regexp_replace(value, "[0-9]+", "")).cast("double"),
        F.size(F.split(value, "[^0-9]+")).cast("double"),
        F.size(F.split(value, r"\.")).cast("double"),
        yes(F.when(F.length(number).between(13, 19), luhn(number)).otherwise(False)),
        yes(value.contains("(")),
        yes(before.rlike(r"[\p{L}0-9]$")),
        yes(before.rlike(r"[:=#] ?\+?$")),
        yes(before.rlike(r"(?i)(tel|phone|call|card|mail|contact)[^\p{L}]*$")),
        yes(after.rlike(r"[\p{L}0-9]")),
    )


def candidates(text: Column) -> Column:
    """Loosely matched spans of all kinds with features; those of different kinds may overlap."""
    text = F.coalesce(text, F.lit(""))

    def judged(kind: str) -> Column:
        found = find(text, *LOOSE[kind])
        if kind != "email":
            low, high = (13, 19) if kind == "card" else (9, 15)
            found = F.filter(found, lambda s: F.length(digits(s["value"])).between(low, high))
        return F.transform(
            found,
            lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), features(kind, text, s).alias("x")),
        )

    return F.concat(*map(judged, LOOSE))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (o["end"] > span["start"]))


def _tree(lines: list[str], x: Column) -> Column:
    """The column expression of a regression tree from the lines of its description."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    number, cutoff = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, x)
    lines.pop(0)
    return F.when(x[int(number)] <= float(cutoff), low).otherwise(_tree(lines, x))


class Judge:
    """Fitted trees and a threshold for each kind; without trees it accepts nothing."""

    def __init__(self, trees: list[tuple[float, str]], thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def score(self, x: Column) -> Column:
        return sum((w * _tree(t.splitlines()[1:], x) for w, t in self.trees), F.lit(0.0))

    def accepts(self, candidate: Column) -> Column:
        kind, verdict = candidate["kind"], F.lit(False)
        for k, least in self.thresholds.items():
            verdict = F.when(kind == k, self.score(candidate["x"]) >= least).otherwise(verdict)
        return verdict


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Judge:
    """Fit the trees on the candidates of all documents.

    A candidate counts as personal data if a strict find of its kind overlaps it.
    A kind's threshold is the lowest score from which on the precision over all
    candidates is ``PRECISION``. Trees this small cannot learn single candidates by
    heart, so none are held out. Without candidates of both classes no model is fitted.
    """
    t = F.col(text)
    spans = docs.select(strict_spans(t).alias("strict"), candidates(t).alias("loose"))
    rows = spans.select("strict", F.explode("loose").alias("c"))
    label = F.lit(False)
    for k in LOOSE:
        label = F.when(F.col("c.kind") == k, _overlaps(F.col("c"), F.col("strict")[k])).otherwise(label)
    # candidates with equal features count together, so the trees weigh all of them in few rows
    equal = rows.select("c.kind", "c.x", label.cast("double").alias("label"))
    rows = stage(equal.groupBy(*equal.columns).agg(F.count("*").cast("double").alias("n")), "candidates")
    train = rows.select(array_to_vector("x").alias("features"), "label", "n")
    if train.select("label").distinct().count() < 2:
        return Judge([], {})
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=7, weightCol="n").fit(train)
    judge = Judge([(w, m.toDebugString) for w, m in zip(model.treeWeights, model.trees, strict=True)], {})
    levels = (
        rows.groupBy("kind", judge.score(F.col("x")).alias("score"))
        .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    )
    # the trees have few leaves, so there are few different scores, whatever the number of candidates
    seen: dict[str, list[float]] = {}
    for r in levels.orderBy("kind", F.desc("score")).collect():
        right, n, _ = seen.get(r["kind"], [0.0, 0, 0])
        seen[r["kind"]] = [right + r["right"], n + r["n"], 0]
        if right + r["right"] >= PRECISION * (n + r["n"]) and r["score"] > 0:
            judge.thresholds[r["kind"]] = r["score"]
    return judge


def spans(text: Column, judge: Judge) -> Column:
    """All spans (kind, start, end) of a text: strict ones, and accepted candidates that overlap none of them.

    Sorted by kind in the order of ``KINDS``, then by start.
    """
    shape = "array<struct<rank:int,start:int,end:int>>"

    def join(strict: Column) -> Column:
        def ranked(i: int) -> Column:
            return F.transform(strict[KINDS[i]], lambda s: F.struct(F.lit(i), s["start"], s["end"])).cast(shape)

        own = F.concat(*map(ranked, range(len(KINDS))))
        if not judge.thresholds:
            return own
        rank = lambda c: F.array_position(F.array(*map(F.lit, KINDS)), c["kind"]).cast("int") - 1

        def added(known: Column) -> Column:
            more = F.filter(candidates(text), lambda c: judge.accepts(c) & ~_overlaps(c, known))
            return F.concat(known, F.transform(more, lambda c: F.struct(rank(c).alias("rank"), c["start"].alias("start"), c["end"].alias("end"))).cast(shape))

        return let(own, added)

    names = F.array(*map(F.lit, KINDS))
    return F.transform(
        F.array_sort(let(strict_spans(text), join)),
        lambda s: F.struct(names[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )


def redacted(text: Column, found: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""

    def add(s: Column, x: Column) -> Column:
        gap = F.substring(text, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
        mark = F.concat(gap, F.lit("["), F.upper(x["kind"]), F.lit("]"))
        out = F.concat(s["out"], F.when(x["start"] >= s["at"], mark).otherwise(F.lit("")))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), out.alias("out"))

    ordered = F.array_sort(F.transform(found, lambda x: F.struct(x["start"], x["end"], x["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(ordered, start, add, rest)).otherwise(text)
