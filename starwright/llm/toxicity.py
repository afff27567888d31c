"""Toxicity of texts whose words may be disguised.

Disguised words are restored first, as a noisy channel would have made them: a
word with digits or signs beside its letters, doubled letters, or letters set
apart by blanks becomes a lattice of readings, and a Viterbi search picks the
most likely path under a character model of the corpus. The restored words are
then weighed by how much more often labelled toxic texts hold them than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.storage import stage
from .common import drawn, map_texts

#: Letters that a digit or sign may stand for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
#: Characters with a code of their own in the character model; all others share the last one.
ALPHABET = 592
#: Log cost of reading a sign as a letter, of dropping it, and of shortening a run of letters.
READ, DROP, SHORTEN = -1.0, -4.0, -0.5
#: Labelled documents the weights are fitted on, about, at most.
FIT_DOCUMENTS = 60_000
#: Least number and share of toxic documents that hold a word for it to have a weight.
LEAST_FOUND, LEAST_SHARE = 4, 0.002
#: Tokens whose weight a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Texts with the usual share of toxic ones that are added to those with a term.
PRIOR = 10
_WORD = re.compile(r"[^\W\d_]+")
#: Single characters with one blank between each two; wider gaps part words.
_SPACED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
_APART = re.compile(r"[^\W_](?:[.*_-][^\W_]){2,}")
_SIGNS = "[" + "".join(map(re.escape, READINGS)) + "]"
_LETTER = r"[^\W\d_]"
_DISGUISED = re.compile(rf"{_SIGNS}.*{_LETTER}|{_LETTER}.*{_SIGNS}|({_LETTER})\1")
_EDGES = ".,;:!?\"'()[]{}|#*%&+-"
_LETTERS = np.array([c if chr(c).isalpha() else 0 for c in range(ALPHABET - 1)] + [ALPHABET - 1], np.int64)


def codes(text: str) -> np.ndarray:
    """Characters as numbers below ``ALPHABET``; 0 for what is no letter."""
    return _LETTERS[np.minimum(np.frombuffer(text.lower().encode("utf-32-le"), np.uint32), ALPHABET - 1)]


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log chance of each character after each other one, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ALPHABET * ALPHABET, np.int64)
        for batch in batches:
            for t in batch.column(0):
                c = codes(f" {t.as_py() or ''} ")
                np.add.at(total, c[:-1] * ALPHABET + c[1:], 1)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    # at most ALPHABET squared rows reach the driver, whatever the corpus
    pairs = docs.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.full((ALPHABET, ALPHABET), 0.01)
    for pair, n in pairs.collect():
        counts[pair // ALPHABET, pair % ALPHABET] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


class Restorer:
    """Finds the most likely plain reading of disguised words."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known: dict[str, list[str]] = {}

    def __reduce__(self):
        return Restorer, (self.model,)

    def lattice(self, word: str) -> Iterator[list[tuple[str, float]]]:
        """Readings of each run of equal characters, with their cost."""
        for c, run in groupby(word):
            n = len(list(run))
            if c in READINGS:
                yield [("", DROP if n < 3 else DROP / 2)] + [(x * k, READ) for x in READINGS[c] for k in {1, min(n, 2)}]
            elif n > 1:
                yield [(c, SHORTEN if n > 2 else 4 * SHORTEN), (c * 2, 0.0)]
            else:
                yield [(c, 0.0)]

    def decode(self, word: str) -> str:
        """The best path through the lattice of a word."""
        paths = {"\0": (0.0, "")}
        for readings in self.lattice(word):
            following: dict[str, tuple[float, str]] = {}
            for last, (score, out) in paths.items():
                for reading, cost in readings:
                    new, before = score + cost, last
                    for c in reading:
                        # measured against an even choice among 20 letters, so that length is no disadvantage
                        new += self.model[min(ord(before), ALPHABET - 1), min(ord(c), ALPHABET - 1)] + 3.0
                        before = c
                    if before not in following or following[before][0] < new:
                        following[before] = (new, out + reading)
            paths = following
        end = {c: s + self.model[min(ord(c), ALPHABET - 1), 0] for c, (s, _) in paths.items()}
        return paths[max(end, key=end.get)][1]

    def words(self, token: str) -> list[str]:
        """Plain words of a lower-cased token without white space, remembered for the next text."""
        if token not in self.known:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known[token] = self._words(token)
        return self.known[token]

    def _words(self, token: str) -> list[str]:
        if token.isalpha() and not _DISGUISED.search(token):
            return [token]
        bare = token.strip(_EDGES)
        if _APART.fullmatch(bare):
            bare = re.sub("[.*_-]", "", bare)
        # signs at the edges are first taken for punctuation, then for letters
        readings = [self.decode(x) for x in {bare, token.strip(".,;:?\"'")} if _DISGUISED.search(x)]
        # the word as it stands is kept, as its signs or double letters may be its own
        return list(dict.fromkeys(w for x in [bare, *readings] for w in _WORD.findall(x)))


def tokens(text: str | None) -> set[str]:
    """Lower-cased tokens of a text; three or more single characters in a row are one.

    Where wider gaps part such a row into words, these are tokens as well.
    """
    text = (text or "").lower()
    found = text.split()
    single = bytes(len(t) == 1 for t in found)
    distinct, at = set(found), single.find(b"\1\1\1")
    if at >= 0:
        distinct.update("".join(run.split()) for run in _SPACED.findall(text))
    while at >= 0:
        end = single.find(b"\0", at)
        end = len(found) if end < 0 else end
        distinct.add("".join(found[at:end]))
        at = single.find(b"\1\1\1", end)
    return distinct


def terms(word: str) -> tuple[str, ...]:
    """A word and its beginnings of four and five letters (with a dash)."""
    return (word, word[:4] + "-", word[:5] + "-") if len(word) > 4 else (word,)


def all_terms(text: str | None, restorer: Restorer) -> set[str]:
    return {t for token in tokens(text) for w in restorer.words(token) for t in terms(w)}


class Scorer(dict):
    """Weight of each token, filled as tokens are asked for, and the calibration to a probability.

    The weight of a word is the highest of its terms', and that of a token the
    highest of its restored words'. A text is judged by its two heaviest tokens.
    """

    def __init__(self, restorer: Restorer, weights: dict[str, float], line: tuple[float, float, float]):
        super().__init__()
        self.restorer, self.weights, self.line = restorer, weights, line

    def __reduce__(self):
        return Scorer, (self.restorer, self.weights, self.line)

    def __missing__(self, token: str) -> float:
        get = self.weights.get
        weight = max((get(t, 0.0) for w in self.restorer.words(token) for t in terms(w)), default=0.0)
        if len(self) > REMEMBERED:
            self.clear()
        self[token] = weight
        return weight

    def strongest(self, text: str | None) -> tuple[float, float]:
        top = sorted(map(self.__getitem__, tokens(text)), reverse=True)[:2]
        return tuple((top + [0.0, 0.0])[:2])

    def score(self, text: str | None) -> float:
        a, b, c = self.line
        one, two = self.strongest(text)
        return float(1 / (1 + np.exp(-(a + b * one + c * two))))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", documents: int = FIT_DOCUMENTS) -> Scorer:
    """Fit on (doc_id, toxic) of ``labels``; about ``documents`` of them, drawn by a hash of the id, at most.

    Three quarters give the weights, the others the calibration. Without labels of
    both classes every text gets the share of toxic ones.
    """
    restorer = Restorer(character_model(docs, text))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(restorer)
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, documents / max(1, labels.count()))
    chosen = stage(labels.where(drawn(F.col("doc_id"), share)), "drawn-labels")
    if chosen.count() <= 2 * documents:
        # few ids and flags, so the texts need not be shuffled to meet them
        chosen = F.broadcast(chosen)
    rows = docs.select("doc_id", F.col(text).alias("text")).join(chosen, "doc_id")
    rows = rows.select("toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("held"), "text")
    rows = stage(rows, "labelled")
    sizes = {(r[0], r[1]): r[2] for r in rows.groupBy("toxic", "held").count().collect()}
    toxic, clean = sizes.get((1, False), 0), sizes.get((0, False), 0)
    base = toxic / max(1, toxic + clean)
    if not toxic or not clean:
        return Scorer(restorer, {}, (float(np.log((base + 1e-6) / (1 - base + 1e-6))), 0.0, 0.0))

    def listed(wanted=None):
        def compute(texts: list) -> tuple:
            found = (all_terms(t, shared.value) for t in texts)
            return ([sorted(x if wanted is None else x & wanted.value.keys()) for x in found],)

        return compute

    def counted(kind: int, wanted=None) -> DataFrame:
        some = rows.where((F.col("toxic") == kind) & ~F.col("held")).select("text")
        made = map_texts(some, "text", listed(wanted), [("terms", T.ArrayType(T.StringType()))])
        return made.select(F.explode("terms").alias("term")).groupBy("term").count()

    # a term has a weight only if a fixed share of toxic texts holds it, which bounds their number
    least = max(LEAST_FOUND, LEAST_SHARE * toxic)
    found = {r[0]: r[1] for r in counted(1).where(F.col("count") >= least).collect()}
    others = {r[0]: r[1] for r in counted(0, context.broadcast(found)).collect()}
    scorer = Scorer(restorer, {t: w for t, n in found.items() if (w := _weight(n, others.get(t, 0), base)) > 1}, (0.0, 1.0, 0.0))
    shared_scorer = context.broadcast(scorer)

    def strongest(texts: list) -> tuple:
        return tuple(zip(*map(shared_scorer.value.strongest, texts), strict=True))

    fields = [("one", T.DoubleType()), ("two", T.DoubleType())]
    held = map_texts(rows.where("held").select("toxic", "text"), "text", strongest, fields).toPandas()
    scorer.line = _logistic(held[["one", "two"]].to_numpy(), held["toxic"].to_numpy())
    return scorer


def _weight(toxic: int, clean: int, base: float) -> float:
    """Log odds of toxic texts among those with a term, over the usual ones; few texts say little."""
    share = (toxic + PRIOR * base) / (toxic + clean + PRIOR)
    return float(np.log(share / (1 - share)) - np.log(base / (1 - base)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, float, float]:
    """Logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(3), slope)
    return tuple(map(float, w))


def score(docs: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``score``, the chance that it is toxic; null and empty texts hold no term."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    return map_texts(docs, text, lambda texts: ([shared.value.score(t) for t in texts],), [("score", T.DoubleType())])
