"""Language of words and texts by a linear-chain conditional random field.

Each word is described by its beginning, end and inner n-grams (of bytes, with
marks at the word's edges) and by itself as a lexicon entry. Learned transitions
make neighbours agree, so a foreign word or passage in a text gets its own label
only where the features outweigh them. Labels come from forward-backward over the
whole text, and a text's language is the one its words have most of.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import drawn, map_texts, mixed, word_hashes

#: Hashed features, and the orders of the n-grams.
BUCKET_BITS, ORDERS = 18, (2, 3, 4)
BUCKETS = 2**BUCKET_BITS
#: Different texts of each language the model is fitted on, about, at most, and their greatest length in characters.
FIT_DOCUMENTS, FIT_CHARS = 750, 3_000
#: Characters handled at once; the passes over word positions serve all texts of a slice.
SLICE_CHARS = 4_000_000
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")


def features(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed features of all words in a row, and where each word's begin."""
    coded = [w.encode() for w in words]
    # each word begins with the mark that ends the one before it
    flat = np.frombuffer(b"\n" + b"\n".join(coded) + b"\n", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, coded), np.int64, len(coded)) + 1
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    ends = np.repeat(starts + lengths, lengths)
    at = np.arange(len(ends))
    columns = [np.zeros(len(ends), np.int64) for _ in range(len(ORDERS) + 1)]
    for k, n in enumerate(ORDERS):
        code = np.full(len(ends), n, np.uint64)
        for j in range(n):
            code = code * np.uint64(257) + flat[np.minimum(at + j, len(flat) - 1)]
        # 0 is the feature without weight, for n-grams that would reach into the next word
        columns[k] = np.where(at + n - 1 <= ends, _bucket(code), 0)
    columns[-1][starts] = _bucket(word_hashes(coded))
    return columns, starts


def _bucket(code: np.ndarray) -> np.ndarray:
    return np.maximum(mixed(code) >> np.uint64(64 - BUCKET_BITS), 1).astype(np.int64)


class Field:
    """Weights of a fitted model; labels are in alphabetical order."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((BUCKETS, len(labels)), np.float32)
        self.moves = np.zeros((len(labels), len(labels)))

    def emissions(self, words: list[str]) -> np.ndarray:
        return self._sums(*features(words))

    def _sums(self, found: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(sum(self.weights[column] for column in found), starts, axis=0)

    def marginals(self, emissions: np.ndarray, sizes: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label for each word, and (to learn) expected moves; ``sizes`` has the words of each text."""
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        local = np.exp(np.clip(emissions - emissions.max(axis=1, keepdims=True), -50, 0))
        moves = np.exp(self.moves)
        ahead, back = np.empty_like(local, np.float64), np.ones_like(local, np.float64)
        # texts with a word at position t, longest first
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
        for t, n in enumerate(active.tolist()):
            at = first[:n] + t
            ahead[at] = local[at] * (ahead[at - 1] @ moves if t else 1.0)
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        expected = np.zeros_like(self.moves)
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            late = local[at] * back[at]
            new = late @ moves.T
            if learn:
                scale = (ahead[at - 1] * new).sum(axis=1, keepdims=True)
                expected += (ahead[at - 1] / scale).T @ late * moves
            back[at - 1] = new / new.sum(axis=1, keepdims=True)
        both = ahead * back
        return both / both.sum(axis=1, keepdims=True), expected

    def fit(self, texts: list[list[str]], truth: list[int], rounds: int = 15, rate: float = 0.5, penalty: float = 1e-5):
        """Raise the likelihood of the labels by adaptive gradient steps."""
        unique = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        found, starts = features(list(unique))
        ids = np.array([unique[w] for t in texts for w in t])
        sizes = np.array(list(map(len, texts)))
        labels = np.repeat(truth, sizes)
        kinds = len(self.labels)
        target = np.zeros((len(ids), kinds))
        target[np.arange(len(ids)), labels] = 1
        same = np.bincount(np.repeat(truth, np.maximum(sizes - 1, 0)), minlength=kinds)
        seen, seen_moves = np.full(self.weights.shape, 1e-8), np.full(self.moves.shape, 1e-8)
        owner = np.repeat(np.arange(len(unique)), np.diff([*starts, len(found[0])]))
        for _ in range(rounds):
            emissions = self._sums(found, starts)
            chance, expected = self.marginals(emissions[ids], sizes, learn=True)
            for k in range(kinds):
                by_word = np.bincount(ids, target[:, k] - chance[:, k], len(unique))[owner]
                slope = sum(np.bincount(column, by_word, BUCKETS) for column in found) / len(ids)
                slope -= penalty * self.weights[:, k]
                slope[0] = 0
                seen[:, k] += slope**2
                self.weights[:, k] += rate * slope / np.sqrt(seen[:, k])
            slope = (np.diag(same) - expected) / len(ids)
            seen_moves += slope**2
            self.moves = np.clip(self.moves + rate * slope / np.sqrt(seen_moves), -6, 6)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language of each text and its share of the words; ``und`` and 0 for texts without letters."""
        split = [_WORD.findall((t or "").lower()) for t in texts]
        sizes = np.array(list(map(len, split)))
        if not sizes.sum() or not self.labels:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        unique = {w: i for i, w in enumerate(dict.fromkeys(w for t in split for w in t))}
        ids = np.fromiter((unique[w] for t in split for w in t), np.int64, sizes.sum())
        chance, _ = self.marginals(self.emissions(list(unique))[ids], sizes)
        owner = np.repeat(np.arange(len(texts)), sizes)
        shares = np.stack([np.bincount(owner, chance[:, k], len(texts)) for k in range(len(self.labels))], axis=1)
        shares /= np.maximum(sizes, 1)[:, None]
        best = shares.argmax(axis=1)
        names = [self.labels[b] if n else UNKNOWN for b, n in zip(best.tolist(), sizes.tolist(), strict=True)]
        return names, np.clip(shares.max(axis=1), 0, 1).tolist()


def fit(docs: DataFrame, lang: str = "lang", text: str = "text", documents: int = FIT_DOCUMENTS) -> Field:
    """Fit on about ``documents`` labelled passages of each language, drawn by a hash of the passage.

    A text of up to ``FIT_CHARS`` characters is one passage, and a longer one has
    several, so a language with long texts only is learned as well.
    """
    passages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{FIT_CHARS}}}"), F.lit(0))
    passages = F.when(F.length(text) > FIT_CHARS, passages).otherwise(F.array(text))
    usable = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.explode(passages).alias("text"))
    # copies of a text are drawn together, so they count once
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    chosen = usable.join(F.broadcast(sizes), "lang").where(drawn(F.col("text"), documents / F.col("n")))
    chosen = chosen.select("lang", "text").distinct()
    rows = [(r[0], _WORD.findall(r[1].lower())) for r in chosen.orderBy(F.xxhash64("text"), "text", "lang").collect()]
    rows = [r for r in rows if r[1]]
    field = Field(sorted({r[0] for r in rows}))
    if rows:
        field.fit([r[1] for r in rows], [field.labels.index(r[0]) for r in rows])
    return field


def identify(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, the share of words in that language."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    fields = [("lang_pred", T.StringType()), ("score", T.DoubleType())]
    return map_texts(docs, text, lambda texts: shared.value.predict(texts), fields, SLICE_CHARS)
