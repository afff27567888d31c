"""Pseudo-likelihood of texts under a network that sees both sides of each word.

The network predicts every token from the two before and the two after it; the sum
of the log-probabilities scores a text. Tokens are the most frequent words of the
corpus, and groups of the others by their last letters. Each is predicted in two
steps, its class and its place in the class, so a large vocabulary has few outputs. A word of a group also has
its own chance within the group, from the counts of all words of the corpus. These
are a table that grows with the corpus; only the common ones are handed to every
task, and the rare ones are joined to the texts that hold them. Texts are turned
into tokens once and stored; training and scoring read those. Training is spread over
the corpus: every task starts from the same weights, learns from all its texts,
and the results are averaged by the number of tokens behind them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.storage import stage
from .common import map_arrays, map_texts, slices

#: Words with a token of their own, and groups for the others; token 0 is the edge of a text.
FREQUENT, GROUPS = 1_919, 128
#: Classes of tokens of about the same frequency, and tokens of a class.
CLASSES, PLACES = 32, 64
#: Most words whose count every task knows; those of all others are joined.
COMMON = 20_000
#: Different words a task counts before it passes the counts on.
COUNTED = 200_000
#: Words whose token a task remembers before it starts afresh.
REMEMBERED = 500_000
VOCABULARY = 1 + FREQUENT + GROUPS
SIDE, WIDTH, HIDDEN = 2, 8, 32
NEAR = np.array([k for k in range(-SIDE, SIDE + 1) if k])
BATCH, RATE = 2_048, 0.05
#: Models that are averaged in one group.
AVERAGED = 200


def group(word: str) -> int:
    """Token of a word that has none of its own, by its last two letters."""
    return _ending(word[-2:])


@lru_cache(maxsize=100_000)
def _ending(letters: str) -> int:
    return 1 + FREQUENT + sum(ord(c) * 31**i for i, c in enumerate(letters)) % GROUPS


def words_of(texts: list[str | None]) -> list[list[str]]:
    return [(t or "").lower().split() for t in texts]


class Tokens(dict):
    """Token of each lower-cased word, filled as words are asked for.

    ``after`` is added to the tokens of groups, to tell apart more words than have a token of their own.
    """

    def __init__(self, frequent: list[str], after: int = 0):
        super().__init__({w: 1 + i for i, w in enumerate(frequent)})
        self.frequent, self.after = frequent, after

    def __reduce__(self):
        return Tokens, (self.frequent, self.after)

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self.update((w, 1 + i) for i, w in enumerate(self.frequent))
        self[word] = token = self.after + group(word)
        return token

    def windows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Targets, their neighbours, and the number of words of each text."""
        return windows([self.of(words).astype(np.uint16).tobytes() for words in words_of(texts)])

    def of(self, words) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32)


def windows(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Targets, their neighbours, and the number of words of texts given as the bytes of their tokens."""
    sizes = np.array(list(map(len, packed)), np.int64) // 2
    edge = bytes(2 * SIDE)
    flat = np.frombuffer(edge + edge.join(packed) + edge, np.uint16)
    words = flat[SIDE : len(flat) - SIDE] != 0
    near = np.stack([flat[SIDE + k : len(flat) - SIDE + k][words] for k in NEAR], axis=1)
    return flat[SIDE : len(flat) - SIDE][words], near, sizes


class Network:
    """Embeddings of the neighbours, one hidden layer, and a softmax over classes and one over the places in a class.

    The last part is not trained: it holds the logarithm of how often each class,
    and each place in it, is seen at all. The layers learn how the neighbours change that.
    """

    #: Which outputs belong to the classes and which to the places.
    SOFTMAX = np.repeat(np.eye(2, dtype=np.float32), (CLASSES, PLACES), axis=0)

    def __init__(self, parts: list[np.ndarray]):
        self.parts = parts
        self.rooms: dict[str, np.ndarray] = {}

    def room(self, name: str, *shape: int) -> np.ndarray:
        """Memory for a result of one batch, used again by the next: new memory costs as much time as the arithmetic."""
        if name not in self.rooms:
            self.rooms[name] = np.empty((BATCH, *shape[1:]), np.float32)
        return self.rooms[name][: shape[0]]

    @classmethod
    def new(cls, counts: np.ndarray | None = None, seed: int = 3) -> Network:
        """Untrained network for tokens seen this often; without ``counts`` all are alike."""
        rng = np.random.default_rng(seed)
        shapes = [(VOCABULARY, WIDTH), (2 * SIDE * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES + PLACES)]
        parts = [(rng.standard_normal(s) * (0.1 if len(s) > 1 else 0)).astype(np.float32) for s in shapes]
        seen = (np.ones(VOCABULARY) if counts is None else np.maximum(counts, 1)).reshape(CLASSES, PLACES)
        by_class = np.broadcast_to(seen.sum(axis=1) / seen.sum(), (CLASSES, CLASSES))
        by_place = seen / seen.sum(axis=1, keepdims=True)
        return cls([*parts, np.log(np.hstack([by_class, by_place])).astype(np.float32)])

    def forward(self, near: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input, hidden layer, and what speaks for each class and for each place in the class ``kind``."""
        embed, w1, b1, w2, known = self.parts
        n = len(near)
        x = embed.take(near, axis=0, out=self.room("x", n, 2 * SIDE, WIDTH), mode="clip").reshape(n, -1)
        h = np.matmul(x, w1, out=self.room("h", n, HIDDEN))
        h += b1
        np.maximum(h, 0, out=h)
        z = np.matmul(h, w2, out=self.room("z", n, CLASSES + PLACES))
        z += known.take(kind, axis=0, out=self.room("known", n, CLASSES + PLACES), mode="clip")
        return x, h, z

    def log_chances(self, target: np.ndarray, near: np.ndarray) -> np.ndarray:
        found = [np.zeros(0)]
        for i in range(0, len(target), BATCH):
            kind, place = np.divmod(target[i : i + BATCH], PLACES)
            z, each = self.forward(near[i : i + BATCH], kind)[2], np.arange(len(kind))
            own = z[each, kind] + z[each, CLASSES + place]
            np.exp(z, out=z)
            found.append(own - np.log(z @ self.SOFTMAX).sum(axis=1))
        return np.concatenate(found)

    def learn(self, target: np.ndarray, near: np.ndarray, seen: list[np.ndarray]) -> None:
        """One pass of adaptive gradient steps; ``seen`` sums the squared gradients."""
        w1, w2 = self.parts[1], self.parts[3]
        for i in range(0, len(target), BATCH):
            n = near[i : i + BATCH].astype(np.intp)
            kind, place = np.divmod(target[i : i + BATCH], PLACES)
            x, h, z = self.forward(n, kind)
            np.exp(z, out=z)
            z *= np.matmul(1 / len(n) / (z @ self.SOFTMAX), self.SOFTMAX.T, out=self.room("known", *z.shape))
            row = np.arange(0, z.size, CLASSES + PLACES)
            for own in (row + kind, row + CLASSES + place):
                z.reshape(-1)[own] -= 1 / len(n)
            back = np.matmul(z, w2.T, out=self.room("back", len(n), HIDDEN))
            back *= h > 0
            moved = np.matmul(back, w1.T, out=self.room("moved", len(n), 2 * SIDE * WIDTH)).reshape(-1, WIDTH)
            embed = np.stack([np.bincount(n.ravel(), column, VOCABULARY) for column in moved.T], axis=1)
            slopes = (embed.astype(np.float32), x.T @ back, back.sum(0), h.T @ z)
            for part, slope, sums in zip(self.parts, slopes, seen, strict=False):
                sums += slope * slope
                part -= RATE * slope / np.sqrt(sums)

    def pack(self) -> bytes:
        return np.concatenate([p.ravel() for p in self.parts]).astype(np.float32).tobytes()

    @classmethod
    def unpack(cls, packed: bytes) -> Network:
        flat, parts = np.frombuffer(packed, np.float32).copy(), []
        for p in cls.new().parts:
            parts.append(flat[: p.size].reshape(p.shape))
            flat = flat[p.size :]
        return cls(parts)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every lower-cased word of all texts with its group (``token``) and count (``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"word": list(seen), "token": pa.array(map(group, seen), pa.int32()), "n": list(seen.values())}
            )

        for batch in batches:
            for a, b in slices(batch.column(0)):
                for t in batch.column(0).slice(a, b - a).to_pylist():
                    seen.update((t or "").lower().split())
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
        if seen:
            yield counted()

    parts = docs.select(text).mapInArrow(count, "word string, token int, n long")
    return stage(parts.groupBy("word", "token").agg(F.sum("n").alias("n")), "words")


class Lexicon:
    """Chance of each word within its group: ``common`` words are known here, the others' counts are in ``rare``."""

    def __init__(self, counts: DataFrame):
        # sixteen steps for each doubling of a count, so few sizes whatever the corpus
        size = F.floor(F.log2("n") * 16)
        steps, held, least = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), 0, np.inf
        for step in sorted(steps, reverse=True):
            held += step["words"]
            if held > COMMON:
                break
            least = step["size"]
        top = sorted(counts.where(size >= F.lit(float(least))).collect(), key=lambda r: (-r["n"], r["word"]))
        self.frequent = [r["word"] for r in top[:FREQUENT]]
        self.totals = np.zeros(VOCABULARY)
        self.counts = np.zeros(VOCABULARY)
        self.counts[1 : 1 + len(self.frequent)] = [r["n"] for r in top[:FREQUENT]]
        own = dict.fromkeys(range(1 + FREQUENT, VOCABULARY), 0)
        for r in top[:FREQUENT]:
            own[r["token"]] -= r["n"]
        for token, n in counts.groupBy("token").agg(F.sum("n").alias("n")).collect():
            self.counts[token] = n + own[token]
            self.totals[token] = np.log(max(1, self.counts[token]))
        self.common = dict.fromkeys(self.frequent, 0.0) | {r["word"]: float(np.log(r["n"])) for r in top[FREQUENT:]}
        # a word that is not in the table counts as seen once, so those seen once can be left out
        self.rare = counts.where((size < F.lit(float(least))) & (F.col("n") > 1)).select("word", F.log("n").alias("log_n"))


def encode(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Store for every text its tokens, its number of words, and what the counts say of its words.

    ``known`` sums the log-chances of the common words within their groups;
    ``rare`` lists the words whose counts are still to be joined. The other
    columns are kept in ``row``.
    """
    # one look-up of a word gives a number, and two arrays tell its token and its log-chance
    common = list(lexicon.common)
    token = np.arange(-len(common), VOCABULARY)
    token[1 : 1 + len(common)] = [1 + i if i < len(lexicon.frequent) else group(w) for i, w in enumerate(common)]
    chance = -lexicon.totals[np.maximum(token, 0)]
    chance[1 : 1 + len(common)] += list(lexicon.common.values())
    shared = docs.sparkSession.sparkContext.broadcast((Tokens(common, len(common)), token.astype(np.uint16), chance))

    def compute(texts: list) -> tuple:
        numbers, token, chance = shared.value
        split = words_of(texts)
        words = list(chain.from_iterable(split))
        sizes = np.array(list(map(len, split)), np.int64)
        ends = np.cumsum(sizes).tolist()
        found = numbers.of(words)
        ids = token[found]
        known = np.bincount(np.repeat(np.arange(len(sizes)), sizes), chance[found], len(sizes))
        places = np.flatnonzero(found > len(numbers.frequent))
        others = [words[i] for i in places.tolist()]
        cuts = [0, *np.searchsorted(places, ends).tolist()]
        rare = [others[a:b] for a, b in pairwise(cuts)]
        packed = [ids[end - size : end].tobytes() for size, end in zip(sizes.tolist(), ends, strict=True)]
        return packed, sizes.tolist(), known.tolist(), rare

    fields = [("ids", T.BinaryType()), ("n_words", T.LongType()), ("known", T.DoubleType()), ("rare", T.ArrayType(T.StringType()))]
    others = [c for c in docs.columns if c not in (text, "n_words", "log_likelihood", "per_word")]
    others = F.struct(*others, F.lit(True).alias("_stored"))  # so that there is a field if the texts come alone
    rows = docs.select(others.alias("row"), F.col(text).alias("text"))
    return stage(map_texts(rows, "text", compute, fields).withColumn("at", F.monotonically_increasing_id()), "tokens")


def train(encoded: DataFrame, counts: np.ndarray | None = None, rounds: int = 2) -> Network:
    """Train on every token of all texts, ``rounds`` times; without any words the network stays as it began."""
    network = Network.new(counts)
    for _ in range(rounds):
        start = encoded.sparkSession.sparkContext.broadcast(network.pack())

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, words = Network.unpack(start.value), 0
            seen = [np.full(p.shape, 1e-6, np.float32) for p in own.parts]
            for batch in batches:
                for a, b in slices(batch.column(0)):
                    target, near, _ = windows(batch.column(0).slice(a, b - a).to_pylist())
                    own.learn(target, near, seen)
                    words += len(target)
            if words:
                yield pa.RecordBatch.from_pydict({"words": [float(words)], "model": [own.pack()]})

        models = stage(encoded.select("ids").mapInArrow(learn, "words double, model binary"), "models")
        count = models.count()
        if not count:
            return network
        while count > 1:
            # groups of bounded size are averaged until one model is left
            groups = -(-count // AVERAGED)
            dealt = models.groupBy(F.pmod(F.xxhash64("model"), F.lit(groups)).alias("part"))
            models = stage(dealt.applyInPandas(_average, "words double, model binary"), "models")
            count = models.count()
        network = Network.unpack(bytes(models.first()["model"]))
    return network


def _average(models: pd.DataFrame) -> pd.DataFrame:
    total = models["words"].sum()
    mean = sum(np.frombuffer(m, np.float32) * (w / total) for w, m in zip(models["words"], models["model"], strict=True))
    return pd.DataFrame({"words": [total], "model": [mean.astype(np.float32).tobytes()]})


def score(encoded: DataFrame, network: Network, lexicon: Lexicon) -> DataFrame:
    """The columns in ``row`` with ``n_words``, ``log_likelihood`` (a sum) and ``per_word`` (its mean; null without words)."""
    shared = encoded.sparkSession.sparkContext.broadcast(network.pack())

    def compute(ids: pa.Array) -> tuple:
        target, near, sizes = windows(ids.to_pylist())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        return (np.bincount(owner, Network.unpack(shared.value).log_chances(target, near), len(sizes)).tolist(),)

    rows = map_arrays(encoded.drop("rare"), "ids", compute, [("chance", T.DoubleType())])
    # a task's share of the counts is small beside the words that ask for them, so those need not be sorted
    held = encoded.select("at", F.explode("rare").alias("word")).join(lexicon.rare.hint("shuffle_hash"), "word")
    added = held.groupBy("at").agg(F.sum("log_n").alias("added"))
    total = F.col("chance") + F.col("known") + F.coalesce("added", F.lit(0.0))
    return rows.join(added, "at", "left").select(
        "row.*", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")
    ).drop("_stored")
