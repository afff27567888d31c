"""Benchmark passages in training documents, by suffix arrays over shards of documents.

The words of a bounded shard of documents form one array, and its suffixes are
sorted. Every suffix of every benchmark item is looked up by binary search; the
neighbouring matches of one item are then joined to the longest verbatim match.
Suffixes that hold a word of no item within the least match length cannot match
and are left out before sorting. Words are runs of letters, digits and all
non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.storage import stage
from .common import map_texts

#: Consecutive words that count as copied; shorter items must occur whole.
WINDOW = 10
#: Bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 8_000_000
#: Bytes to themselves in lower case, and all ASCII signs but letters and digits to blanks.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

MATCHES = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.StringType()),
            T.StructField("item_start", T.IntegerType()),
            T.StructField("doc_start", T.IntegerType()),
            T.StructField("length", T.IntegerType()),
        ]
    )
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Items:
    """The suffixes of a block of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.window, self.ids, self.vocabulary = window, [i for i, _ in items], {}
        places = defaultdict(list)
        for n, (_, text) in enumerate(items):
            ranks = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            width = min(window, len(ranks))
            for at in range(len(ranks) - width + 1 if ranks else 0):
                places[tuple(ranks[at : at + width])].append((n, at))
        self.places = list(places.values())
        self.widths = np.array([len(s) for s in places], np.int64)
        size = 4 * window
        self.low = np.array([np.array(s, ">u4").tobytes() for s in places], f"S{size}")
        self.high = np.array([np.array(s, ">u4").tobytes().ljust(size, b"\xff") for s in places], f"S{size}")

    def search(self, texts: list[str | None]) -> tuple[list[int], list[list[tuple]]]:
        """Number of words and longest matches of each text."""
        get = self.vocabulary.get
        ranks = [[get(w, 0) for w in words(t)] for t in texts]
        sizes = [len(r) for r in ranks]
        found: list[list[tuple]] = [[] for _ in texts]
        if not self.places:
            return sizes, found
        # one array of all words; unknown words and the gaps between texts are 0
        flat = np.array([x for r in ranks for x in (*r, 0)] + [0] * self.window, np.uint32)
        stops = np.flatnonzero(flat == 0)
        every = np.arange(len(flat))
        run = stops[np.searchsorted(stops, every)] - every
        starts = np.flatnonzero(run >= self.widths.min())
        if not len(starts):
            return sizes, found
        suffixes = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(np.append(flat, np.zeros(self.window, np.uint32)), self.window)[starts]
        ).astype(">u4")
        keys = suffixes.view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        first = np.searchsorted(keys, self.low, "left")
        last = np.searchsorted(keys, self.high, "right")
        offsets = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
        hits = []
        for s in np.flatnonzero(last > first).tolist():
            width = int(self.widths[s])
            hits += [
                (item, at - place, at, place, width)
                for at in starts[first[s] : last[s]].tolist()
                for item, place in self.places[s]
            ]
        # neighbours on one diagonal are one longer match
        before = None
        for item, diagonal, at, place, width in sorted(hits):
            if before == (item, diagonal, at - 1):
                match[3] = at + width - begun
            else:
                doc, begun = int(np.searchsorted(offsets, at, "right")) - 1, at
                match = [self.ids[item], place, at - int(offsets[doc]), width]
                found[doc].append(match)
            before = (item, diagonal, at)
        return sizes, [[tuple(m) for m in matches] for matches in found]


def longest_matches(
    docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``matches``, the longest verbatim matches with items.

    A match has the item's id, the word positions where it begins in the item and
    in the document, and its length in words, ``window`` at least; an item with
    fewer words matches as a whole. Null and empty texts have no words and match
    nothing. Items are sent to the tasks in blocks of bounded size; with more
    than one block, the documents are searched once for each.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(total // BLOCK_BYTES) + 1
    others = [c for c in docs.columns if c not in (text, "n_words", "matches")]
    found = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"), F.lit(None).cast(MATCHES).alias("matches"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Items([tuple(r) for r in rows], window))
        last = block == blocks - 1
        searched = found.withColumn("read", F.col("text"))
        searched = map_texts(
            searched if not last else searched.drop("text"),
            "read",
            lambda texts, shared=shared: shared.value.search(texts),
            [("n_words", T.LongType()), ("found", MATCHES)],
        )
        merged = F.concat(F.coalesce("matches", F.array().cast(MATCHES)), "found")
        found = searched.withColumn("matches", merged).drop("found")
        if not last:
            found = stage(found.drop("n_words"), "searched")
    return found.select("row.*", "n_words", "matches")


def words_hit(matches: Column) -> Column:
    """Number of words that lie inside any of a document's matches."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(seen: Column, m: Column) -> Column:
        end = m["doc_start"] + m["length"]
        new = F.greatest(end - F.greatest(m["doc_start"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(end, seen["end"]).alias("end"), (seen["words"] + new).alias("words"))

    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_start"], m["length"])))
    return F.aggregate(spans, start, add, lambda seen: seen["words"])
