"""Near-duplicate groups: MinHash signatures, banding, confirmation on full sets, components.

A document's set holds its distinct five-word shingles (words are runs of
characters other than ASCII white space, A-Z lower-cased). Two documents are
linked when their sets are similar enough, and a group is what links connect.

1. Each text is reduced to its set's 128-bit key and to minima under universal
   hash functions. Equal sets form one *class*, so exact copies are handled
   once, however many there are.
2. Classes that agree on a band of minima share a *bucket*. Within a bucket
   every member is compared with one pivot, never with all others. Pairs whose
   signatures may reach the limit are confirmed on the full sets.
3. Components of the confirmed links come from alternating large-star and
   small-star steps. Where a bucket still holds several components, new pivots
   are tried, and at last its members are compared in blocks of bounded size,
   skipping pairs that are connected already. So a link is only missed if its two classes
   share no bucket at all, which at a similarity of 0.85 has a chance of 4 in
   10 million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.storage import stage
from .common import map_texts, mixed, word_hashes

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5
PIVOT_ROUNDS = 1
#: Size of the blocks that are compared with each other in the last step.
BLOCK_ROWS, BLOCK_BYTES = 1000, 16_000_000


def hash_family(count: int = BANDS * ROWS, seed: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``count`` universal hash functions modulo 2^64."""
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 2**64, (2, count), dtype=np.uint64)
    return a | np.uint64(1), b


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; all words as one if there are fewer."""
    words = word_hashes((text or "").encode().lower().split())
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - width + 1 + k]
    found = np.sort(mixed(total))
    return found[np.append(True, found[1:] != found[:-1])]


def minima(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The high 32 bits of the least value under each hash function."""
    least = np.full(len(a), 2**64 - 1, np.uint64)
    # blocks small enough for the processor's cache
    for start in range(0, len(values), 128):
        hashed = values[start : start + 128, None] * a
        hashed += b
        np.minimum(least, hashed.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def signatures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add set size, set key and signature in place of ``text``; key and signature are null without words."""
    a, b = hash_family()

    def compute(texts: list) -> tuple:
        sizes, keys, found = [], [], []
        for t in texts:
            s = shingles(t)
            sizes.append(len(s))
            keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
            found.append(minima(s, a, b).tobytes() if len(s) else None)
        return sizes, keys, found

    fields = [("n_shingles", T.LongType()), ("set_key", T.BinaryType()), ("signature", T.BinaryType())]
    return map_texts(docs, text, compute, fields)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b) as (node, component), the least node reachable.

    Alternates large-star (every larger neighbour moves to the least neighbour)
    and small-star (smaller neighbours move to the least one) until each component
    is a star around its least node. Only the
    smallest neighbour of a node is aggregated, never its neighbour list.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        if large:
            edges = edges.union(edges.select("b", "a"))
        else:
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = edges.join(low.withColumnRenamed("a", "u"), F.col("a") == F.col("u"))
        if large:
            out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                low.select("a", F.col("low").alias("b"))
            )
        return out.where("a <> b").distinct()

    def settled(edges: DataFrame) -> bool:
        """Whether every node has one edge to a lower node, or only edges to higher ones."""
        ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select("b", F.lit(0), F.lit(1))
        )
        each = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return each.where("up > 1 or up + down > 1").isEmpty()

    low_first = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stage(low_first.where("a <> b").distinct(), "edges")
    while not settled(edges):
        edges = stage(star(star(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _agree(pairs: DataFrame, payload: DataFrame, test: Callable[[bytes, bytes], bool]) -> DataFrame:
    """Those of ``pairs`` (a, b) whose two payloads (node, payload) pass ``test``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [test(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    one = payload.select(F.col("node").alias("a"), F.col("payload").alias("x"))
    two = payload.select(F.col("node").alias("b"), F.col("payload").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(keep, "a long, b long")


def _signatures_share(percent: int) -> float:
    """Share of equal minima from which a pair may reach the limit: five standard deviations below it."""
    limit = percent / 100
    return limit - 5 * (limit * (1 - limit) / (BANDS * ROWS)) ** 0.5


def _signatures_near(percent: int) -> Callable[[bytes, bytes], bool]:
    least = _signatures_share(percent)

    def test(x: bytes, y: bytes) -> bool:
        return float(np.mean(np.frombuffer(x, np.uint32) == np.frombuffer(y, np.uint32))) >= least

    return test


def _sets_near(percent: int) -> Callable[[bytes, bytes], bool]:
    def test(x: bytes, y: bytes) -> bool:
        small, large = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        both = int(np.count_nonzero(large[at] == small))
        return 100 * both >= percent * (len(small) + len(large) - both)

    return test


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, node) for every band of minima that at least two classes agree on."""
    width = 4 * ROWS
    rows = classes.select(
        "node", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "signature"
    ).select(F.xxhash64("band", F.substring("signature", F.col("band") * width + 1, F.lit(width))).alias("bucket"), "band", "node")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return stage(rows.join(stage(shared, "buckets"), "bucket"), "members")


def _block_links(members: DataFrame, percent: int) -> DataFrame:
    """Links that join different components within a bucket, compared block by block.

    ``members`` has (bucket, node, component, signature, payload). A bucket is dealt
    into blocks of bounded size, and each pair of blocks is one group, so no
    task holds a large bucket. A group returns only links that connect parts that
    are still apart, at most one per member, and a pair is compared in the first
    of its common buckets only.
    """
    size = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.length("payload")) / BLOCK_BYTES)).cast("int")
    blocks = members.groupBy("bucket").agg(size.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.join(stage(blocks, "blocks"), "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("own", "other"))
        .withColumn("j", F.greatest("own", "other"))
    )
    near = _signatures_share(percent)
    similar = _sets_near(percent)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        node = group["node"].tolist()
        part = np.unique(group["component"], return_inverse=True)[1]
        sign = np.stack([np.frombuffer(x, np.uint32) for x in group["signature"]])
        bands = sign.reshape(len(sign), BANDS, ROWS)
        band = int(group["band"].iloc[0])
        crossing = group["i"].iloc[0] != group["j"].iloc[0]
        own, payload = group["own"].to_numpy(), group["payload"].tolist()
        links = []
        for x in range(1, len(node)):
            apart = part[:x] != part[x]
            if crossing:
                apart &= own[:x] != own[x]
            ys = np.flatnonzero(apart)
            ys = ys[(sign[ys] == sign[x]).mean(axis=1) >= near]
            # pairs that agree on an earlier band meet in that band's bucket
            ys = ys[~(bands[ys, :band] == bands[x, :band]).all(axis=2).any(axis=1)]
            for y in ys.tolist():
                if part[x] != part[y] and similar(payload[x], payload[y]):
                    part[part == part[y]] = part[x]
                    links.append((node[x], node[y]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long")


def _links(classes: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """Components (node, component) of the classes whose sets are similar enough; None without any."""
    members = _shared_buckets(classes)
    live = stage(classes.join(members.select("node").distinct(), "node"), "live")
    prints = live.select("node", F.col("signature").alias("payload"))
    full = stage(sets(live), "sets")
    likely = _signatures_near(percent)
    stars = found = pivots = None
    for turn in range(PIVOT_ROUNDS + 1):
        if turn:
            # every pair with a pivot is decided, so pivots leave their buckets; buckets whose
            # other members are still in several components go on
            state = members.join(pivots, "bucket").where("node <> b").drop("b").join(found, "node")
            parts = state.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            members = stage(state.join(stage(parts.where("low < high").select("bucket"), "open"), "bucket"), "members")
        if members.isEmpty():
            break
        if turn < PIVOT_ROUNDS:
            # every member against one pivot: the least node first, then the least by a hash
            order = F.col("node") if turn == 0 else F.xxhash64(F.lit(turn), "bucket", "node")
            pivots = members.groupBy("bucket").agg(F.min(F.struct(order.alias("rank"), "node")).alias("pivot"))
            pivots = stage(pivots.select("bucket", F.col("pivot.node").alias("b")), "pivots")
            pairs = members.join(pivots, "bucket").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
            links = _agree(_agree(pairs, prints, likely), full, _sets_near(percent))
        else:
            links = _block_links(members.join(live.select("node", "signature"), "node").join(full, "node"), percent)
        stars = components(links if stars is None else stars.union(links))
        found = live.select("node").join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        members = members.select("bucket", "band", "node")
        stars = stars.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return None if stars is None else stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose sets' intersection is at least ``percent`` hundredths of their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether it is that document). Other columns are not read.

    A null or blank text has no set and is its own group. Equal texts are linked
    whatever their ids. A null id never names a group that has another id; a
    group of null ids only has a null component and is kept.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stage(signatures(docs), "signatures")
    classes = (
        rows.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = stage(classes, "classes")

    def sets(live: DataFrame) -> DataFrame:
        """Full sets of the classes in ``live``, read again from one document of each."""
        wanted = live.select("node", "first_id", F.col("set_key").alias("wanted"))
        texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("node", "wanted", "text")

        def compute(texts: list) -> tuple:
            found = [shingles(t).tobytes() for t in texts]
            return found, [xxhash.xxh3_128_digest(x) for x in found]

        made = map_texts(texts, "text", compute, [("payload", T.BinaryType()), ("set_key", T.BinaryType())])
        return made.where("set_key = wanted").groupBy("node").agg(F.min("payload").alias("payload"))

    joined = _links(classes, sets, percent)
    names = classes.select("node", "set_key", "first_id")
    if joined is not None:
        names = names.join(joined, "node", "left").withColumn("node", F.coalesce("component", "node"))
        lowest = names.groupBy("node").agg(F.min("first_id").alias("component_id"))
        names = names.join(stage(lowest, "lowest"), "node")
    else:
        names = names.withColumn("component_id", F.col("first_id"))
    names = stage(names.select("set_key", "component_id"), "groups")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.join(names, "set_key", "left")
        .withColumn("component_id", component)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
