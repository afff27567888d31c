"""Merkle manifest of a dataset: one root over all groups, and a proof for every row.

The rows of a group are leaves in order. While a group has several nodes, every
16 consecutive ones are hashed into their parent; what remains is the group's
root. Group roots, in order, are hashed the same way into the root of the dataset.

Ranks are cut into base-16 digits. The two lowest digits are grouped away one
after the other, each time nesting the child structs in their parent, so a block
holds 256 leaves at most, however large its group is. Block roots are few and go
through the same steps. On the way down, each block is opened with a transform
and an explode that write the siblings beside every child, so a leaf meets its
proof without a join; only blocks are joined to the path above them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import row_sequence
from ..sources.storage import stage

FANOUT = 16
BLOCK = FANOUT**2
#: Rows numbered by one task.
ROWS_PER_RANGE = 20_000
#: Rows that share one entry of the table of group starts.
STRETCH = 4096

_NO_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex sha256 of texts written one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def framed(value: Column) -> Column:
    """A value with its length in bytes before it, so that fields cannot run into each other; ``-`` for null."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path, level by level, left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def _parent(size: Column, children: str) -> Column:
    """Digest of a run of nodes; where the level holds one node only, the node itself."""
    nodes = F.col(children)["node"]
    return F.when(size > 1, digest(F.array_join(nodes, ""))).otherwise(nodes[0])


def _with_siblings(size: Column, children: Column, keep: Callable[[Column], list[Column]]) -> Column:
    """Each child with the digests left and right of it, as a path of one level (none where it is alone on its level)."""
    nodes = children["node"]

    def beside(child: Column, i: Column) -> Column:
        left = F.array_join(F.slice(nodes, F.lit(1), i), "")
        right = F.array_join(F.slice(nodes, i + 2, F.lit(FANOUT)), "")
        level = F.array(F.struct(left.alias("left"), right.alias("right")))
        return F.struct(*keep(child), F.when(size > 1, level).otherwise(F.array().cast(_NO_PATH)).alias("level"))

    return F.transform(children, beside)


def _climb(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Hash ``nodes`` (grp, pos, size, node, item) up to one node for each group.

    ``size`` is the number of nodes of the group. ``crown`` takes the last nodes
    (grp, pos, node) and adds ``path`` and ``tops``, what lies above them. Returns
    item, path (from the node upwards) and tops.
    """
    size = F.col("size")
    above = F.ceil(size / FANOUT)
    blocks = (
        nodes.select(
            "grp", "size", F.floor(F.col("pos") / BLOCK).alias("block"),
            F.floor(F.col("pos") / FANOUT % FANOUT).alias("high"), (F.col("pos") % FANOUT).alias("low"), "node", "item",
        )
        .repartition("grp", "block")
        .groupBy("grp", "size", "block", "high")
        .agg(F.sort_array(F.collect_list(F.struct("low", "node", "item"))).alias("leaves"))
        .withColumn("node", _parent(size, "leaves"))
        .groupBy("grp", "size", "block")
        .agg(F.sort_array(F.collect_list(F.struct("high", "node", "leaves"))).alias("runs"))
        .withColumn("node", _parent(above, "runs"))
    )
    blocks = stage(blocks, "blocks")
    heads = blocks.select("grp", F.col("block").alias("pos"), F.ceil(size / BLOCK).alias("size"), "node")
    if (heads.agg(F.max("size")).first()[0] or 1) > 1:
        item = F.struct("grp", "pos").alias("item")
        up = _climb(heads.select("*", item), crown).select("item.*", "path", "tops")
    else:
        up = crown(heads.drop("size"))
    runs = _with_siblings(above, F.col("runs"), lambda run: [run["leaves"].alias("leaves")])
    opened = blocks.withColumnRenamed("block", "pos").join(up, ["grp", "pos"]).select("size", "path", "tops", F.explode(runs).alias("run"))
    leaves = _with_siblings(size, F.col("run.leaves"), lambda leaf: [leaf["item"].alias("item")])
    opened = opened.select(F.concat("run.level", "path").alias("path"), "tops", F.explode(leaves).alias("leaf"))
    return opened.select("leaf.item", F.concat("leaf.level", "path").alias("path"), "tops")


def _summit(heads: DataFrame) -> DataFrame:
    """Nothing lies above the last node of the dataset."""
    return heads.select("grp", "pos", F.array().cast(_NO_PATH).alias("path"), F.array("node").alias("tops"))


def _over_groups(heads: DataFrame) -> DataFrame:
    """Hash the roots of all groups into the root of the dataset. Groups are numbered in their order."""
    heads = stage(heads, "group-roots")
    n = heads.count()
    ranked = row_sequence(heads, ["grp"], "rank", start=0, rows_per_range=ROWS_PER_RANGE, total=n)
    nodes = ranked.select(
        F.lit(0).cast("long").alias("grp"), F.col("rank").alias("pos"), F.lit(n).cast("long").alias("size"), "node",
        F.struct("grp", "pos", "node").alias("item"),
    )
    above = _climb(nodes, _summit)
    return above.select("item.grp", "item.pos", "path", F.concat(F.array("item.node"), "tops").alias("tops"))


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``path`` (siblings from the leaf to the root), ``subroot`` (of the group) and ``root`` to every row.

    Groups are ordered by ``group``, null first; the leaves of a group by
    ``order``, null first, equal values by ``leaf``. Rows equal in both are leaves
    of their own, side by side. A group of one row has its leaf as root, and an
    empty table gives no rows. Columns named like the new ones are replaced.
    The rows are stored once, so hand over digests and keys, not texts.
    """
    rows = rows.drop("path", "subroot", "root")
    packed = stage(
        rows.select(F.col(group).alias("g"), F.col(order).alias("o"), F.col(leaf).alias("node"), F.struct("*").alias("item")), "leaves"
    )
    ranked = stage(row_sequence(packed, ["g", "o", "node"], "n", start=0, rows_per_range=ROWS_PER_RANGE), "ranked-leaves")
    # a group's start and size reach its rows by stretches of ranks, so no key has more rows than a stretch
    stretch = F.floor(F.col("n") / STRETCH).alias("stretch")
    whole = Window.partitionBy("g")
    starts = (
        ranked.groupBy("g", stretch).agg(F.min("n").alias("first"), F.count("*").alias("n_rows"))
        .select(F.struct("g").alias("k"), "stretch", F.min("first").over(whole).alias("grp"), F.sum("n_rows").over(whole).alias("size"))
    )
    nodes = (
        ranked.select(F.struct("g").alias("k"), stretch, "n", "node", "item")
        .join(starts, ["k", "stretch"])
        .select("grp", (F.col("n") - F.col("grp")).alias("pos"), "size", "node", "item")
    )
    return _climb(nodes, _over_groups).select("item.*", "path", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"))
