"""A Merkle manifest of a table: one digest for all rows, and a short proof for each.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a
last tree. Every ``WIDTH`` consecutive nodes have a parent, the digest of theirs, until
one node is left. A row's proof is the digests beside its path to the root: whoever
holds the root can tell from row and proof alone that the row has not changed.

Nodes are numbered within their tree, so the siblings of a node are rows at fixed
distances from it. Windows cover a few hundred consecutive nodes each, whatever the
size of the tree, and only digests are ever dealt out, not the rows' contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.storage import stored

WIDTH = 8
_WINDOW = WIDTH**3  # nodes that share a window; siblings always do


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else the length in bytes, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their place ``_pos`` in their ``_tree`` and its ``_size``.

    Rows are dealt out by ranges and numbered within each range; the ranges' sizes, a
    few numbers per range and tree, then say where each one begins.
    """
    ranges = leaves.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    rows = stored(ranges.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33).alias("_part")
    counts = rows.groupBy("_tree", part).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")
    begins = stored(counts.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("_size")))
    return rows.withColumn("_part", part).join(begins, ["_tree", "_part"]).withColumn("_pos", F.col("_row") + F.col("_shift")).drop("_part", "_shift", "_row")


def _parent(pos: Column) -> Column:
    return F.floor(pos / WIDTH).cast("long")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds ``_step``: the digests of the node's run that stand before and after its own."""
    near = Window.partitionBy("_tree", F.floor(F.col("_pos") / _WINDOW)).orderBy("_pos")
    slot = F.col("_pos") % WIDTH
    run = F.least(F.lit(WIDTH), F.col("_size") - F.col("_pos") + slot)
    before = [F.when(slot >= k, F.lag("_digest", k).over(near)).otherwise("") for k in range(WIDTH - 1, 0, -1)]
    after = [F.when(slot + k < run, F.lead("_digest", k).over(near)).otherwise("") for k in range(1, WIDTH)]
    return nodes.withColumn("_step", F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after")))


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees level by level; a tree's last node has ``_size`` 1."""
    levels = [leaves.select("_tree", "_pos", "_size", "_digest")]
    size = leaves.agg(F.max("_size")).first()[0] or 1
    while size > 1:
        firsts = _with_siblings(levels[-1].where("_size > 1")).where(F.col("_pos") % WIDTH == 0)
        levels.append(stored(firsts.select("_tree", _parent(F.col("_pos")).alias("_pos"), _parent(F.col("_size") + WIDTH - 1).alias("_size"), F.sha2(F.concat("_digest", "_step.after"), 256).alias("_digest"))))
        size = (size + WIDTH - 1) // WIDTH
    return levels


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hands what ``tops`` (_tree, _top, _steps) says of every tree's last node down to its leaves, adding the steps between."""
    above = None
    for nodes in [*levels[:0:-1], leaves]:
        last = nodes.where("_size = 1").join(tops, "_tree")
        if above is not None:
            parents = above.select("_tree", F.col("_pos").alias("_parent"), "_top", "_steps")
            rest = _with_siblings(nodes.where("_size > 1")).withColumn("_parent", _parent(F.col("_pos"))).join(parents, ["_tree", "_parent"])
            last = last.unionByName(rest.withColumn("_steps", F.concat(F.array("_step"), "_steps")).drop("_step", "_parent"))
        above = last
    return above


def add_proofs(leaves: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """``leaves`` with the columns ``subroot``, ``root`` and ``steps``.

    ``leaves`` holds a row's ``digest``; carry no long columns through here. Each value
    of ``group``, null being one too and the first, has a tree of its rows by ascending
    ``order`` and, for equal ones, digest. ``steps`` lists the digests before and after
    the row's path, from the leaf to the root. A row without siblings anywhere has no
    steps and is itself the root. An empty table stays empty.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    held = stored(leaves.select(F.struct(*leaves.columns).alias("_leaf"), tree.alias("_tree"), F.col(order).alias("_order"), F.col(digest).alias("_digest")))
    rows = _numbered(held, ["_order", "_digest"])
    levels = _climb(rows)
    subroots = levels[0].where("_size = 1")
    for nodes in levels[1:]:
        subroots = subroots.unionByName(nodes.where("_size = 1"))
    groups = _numbered(subroots.select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_digest"), ["_group"])
    above = _climb(groups)
    root = above[-1].select("_tree", F.col("_digest").alias("_top"), F.array().cast("array<struct<before:string,after:string>>").alias("_steps"))
    tops = _descend(groups, above, root).select(F.col("_group").alias("_tree"), F.struct(F.col("_digest").alias("subroot"), F.col("_top").alias("root")).alias("_top"), "_steps")
    return _descend(rows, levels, stored(tops)).select("_leaf.*", "_top.subroot", "_top.root", F.col("_steps").alias("steps"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)
