"""Connected components of a graph of documents, as joins that halve the distance to the root each round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.storage import discard, stored


def components(edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every end of ``edges`` (a, b): the smallest id it is connected with.

    Each round gives every node the smallest root among its neighbours and then
    jumps to that root's root, until nothing changes, however many rounds it takes.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct())
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("root")))
    while True:
        near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("id").alias("root"), F.col("root").alias("above"))
        new = stored(lower.join(jump, "root").select("id", "old", F.least("root", "above").alias("root")))
        changed = not new.where("old <> root").isEmpty()
        discard(roots)
        roots = new
        if not changed:
            discard(both)
            return roots.drop("old")
