"""Station graphs: PageRank and connected components, iterated as DataFrame joins.

Both run per system in one set of DataFrames (the system is part of every
key), so all systems iterate together. The lineage is cut with reliable
checkpoints in the session's checkpoint folder every few rounds, and
convergence is tested on the cluster, never by collecting ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.sizing import materialize


def trip_graph(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and weighted edges of each system's trip graph from one pass over the trips.

    Trips are first reduced to a route table (one row per system, start and end
    code, nulls and round trips included), which is materialized; nodes and
    edges both come from it, so the trips are read once.
    """
    routes = materialize(
        clean.groupBy("system", F.col("start_station_code").alias("src"), F.col("end_station_code").alias("dst")).agg(
            F.count(F.lit(1)).cast("double").alias("w")
        )
    )
    nodes = (
        routes.select("system", F.col("src").alias("code"))
        .unionByName(routes.select("system", F.col("dst").alias("code")))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    edges = routes.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return nodes, edges


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """Weighted PageRank per system; dangling rank is spread evenly. Ranks sum to 1 per system.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + D/N). Iterates until the
    largest change in a round is below ``tol`` (tested every ``check_every``
    rounds); the distance to the fixed point is then below tol * d / (1 - d).
    Raises ``RuntimeError`` if ``max_iter`` rounds do not get there.
    """
    nodes = nodes.select("system", "code")
    sizes = nodes.groupBy("system").agg(F.count(F.lit(1)).cast("double").alias("n"))
    out_w = edges.groupBy("system", "src").agg(F.sum("w").alias("out"))
    trans = materialize(
        edges.join(out_w, ["system", "src"]).select("system", "src", "dst", (F.col("w") / F.col("out")).alias("p"))
    )
    base = materialize(nodes.join(sizes, "system"))
    ranks = base.select("system", "code", (F.lit(1.0) / F.col("n")).alias("rank"))
    per_system = Window.partitionBy("system")
    for i in range(1, max_iter + 1):
        test = i % check_every == 0 or i == max_iter
        if test:
            ranks = materialize(ranks)  # read twice: by this round and by the comparison after it
        # Rank flowing along edges. What does not flow (the dangling nodes' rank)
        # is 1 minus the flowing total, so each round reads the ranks only once.
        contrib = (
            ranks.withColumnRenamed("code", "src")
            .join(trans, ["system", "src"])
            .groupBy("system", F.col("dst").alias("code"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        flowing = base.join(contrib, ["system", "code"], "left").withColumn("c", F.coalesce("c", F.lit(0.0)))
        dangling = F.lit(1.0) - F.sum("c").over(per_system)
        new = flowing.select(
            "system",
            "code",
            ((1.0 - damping) / F.col("n") + damping * (F.col("c") + dangling / F.col("n"))).alias("rank"),
        )
        if test:
            new = materialize(new)
            delta = new.join(ranks.withColumnRenamed("rank", "old"), ["system", "code"]).agg(
                F.max(F.abs(F.col("rank") - F.col("old")))
            ).first()[0]
            ranks = new
            if delta is None or delta < tol:
                return ranks
        else:
            ranks = new
    raise RuntimeError(f"PageRank did not converge in {max_iter} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest code of its undirected component, and the component size.

    Each round a node takes the least label among itself and its neighbours, then
    the label of the node that this label names. Long chains so shrink by half a
    round; it ends only when no label changes.
    """
    und = materialize(
        edges.select("system", "src", "dst")
        .unionByName(edges.select("system", F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )
    labels = materialize(nodes.select("system", "code", F.col("code").alias("label")))
    changed = True
    while changed:
        nb = (
            und.join(labels.withColumnRenamed("code", "src"), ["system", "src"])
            .groupBy("system", F.col("dst").alias("code"))
            .agg(F.min("label").alias("nb"))
        )
        lower = labels.join(nb, ["system", "code"], "left").select(
            "system", "code", F.col("label").alias("old"), F.least("label", F.coalesce("nb", "label")).alias("label")
        )
        jump = labels.select("system", F.col("code").alias("label"), F.col("label").alias("above"))
        new = materialize(
            lower.join(jump, ["system", "label"]).select("system", "code", "old", F.least("label", "above").alias("label"))
        )
        changed = not new.where("old <> label").isEmpty()
        labels = new.drop("old")
    sizes = labels.groupBy("system", "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["system", "label"]).select(
        "system", "code", F.col("label").alias("component"), "component_size"
    )
