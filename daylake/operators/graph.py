"""Graph algorithms expressed as DataFrame joins and aggregations.

``connected_components`` follows the alternating large-star / small-star
scheme of Kiveris et al. ("Connected Components in MapReduce and Beyond",
SoCC 2014): every round is one aggregation and one join over the edge list,
the number of rounds grows with the logarithm of the component size, and no
node's neighbourhood is ever gathered in one place.  ``pagerank`` is the power
iteration over a weighted edge list.  Both cut the lineage with a table or
checkpoint in the shared folder after each round, so a lost executor recomputes
at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.session import checkpoint_root, saved


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge, without self-loops or repeats."""
    both = edges.select(F.col("a"), F.col("b")).unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where(F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # Each node links its larger neighbours to the least node of its closed
    # neighbourhood.
    least = e.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return _undirected(e.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the least of them.
    smaller = e.where(F.col("b") < F.col("a"))
    least = smaller.groupBy("a").agg(F.min("b").alias("m"))
    moved = smaller.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return _undirected(moved.unionByName(own))


def _fingerprint(e: DataFrame) -> tuple:
    """Number of edges and an order-free sum of their hashes."""
    row = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each node with the least node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b``.
    Returns ``node, component``.  Nodes without edges are their own component.
    """
    e = saved(_undirected(edges), "edges")
    before = _fingerprint(e)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        e = saved(_small_star(_large_star(e)), "edges")
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At convergence every component is a star around its least node.
    label = e.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component"))
    return (nodes.select("node").distinct().join(label, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


# Power-iteration steps between a checkpoint and a convergence check; the
# rank frame is read twice per step, so steps are not chained unmaterialised.
CHECK_EVERY = 1


def pagerank(edges: DataFrame, group: str, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 200) -> DataFrame:
    """Stationary PageRank per ``group`` of a weighted directed graph.

    ``edges`` has columns ``group, src, dst, w``.  Nodes are the ends of the
    edges of their group; ranks of a group sum to one.  A node without
    out-weight spreads its rank evenly over its group.  Iterates until the
    largest change is below ``tol``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    w = edges.groupBy(group, "src", "dst").agg(F.sum("w").alias("w"))
    out_w = w.groupBy(group, "src").agg(F.sum("w").alias("out_weight"))
    nodes = (w.select(group, F.col("src").alias("node")).unionByName(w.select(group, F.col("dst").alias("node")))
             .distinct())
    sizes = nodes.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    trans = (w.join(out_w, [group, "src"]).select(group, "src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
             .checkpoint())
    nodes = (nodes.join(sizes, group).join(out_w.withColumnRenamed("src", "node"), [group, "node"], "left")
             .select(group, "node", "n", F.col("out_weight").isNull().alias("dangling")).checkpoint())
    rank = nodes.select(group, "node", (F.lit(1.0) / F.col("n")).alias("r")).checkpoint()
    dangling_nodes = nodes.where("dangling").select(group, "node")
    for _ in range(0, max_iter, CHECK_EVERY):
        previous = rank
        for _ in range(CHECK_EVERY):
            flow = (rank.withColumnRenamed("node", "src").join(trans, [group, "src"])
                    .groupBy(group, F.col("dst").alias("node")).agg(F.sum(F.col("r") * F.col("p")).alias("flow")))
            dangling = rank.join(dangling_nodes, [group, "node"]).groupBy(group).agg(F.sum("r").alias("S"))
            rank = (nodes.join(flow, [group, "node"], "left").join(dangling, group, "left")
                    .select(group, "node",
                            (F.lit(1 - damping) / F.col("n")
                             + F.lit(damping) * (F.coalesce("flow", F.lit(0.0)) + F.coalesce("S", F.lit(0.0)) / F.col("n")))
                            .alias("r")))
        rank = rank.checkpoint()
        delta = rank.join(previous.withColumnRenamed("r", "old"), [group, "node"]).agg(
            F.max(F.abs(F.col("r") - F.col("old")))).first()[0]
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_iter} steps")
    return rank.select(group, F.col("node"), F.col("r").alias("rank"))
