"""Iterative graph algorithms expressed as DataFrame joins and aggregations.

Each round is one join of the (small, aggregated) edge list with the current
per-node state followed by an aggregation per node, so the work spreads over
the cluster by node key. Only one row of convergence figures per round reaches
the driver. Every edge list carries an extra self-row per node, so a round
reads the previous state once and gets both the neighbours' values and the
node's own previous value from the same join. The state is checkpointed to the
cluster's checkpoint folder after every round: merely caching it lets the
optimised plan grow with every round (each round's plan embeds the previous
ones), while a checkpoint starts each round from a plain scan. It also means
a lost executor never forces a recompute from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.session import checkpoint_root

def _persist(df: DataFrame) -> DataFrame:
    """Materialise the per-node state in the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def graph_nodes(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct nodes appearing on either end of an edge."""
    return (
        edges.select(F.col(src).alias("node"))
        .union(edges.select(F.col(dst).alias("node")))
        .distinct()
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 200,
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph: (node, score).

    `edges` has columns src, dst, weight. Out-weights are normalised per
    source, the teleport is uniform, and nodes without out-edges spread their
    score uniformly over all nodes. Iterates until the L1 change is below
    `tol`, and fails if that takes more than `max_iter` rounds. Scores add up to 1.
    """
    checkpoint_root(edges.sparkSession)
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_total = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = graph_nodes(weights)
    # p is NULL on the self-row that carries a node's own previous score.
    links = (
        weights.join(out_total, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                  F.lit(None).cast("double").alias("p")))
        .checkpoint(eager=True)
    )
    has_out = out_total.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    base = (
        nodes.join(has_out, "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint(eager=True)
    )
    n = base.count()
    if n == 0:
        return base.select("node", F.lit(0.0).alias("score"))
    ranks = _persist(base.withColumn("score", F.lit(1.0 / n)))
    dangling_mass = ranks.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for it in range(1, max_iter + 1):
        teleport = (1.0 - damping) / n + damping * dangling_mass / n
        own = F.col("p").isNull()
        new = (
            links.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.sum(F.col("p") * F.col("score")).alias("c"),
                F.max(F.when(own, F.col("score"))).alias("prev"),
                F.bool_or(F.when(own, F.col("dangling"))).alias("dangling"),
            )
            .select(
                "node",
                "dangling",
                (F.lit(teleport) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("score"),
                "prev",
            )
        )
        new = _persist(new)
        stats = new.agg(
            F.sum(F.abs(F.col("score") - F.col("prev"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dm"),
        ).first()
        ranks = new.drop("prev")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} rounds")
    total = ranks.agg(F.sum("score")).first()[0]
    return ranks.select("node", (F.col("score") / F.lit(total)).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components: (node, component = smallest node label in it).

    Min-label propagation: every node repeatedly takes the smallest label among
    itself and its neighbours until no label changes; the number of rounds is
    bounded by the graph's diameter.
    """
    checkpoint_root(edges.sparkSession)
    nodes = graph_nodes(edges)
    # Both directions of every edge, plus a self-row per node carrying its own label.
    und = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .withColumn("own", F.lit(False))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                  F.lit(True).alias("own")))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = _persist(nodes.select("node", F.col("node").alias("label")))
    while True:
        new = (
            und.join(labels.select(F.col("node").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.min("label").alias("label"),
                F.max(F.when(F.col("own"), F.col("label"))).alias("prev"),
            )
        )
        new = _persist(new)
        changed = new.where(F.col("label") < F.col("prev")).count()
        labels = new.drop("prev")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def bfs_hops(edges: DataFrame, source) -> DataFrame:
    """Fewest undirected hops from `source` to every reachable node: (node, hops).

    Expands the frontier one ring per round with a join and an anti join
    against the nodes already reached. Both the ring and the reached set are
    checkpointed each round, since each round reads the reached set twice;
    the number of rounds is the source's eccentricity.
    """
    checkpoint_root(edges.sparkSession)
    spark = edges.sparkSession
    und = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .cache()
    )
    reached = spark.createDataFrame([(source, 0)], "node string, hops int").checkpoint(eager=True)
    frontier = reached
    hops = 0
    while True:
        hops += 1
        ring = (
            und.join(frontier.select(F.col("node").alias("src")), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .select("node", F.lit(hops).alias("hops"))
        )
        ring = ring.checkpoint(eager=True)
        if ring.count() == 0:
            break
        reached = reached.unionByName(ring).checkpoint(eager=True)
        frontier = ring
    return reached
