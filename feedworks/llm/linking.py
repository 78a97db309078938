"""Connected components of links between rows, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """Components of undirected links (src, dst): (node, component = smallest node in it).

    In every round each node joins the neighbour, or itself, that comes first in some
    order; the links between the joined nodes are the next round's input. Odd rounds take
    the smallest node, which settles copies linked to a first one at once; even rounds draw
    a random order, so chains of any length shrink geometrically. Links of a node to itself
    only name it. No links give an empty table.
    """
    links = links.select("src", "dst")
    nodes = saved(
        links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
        .select("node", F.col("node").alias("now")),
        "component-nodes",
    )
    links = saved(links.where("src != dst").distinct(), "component-links")
    seed = 0
    while not links.isEmpty():
        seed += 1
        both = links.union(links.select("dst", "src"))
        draw = lambda c: F.lit(0) if seed % 2 else F.xxhash64(c, F.lit(seed))
        rank = lambda c: F.struct(draw(c).alias("rank"), F.col(c).alias("node"))
        joins = saved(
            both.groupBy(F.col("src").alias("now"))
            .agg(F.least(F.min(rank("dst")), F.min(rank("src")))["node"].alias("next")),
            "component-joins",
        )
        nodes = saved(
            nodes.join(joins, "now", "left").select("node", F.coalesce("next", "now").alias("now")),
            "component-nodes",
        )
        links = saved(
            links.join(joins.withColumnRenamed("now", "src").withColumnRenamed("next", "a"), "src")
            .join(joins.withColumnRenamed("now", "dst").withColumnRenamed("next", "b"), "dst")
            .where("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct(),
            "component-links",
        )
    smallest = nodes.groupBy("now").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "now").select("node", "component")
