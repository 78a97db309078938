"""Route-network queries: importance rank, connected components and hop distance.

Edges are aggregated from the clean movements first (one row per airport
pair), so the iterative graph jobs run over a few thousand edges however many
movements there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.graph import bfs_hops, connected_components, pagerank
from feedworks.plans.flight_queries import LANDING, TAKEOFF, route_pairs


def directed_route_edges(clean: DataFrame) -> DataFrame:
    """(src, dst, weight): a take-off goes airport -> counterpart, a landing the reverse."""
    tipo, here, there = F.col("tipo_de_movimiento"), F.col("aeropuerto"), F.col("origen_destino")
    directed = clean.where(there.isNotNull() & tipo.isin(TAKEOFF, LANDING)).select(
        F.when(tipo == TAKEOFF, here).otherwise(there).alias("src"),
        F.when(tipo == TAKEOFF, there).otherwise(here).alias("dst"),
    )
    return directed.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def route_network_rank(clean: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports in the directed, movement-weighted route network."""
    ranks = pagerank(directed_route_edges(clean), damping=damping)
    return ranks.select(F.col("node").alias("code"), "score")


def undirected_route_edges(clean: DataFrame) -> DataFrame:
    return route_pairs(clean).select(F.col("airport_a").alias("src"), F.col("airport_b").alias("dst"))


def route_network_components(clean: DataFrame) -> DataFrame:
    """Each airport on a route with the smallest code of its connected component."""
    comps = connected_components(undirected_route_edges(clean))
    return comps.select(F.col("node").alias("code"), "component")


def busiest_airport(clean: DataFrame) -> str | None:
    """Code with the most clean movements, ties to the smallest code."""
    top = (
        clean.groupBy("aeropuerto")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("aeropuerto").asc())
        .select("aeropuerto")
        .first()
    )
    return top[0] if top else None


def hop_distance_from_hub(clean: DataFrame) -> DataFrame:
    """Fewest route hops from the busiest airport to every reachable airport."""
    hub = busiest_airport(clean)
    hops = bfs_hops(undirected_route_edges(clean), hub)
    return hops.where("node is not null").select(F.col("node").alias("code"), F.col("hops").cast("int"))
