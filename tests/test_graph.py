"""Graph jobs against brute-force versions on small graphs and on real route edges."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from feedworks import jobs
from feedworks.operators.graph import bfs_hops, connected_components, pagerank
from feedworks.plans.network import directed_route_edges, undirected_route_edges
from feedworks.plans.cleaning import clean_both_periods
from feedworks.sources.feeds import FeedSet


def brute_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        nxt = (1 - damping) / n + damping * (
            m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dangling / n
        )
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    return {node: r[idx[node]] for node in nodes}


def brute_components(pairs):
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for nb in adj[queue.popleft()]:
                if nb not in seen:
                    seen.add(nb)
                    queue.append(nb)
        label = min(seen)
        for node in seen:
            comp[node] = label
    return comp


def brute_hops(pairs, source):
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    dist, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for nb in adj[node]:
            if nb not in dist:
                dist[nb] = dist[node] + 1
                queue.append(nb)
    return dist


SMALL_EDGES = [("A", "B", 2.0), ("B", "C", 1.0), ("C", "A", 1.0), ("A", "C", 1.0), ("D", "A", 3.0),
               ("E", "E", 1.0), ("C", "F", 1.0)]


def test_pagerank_small_graph(spark):
    df = spark.createDataFrame(SMALL_EDGES, "src string, dst string, weight double")
    got = {r.node: r.score for r in pagerank(df).collect()}
    want = brute_pagerank(SMALL_EDGES)
    assert sum(got.values()) == pytest.approx(1.0)
    for node, score in want.items():
        assert got[node] == pytest.approx(score, abs=1e-8)


def test_pagerank_fails_rather_than_stop_early(spark):
    df = spark.createDataFrame(SMALL_EDGES, "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="not converged"):
        pagerank(df, max_iter=2)


def test_components_and_hops_small_graph(spark):
    pairs = [("A", "B"), ("B", "C"), ("D", "E"), ("F", "F"), ("C", "G")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    comps = {r.node: r.component for r in connected_components(df).collect()}
    assert comps == brute_components(pairs)
    hops = {r.node: r.hops for r in bfs_hops(df, "A").collect()}
    assert hops == brute_hops(pairs, "A")


def test_route_network_matches_brute_force(spark, small_dir):
    f = FeedSet(spark, small_dir)
    clean = clean_both_periods(f.flights_2021, f.flights_2022)
    directed = [(r.src, r.dst, r.weight) for r in directed_route_edges(clean).collect()]
    got = {r.code: r.score for r in jobs.route_network_rank(spark, small_dir).collect()}
    want = brute_pagerank(directed)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8

    pairs = [(r.src, r.dst) for r in undirected_route_edges(clean).collect()]
    comps = {r.code: r.component for r in jobs.route_network_components(spark, small_dir).collect()}
    assert comps == brute_components(pairs)

    hub = (
        clean.groupBy("aeropuerto").count().orderBy("count", ascending=False).collect()
    )
    top = max(r["count"] for r in hub)
    hub_code = min(r.aeropuerto for r in hub if r["count"] == top)
    hops = {r.code: r.hops for r in jobs.hop_distance_from_hub(spark, small_dir).collect()}
    assert hops == brute_hops(pairs, hub_code)
