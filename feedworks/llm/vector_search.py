"""Exact search for the vectors with the highest inner product, by M-trees.

An M-tree holds vectors in pages. An entry of an inner page is a vector with a radius
that covers all vectors below it; every entry also knows its distance to the entry above.
The search takes the page that may hold the best vector first and stops when no page can
improve the result. Known distances and the triangle inequality rule out most entries
before any distance to them is computed.

Inner products are no distances, so each vector gets one more component that brings all
to the same length; then the highest inner product is the smallest distance. Vectors are
dealt into blocks of bounded size, each with a tree of its own, and all queries search
all trees in groups.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.common import saved

#: Vectors in one tree and queries in one group, on average.
BLOCK_ROWS, GROUP_ROWS = 8192, 4096
PAGE = 64

_PAGES_DDL = (
    "tree int, page int, vectors binary, ids array<bigint>, below array<int>, "
    "radii array<double>, up array<double>"
)


class Page(NamedTuple):
    """Entries of one page: integer vectors, the last component aside, and what is known of them."""

    vectors: np.ndarray
    ids: np.ndarray
    below: np.ndarray
    radii: np.ndarray
    up: np.ndarray


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The extra component that makes every vector's squared length `longest`."""
    return np.sqrt(np.maximum(longest - (vectors.astype(np.float64) ** 2).sum(1), 0.0))


def _distances(vectors: np.ndarray, lifts: np.ndarray, to: int) -> np.ndarray:
    apart = ((vectors - vectors[to]).astype(np.float64) ** 2).sum(1) + (lifts - lifts[to]) ** 2
    return np.sqrt(apart)


def build_tree(ids: np.ndarray, vectors: np.ndarray, longest: float) -> list[Page]:
    """Pages of an M-tree over all vectors; the root is the first."""
    lifts, rng = lift(vectors, longest), np.random.default_rng(0)
    pages: list[Page | None] = []

    def grow(rows: np.ndarray, above: int | None) -> int:
        at = len(pages)
        pages.append(None)
        none = np.full(len(rows), -1)
        if len(rows) <= PAGE:
            up = _distances(vectors[np.append(rows, above)], lifts[np.append(rows, above)], -1)[:-1] \
                if above is not None else np.zeros(len(rows))
            pages[at] = Page(vectors[rows], ids[rows], none, np.zeros(len(rows)), up)
            return at
        centres = rng.choice(rows, min(PAGE, -(-len(rows) // (PAGE // 2))), replace=False)
        apart = np.stack([
            _distances(vectors[np.append(rows, c)], lifts[np.append(rows, c)], -1)[:-1] for c in centres
        ])
        nearest = apart.argmin(0)
        if np.bincount(nearest).max() == len(rows):  # equal vectors: any split is as good
            nearest = np.arange(len(rows)) % len(centres)
        used = np.unique(nearest)
        below = [grow(rows[nearest == i], int(centres[i])) for i in used]
        own = centres[used]
        up = np.zeros(len(own)) if above is None else \
            _distances(vectors[np.append(own, above)], lifts[np.append(own, above)], -1)[:-1]
        radii = np.array([apart[i][nearest == i].max() for i in used])
        pages[at] = Page(vectors[own], ids[own], np.array(below), radii, up)
        return at

    grow(np.arange(len(ids)), None)
    return pages


def search_tree(
    pages: list[Page], query_id: int, query: np.ndarray, k: int, longest: float
) -> tuple[np.ndarray, np.ndarray]:
    """The k best (ids, scores) but for the query's own row; ties go to the smaller id."""
    length = float((query.astype(np.float64) ** 2).sum()) + longest
    slack = 1e-6 * np.sqrt(length) + 1e-6  # for rounding
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    reach = np.inf
    todo = [(0.0, 0, None)]
    while todo:
        least, at, above = heapq.heappop(todo)
        if least > reach:
            break
        page = pages[at]
        # |d(query, above) - d(entry, above)| is a lower bound of d(query, entry).
        near = np.arange(len(page.ids)) if above is None else \
            np.flatnonzero(np.abs(above - page.up) - page.radii <= reach)
        if not len(near):
            continue
        scores = page.vectors[near] @ query
        if page.below[0] >= 0:
            apart = np.sqrt(np.maximum(length - 2.0 * scores, 0.0))
            bounds = np.maximum(apart - page.radii[near] - slack, least)
            for i in np.flatnonzero(bounds <= reach):
                heapq.heappush(todo, (float(bounds[i]), int(page.below[near[i]]), float(apart[i])))
            continue
        other = page.ids[near] != query_id
        ids, scores = np.append(best_ids, page.ids[near][other]), np.append(best, scores[other])
        order = np.lexsort((ids, -scores))[:k]
        best_ids, best = ids[order], scores[order]
        if len(best) == k:
            reach = np.sqrt(max(length - 2.0 * float(best[-1]), 0.0)) + 2 * slack
    return best_ids, best


def usable(vector: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )


def index_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int, int]:
    """M-trees over `vectors` (vec_id, vector array<bigint>).

    Returns their pages, the number of trees, the dimensions and the greatest squared length.
    """
    squares = F.aggregate("vector", F.lit(0).cast("bigint"), lambda s, x: s + x * x)
    totals = vectors.agg(
        F.count("*").alias("rows"), F.max(F.size("vector")).alias("size"), F.max(squares).alias("longest")
    ).first()
    dimensions, longest = totals["size"] or 0, totals["longest"] or 0
    trees = totals["rows"] // BLOCK_ROWS + 1

    def build(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        pages = build_tree(ids, _matrix(table["vector"], dimensions), longest)
        return pa.table({
            "tree": pa.array([table["tree"][0].as_py()] * len(pages), pa.int32()),
            "page": pa.array(range(len(pages)), pa.int32()),
            "vectors": pa.array([p.vectors.tobytes() for p in pages], pa.binary()),
            "ids": pa.array([p.ids for p in pages], pa.list_(pa.int64())),
            "below": pa.array([p.below for p in pages], pa.list_(pa.int32())),
            "radii": pa.array([p.radii for p in pages], pa.list_(pa.float64())),
            "up": pa.array([p.up for p in pages], pa.list_(pa.float64())),
        })

    tree = F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int")
    pages = vectors.select("vec_id", "vector", tree.alias("tree")).groupBy("tree").applyInArrow(build, _PAGES_DDL)
    return saved(pages, "vector-pages"), trees, dimensions, longest


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows; missing components at the end are 0."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the k vectors with the highest inner product: (query_id, rank, vec_id, score).

    Both tables have vec_id (bigint) and vector (array<bigint>, no NULLs inside). A
    query's own vec_id is no result of it. Ties go to the smaller vec_id; with fewer
    than k candidates, all are returned. Shorter vectors count as filled up with zeros.
    Repeated rows are candidates of their own. Empty tables give no rows.
    """
    pages, trees, dimensions, longest = index_vectors(vectors)
    groups = queries.count() // GROUP_ROWS + 1
    # Every group of queries meets every tree; both have a bounded size.
    left = pages.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = queries.select(
        F.col("vec_id").alias("query_id"), "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"),
    )

    def search(tree: pa.Table, group: pa.Table) -> pa.Table:
        order = tree.sort_by("page")
        pages = [
            Page(np.frombuffer(v, np.int64).reshape(-1, dimensions), *map(np.array, rest))
            for v, *rest in zip(*(order[c].to_pylist() for c in ("vectors", "ids", "below", "radii", "up")),
                                strict=True)
        ]
        ids = group["query_id"].to_numpy()
        found = [
            search_tree(pages, int(i), q, k, longest)
            for i, q in zip(ids, _matrix(group["vector"], dimensions), strict=True)
        ] if pages else []
        return pa.table({
            "query_id": np.repeat(ids[:len(found)], [len(f[0]) for f in found]),
            "vec_id": np.concatenate([np.empty(0, np.int64), *(f[0] for f in found)]),
            "score": np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)]),
        })

    found = left.groupBy("tree", "part").cogroup(right.groupBy("tree", "part")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
