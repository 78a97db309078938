"""Totals over all points within a distance, without comparing every pair of points.

Points lie on a sphere in space, so the poles and the 180th meridian need no care. They are
grouped into tiles, cubes a few times as wide as the distance. Each tile gets its own points and those
around it, once, and one task finds its totals. Boxes of points that lie wholly within
the distance count as a whole, so only points along the edge of the circle are compared.

A tile with too many points for one task is divided among many: pairs of smaller cubes are too far
apart, or so close that whole totals count, or in between; only then are they split further and, once
few points are left, compared point by point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from math import sin

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.geo import EARTH_RADIUS_KM, haversine_km
from feedworks.session import checkpoint_root

#: A tile is so many times as wide as the distance.
TILE = 4
#: One task takes at most so many places of a tile and its surroundings.
TILE_PLACES = 250_000
#: Small tiles are taken together, up to about so many places.
BATCH = 20_000
#: So many places are compared with their surroundings at once.
BLOCK = 64
#: Two cubes with at most so many pairs of points between them are compared point by point.
COMPARED_PAIRS = 1024
#: Each round splits a cube's edges into so many parts, at most so often.
PARTS, ROUNDS = 4, 10
#: Straight distances this close to the limit, in km, are left to the exact formula.
MARGIN = 1e-5

_AXES = ("x", "y", "z")
_TILE = ["tile_x", "tile_y", "tile_z"]


def _on_sphere(lat: Column, lon: Column) -> dict[str, Column]:
    """Position in km from the centre of the earth."""
    phi, lam = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return {"x": r * F.cos(phi) * F.cos(lam), "y": r * F.cos(phi) * F.sin(lam), "z": r * F.sin(phi)}


def _cube(edge: float) -> Column:
    """The cube of a point; smaller cubes nest in larger ones."""
    return F.struct(*[F.floor(F.col(a) / edge).alias(a) for a in _AXES])


def _cubes(points: DataFrame, by: Sequence[str], edge: float) -> DataFrame:
    """Occupied cubes with their number of places, totals and the box that the places fill."""
    box = [f(a).alias(f"{f.__name__}_{a}") for a in _AXES for f in (F.min, F.max)]
    return points.groupBy(*by, _cube(edge).alias("cube")).agg(
        F.count("*").alias("places"), F.sum("n").alias("n"), F.sum("total").alias("total"), *box
    )


def _box_distances(a: str, b: str) -> tuple[Column, Column]:
    """Squares of the least and greatest straight distance between points of two boxes."""
    side = lambda name, f, axis: F.col(f"{name}.{f}_{axis}")
    square = lambda parts: reduce(lambda u, v: u + v, [p * p for p in parts])
    least = [F.greatest(side(a, "min", x) - side(b, "max", x), side(b, "min", x) - side(a, "max", x), F.lit(0.0)) for x in _AXES]
    most = [F.greatest(side(a, "max", x) - side(b, "min", x), side(b, "max", x) - side(a, "min", x)) for x in _AXES]
    return square(least), square(most)


def _totals_near(at: np.ndarray, lat: np.ndarray, lon: np.ndarray, weights: np.ndarray, inside: np.ndarray,
                 radius_km: float) -> np.ndarray:
    """Sums of the weights near each point that is `inside`; `at` has the points' positions in km."""
    chord = _chord(radius_km)
    sums = np.zeros(weights.shape, dtype="int64")
    todo = [(np.flatnonzero(inside), np.arange(len(at)))]
    while todo:
        here, around = todo.pop()
        low, high, others = at[here].min(axis=0), at[here].max(axis=0), at[around]
        least = (np.maximum(np.maximum(low - others, others - high), 0) ** 2).sum(axis=1)
        whole = (np.maximum(high - others, others - low) ** 2).sum(axis=1) <= (chord - MARGIN) ** 2
        sums[here] += weights[around[whole]].sum(axis=0)
        around = around[~whole & (least <= (chord + MARGIN) ** 2)]
        if not len(around):
            continue
        if len(here) > BLOCK:
            half = len(here) // 2
            order = here[np.argpartition(at[here, np.argmax(high - low)], half)]
            todo += [(order[:half], around), (order[half:], around)]
            continue
        a, b = at[here] - low, at[around] - low
        squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
        near = squares <= chord**2
        i, j = np.nonzero(np.abs(squares - chord**2) <= 2 * chord * MARGIN)
        p, q = here[i], around[j]
        near[i, j] = (at[p, 3] == at[q, 3]) & (_km(lat[p], lon[p], lat[q], lon[q]) <= radius_km)
        sums[here] += np.rint(near.astype("float64") @ weights[around].astype("float64")).astype("int64")
    return sums


def _km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """`haversine_km` for arrays."""
    p, q = np.radians(lat1), np.radians(lat2)
    h = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(h)))


def _chord(radius_km: float) -> float:
    """Straight distance between two points `radius_km` apart."""
    return 2 * EARTH_RADIUS_KM * sin(radius_km / 2 / EARTH_RADIUS_KM)


def _tile_totals(by: Sequence[str], radius_km: float):
    """Function that finds the totals of the tiles' own places, from rows sorted by tile."""
    def totals(rows: pd.DataFrame) -> pd.DataFrame:
        inside, lat, lon = (rows[c].to_numpy() for c in ("inside", "lat", "lon"))
        phi, lam = np.radians(lat), np.radians(lon)
        # Points that don't count for each other are kept apart in a fourth direction.
        group = rows.groupby([*_TILE, *by], sort=False).ngroup().to_numpy()
        at = np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1) * EARTH_RADIUS_KM
        at = np.column_stack([at, group * 2 * _chord(radius_km)])
        sums = _totals_near(at, lat, lon, rows[["n", "total"]].to_numpy(), inside, radius_km)[inside]
        return rows.loc[inside, [*by, "lat", "lon"]].assign(n=sums[:, 0], total=sums[:, 1])

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for part in parts:
            held.append(part)
            if sum(map(len, held)) >= BATCH:
                rows = pd.concat(held, ignore_index=True)
                # The last tile may go on in the next part.
                last = (rows[_TILE] == rows[_TILE].iloc[-1]).all(axis=1)
                held = [rows[last]]
                if rows["inside"][~last].any():
                    yield totals(rows[~last])
        if held and (rows := pd.concat(held, ignore_index=True))["inside"].any():
            yield totals(rows)

    return batches


def totals_within(points: DataFrame, radius_km: float, by: Sequence[str] = ()) -> DataFrame:
    """For every place, the number and total of the points within `radius_km`, its own included.

    `points` has lat and lon in degrees, value (a whole number) and the columns `by`; only
    points equal in these count for each other. Returns `by`, lat, lon, n and total, one
    row for each distinct place. Columns of `by` are never NULL.
    """
    checkpoint_root(points.sparkSession)
    keys = [*by, "lat", "lon"]
    places = (
        points.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("value").alias("total"))
        .select(*keys, "n", "total", *[c.alias(a) for a, c in _on_sphere(F.col("lat"), F.col("lon")).items()])
        .checkpoint()
    )
    edge = TILE * _chord(radius_km)
    reach = _chord(radius_km) + MARGIN
    own = [F.floor(F.col(a) / edge).cast("int").alias(t) for a, t in zip(_AXES, _TILE)]
    around = places
    for axis, name in zip(_AXES, _TILE):
        near = F.sequence(*[F.floor((F.col(axis) + r) / edge).cast("int") for r in (-reach, reach)])
        around = around.withColumn(name, F.explode(near))
    inside = reduce(lambda u, v: u & v, [F.col(t) == o for t, o in zip(_TILE, own)])
    around = around.select(*_TILE, *keys, "n", "total", inside.alias("inside"))
    crowded = around.groupBy(*_TILE).count().where(F.col("count") > TILE_PLACES).select(*_TILE).checkpoint()
    found = (
        around.join(F.broadcast(crowded), _TILE, "left_anti").repartition(*_TILE).sortWithinPartitions(*_TILE)
        .mapInPandas(_tile_totals(by, radius_km), places.select(*keys, "n", "total").schema)
    )
    if crowded.isEmpty():
        return found
    busy = places.select("*", *own).join(F.broadcast(crowded), _TILE, "left_semi").drop(*_TILE)
    return found.unionByName(_crowded_totals(busy, places, radius_km, by))


def _crowded_totals(busy: DataFrame, places: DataFrame, radius_km: float, by: Sequence[str]) -> DataFrame:
    """Totals around the places `busy`, with the points of a crowd divided among many tasks."""
    keys, chord = [*by, "lat", "lon"], _chord(radius_km)
    edge = chord + MARGIN
    same = lambda a, b: reduce(lambda u, v: u & v, [F.col(f"{a}.{c}") == F.col(f"{b}.{c}") for c in by], F.lit(True))
    cubes = _cubes(places, by, edge)
    around = _cubes(busy, by, edge)
    for axis in _AXES:
        around = around.withColumn(f"to_{axis}", F.explode(F.array(*[F.col(f"cube.{axis}") + i for i in (-1, 0, 1)])))
    around = around.withColumn("other", F.struct(*[F.col(f"to_{a}").alias(a) for a in _AXES]))
    pairs = around.alias("a").join(cubes.alias("b"), same("a", "b") & (F.col("a.other") == F.col("b.cube")))
    found = []
    for turn in range(ROUNDS):
        least, most = _box_distances("a", "b")
        apart = F.col("a.places") * F.col("b.places")
        pairs = (
            pairs.where(least <= (chord + MARGIN) ** 2)
            .select(*[F.col(f"a.{c}") for c in by], F.col("a.cube").alias("cube"), F.col("b.cube").alias("other"),
                    F.col("b.n").alias("n"), F.col("b.total").alias("total"),
                    F.when(most <= (chord - MARGIN) ** 2, "whole")
                    .when((apart <= COMPARED_PAIRS) | F.lit(turn == ROUNDS - 1), "points").otherwise("split").alias("way"))
            .checkpoint()
        )
        inside, others = [d.withColumn("cube", _cube(edge)) for d in (busy, places)]
        whole = pairs.where("way = 'whole'").groupBy(*by, "cube").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        found.append(
            inside.alias("p").join(whole.alias("w"), same("p", "w") & (F.col("p.cube") == F.col("w.cube")))
            .select(*[F.col(f"p.{c}") for c in keys], "w.n", "w.total")
        )
        near = haversine_km(*[F.col(f"{s}.{c}") for s in ("p", "q") for c in ("lat", "lon")]) <= radius_km
        found.append(
            inside.alias("p")
            .join(pairs.where("way = 'points'").alias("w"), same("p", "w") & (F.col("p.cube") == F.col("w.cube")))
            .join(others.alias("q"), same("w", "q") & (F.col("w.other") == F.col("q.cube"))).where(near)
            .select(*[F.col(f"p.{c}") for c in keys], "q.n", "q.total")
        )
        split = pairs.where("way = 'split'")
        if split.isEmpty():
            break
        edge /= PARTS
        parent = F.struct(*[F.floor(F.col(f"cube.{a}") / PARTS).alias(a) for a in _AXES])
        own, cubes = [_cubes(d, by, edge).withColumn("parent", parent) for d in (busy, places)]
        pairs = (
            split.alias("s").join(own.alias("a"), same("s", "a") & (F.col("s.cube") == F.col("a.parent")))
            .join(cubes.alias("b"), same("s", "b") & (F.col("s.other") == F.col("b.parent")))
        )
    return reduce(DataFrame.unionAll, found).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
