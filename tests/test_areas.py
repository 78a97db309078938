"""Areas that hold a point, against exact fractions."""

from __future__ import annotations

import json
from fractions import Fraction

import duckdb

from feedworks import jobs
from feedworks.operators.areas import area_index, with_areas
from tests.conftest import as_bag


def holds(rings: list, x: float, y: float) -> bool:
    """Whether a polygon holds the point, in exact arithmetic; on a border counts as inside."""
    x, y = Fraction(x), Fraction(y)
    inside = []
    for ring in rings:
        odd = False
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if max(x1, x2) < x - 1 or min(y1, y2) > y + 1 or max(y1, y2) < y - 1:
                continue
            x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
            dx, dy = x2 - x1, y2 - y1
            along = min(1, max(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
            if (x - x1 - along * dx) ** 2 + (y - y1 - along * dy) ** 2 <= Fraction(1, 10**18):
                return True
            odd ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) * dx / dy
        inside.append(odd)
    return inside[0] and not any(inside[1:])


def found(shapes: dict, x: float, y: float) -> list[str]:
    polygons = {k: [v["coordinates"]] if v["type"] == "Polygon" else v["coordinates"] for k, v in shapes.items()}
    return sorted(k for k, parts in polygons.items() if any(holds(p, x, y) for p in parts))


def test_holes_borders_and_overlaps(spark):
    """Made-up areas: a lake, an enclave in it, an overlap, an open ring, a triangle, a spike."""
    box = lambda a, b, c, d: [[a, b], [c, b], [c, d], [a, d], [a, b]]
    shapes = {
        "A": {"type": "Polygon", "coordinates": [box(0, 0, 4, 4), box(1, 1, 2, 2)[::-1], box(2.5, 2.5, 3.1, 3.3)]},
        "B": {"type": "MultiPolygon", "coordinates": [[box(1.2, 1.2, 1.7, 1.7)], [box(3.5, -1, 6, 1.3)], [box(3.6, -0.5, 5, 1)]]},
        "C": {"type": "Polygon", "coordinates": [[[-3, -2], [0.3, 0.7], [-1, 3.03]]]},
        "D": {"type": "Polygon", "coordinates": [[[-0.01, 5], [0.01, 5], [0, 9.9], [-0.01, 5]]]},
    }
    rows = [(k, json.dumps(v)) for k, v in shapes.items()] + [("N", None), ("M", "{}"), ("P", '{"type": "Point", "coordinates": [1, 1]}')]
    steps = [n * 0.1 for n in range(-35, 65)]
    points = [(x, y) for x in steps[::3] for y in steps[::4]] + [(float(x), float(y)) for x in range(-3, 7) for y in range(-2, 6)]
    points += [(4 + 5e-10, 2.0), (4 + 2e-9, 2.0), (1 + 5e-10, 1.5), (1.25, 1.25), (0.0, 9.9), (0.0, 7.25), (1.2, 1.5), (3.1, 2.75), (2.8, 3.3)]
    table = spark.createDataFrame([*points, (None, 1.0), (1.0, None)], "x double, y double")
    index = area_index(spark.createDataFrame(rows, "area string, shape string"))
    got = with_areas(table, index, "y", "x", "areas").collect()
    want = [(x, y, found(shapes, x, y)) for x, y in points] + [(None, 1.0, None), (1.0, None, None)]
    assert as_bag(got) == as_bag(want)


def test_listings(spark, odd_dir):
    borders = duckdb.execute(f"SELECT usps_state_abbreviation, geo_shape FROM '{odd_dir}/us_state_borders.parquet'").fetchall()
    shapes = {f"{code} {i}": json.loads(shape) for i, (code, shape) in enumerate(borders) if shape and code}
    rows = jobs.listing_state_by_position(spark, odd_dir).collect()
    assert len(rows) == duckdb.execute(f"SELECT count(*) FROM '{odd_dir}/rental_listings.parquet'").fetchone()[0]
    for row in rows[::97]:
        if row.latitude is None:
            assert row.states_here is None and row.agrees is None
        else:
            assert row.states_here == sorted({k[:2] for k in found(shapes, row.longitude, row.latitude)}), row
            assert row.agrees == (None if row.location_state is None else row.location_state in row.states_here)
    assert len({len(r.states_here) for r in rows if r.states_here is not None}) > 2
