"""Totals within a distance against comparisons of all pairs."""

from __future__ import annotations

import random
from math import asin, cos, radians, sin, sqrt

import pytest

from feedworks import jobs
from feedworks.operators import nearby
from feedworks.plans.listing_places import nearby_rental_rates
from tests.conftest import as_bag


def km(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = a, b
    p, q = radians(lat1), radians(lat2)
    h = sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin(radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * asin(min(1.0, sqrt(h)))


def rates(listings) -> list[tuple]:
    """Brute force over (owner, make, model, lat, lon, rate)."""
    rows = []
    for row in listings:
        near = [o[5] for o in listings if o[0] != row[0] and abs(o[3] - row[3]) < 0.1 and km(o[3:5], row[3:5]) <= 10]
        rows.append((*row, len(near), sum(near) / len(near) if near else None))
    return rows


@pytest.mark.parametrize(("compared", "in_tile"), [(1024, 0), (4, 0), (4, 250_000)])
def test_crowds_poles_and_the_date_line(spark, monkeypatch, compared, in_tile):
    """Made-up listings: a city with most of them, one address with many, both poles, the 180th meridian."""
    monkeypatch.setattr(nearby, "COMPARED_PAIRS", compared)
    monkeypatch.setattr(nearby, "TILE_PLACES", in_tile)
    draw = random.Random(5)
    spots = [(40 + draw.gauss(0, 0.06), -100 + draw.gauss(0, 0.08)) for _ in range(250)] + [(40.02, -100.01)] * 60
    spots += [(lat, draw.uniform(-180, 180)) for lat in (89.95, -89.97, 90.0, -90.0) for _ in range(12)]
    spots += [(draw.uniform(10, 10.1), draw.choice([-179.98, 179.97, 180.0, -180.0])) for _ in range(30)]
    listings = [(draw.choice([1, 1, 2, 3, 4]), "Make", "Model", round(a, 6), round(b, 6), draw.randrange(20, 90)) for a, b in spots]
    odd = [(9, "-91", "10", 5), (9, "40", "181", 5), (9, "40,0", "-100", 5), (9, None, "-100", 5), (None, "40", "-100", 5), (9, "40", "-100", None)]
    table = spark.createDataFrame(
        [(o, "Make", "Model", repr(a), repr(b), r) for o, _, _, a, b, r in listings] + [(o, "Make", "Model", a, b, r) for o, a, b, r in odd],
        "owner_id int, make string, model string, latitude string, longitude string, rate_daily int",
    )
    assert as_bag(nearby_rental_rates(table).collect()) == as_bag(rates(listings))


def test_listings(spark, odd_dir):
    got = jobs.nearby_rental_rates(spark, odd_dir).collect()
    assert as_bag(got) == as_bag(rates([tuple(r)[:6] for r in got]))
    assert sum(r.competitors > 0 for r in got) > 100


def test_no_listings(spark, odd_dir):
    rentals = jobs.clean_rentals(jobs.FeedSet(spark, odd_dir).rental_listings, extras=True)
    assert nearby_rental_rates(rentals.limit(0)).collect() == []
