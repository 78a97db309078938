"""Directory versions and daily aircraft summaries over several deliveries."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from feedworks import jobs
from feedworks.plans import aircraft_summaries, directory_history
from feedworks.plans.cleaning import CLEAN_FLIGHTS_SQL
from tests.conftest import as_bag, duck

NAN = float("nan")


def delivery(spark, *rows):
    return spark.createDataFrame(list(rows), "code string, name string, elev float")


def day(n: int) -> date:
    return date(2022, 1, 1) + timedelta(7 * n)


def test_versions(spark):
    """Made-up rows: one returns, one has NULL and NaN, one code has two rows, repeats count once."""
    table = "flights_db.versions_test"
    a, a2, b, c = ("A", "old", 1.0), ("A", "new", 1.0), ("B", None, NAN), ("C", "c", None)
    weeks = [[a, b, b, c], [a2, b, c], [a, a2, b], [b, c], []]
    states = []
    for n, rows in enumerate(weeks):
        for _ in range(2):
            history = directory_history.add_delivery(delivery(spark, *rows), day(n), table)
            states.append(as_bag(history.collect()))
        assert states[-1] == states[-2]
    assert states[-1] == as_bag([
        (*a, day(0), day(1)), (*a, day(2), day(3)), (*a2, day(1), day(3)), (*b, day(0), day(4)),
        (*c, day(0), day(2)), (*c, day(3), day(4)),
    ])
    for n, rows in enumerate(weeks):
        for at in (day(n), day(n) + timedelta(6)):
            found = as_bag(directory_history.valid_on(spark, at, table).collect())
            assert found == as_bag({repr(r): r for r in rows}.values())


def test_a_corrected_delivery_takes_the_place_of_the_first(spark):
    table = "flights_db.corrected_test"
    a, b, c = ("A", "a", 1.0), ("B", "b", 2.0), ("C", "c", 3.0)
    directory_history.add_delivery(delivery(spark, a, b), day(0), table)
    directory_history.add_delivery(delivery(spark, c), day(1), table)
    rows = directory_history.add_delivery(delivery(spark, a, c), day(1), table).collect()
    assert as_bag(rows) == as_bag([(*a, day(0), None), (*b, day(0), day(1)), (*c, day(1), None)])
    with pytest.raises(directory_history.OutOfOrder):
        directory_history.add_delivery(delivery(spark, a), day(0), table)
    assert as_bag(spark.table(table).collect()) == as_bag(rows)


@pytest.mark.parametrize("place", ["odd", "sf0.01"])
def test_distinct_aircraft(spark, odd_dir, medium_dir, place):
    folder = odd_dir if place == "odd" else medium_dir
    exact = duck(folder).execute(
        f"WITH clean AS ({CLEAN_FLIGHTS_SQL}) SELECT a, b, aeropuerto, count(DISTINCT aeronave) FROM clean JOIN (VALUES "
        "(DATE '2021-01-01', DATE '2022-06-30'), (DATE '2021-12-20', DATE '2022-01-09'), (DATE '2022-03-05', DATE '2022-03-05')"
        ") r(a, b) ON fecha BETWEEN a AND b GROUP BY 1, 2, 3"
    ).fetchall()
    rows = jobs.distinct_aircraft_by_range(spark, folder).collect()
    got = {tuple(r)[:3]: r.distinct_aircraft for r in rows}
    assert len(got) == len(rows) and got.keys() == {r[:3] for r in exact}
    assert all(abs(got[a, b, airport] - n) <= 0.1 * n for a, b, airport, n in exact)
    assert len({r[:2] for r in exact}) == 3


def test_summaries_do_not_depend_on_the_split(spark, odd_dir):
    """Made-up split of the flights into deliveries; one of them is sent twice."""
    clean = jobs.flight_rows(spark, odd_dir)
    days = [(date(2021, 5, 1), date(2022, 5, 1))]
    aircraft_summaries.summarise_delivery(clean, "all", "flights_db.summary_whole_test")
    even = "hash(aeronave, pasajeros) % 2 = 0"
    for name, rows in (("even", clean.where(even)), ("odd", clean.where(f"not {even}")), ("even", clean.where(even))):
        aircraft_summaries.summarise_delivery(rows, name, "flights_db.summary_split_test")
    whole, split = (as_bag(aircraft_summaries.distinct_aircraft(spark, days, f"flights_db.summary_{t}_test").collect())
                    for t in ("whole", "split"))
    assert [r[:3] for r in whole] == [r[:3] for r in split] and whole
    assert all(abs(a[3] - b[3]) <= 0.02 * a[3] for a, b in zip(whole, split, strict=True))
