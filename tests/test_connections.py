"""Leg times, connections, gaps and earliest arrivals: SQL over the test tables and hand-made cases."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedworks import jobs
from feedworks.plans import change_drivers, connections
from feedworks.plans.cleaning import FLIGHT_COLUMNS
from tests.conftest import as_bag, assert_same_rows, duck

QUERIES = [
    (jobs.flight_leg_times, connections.FLIGHT_LEG_TIMES_SQL),
    (jobs.one_stop_connections, connections.ONE_STOP_CONNECTIONS_SQL),
    (jobs.airport_reporting_gaps, connections.REPORTING_GAPS_SQL),
    (jobs.passenger_change_drivers, change_drivers.PASSENGER_CHANGE_SQL),
]


@pytest.mark.parametrize("place", ["odd", "sf0.001"])
@pytest.mark.parametrize(("job", "sql"), QUERIES)
def test_equals_sql(spark, odd_dir, small_dir, place, job, sql):
    folder = odd_dir if place == "odd" else small_dir
    rows = job(spark, folder)
    answer = duck(folder).execute(sql)
    assert rows.columns == [c[0] for c in answer.description]
    assert_same_rows(rows.collect(), answer.fetchall())


def movements(spark, rows):
    """Clean movements from (day of March 2022, time, kind, airport, other end[, operator, aircraft, class])."""
    kinds = {"up": "Despegue", "down": "Aterrizaje"}
    full = []
    for day, clock, kind, here, there, *rest in rows:
        operator, aircraft, flight_class = [*rest, *["Op", "Jet", "Regular"][len(rest):]]
        full.append((date(2022, 3, day) if day else None, clock, flight_class, "Domestico", kinds.get(kind, kind),
                     here, there, operator, aircraft, 1))
    schema = ", ".join(f"{c} {'date' if c == 'fecha' else 'int' if c == 'pasajeros' else 'string'}" for c in FLIGHT_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_leg_times_by_hand(spark):
    """Made-up movements: midnight, both limits, missing operators, shared landings, repeats."""
    clean = movements(spark, [
        (1, "23:50", "up", "A", "B"), (2, "00:10", "down", "B", "A"),
        (1, "23:50", "up", "A", "B"), (2, "00:30", "down", "B", "A"),
        (3, "08:00", "up", "A", "B", None, None), (3, "08:00", "down", "B", "A", None, None),
        (3, "20:00", "down", "B", "A", None, None),
        (4, "08:00", "up", "A", "B", "0"), (4, "20:01", "down", "B", "A", "0"), (4, "09:00", "down", "B", "A", None),
        (5, "12:00", "up", "A", "B"), (5, "12:01", "despegue", "B", "A"), (6, "00:00", "down", "B", "A"),
        (7, None, "up", "A", "B"), (7, "10:00", "up", "A", None), (None, "10:00", "up", "A", "B"),
        (8, "10:00", "up", "C", "C"), (8, "10:45", "down", "C", "C"),
    ])
    got = [(r.fecha.day, r.origin, r.aerolinea_nombre, r.minutes) for r in connections.flight_leg_times(clean).collect()]
    assert as_bag(got) == as_bag([
        (1, "A", "Op", 20), (1, "A", "Op", 20), (3, "A", None, 720), (4, "A", "0", None), (5, "A", "Op", 720), (8, "C", "Op", 45),
    ])


def test_leg_times_before_1970(spark):
    """Made-up movements over a night, one of them without an aircraft, moved back by 60 years."""
    clean = movements(spark, [
        (1, "13:00", "up", "A", "B"), (2, "00:59", "down", "B", "A"), (2, "01:00", "down", "B", "A"),
        (1, "23:59", "up", "A", "B", "Op", None), (2, "11:59", "down", "B", "A", "Op", None), (2, "11:58", "up", "A", "B", "Op", None),
    ]).withColumn("fecha", F.add_months("fecha", -720))
    got = [(r.fecha, r.horaUTC, r.aeronave, r.minutes) for r in connections.flight_leg_times(clean).collect()]
    assert as_bag(got) == as_bag([
        (date(1962, 3, 1), "13:00", "Jet", 719), (date(1962, 3, 1), "23:59", None, 720), (date(1962, 3, 2), "11:58", None, 1),
    ])


def test_connections_by_hand(spark):
    """Made-up movements: both limits, a night between, direct flights without a date, other classes."""
    clean = movements(spark, [
        (1, "10:00", "down", "V", "A"), (1, "10:59", "up", "V", "B"), (1, "11:00", "up", "V", "C"),
        (1, "14:00", "up", "V", "D"), (1, "14:01", "up", "V", "E"),
        (2, "23:30", "down", "V", "A"), (3, "01:00", "up", "V", "C"), (3, "01:30", "up", "V", "C"), (2, "23:30", "down", "V", "A"),
        (1, "11:30", "up", "V", "F"), (None, None, "up", "F", "A"),
        (1, "11:30", "up", "V", "G", "Op", "Jet", "Privado"), (1, "11:30", "up", "V", "A"), (1, "11:30", "up", "V", "V"),
    ])
    assert as_bag(connections.one_stop_connections(clean).collect()) == [("A", "V", "C", 2, 60), ("A", "V", "D", 1, 240)]


def test_gaps_by_hand(spark):
    clean = movements(spark, [(d, None, "up", a, None) for a, d in [
        ("A", 1), ("A", 1), ("A", 3), ("A", 4), ("A", 8), ("B", 2), ("B", 7), ("C", 8), ("D", None)]])
    day = lambda d: date(2022, 3, d)
    assert as_bag(connections.reporting_gaps(clean).collect()) == as_bag([
        ("A", day(2), day(2), 1, False), ("A", day(5), day(7), 3, False),
        ("B", day(3), day(6), 4, False), ("B", day(8), day(8), 1, True),
    ])
    assert connections.reporting_gaps(clean.limit(0)).collect() == []


def soonest(legs, origin: str, start: int) -> dict[str, int]:
    """Earliest landing at each airport, by following every flight that can be caught."""
    best = {origin: start - 1}
    changed = True
    while changed:
        changed = False
        for a, b, left, minutes in legs:
            if a in best and left > best[a] and left + minutes < best.get(b, 1 << 60):
                best[b], changed = left + minutes, True
    return best


def test_earliest_arrivals(spark, small_dir):
    clean = jobs.clean_flights(jobs.FeedSet(spark, small_dir).read("flights_2022_h2"))
    hub = jobs.network.busiest_airport(clean)
    minute = lambda day, clock: (day - date(1970, 1, 1)).days * 1440 + int(clock[:2]) * 60 + int(clock[3:])
    legs = [(r.origin, r.destination, minute(r.fecha, r.horaUTC), r.minutes)
            for r in connections.flight_leg_times(clean).collect() if r.minutes is not None]
    start = minute(date(2022, 7, 1), "00:00")
    want = soonest(legs, hub, start)
    del want[hub]
    rows = jobs.earliest_arrivals(spark, small_dir).collect()
    assert {r.aeropuerto: minute(r.fecha, r.horaUTC) for r in rows} == want
    assert {r.aeropuerto: r.minutes + start for r in rows} == want and len(want) > 50


def test_earliest_arrivals_by_hand(spark):
    """Made-up legs: leaving at the start, a connection that is a minute too short, a detour that is sooner."""
    legs = spark.createDataFrame([
        ("A", "B", date(2022, 3, 1), "10:00", 60), ("B", "C", date(2022, 3, 1), "11:00", 30),
        ("B", "C", date(2022, 3, 1), "11:01", 1500), ("A", "C", date(2022, 3, 3), "00:00", 30),
        ("A", "D", date(2022, 3, 1), "09:59", 30), ("C", "A", date(2022, 3, 2), "20:00", 30), ("X", "Y", date(2022, 3, 2), "10:00", 5),
        ("A", "E", date(2022, 3, 1), "12:00", None),
    ], "origin string, destination string, fecha date, horaUTC string, minutes int")
    got = connections.earliest_arrivals(legs, "A", datetime(2022, 3, 1, 10)).collect()
    assert as_bag(got) == as_bag([("B", date(2022, 3, 1), "11:00", 60), ("C", date(2022, 3, 2), "12:01", 1561)])


def test_a_change_that_evens_out_has_no_shares(spark):
    """Made-up movements: one more passenger at A, one less at B."""
    clean = movements(spark, [(1, None, "up", "A", None), (2, None, "up", "B", None)])
    days = [(date(2022, 3, d), date(2022, 3, d)) for d in (2, 1)]
    rows = [r for r in change_drivers.passenger_change(clean, *days).collect() if r.dimension == "aeropuerto"]
    assert as_bag(rows) == as_bag([("aeropuerto", "A", 0, 1, 1, None), ("aeropuerto", "B", 1, 0, -1, None)])
