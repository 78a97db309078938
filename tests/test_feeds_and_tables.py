"""Header checks and the first-run warehouse layout."""

from __future__ import annotations

from feedworks import jobs
from feedworks.plans.cleaning import AIRPORT_COLUMNS, ANALYTICS_COLUMNS, FLIGHT_COLUMNS
from feedworks.sinks import warehouse as wh
from feedworks.sources.feeds import FeedSet, header_report


def test_header_check_lists_every_required_header(spark, odd_dir):
    rows = jobs.feed_header_check(spark, odd_dir).collect()
    assert len(rows) == 56
    assert all(r.present for r in rows)
    per_feed = {}
    for r in rows:
        per_feed[r.feed] = per_feed.get(r.feed, 0) + 1
    assert per_feed == {"flights_2021": 10, "flights_2022": 10, "airports": 21,
                        "rental_listings": 12, "us_states": 3}


def test_header_check_flags_a_missing_header(spark, odd_dir):
    f = FeedSet(spark, odd_dir)
    feeds = {
        "flights_2021": f.flights_2021.withColumnRenamed("pasajeros", "Pasajeros"),
        "us_states": f.us_states,
    }
    missing = [(r.feed, r.header) for r in header_report(spark, feeds).collect() if not r.present]
    assert missing == [("flights_2021", "pasajeros")]


def test_warehouse_layout(spark, odd_dir):
    rows = jobs.create_warehouse_tables(spark, odd_dir).collect()
    assert len(rows) == 42
    layout = {}
    for r in rows:
        layout.setdefault(r.table_name, []).append((r.position, r.column_name, r.data_type))
    flights = sorted(layout[wh.FLIGHTS_TABLE])
    assert [c for _, c, _ in flights] == list(FLIGHT_COLUMNS)
    assert flights[0][2] == "DATE" and flights[-1][2] == "INT"
    airports = sorted(layout[wh.AIRPORTS_TABLE])
    assert [c for _, c, _ in airports] == list(AIRPORT_COLUMNS)
    assert {c: t for _, c, t in airports}["elev"] == "FLOAT"
    rentals = sorted(layout[wh.RENTAL_ANALYTICS_TABLE])
    assert [c for _, c, _ in rentals] == list(ANALYTICS_COLUMNS)
    assert [p for p, _, _ in rentals] == list(range(1, 12))


def test_strict_flight_load_splits_every_domestic_row(spark, odd_dir):
    from feedworks.plans.cleaning import clean_both_periods

    held = jobs.quarantine_flight_rows(spark, odd_dir).count()
    loaded = spark.table(wh.FLIGHTS_TABLE)
    f = FeedSet(spark, odd_dir)
    domestic = clean_both_periods(f.flights_2021, f.flights_2022)
    assert held > 0 and loaded.count() + held == domestic.count()
    assert loaded.where("fecha IS NULL OR horaUTC IS NULL").count() == 0
