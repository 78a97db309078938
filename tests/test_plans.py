"""Physical plans: pushdown, pruning, broadcast lookups, no needless shuffles, no Python."""

from __future__ import annotations

import pytest

from feedworks import jobs
from feedworks.plans.cleaning import clean_both_periods, rental_analytics
from feedworks.sources.feeds import FeedSet


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_domestic_filter_and_pruning_reach_the_scan(spark, small_dir):
    p = plan(jobs.daily_movements(spark, small_dir))
    assert "PushedFilters: [In(clasificacion_vuelo" in p
    assert "ReadSchema: struct<fecha:string,clasificacion_vuelo:string,tipo_de_movimiento:string,pasajeros:string>" in p


def test_cleaning_does_not_shuffle(spark, small_dir):
    f = FeedSet(spark, small_dir)
    p = plan(clean_both_periods(f.flights_2021, f.flights_2022))
    assert "Exchange" not in p


def test_lookups_are_broadcast(spark, small_dir):
    f = FeedSet(spark, small_dir)
    frames = {
        "details": jobs.flights_with_airport_details(spark, small_dir),
        "analytics": rental_analytics(f.rental_listings, f.us_states),
        "unknown codes": jobs.unknown_airport_codes(spark, small_dir),
    }
    for name, df in frames.items():
        p = plan(df)
        assert "BroadcastHashJoin" in p, name
        assert "SortMergeJoin" not in p, name


def test_detail_join_never_shuffles_the_flights(spark, small_dir):
    p = plan(jobs.flights_with_airport_details(spark, small_dir))
    assert "Exchange hashpartitioning" not in p


def test_aggregations_combine_before_the_shuffle(spark, small_dir):
    p = plan(jobs.monthly_airport_traffic(spark, small_dir))
    assert "partial_count" in p and "partial_sum" in p


def test_period_overlap_is_one_shuffle(spark, small_dir):
    p = plan(jobs.period_overlap_rows(spark, small_dir))
    assert p.count("Exchange hashpartitioning") == 1
    assert "Join" not in p


def test_top_k_uses_take_ordered(spark, small_dir):
    p = plan(jobs.top_airports_by_passengers(spark, small_dir))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize(
    "job",
    [jobs.daily_movements, jobs.flight_feed_quality_report, jobs.rental_feed_quality_report,
     jobs.airport_coordinate_check, jobs.route_distances, jobs.owner_fleet_rank,
     jobs.rental_location_grid, jobs.busiest_hour_per_airport],
)
def test_no_python_evaluation(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_direct_pairs_are_dropped_before_matches_are_grouped(spark, small_dir):
    p = plan(jobs.one_stop_connections(spark, small_dir))
    assert 0 < p.index("HashAggregate") < p.index("LeftAnti")


def test_quality_report_groups_digests_instead_of_whole_rows(spark, small_dir):
    p = plan(jobs.flight_feed_quality_report(spark, small_dir))
    assert "partial_count" in p and "HashAggregate(keys=[fecha" not in p


def test_rows_are_dealt_out_before_repeats_are_removed(spark, small_dir):
    p = plan(jobs.distinct_flights(spark, small_dir))
    assert p.count("Exchange hashpartitioning") == 2


def test_movements_are_shuffled_with_one_time_each(spark, small_dir):
    above, below = plan(jobs.flight_leg_times(spark, small_dir)).split("Exchange", 1)
    assert " AS at#" in above and " AS at#" not in below
    assert "Exchange" not in below
