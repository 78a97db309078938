"""Every query with a DuckDB statement of its result is compared row for row.

Runs on the odd tables (NULLs, repeated rows, repeated keys) and on sf0.001.
"""

from __future__ import annotations

import pytest

from feedworks import jobs
from feedworks.plans import cleaning, loads, quality
from feedworks.plans import flight_queries as fq
from feedworks.plans import rental_queries as rq
from tests.conftest import assert_same_rows, duck

CASES = {
    "daily_movements": (jobs.daily_movements, fq.DAILY_MOVEMENTS_SQL),
    "monthly_airport_traffic": (jobs.monthly_airport_traffic, fq.MONTHLY_AIRPORT_TRAFFIC_SQL),
    "top_airports_by_passengers": (jobs.top_airports_by_passengers, fq.TOP_AIRPORTS_BY_PASSENGERS_SQL),
    "airline_passenger_totals": (jobs.airline_passenger_totals, fq.AIRLINE_PASSENGER_TOTALS_SQL),
    "route_pair_counts": (jobs.route_pair_counts, fq.ROUTE_PAIR_COUNTS_SQL),
    "flights_with_airport_details": (jobs.flights_with_airport_details, fq.FLIGHTS_WITH_AIRPORT_DETAILS_SQL),
    "traffic_by_province": (jobs.traffic_by_province, fq.TRAFFIC_BY_PROVINCE_SQL),
    "airport_daily_rank": (jobs.airport_daily_rank, fq.AIRPORT_DAILY_RANK_SQL),
    "rolling_seven_day_passengers": (jobs.rolling_seven_day_passengers, fq.ROLLING_SEVEN_DAY_PASSENGERS_SQL),
    "movement_type_pivot": (jobs.movement_type_pivot, fq.MOVEMENT_TYPE_PIVOT_SQL),
    "hourly_movement_profile": (jobs.hourly_movement_profile, fq.HOURLY_MOVEMENT_PROFILE_SQL),
    "traffic_cube_airline_month": (jobs.traffic_cube_airline_month, fq.TRAFFIC_CUBE_AIRLINE_MONTH_SQL),
    "unknown_airport_codes": (jobs.unknown_airport_codes, fq.UNKNOWN_AIRPORT_CODES_SQL),
    "idle_airports": (jobs.idle_airports, fq.IDLE_AIRPORTS_SQL),
    "period_overlap_rows": (jobs.period_overlap_rows, fq.PERIOD_OVERLAP_ROWS_SQL),
    "late_reported_movements": (jobs.late_reported_movements, fq.LATE_REPORTED_MOVEMENTS_SQL),
    "aircraft_first_last_seen": (jobs.aircraft_first_last_seen, fq.AIRCRAFT_FIRST_LAST_SEEN_SQL),
    "airline_share_by_airport": (jobs.airline_share_by_airport, fq.AIRLINE_SHARE_BY_AIRPORT_SQL),
    "route_distances": (jobs.route_distances, fq.ROUTE_DISTANCES_SQL),
    "busiest_hour_per_airport": (jobs.busiest_hour_per_airport, fq.BUSIEST_HOUR_PER_AIRPORT_SQL),
    "distinct_flights": (jobs.distinct_flights, fq.DISTINCT_FLIGHTS_SQL),
    "sort_flights_newest_first": (jobs.sort_flights_newest_first, cleaning.CLEAN_FLIGHTS_SQL),
    "load_flights_table": (jobs.load_flights_table, cleaning.CLEAN_FLIGHTS_SQL),
    "load_airports_table": (jobs.load_airports_table, cleaning.CLEAN_AIRPORTS_SQL),
    "load_rental_analytics_table": (jobs.load_rental_analytics_table, cleaning.RENTAL_ANALYTICS_SQL),
    "save_rental_intermediates": (jobs.save_rental_intermediates, cleaning.CLEAN_RENTALS_SQL),
    "clean_rentals_extras": (jobs.clean_rentals_extras, cleaning.CLEAN_RENTALS_EXTRAS_SQL),
    "clean_states_extras": (jobs.clean_states_extras, cleaning.CLEAN_STATES_EXTRAS_SQL),
    "append_flight_period": (jobs.append_flight_period, cleaning.CLEAN_FLIGHTS_SQL),
    "merge_flight_period": (jobs.merge_flight_period, loads.MERGE_FLIGHT_PERIOD_SQL),
    "export_flights_by_month": (jobs.export_flights_by_month, loads.EXPORT_FLIGHTS_BY_MONTH_SQL),
    "land_airport_feed": (jobs.land_airport_feed, loads.LAND_AIRPORT_FEED_SQL),
    "land_flight_feeds": (jobs.land_flight_feeds, loads.LAND_FLIGHT_FEEDS_SQL),
    "land_rental_feeds": (jobs.land_rental_feeds, loads.LAND_RENTAL_FEEDS_SQL),
    "refresh_flights_weekly": (jobs.refresh_flights_weekly, loads.REFRESH_FLIGHTS_WEEKLY_SQL),
    "refresh_rentals_weekly": (jobs.refresh_rentals_weekly, loads.REFRESH_RENTALS_WEEKLY_SQL),
    "flight_feed_quality_report": (jobs.flight_feed_quality_report, quality.FLIGHT_FEED_QUALITY_REPORT_SQL),
    "rental_feed_quality_report": (jobs.rental_feed_quality_report, quality.RENTAL_FEED_QUALITY_REPORT_SQL),
    "airport_directory_issues": (jobs.airport_directory_issues, quality.AIRPORT_DIRECTORY_ISSUES_SQL),
    "airport_coordinate_check": (jobs.airport_coordinate_check, quality.AIRPORT_COORDINATE_CHECK_SQL),
    "quarantine_flight_rows": (jobs.quarantine_flight_rows, quality.QUARANTINE_FLIGHT_ROWS_SQL),
    "quarantine_rental_rows": (jobs.quarantine_rental_rows, quality.QUARANTINE_RENTAL_ROWS_SQL),
    "rentals_by_fuel_type": (jobs.rentals_by_fuel_type, rq.RENTALS_BY_FUEL_TYPE_SQL),
    "top_states_by_listings": (jobs.top_states_by_listings, rq.TOP_STATES_BY_LISTINGS_SQL),
    "top_models": (jobs.top_models, rq.TOP_MODELS_SQL),
    "rate_by_vehicle_year": (jobs.rate_by_vehicle_year, rq.RATE_BY_VEHICLE_YEAR_SQL),
    "rating_distribution": (jobs.rating_distribution, rq.RATING_DISTRIBUTION_SQL),
    "owner_fleet_rank": (jobs.owner_fleet_rank, rq.OWNER_FLEET_RANK_SQL),
    "top_cities_by_trips": (jobs.top_cities_by_trips, rq.TOP_CITIES_BY_TRIPS_SQL),
    "unmatched_rental_states": (jobs.unmatched_rental_states, rq.UNMATCHED_RENTAL_STATES_SQL),
    "duplicate_state_codes": (jobs.duplicate_state_codes, rq.DUPLICATE_STATE_CODES_SQL),
    "distinct_rentals": (jobs.distinct_rentals, rq.DISTINCT_RENTALS_SQL),
    "rental_location_grid": (jobs.rental_location_grid, rq.RENTAL_LOCATION_GRID_SQL),
    "route_weekday_profile": (jobs.route_weekday_profile, fq.ROUTE_WEEKDAY_PROFILE_SQL),
    "owner_state_spread": (jobs.owner_state_spread, rq.OWNER_STATE_SPREAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir).collect(), duck(odd_dir).execute(sql).fetchall())


SMALL = [
    "daily_movements",
    "flights_with_airport_details",
    "rolling_seven_day_passengers",
    "traffic_cube_airline_month",
    "load_rental_analytics_table",
    "flight_feed_quality_report",
    "owner_fleet_rank",
    "route_distances",
]


@pytest.mark.parametrize("name", SMALL)
def test_matches_sql_at_small_scale(spark, small_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, small_dir).collect(), duck(small_dir).execute(sql).fetchall())


def test_column_names_follow_the_sql(spark, odd_dir):
    con = duck(odd_dir)
    for name in ("daily_movements", "top_models", "load_airports_table", "quarantine_flight_rows"):
        fn, sql = CASES[name]
        want = [d[0] for d in con.execute(sql).description]
        assert fn(spark, odd_dir).columns == want, name


@pytest.mark.parametrize(
    "name",
    ["load_flights_table", "load_rental_analytics_table", "flight_feed_quality_report",
     "quarantine_rental_rows", "airport_coordinate_check"],
)
def test_matches_sql_with_ansi_mode_off(spark, odd_dir, name):
    fn, sql = CASES[name]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(fn(spark, odd_dir).collect(), duck(odd_dir).execute(sql).fetchall())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
