"""Runnable jobs: each takes a SparkSession and the folder holding the deliveries.

The folder holds one Parquet delivery per feed (`flights_2021.parquet`,
`flights_2022.parquet`, `airports.parquet`, `rental_listings.parquet`,
`us_states.parquet`), every column raw text. Each job reads what it needs,
runs one query or load and returns its result as a lazy DataFrame. Jobs that
write do so into the session's catalog (the cluster's warehouse), so results
land in shared storage.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedworks.plans import aircraft_summaries, change_drivers, connections, listing_places
from feedworks.plans import flight_queries as fq
from feedworks.plans import loads
from feedworks.plans import network
from feedworks.plans import quality
from feedworks.plans import rental_queries as rq
from feedworks.plans.cleaning import (
    clean_airports,
    clean_both_periods,
    clean_flights,
    clean_rentals,
    clean_states,
    rental_analytics,
)
from feedworks.plans.forecast import passenger_forecast, passenger_forecast_backtest
from feedworks.plans.rate_model import rental_rate_model
from feedworks.sinks import warehouse as wh
from feedworks.sources.feeds import FeedSet, header_report, sample_feed

FLIGHT_FEEDS = ("flights_2021", "flights_2022")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    f = FeedSet(spark, folder)
    return clean_both_periods(f.flights_2021, f.flights_2022)


def _analytics(spark: SparkSession, folder: str) -> DataFrame:
    f = FeedSet(spark, folder)
    return rental_analytics(f.rental_listings, f.us_states)


# --- flight analytics -------------------------------------------------------

def daily_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic movements, take-offs, landings and passengers per day."""
    return fq.daily_movements(_clean(spark, folder))


def monthly_airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Movements and passengers per airport and calendar month."""
    return fq.monthly_airport_traffic(_clean(spark, folder))


def top_airports_by_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten airports with the most domestic passengers."""
    return fq.top_airports_by_passengers(_clean(spark, folder))


def airline_passenger_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Movements, passengers and airports served per operator."""
    return fq.airline_passenger_totals(_clean(spark, folder))


def route_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Movements and passengers per unordered airport pair."""
    return fq.route_pairs(_clean(spark, folder))


def flights_with_airport_details(spark: SparkSession, folder: str) -> DataFrame:
    """Clean movements with the reporting aerodrome's name, type and province."""
    return fq.flights_with_airport_details(_clean(spark, folder), FeedSet(spark, folder).airports)


def traffic_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Movements and passengers per province of the reporting aerodrome."""
    return fq.traffic_by_province(_clean(spark, folder), FeedSet(spark, folder).airports)


def airport_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the airports ranked top three by movements (ties share a rank)."""
    return fq.airport_daily_rank(_clean(spark, folder))


def rolling_seven_day_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport and active day, passengers that day and over the trailing week."""
    return fq.rolling_seven_day_passengers(_clean(spark, folder))


def movement_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Take-offs, landings and other movement types side by side per airport."""
    return fq.movement_type_pivot(_clean(spark, folder))


def hourly_movement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of movements and passengers by hour of day."""
    return fq.hourly_movement_profile(_clean(spark, folder))


def traffic_cube_airline_month(spark: SparkSession, folder: str) -> DataFrame:
    """Operator by month movements and passengers with subtotals and grand total."""
    return fq.traffic_cube_airline_month(_clean(spark, folder))


def unknown_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes used by movements that the aerodrome directory does not list."""
    return fq.unknown_airport_codes(_clean(spark, folder), FeedSet(spark, folder).airports)


def idle_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Directory aerodromes used by no domestic movement."""
    return fq.idle_airports(_clean(spark, folder), FeedSet(spark, folder).airports)


def period_overlap_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean rows present in both period feeds."""
    f = FeedSet(spark, folder)
    return fq.period_overlap_rows(clean_flights(f.flights_2021), clean_flights(f.flights_2022))


def late_reported_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Second-period rows dated before the period began."""
    return fq.late_reported_movements(clean_flights(FeedSet(spark, folder).flights_2022))


def aircraft_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day, movements and airports per aircraft model."""
    return fq.aircraft_first_last_seen(_clean(spark, folder))


def airline_share_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's share of movements at each airport."""
    return fq.airline_share_by_airport(_clean(spark, folder))


def route_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance of every flown pair with known positions."""
    return fq.route_distances(_clean(spark, folder), FeedSet(spark, folder).airports)


def busiest_hour_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, the hour of day with the most movements."""
    return fq.busiest_hour_per_airport(_clean(spark, folder))


def distinct_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Clean flight rows with exact repeats removed."""
    return fq.distinct_flights(_clean(spark, folder))


def sort_flights_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """All clean flight rows, newest date first, undated rows last."""
    return fq.sort_flights_newest_first(_clean(spark, folder))


def sample_flights_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable one-percent random sample of clean movements."""
    first, second = (
        sample_feed(spark, path, 0.01, seed=20210101) for path in _sources(folder, FLIGHT_FEEDS).values()
    )
    return clean_both_periods(first, second)


def approx_distinct_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct aircraft models per airport."""
    return fq.approx_distinct_aircraft(_clean(spark, folder))


def approx_passenger_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate passenger quantiles per named operator."""
    return fq.approx_passenger_quantiles(_clean(spark, folder))


def route_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Movements per route and weekday relative to the route's daily mean."""
    return fq.route_weekday_profile(_clean(spark, folder))


def route_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of airports in the directed route network."""
    return network.route_network_rank(_clean(spark, folder))


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the undirected route network."""
    return network.route_network_components(_clean(spark, folder))


def hop_distance_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest route hops from the busiest airport."""
    return network.hop_distance_from_hub(_clean(spark, folder))


def forecast_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Daily passenger forecast per airport for the weeks after the data ends."""
    return passenger_forecast(_clean(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the passenger forecast on the last four delivered weeks, against a flat mean."""
    return passenger_forecast_backtest(_clean(spark, folder))


# --- rental analytics -------------------------------------------------------

def rental_analytics_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rated listings outside Texas with their state names (the analytics rows, not written)."""
    return _analytics(spark, folder)


def rentals_by_fuel_type(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, average rating and trips per fuel type."""
    return rq.rentals_by_fuel_type(_analytics(spark, folder))


def top_states_by_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The five states with the most listings."""
    return rq.top_states_by_listings(_analytics(spark, folder))


def top_models(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most listed make and model pairs."""
    return rq.top_models(_analytics(spark, folder))


def rate_by_vehicle_year(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rate statistics per vehicle model year."""
    return rq.rate_by_vehicle_year(_analytics(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per rating value."""
    return rq.rating_distribution(_analytics(spark, folder))


def owner_fleet_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Owners with the largest fleets, ranked with ties."""
    return rq.owner_fleet_rank(_analytics(spark, folder))


def owner_state_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner: states served, main state and share of listings outside it."""
    return rq.owner_state_spread(_analytics(spark, folder))


def top_cities_by_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities whose listings account for the most trips."""
    return rq.top_cities_by_trips(_analytics(spark, folder))


def unmatched_rental_states(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rental state codes that the cleaned lookup lacks."""
    f = FeedSet(spark, folder)
    return rq.unmatched_rental_states(clean_rentals(f.rental_listings), clean_states(f.us_states))


def duplicate_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes listed more than once in the cleaned state lookup."""
    return rq.duplicate_state_codes(clean_states(FeedSet(spark, folder).us_states))


def distinct_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rental analytics rows with exact repeats removed."""
    return rq.distinct_rentals(_analytics(spark, folder))


def rental_location_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and mean daily rate per one-degree cell."""
    return rq.rental_location_grid(clean_rentals(FeedSet(spark, folder).rental_listings, extras=True))


def listing_state_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's stated state beside the states that hold its position."""
    f = FeedSet(spark, folder)
    return listing_places.listing_states(f.rental_listings, f.read("us_state_borders"))


def approx_distinct_owners_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct owners per state."""
    return rq.approx_distinct_owners_by_state(_analytics(spark, folder))


def approx_rate_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile daily rate per state."""
    return rq.approx_rate_quantiles_by_state(_analytics(spark, folder))


def clean_rentals_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rentals with coordinates (text and microdegrees) and vehicle type."""
    return clean_rentals(FeedSet(spark, folder).rental_listings, extras=True)


def clean_states_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Clean state lookup with geometry and year."""
    return clean_states(FeedSet(spark, folder).us_states, extras=True)


def rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error of a daily-rate model against a per-model median baseline."""
    return rental_rate_model(clean_rentals(FeedSet(spark, folder).rental_listings))


# --- quality ----------------------------------------------------------------

def flight_feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight period: raw rows, kept rows and each kind of bad value."""
    f = FeedSet(spark, folder)
    return quality.flight_feed_quality_report({"2021": f.flights_2021, "2022": f.flights_2022})


def rental_feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rental rows, kept rows and each kind of bad value."""
    return quality.rental_feed_quality_report(FeedSet(spark, folder).rental_listings)


def airport_directory_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Directory rows with repeated codes or unreadable numbers per code and issue."""
    return quality.airport_directory_issues(FeedSet(spark, folder).airports)


def airport_coordinate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Directory rows whose DMS text disagrees with the decimal coordinates."""
    return quality.airport_coordinate_check(FeedSet(spark, folder).airports)


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every feed carries the headers its cleaner needs."""
    f = FeedSet(spark, folder)
    feeds = {name: f.read(name) for name in
             ("flights_2021", "flights_2022", "airports", "rental_listings", "us_states")}
    return header_report(spark, feeds)


QUARANTINE_FLIGHTS_TABLE = "flights_db.aeropuerto_cuarentena"
QUARANTINE_RENTALS_TABLE = "car_rental_db.car_rental_quarantine"


def quarantine_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Strict flights load: passing domestic rows reload the flights table, failing ones
    are written with their first failing check to a quarantine table (returned)."""
    f = FeedSet(spark, folder)
    passing, held = quality.quarantine_flight_rows(
        {"2021": f.flights_2021, "2022": f.flights_2022}
    )
    wh.refresh_table(held, QUARANTINE_FLIGHTS_TABLE)
    wh.refresh_table(passing, wh.FLIGHTS_TABLE)
    return spark.table(QUARANTINE_FLIGHTS_TABLE)


def quarantine_rental_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dropped or not fully converted listing, with its reason, to a quarantine table."""
    held = quality.quarantine_rental_rows(FeedSet(spark, folder).rental_listings)
    return wh.refresh_table(held, QUARANTINE_RENTALS_TABLE)


# --- loads ------------------------------------------------------------------

def _sources(folder: str, feeds) -> dict[str, str]:
    return {feed: f"{folder.rstrip('/')}/{feed}.parquet" for feed in feeds}


def load_flights_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean both periods and fully reload flights_db.aeropuerto_tabla."""
    feeds = loads.resolve_feeds(spark, _sources(folder, FLIGHT_FEEDS))
    return loads.load_flights(feeds["flights_2021"], feeds["flights_2022"])


def load_airports_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the directory and fully reload flights_db.aeropuerto_detalles_tabla."""
    feeds = loads.resolve_feeds(spark, _sources(folder, ["airports"]))
    return loads.load_airports(feeds["airports"])


def load_rental_analytics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build rental analytics and fully reload car_rental_db.car_rental_analytics."""
    feeds = loads.resolve_feeds(spark, _sources(folder, ["rental_listings", "us_states"]))
    return loads.load_rental_analytics(feeds["rental_listings"], feeds["us_states"])


def land_flight_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land both flight periods as raw snapshots; (feed, rows, columns) per snapshot."""
    feeds = loads.resolve_feeds(spark, _sources(folder, FLIGHT_FEEDS))
    tables = loads.land_snapshots(feeds)
    return loads.snapshot_sizes(spark, tables, {"flights_2021": "2021", "flights_2022": "2022"})


def land_airport_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the directory as a raw snapshot; returns the snapshot rows."""
    feeds = loads.resolve_feeds(spark, _sources(folder, ["airports"]))
    tables = loads.land_snapshots(feeds)
    return spark.table(tables["airports"])


def land_rental_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land the listings and state feeds as raw snapshots; (feed, rows, columns)."""
    feeds = loads.resolve_feeds(spark, _sources(folder, ["rental_listings", "us_states"]))
    return loads.snapshot_sizes(spark, loads.land_snapshots(feeds))


def refresh_flights_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly refresh of both flight warehouse tables from freshly landed feeds."""
    return loads.refresh_flights(spark, _sources(folder, ["flights_2021", "flights_2022", "airports"]))


def refresh_rentals_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly refresh of the rental analytics table from freshly landed feeds."""
    return loads.refresh_rentals(spark, _sources(folder, ["rental_listings", "us_states"]))


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the two databases and three warehouse tables when missing."""
    f = FeedSet(spark, folder)
    rows = {
        wh.FLIGHTS_TABLE: clean_both_periods(f.flights_2021, f.flights_2022),
        wh.AIRPORTS_TABLE: clean_airports(f.airports),
        wh.RENTAL_ANALYTICS_TABLE: rental_analytics(f.rental_listings, f.us_states),
    }
    return loads.create_warehouse_tables(spark, rows)


def save_rental_intermediates(spark: SparkSession, folder: str) -> DataFrame:
    """Save clean rentals and clean states as their own tables; returns clean rentals."""
    f = FeedSet(spark, folder)
    return loads.save_rental_intermediates(f.rental_listings, f.us_states)


APPEND_DEMO_TABLE = "flights_db.aeropuerto_tabla_incremental"
MERGE_TABLE = "flights_db.aeropuerto_tabla_por_periodo"
EXPORT_TABLE = "flights_db.aeropuerto_tabla_por_mes"


def append_flight_period(spark: SparkSession, folder: str) -> DataFrame:
    """Start a flights table from the first period, then append the second."""
    f = FeedSet(spark, folder)
    wh.refresh_table(clean_flights(f.flights_2021), APPEND_DEMO_TABLE)
    return loads.append_period(clean_flights(f.flights_2022), APPEND_DEMO_TABLE)


def merge_flight_period(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries 2021, 2022 and 2021 again into a table partitioned by period."""
    f = FeedSet(spark, folder)
    raw = {"2021": f.flights_2021, "2022": f.flights_2022}
    for period in ("2021", "2022", "2021"):
        out = loads.merge_period(clean_flights(raw[period]), MERGE_TABLE, period)
    return out


def export_flights_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean flights partitioned by year and month; rows per partition written."""
    return loads.export_by_month(_clean(spark, folder), EXPORT_TABLE)


def flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean domestic flight rows of both periods (not written anywhere)."""
    return _clean(spark, folder)


# --- CSV deliveries ---------------------------------------------------------

def flights_from_csv(spark: SparkSession, path_2021: str, path_2022: str, sep: str = ";") -> DataFrame:
    """Clean both flight periods delivered as CSV files with a header row, appended."""
    feeds = loads.resolve_feeds(
        spark, {"flights_2021": path_2021, "flights_2022": path_2022}, fmt="csv", sep=sep
    )
    return clean_both_periods(feeds["flights_2021"], feeds["flights_2022"])


def rentals_from_csv(spark: SparkSession, rentals_path: str, states_path: str,
                     rentals_sep: str = ",", states_sep: str = ";") -> DataFrame:
    """Rental analytics rows from a comma-separated listings file and a ';' state lookup."""
    rentals = loads.resolve_feeds(spark, {"rental_listings": rentals_path}, fmt="csv", sep=rentals_sep)
    states = loads.resolve_feeds(spark, {"us_states": states_path}, fmt="csv", sep=states_sep)
    return rental_analytics(rentals["rental_listings"], states["us_states"])


#: The publishers' files double a quote inside quotes; a backslash is an ordinary character.
PUBLISHED_CSV = {"escape": '"'}


def load_published_flights(spark: SparkSession, paths: dict[str, str], sep: str = ";") -> DataFrame:
    """Load the flight and aerodrome files as published into both flights warehouse tables.

    `paths` has flights_2021, flights_2022 and airports. Returns the flights table.
    """
    feeds = loads.resolve_feeds(spark, paths, fmt="csv", sep=sep, **PUBLISHED_CSV)
    loads.load_flight_tables(feeds)
    return spark.table(wh.FLIGHTS_TABLE)


def load_published_rentals(spark: SparkSession, rentals_path: str, states_path: str) -> DataFrame:
    """Load the published listings (',') and state lookup (';') into the rental analytics table."""
    rentals = loads.resolve_feeds(spark, {"rental_listings": rentals_path}, fmt="csv", **PUBLISHED_CSV)
    states = loads.resolve_feeds(spark, {"us_states": states_path}, fmt="csv", sep=";", **PUBLISHED_CSV)
    return loads.load_rental_analytics(rentals["rental_listings"], states["us_states"])


def empty_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three warehouse tables, then empty them but keep their definitions."""
    load_flights_table(spark, folder)
    load_airports_table(spark, folder)
    load_rental_analytics_table(spark, folder)
    return loads.empty_tables(spark, [wh.FLIGHTS_TABLE, wh.AIRPORTS_TABLE, wh.RENTAL_ANALYTICS_TABLE])


def query_clean_flights(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run a SQL statement over the clean feeds, named temp_flights and temp_aeropuertos."""
    _clean(spark, folder).createOrReplaceTempView("temp_flights")
    clean_airports(FeedSet(spark, folder).airports).createOrReplaceTempView("temp_aeropuertos")
    return spark.sql(statement)


FLIGHT_CLASS_BY_AERODROME_SQL = """SELECT f.clase_de_vuelo, p.aeropuerto IS NOT NULL AS public_aerodrome,
  CAST(count(*) AS BIGINT) AS movements, CAST(sum(f.pasajeros) AS BIGINT) AS passengers
FROM temp_flights f
LEFT JOIN (SELECT DISTINCT aeropuerto FROM temp_aeropuertos WHERE condicion = 'PUBLICO') p
  ON f.aeropuerto = p.aeropuerto
GROUP BY 1, 2"""


def flight_class_by_aerodrome(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic by flight class at public and at other aerodromes, asked in SQL."""
    return query_clean_flights(spark, folder, FLIGHT_CLASS_BY_AERODROME_SQL)


# --- journeys ------------------------------------------------------------------

def flight_leg_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every take-off of both periods with the minutes to its landing."""
    return connections.flight_leg_times(_clean(spark, folder))


def one_stop_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Airport pairs that only a change of planes joins, and on how many days."""
    return connections.one_stop_connections(_clean(spark, folder))


def airport_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days on which an airport reported nothing."""
    return connections.reporting_gaps(_clean(spark, folder))


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How soon each airport can be reached from the busiest one from July 2022 on."""
    clean = clean_flights(FeedSet(spark, folder).read("flights_2022_h2"))
    legs = connections.flight_leg_times(clean)
    return connections.earliest_arrivals(legs, network.busiest_airport(clean), datetime(2022, 7, 1))


# --- listings on the map ---------------------------------------------------------

def nearby_rental_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's daily rate beside those that other owners ask within ten kilometres."""
    return listing_places.nearby_rental_rates(clean_rentals(FeedSet(spark, folder).rental_listings, extras=True))


def distinct_aircraft_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft models by airport for three ranges of days, from summaries of both periods."""
    for feed in FLIGHT_FEEDS:
        aircraft_summaries.summarise_delivery(clean_flights(FeedSet(spark, folder).read(feed)), feed)
    return aircraft_summaries.distinct_aircraft(spark, [
        (date(2021, 1, 1), date(2022, 6, 30)), (date(2021, 12, 20), date(2022, 1, 9)), (date(2022, 3, 5), date(2022, 3, 5)),
    ])


def passenger_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What accounts for the change in passengers between the first halves of 2021 and 2022."""
    first_half = lambda year: (date(year, 1, 1), date(year, 6, 30))
    found = change_drivers.passenger_change(_clean(spark, folder), first_half(2021), first_half(2022))
    return found.withColumnsRenamed({"before": "passengers_2021", "after": "passengers_2022"})
