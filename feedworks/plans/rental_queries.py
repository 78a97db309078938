"""Analytical queries over rental listings and the state lookup.

`analytics` is the rental analytics relation (clean listings outside the
excluded state with the state name added); `rentals` and `states` are the
clean relations before the join. Aggregations combine on the map side before
they shuffle; top-k reports use a distributed take-ordered and never rank the
whole table in one task.

Each `*_SQL` constant states the query in DuckDB SQL over views named after
the feeds; tests compare the Spark result with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions import to_double
from feedworks.operators.ranking import first_n, rank_top_with_ties
from feedworks.operators.relational import distinct_rows
from feedworks.plans.cleaning import (
    CLEAN_RENTALS_EXTRAS_SQL,
    CLEAN_STATES_SQL,
    with_analytics,
    with_clean_rentals,
)


def rentals_by_fuel_type(analytics: DataFrame) -> DataFrame:
    """Listings, average rating and total renter trips per fuel type."""
    return analytics.groupBy("fuelType").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("rating").alias("avg_rating"),
        F.sum("renterTripsTaken").cast("bigint").alias("total_trips"),
    )


RENTALS_BY_FUEL_TYPE_SQL = with_analytics(
    """SELECT "fuelType", CAST(count(*) AS BIGINT) AS listings, avg(rating) AS avg_rating,
  CAST(sum("renterTripsTaken") AS BIGINT) AS total_trips
FROM analytics GROUP BY 1"""
)


def top_states_by_listings(analytics: DataFrame, n: int = 5) -> DataFrame:
    """The n states with the most listings, ties by name, ranked 1..n."""
    per_state = (
        analytics.where(F.col("state_name").isNotNull())
        .groupBy("state_name")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    order = [F.col("listings").desc(), F.col("state_name").asc()]
    return first_n(per_state, order, n).select("rank", "state_name", "listings")


TOP_STATES_BY_LISTINGS_SQL = with_analytics(
    """SELECT CAST(row_number() OVER (ORDER BY listings DESC, state_name) AS INTEGER) AS rank,
  state_name, listings
FROM (SELECT state_name, CAST(count(*) AS BIGINT) AS listings FROM analytics
      WHERE state_name IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5"""
)


def top_models(analytics: DataFrame, n: int = 10) -> DataFrame:
    """The n most listed (make, model) pairs with their mean daily rate."""
    per_model = analytics.groupBy("make", "model").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("rate_daily").alias("avg_rate_daily"),
    )
    order = [
        F.col("listings").desc(),
        F.col("make").asc_nulls_first(),
        F.col("model").asc_nulls_first(),
    ]
    return first_n(per_model, order, n).select(
        "rank", "make", "model", "listings", "avg_rate_daily"
    )


TOP_MODELS_SQL = with_analytics(
    """SELECT CAST(row_number() OVER (ORDER BY listings DESC, make NULLS FIRST, model NULLS FIRST)
         AS INTEGER) AS rank, make, model, listings, avg_rate_daily
FROM (SELECT make, model, CAST(count(*) AS BIGINT) AS listings, avg(rate_daily) AS avg_rate_daily
      FROM analytics GROUP BY 1, 2)
QUALIFY rank <= 10"""
)


def rate_by_vehicle_year(analytics: DataFrame) -> DataFrame:
    """Listings and daily rate statistics per vehicle model year (NULL year a group)."""
    return analytics.groupBy("year").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("rate_daily").alias("min_rate"),
        F.max("rate_daily").alias("max_rate"),
        F.avg("rate_daily").alias("avg_rate"),
    )


RATE_BY_VEHICLE_YEAR_SQL = with_analytics(
    """SELECT year, CAST(count(*) AS BIGINT) AS listings, min(rate_daily) AS min_rate,
  max(rate_daily) AS max_rate, avg(rate_daily) AS avg_rate
FROM analytics GROUP BY 1"""
)


def rating_distribution(analytics: DataFrame) -> DataFrame:
    """Listings at each rating in hundredths (NULL rating a group)."""
    return analytics.groupBy("rating").agg(F.count(F.lit(1)).alias("listings"))


RATING_DISTRIBUTION_SQL = with_analytics(
    "SELECT rating, CAST(count(*) AS BIGINT) AS listings FROM analytics GROUP BY 1"
)


def owner_fleet_rank(analytics: DataFrame, top: int = 20) -> DataFrame:
    """Owners whose competition rank by listings is at most `top`, with states served."""
    per_owner = (
        analytics.where(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct("state_name").alias("states"),
        )
    )
    ranked = rank_top_with_ties(per_owner, "listings", top)
    return ranked.select("owner_id", "listings", "states", F.col("rank").cast("int"))


OWNER_FLEET_RANK_SQL = with_analytics(
    """SELECT owner_id, listings, states,
  CAST(rank() OVER (ORDER BY listings DESC) AS INTEGER) AS rank
FROM (SELECT owner_id, CAST(count(*) AS BIGINT) AS listings,
             CAST(count(DISTINCT state_name) AS BIGINT) AS states
      FROM analytics WHERE owner_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20"""
)


def top_cities_by_trips(analytics: DataFrame, n: int = 10) -> DataFrame:
    """The n cities whose listings account for the most renter trips."""
    per_city = analytics.groupBy("city").agg(
        F.coalesce(F.sum("renterTripsTaken"), F.lit(0)).cast("bigint").alias("trips")
    )
    order = [F.col("trips").desc(), F.col("city").asc()]
    return first_n(per_city, order, n).select("rank", "city", "trips")


TOP_CITIES_BY_TRIPS_SQL = with_analytics(
    """SELECT CAST(row_number() OVER (ORDER BY trips DESC, city) AS INTEGER) AS rank, city, trips
FROM (SELECT city, CAST(coalesce(sum("renterTripsTaken"), 0) AS BIGINT) AS trips
      FROM analytics GROUP BY 1)
QUALIFY rank <= 10"""
)


def unmatched_rental_states(rentals: DataFrame, states: DataFrame) -> DataFrame:
    """Codes of clean rentals that no clean lookup row carries, with listing counts."""
    per_code = rentals.groupBy("state_code").agg(F.count(F.lit(1)).alias("listings"))
    codes = states.select("state_code").distinct()
    return per_code.join(codes, "state_code", "left_anti")


UNMATCHED_RENTAL_STATES_SQL = with_clean_rentals(
    f"""SELECT state_code, CAST(count(*) AS BIGINT) AS listings FROM rentals
WHERE state_code NOT IN (SELECT state_code FROM ({CLEAN_STATES_SQL}))
GROUP BY 1"""
)


def duplicate_state_codes(states: DataFrame) -> DataFrame:
    """Codes listed more than once in the clean lookup, with their names sorted.

    The lookup is a fixed-size feed, so gathering the names of one
    code is bounded by the feed itself.
    """
    return (
        states.groupBy("state_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_list("state_name")).alias("names"),
        )
        .where(F.col("rows") > 1)
    )


DUPLICATE_STATE_CODES_SQL = f"""SELECT state_code, CAST(count(*) AS BIGINT) AS rows,
  list_sort(list(state_name)) AS names
FROM ({CLEAN_STATES_SQL}) GROUP BY 1 HAVING count(*) > 1"""


def distinct_rentals(analytics: DataFrame) -> DataFrame:
    """Each distinct analytics row once."""
    return distinct_rows(analytics)


DISTINCT_RENTALS_SQL = with_analytics("SELECT DISTINCT * FROM analytics")


def rental_location_grid(rentals_extras: DataFrame) -> DataFrame:
    """Listings and mean daily rate per one-degree latitude/longitude cell."""
    lat = to_double(F.col("latitude"))
    lon = to_double(F.col("longitude"))
    return (
        rentals_extras.select(
            F.floor(lat).try_cast("int").alias("lat_cell"),
            F.floor(lon).try_cast("int").alias("lon_cell"),
            "rate_daily",
        )
        .where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())
        .groupBy("lat_cell", "lon_cell")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("rate_daily").alias("avg_rate_daily"),
        )
    )


_SQL_DBL = "'^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$'"
RENTAL_LOCATION_GRID_SQL = f"""SELECT lat_cell, lon_cell, CAST(count(*) AS BIGINT) AS listings,
  avg(rate_daily) AS avg_rate_daily
FROM (SELECT CAST(floor(CASE WHEN regexp_matches(latitude, {_SQL_DBL})
                             THEN TRY_CAST(trim(latitude) AS DOUBLE) END) AS INTEGER) AS lat_cell,
             CAST(floor(CASE WHEN regexp_matches(longitude, {_SQL_DBL})
                             THEN TRY_CAST(trim(longitude) AS DOUBLE) END) AS INTEGER) AS lon_cell,
             rate_daily
      FROM ({CLEAN_RENTALS_EXTRAS_SQL}))
WHERE lat_cell IS NOT NULL AND lon_cell IS NOT NULL GROUP BY 1, 2"""


def approx_distinct_owners_by_state(analytics: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct owners per state name (NULL a group)."""
    return analytics.groupBy("state_name").agg(
        F.approx_count_distinct("owner_id", rsd).cast("double").alias("owners")
    )


def approx_rate_quantiles_by_state(analytics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile daily rate per state from mergeable sketches."""
    priced = analytics.where(F.col("rate_daily").isNotNull())
    agg = priced.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("rate_daily", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "state_name",
        "rows",
        F.col("q")[0].cast("int").alias("median_rate"),
        F.col("q")[1].cast("int").alias("p90_rate"),
    )


def owner_state_spread(analytics: DataFrame) -> DataFrame:
    """Per owner: listings with a known state, states served, main state and share outside it.

    The main state has the most of the owner's listings, ties to the smallest name. The
    ranking window runs over one row per (owner, state), so it stays small however many
    listings an owner has.
    """
    per_state = (
        analytics.where(F.col("owner_id").isNotNull() & F.col("state_name").isNotNull())
        .groupBy("owner_id", "state_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("owner_id").orderBy(F.col("n").desc(), F.col("state_name").asc())
    ranked = per_state.withColumn("__pos", F.row_number().over(w))
    return ranked.groupBy("owner_id").agg(
        F.sum("n").cast("bigint").alias("listings"),
        F.count(F.lit(1)).alias("states"),
        F.max(F.when(F.col("__pos") == 1, F.col("state_name"))).alias("main_state"),
        (F.lit(1.0) - F.max(F.when(F.col("__pos") == 1, F.col("n"))) / F.sum("n")).alias(
            "outside_share"
        ),
    )


OWNER_STATE_SPREAD_SQL = with_analytics(
    """SELECT owner_id, CAST(sum(n) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS states,
  max(CASE WHEN pos = 1 THEN state_name END) AS main_state,
  1.0 - max(CASE WHEN pos = 1 THEN n END) / sum(n) AS outside_share
FROM (SELECT owner_id, state_name, n,
             row_number() OVER (PARTITION BY owner_id ORDER BY n DESC, state_name) AS pos
      FROM (SELECT owner_id, state_name, count(*) AS n FROM analytics
            WHERE owner_id IS NOT NULL AND state_name IS NOT NULL GROUP BY 1, 2))
GROUP BY owner_id"""
)
