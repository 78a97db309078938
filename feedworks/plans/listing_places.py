"""Rental listings on the map: competitors nearby and the states that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions import to_double
from feedworks.operators.areas import area_index, with_areas
from feedworks.operators.nearby import totals_within


def nearby_rental_rates(rentals: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Each listing with the number and mean daily rate of other owners' listings nearby.

    `rentals` are clean listings with their coordinates as text. Listings without a
    readable position, an owner or a rate are left out, also as competitors. Repeats count each
    time. What other owners ask is what all owners ask less the owner's own listings.
    """
    lat, lon = to_double("latitude"), to_double("longitude")
    listed = (
        rentals.select("owner_id", "make", "model", lat.alias("latitude"), lon.alias("longitude"), "rate_daily")
        .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
        .where("owner_id is not null and rate_daily is not null")
    )
    points = listed.select("owner_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                           F.col("rate_daily").alias("value"))
    everyone = totals_within(points, radius_km).withColumnsRenamed({"n": "all_n", "total": "all_total"})
    own = totals_within(points, radius_km, by=["owner_id"])
    others, total = F.col("all_n") - F.col("n"), F.col("all_total") - F.col("total")
    around = own.join(everyone, ["lat", "lon"]).select(
        F.col("owner_id").alias("owner"), "lat", "lon", others.alias("competitors"),
        F.when(others > 0, total / others).alias("avg_competitor_rate"),
    )
    here = (F.col("owner_id") == F.col("owner")) & (F.col("latitude") == F.col("lat")) & (F.col("longitude") == F.col("lon"))
    return listed.join(around, here).select(
        "owner_id", "make", "model", "latitude", "longitude", "rate_daily", "competitors", "avg_competitor_rate"
    )


def listing_states(listings: DataFrame, borders: DataFrame) -> DataFrame:
    """Compare each raw listing's state with the states whose borders hold its position.

    `borders` has usps_state_abbreviation and geo_shape. states_here is NULL without a readable position;
    agrees is NULL without that or a stated state.
    """
    lat, lon = to_double("location_latitude"), to_double("location_longitude")
    placed = lat.between(-90, 90) & lon.between(-180, 180)
    rows = listings.select("owner_id", "location_state", F.when(placed, lat).alias("latitude"), F.when(placed, lon).alias("longitude"))
    index = area_index(borders.select(F.col("usps_state_abbreviation").alias("area"), F.col("geo_shape").alias("shape")))
    return with_areas(rows, index, "latitude", "longitude", "states_here").withColumn(
        "agrees", F.array_contains("states_here", F.col("location_state"))
    )
