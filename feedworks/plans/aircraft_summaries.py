"""Distinct aircraft models at each airport in any range of days, from stored daily summaries.

Each delivery adds one small sketch for every airport and day. Sketches can be merged, so a
range of days is answered without the flights, and a day may get rows from several deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.sinks import warehouse as wh

SUMMARY_TABLE = "flights_db.aeronaves_por_dia"
#: Base-2 logarithm of a sketch's size; 12 gives a standard error of about 2%.
SKETCH_SIZE = 12


def summarise_delivery(clean: DataFrame, delivery: str, table: str = SUMMARY_TABLE) -> None:
    """Store the daily summaries of a delivery of clean flights; `delivery` names it.

    Only these flights are read. Storing a delivery again replaces its summaries. Rows without a date
    are left out, and missing models don't count.
    """
    days = (
        clean.where("fecha is not null").groupBy("aeropuerto", "fecha")
        .agg(F.hll_sketch_agg("aeronave", SKETCH_SIZE).alias("aircraft"))
    )
    wh.merge_partition(days, table, "delivery", delivery)


def distinct_aircraft(
    spark: SparkSession, ranges: Sequence[tuple[date, date]], table: str = SUMMARY_TABLE
) -> DataFrame:
    """Estimated number of aircraft models for each range of days and airport with flights in it.

    Ranges include both their days. Returns first_day, last_day, aeropuerto, distinct_aircraft.
    """
    days = spark.table(table)
    asked = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges])
    inside = F.filter(asked, lambda r: F.col("fecha").between(r["first_day"], r["last_day"]))
    return (
        days.where(F.col("fecha").between(min(a for a, _ in ranges), max(b for _, b in ranges)))
        .select("aeropuerto", "aircraft", F.explode(inside).alias("range"))
        .groupBy("range.first_day", "range.last_day", "aeropuerto")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("aircraft")).cast("double").alias("distinct_aircraft"))
    )
