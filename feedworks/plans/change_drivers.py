"""Which values of which columns account for a change in passengers between two spans of days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.relational import stack_columns
from feedworks.plans.cleaning import with_clean_flights

DIMENSIONS = ("aeropuerto", "origen_destino", "aerolinea_nombre", "aeronave", "clase_de_vuelo")


def passenger_change(clean: DataFrame, earlier: tuple[date, date], later: tuple[date, date]) -> DataFrame:
    """Passengers in both spans by (dimension, value), the change and its share of the whole change.

    Spans include both their days. NULL is a value of its own. A value seen in one span only has
    0 passengers in the other. Shares are NULL if there is no change on the whole.
    """
    within = lambda span: F.col("fecha").between(*[F.lit(d) for d in span])
    counted = (
        clean.where(within(earlier) | within(later))
        # Equal rows come down to one each before they are multiplied by the dimensions.
        .groupBy(*DIMENSIONS).agg(*[
            F.sum(F.when(within(span), F.col("pasajeros")).otherwise(0)).alias(name)
            for name, span in (("before", earlier), ("after", later))
        ])
    )
    change = F.col("after") - F.col("before")
    # Every dimension's changes add up to the whole change.
    whole = F.sum("change").over(Window.partitionBy("dimension"))
    return (
        stack_columns(counted, ["before", "after"], "dimension", "value", DIMENSIONS)
        .groupBy("dimension", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .withColumn("change", change).withColumn("change_share", F.try_divide("change", whole))
        .select("dimension", "value", "before", "after", "change", "change_share")
    )


PASSENGER_CHANGE_SQL = with_clean_flights(
    ", halves AS (SELECT *, fecha >= DATE '2022-01-01' AS later FROM clean WHERE fecha BETWEEN DATE '2021-01-01' AND "
    "DATE '2021-06-30' OR fecha BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'),\nsums AS ("
    + "\nUNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS value, coalesce(sum(pasajeros) FILTER (NOT later), 0) AS a, "
        f"coalesce(sum(pasajeros) FILTER (later), 0) AS b FROM halves GROUP BY 2" for d in DIMENSIONS
    )
    + """)
SELECT dimension, value, CAST(a AS BIGINT) AS passengers_2021, CAST(b AS BIGINT) AS passengers_2022,
  CAST(b - a AS BIGINT) AS change,
  CAST(b - a AS DOUBLE) / nullif((SELECT sum(CASE WHEN later THEN pasajeros ELSE -pasajeros END) FROM halves), 0) AS change_share
FROM sums"""
)
