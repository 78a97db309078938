"""Every version of a directory across deliveries, with the dates between which it was valid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.sinks import warehouse as wh

HISTORY_TABLE = "flights_db.aeropuerto_detalles_historia"


class OutOfOrder(ValueError):
    """A delivery is older than one that the history already holds."""


def add_delivery(rows: DataFrame, delivered: date, table: str = HISTORY_TABLE) -> DataFrame:
    """Add the rows of a full delivery to the history `table` and return it.

    The table holds the columns of `rows` with valid_from and valid_to. A row is valid from the first
    delivery that has it to the next one that doesn't (NULL if there is none yet). If it returns, a new
    version starts. Rows are the same if all columns are, NULL and NaN included; repeats count once.

    Deliveries come in order; an older one than the last raises `OutOfOrder`. Adding the last one
    again changes nothing, and a corrected delivery of the same date takes its place. The table
    changes in one step, so a failed run can be repeated. Only versions still valid are compared.
    """
    spark = rows.sparkSession
    day = F.lit(delivered)
    dates = {"valid_from": F.lit(None).cast("date"), "valid_to": F.lit(None).cast("date")}
    if wh.table_exists(spark, table):
        known = spark.table(table)
        last = known.select(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if last and last > delivered:
            raise OutOfOrder(f"{table} already holds the delivery of {last}, after {delivered}")
    else:
        known = rows.limit(0).withColumns(dates)
    # Undo what a delivery of the same date did before.
    known = known.where(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    over = F.col("valid_to").isNotNull()
    tagged = known.where(~over).withColumn("fresh", F.lit(False)).unionByName(
        rows.withColumns(dates).withColumn("fresh", F.lit(True))
    )
    current = (
        tagged.groupBy(*rows.columns).agg(F.min("valid_from").alias("since"), F.bool_or("fresh").alias("delivered"))
        .select(*rows.columns, F.coalesce("since", day).alias("valid_from"),
                F.when(~F.col("delivered"), day).alias("valid_to"))
    )
    return wh.refresh_table(known.where(over).unionByName(current), table)


def valid_on(spark: SparkSession, day: date, table: str = HISTORY_TABLE) -> DataFrame:
    """The directory as it was on a day: the distinct rows of the latest delivery up to then."""
    still = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))
    return spark.table(table).where((F.col("valid_from") <= F.lit(day)) & still).drop("valid_from", "valid_to")
