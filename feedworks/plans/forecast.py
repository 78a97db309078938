"""Daily passenger forecast per airport for the weeks after the data ends.

The forecast for an airport on a future day is the mean of its daily passengers over
the last `history_weeks` weeks before the cut-off, where a day without movements counts
as zero. Each weekday has its own mean if that did better on an earlier period.
Passengers are summed per airport and day first, so the model is fitted on at
most one row per airport and day; the forecast rows come from an equi-join of
those per-weekday means with the small table of future dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_date(clean: DataFrame) -> dt.date | None:
    """Latest movement date in the data (one scalar)."""
    return clean.agg(F.max("fecha")).first()[0]


def passenger_forecast(
    clean: DataFrame,
    horizon_days: int = 28,
    history_weeks: int = 8,
    as_of: dt.date | None = None,
) -> DataFrame:
    """(aeropuerto, fecha, weekday, forecast_passengers) for each day after `as_of`.

    `as_of` defaults to the last date in the data; passing an earlier date
    back-tests the model on days whose actual passengers are known.
    """
    spark = clean.sparkSession
    cutoff = as_of or last_date(clean)
    if cutoff is None:
        return spark.createDataFrame(
            [], "aeropuerto string, fecha date, weekday int, forecast_passengers double"
        )
    by_weekday = _weekdays_help(clean, cutoff, horizon_days, history_weeks)
    means = _daily_means(clean, cutoff, history_weeks, by_weekday)
    # Every airport ever seen gets every future day; without recent passengers it forecasts 0.
    first_day = F.date_add(F.lit(cutoff), 1)
    final_day = F.date_add(F.lit(cutoff), horizon_days)
    future = clean.select("aeropuerto").distinct().select(
        "aeropuerto", F.explode(F.sequence(first_day, final_day)).alias("fecha")
    ).withColumn("weekday", F.dayofweek("fecha"))
    return future.join(means, ["aeropuerto", "weekday"], "left").select(
        "aeropuerto",
        "fecha",
        "weekday",
        F.coalesce("mean", F.lit(0.0)).alias("forecast_passengers"),
    )


def _daily_means(
    clean: DataFrame, cutoff: dt.date, history_weeks: int, by_weekday: bool
) -> DataFrame:
    """(aeropuerto, weekday, mean): passengers a day in the weeks up to `cutoff`.

    With `by_weekday` each weekday has its own mean, otherwise all share one.
    """
    start = cutoff - dt.timedelta(days=7 * history_weeks - 1)
    history = clean.where(F.col("fecha").between(F.lit(start), F.lit(cutoff)))
    if by_weekday:
        return history.groupBy("aeropuerto", F.dayofweek("fecha").alias("weekday")).agg(
            (F.sum("pasajeros") / F.lit(float(history_weeks))).alias("mean")
        )
    flat = history.groupBy("aeropuerto").agg((F.sum("pasajeros") / F.lit(7.0 * history_weeks)).alias("mean"))
    return flat.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))


def _weekdays_help(clean: DataFrame, cutoff: dt.date, days: int, history_weeks: int) -> bool:
    """Whether weekday means beat flat ones on the last `days` days up to `cutoff`."""
    earlier = cutoff - dt.timedelta(days=days)
    actual = (
        clean.where((F.col("fecha") > F.lit(earlier)) & (F.col("fecha") <= F.lit(cutoff)))
        .groupBy("aeropuerto", "fecha").agg(F.sum("pasajeros").alias("actual"))
    )
    calendar = F.sequence(F.date_add(F.lit(earlier), 1), F.lit(cutoff))
    both = (
        _daily_means(clean, earlier, history_weeks, False).withColumnRenamed("mean", "flat")
        .join(_daily_means(clean, earlier, history_weeks, True), ["aeropuerto", "weekday"], "left")
        .join(clean.sparkSession.range(1).select(F.explode(calendar).alias("fecha")),
              F.col("weekday") == F.dayofweek("fecha"))
        .join(actual, ["aeropuerto", "fecha"], "left")
    )
    passengers = F.coalesce("actual", F.lit(0))
    errors = both.agg(
        F.sum(F.abs(passengers - F.coalesce("mean", F.lit(0.0)))).alias("weekday"),
        F.sum(F.abs(passengers - F.col("flat"))).alias("flat"),
    ).first()
    return errors["flat"] is not None and errors["weekday"] < errors["flat"]


def passenger_forecast_backtest(
    clean: DataFrame, horizon_days: int = 28, history_weeks: int = 8
) -> DataFrame:
    """Score the forecast on the last `horizon_days` delivered days.

    The model is fitted as of `horizon_days` before the last date and compared
    with the passengers actually delivered per airport and day (0 on days
    without movements). The baseline predicts each airport's flat daily mean
    over the same history window. Returns one row:
    (as_of, horizon_days, rows, mae, flat_mae).
    """
    spark = clean.sparkSession
    last = last_date(clean)
    if last is None:
        return spark.createDataFrame(
            [], "as_of date, horizon_days int, rows bigint, mae double, flat_mae double"
        )
    cutoff = last - dt.timedelta(days=horizon_days)
    start = cutoff - dt.timedelta(days=7 * history_weeks - 1)
    forecast = passenger_forecast(clean, horizon_days, history_weeks, as_of=cutoff)
    dated = clean.where(F.col("fecha").isNotNull())
    actual = (
        dated.where(F.col("fecha") > F.lit(cutoff))
        .groupBy("aeropuerto", "fecha")
        .agg(F.sum("pasajeros").alias("actual"))
    )
    flat = (
        dated.where(F.col("fecha").between(F.lit(start), F.lit(cutoff)))
        .groupBy("aeropuerto")
        .agg((F.sum("pasajeros") / F.lit(7.0 * history_weeks)).alias("flat"))
    )
    scored = (
        forecast.join(actual, ["aeropuerto", "fecha"], "left")
        .join(flat, "aeropuerto", "left")
        .withColumn("actual", F.coalesce("actual", F.lit(0)).cast("double"))
    )
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("actual") - F.col("forecast_passengers"))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.coalesce("flat", F.lit(0.0)))).alias("flat_mae"),
    ).select(
        F.lit(cutoff).alias("as_of"),
        F.lit(horizon_days).cast("int").alias("horizon_days"),
        "rows",
        "mae",
        "flat_mae",
    )
