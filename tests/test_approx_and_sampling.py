"""Approximate aggregates, sampling, model and forecast against exact or held-out answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedworks import jobs
from feedworks.plans.cleaning import clean_both_periods, rental_analytics
from feedworks.plans.forecast import passenger_forecast
from feedworks.sources.feeds import FeedSet


def _clean(spark, folder):
    f = FeedSet(spark, folder)
    return clean_both_periods(f.flights_2021, f.flights_2022)


def test_approx_distinct_aircraft_within_ten_percent(spark, odd_dir):
    exact = {
        r.aeropuerto: r.n
        for r in _clean(spark, odd_dir).groupBy("aeropuerto")
        .agg(F.countDistinct("aeronave").alias("n")).collect()
    }
    got = {r.aeropuerto: r.distinct_aircraft for r in jobs.approx_distinct_aircraft(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.1 * n


def test_approx_distinct_owners_within_ten_percent(spark, odd_dir):
    f = FeedSet(spark, odd_dir)
    exact = {
        r.state_name: r.n
        for r in rental_analytics(f.rental_listings, f.us_states).groupBy("state_name")
        .agg(F.countDistinct("owner_id").alias("n")).collect()
    }
    got = {r.state_name: r.owners for r in jobs.approx_distinct_owners_by_state(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.1 * n


def _check_quantile(values, q, answer):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - n / 100)), min(n, math.ceil(target + n / 100))
    assert answer in values[lo - 1:hi], (q, n, answer)


def test_passenger_quantiles_within_rank_error(spark, odd_dir):
    clean = _clean(spark, odd_dir).where("aerolinea_nombre IS NOT NULL AND aerolinea_nombre <> '0'")
    groups = defaultdict(list)
    for r in clean.select("aerolinea_nombre", "pasajeros").collect():
        groups[r.aerolinea_nombre].append(r.pasajeros)
    got = jobs.approx_passenger_quantiles(spark, odd_dir).collect()
    assert {r.aerolinea_nombre for r in got} == set(groups)
    for r in got:
        values = groups[r.aerolinea_nombre]
        assert r.rows == len(values)
        _check_quantile(values, 0.5, r.p50)
        _check_quantile(values, 0.9, r.p90)
        _check_quantile(values, 0.99, r.p99)


def test_rate_quantiles_within_rank_error(spark, odd_dir):
    f = FeedSet(spark, odd_dir)
    rows = rental_analytics(f.rental_listings, f.us_states).where("rate_daily IS NOT NULL")
    groups = defaultdict(list)
    for r in rows.select("state_name", "rate_daily").collect():
        groups[r.state_name].append(r.rate_daily)
    got = jobs.approx_rate_quantiles_by_state(spark, odd_dir).collect()
    assert {r.state_name for r in got} == set(groups)
    for r in got:
        assert r.rows == len(groups[r.state_name])
        _check_quantile(groups[r.state_name], 0.5, r.median_rate)
        _check_quantile(groups[r.state_name], 0.9, r.p90_rate)


def test_sample_is_repeatable_sub_bag(spark, medium_dir):
    clean_rows = Counter(tuple(r) for r in _clean(spark, medium_dir).collect())
    first = jobs.sample_flights_by_airport(spark, medium_dir).collect()
    # Other file splits must not change the sample.
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    second = jobs.sample_flights_by_airport(spark, medium_dir).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    sampled = Counter(tuple(r) for r in first)
    assert all(clean_rows[row] >= k for row, k in sampled.items())
    n = sum(clean_rows.values())
    assert abs(len(first) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)


def test_sort_order_newest_first(spark, odd_dir):
    rows = jobs.sort_flights_newest_first(spark, odd_dir).select("fecha").collect()
    dates = [r.fecha for r in rows]
    dated = [d for d in dates if d is not None]
    first_null = next((i for i, d in enumerate(dates) if d is None), len(dates))
    assert all(d is None for d in dates[first_null:])
    assert dated == sorted(dated, reverse=True)


def test_rows_of_a_date_are_sorted_by_time_and_airport(spark, odd_dir):
    rows = jobs.sort_flights_newest_first(spark, odd_dir).collect()
    assert Counter(rows) == Counter(_clean(spark, odd_dir).collect())
    days = {}
    for r in rows:
        days.setdefault(r.fecha, []).append((r.horaUTC is None, -int((r.horaUTC or "0").replace(":", "")), r.aeropuerto))
    assert any(len(set(d)) > 1 for d in days.values())
    assert all(d == sorted(d) for d in days.values())


def test_rate_model_beats_baseline_on_held_out_owners(spark, medium_dir):
    row = jobs.rate_model(spark, medium_dir).first()
    assert row.test_rows > 0
    assert row.mae < row.baseline_mae


def test_forecast_repeats_a_weekly_pattern(spark):
    start = dt.date(2022, 1, 3)
    rows = []
    for day in range(8 * 7):
        d = start + dt.timedelta(days=day)
        # Made-up traffic: 10 * weekday number passengers every day at one airport.
        rows.append((d, "AAA", 10 * (d.isoweekday())))
    clean = spark.createDataFrame(rows, "fecha date, aeropuerto string, pasajeros int")
    out = passenger_forecast(clean, horizon_days=14).collect()
    assert len(out) == 14
    for r in out:
        assert r.forecast_passengers == pytest.approx(10 * r.fecha.isoweekday())


def test_forecast_back_test_beats_flat_mean(spark, medium_dir):
    clean = _clean(spark, medium_dir).where("fecha IS NOT NULL")
    cutoff = dt.date(2022, 5, 31)
    actual = {
        (r.aeropuerto, r.fecha): r.p
        for r in clean.where(F.col("fecha") > F.lit(cutoff))
        .where(F.col("fecha") <= F.lit(cutoff + dt.timedelta(days=28)))
        .groupBy("aeropuerto", "fecha").agg(F.sum("pasajeros").alias("p")).collect()
    }
    forecast = passenger_forecast(clean, horizon_days=28, as_of=cutoff).collect()
    history = clean.where(F.col("fecha") <= F.lit(cutoff)).where(
        F.col("fecha") > F.lit(cutoff - dt.timedelta(days=56))
    )
    flat = {
        r.aeropuerto: r.p / 56.0
        for r in history.groupBy("aeropuerto").agg(F.sum("pasajeros").alias("p")).collect()
    }
    err_model = sum(abs(actual.get((r.aeropuerto, r.fecha), 0) - r.forecast_passengers) for r in forecast)
    err_flat = sum(abs(actual.get((r.aeropuerto, r.fecha), 0) - flat.get(r.aeropuerto, 0)) for r in forecast)
    assert {r.aeropuerto for r in forecast} == {r[0] for r in clean.select("aeropuerto").distinct().collect()}
    assert err_model <= err_flat + 1e-6


def test_forecast_backtest_matches_brute_force(spark, small_dir):
    from feedworks.plans.forecast import passenger_forecast_backtest

    clean = _clean(spark, small_dir)
    row = passenger_forecast_backtest(clean).first()
    daily = defaultdict(int)
    for r in clean.where("fecha IS NOT NULL").select("aeropuerto", "fecha", "pasajeros").collect():
        daily[(r.aeropuerto, r.fecha)] += r.pasajeros
    last = max(d for _, d in daily)
    cutoff = last - dt.timedelta(days=28)

    def errors(until, airports):
        """Absolute errors of weekday and flat means on the 28 days after `until`."""
        days = [until - dt.timedelta(days=i) for i in range(56)]
        by_weekday, flat = [], []
        for a in airports:
            for i in range(1, 29):
                d = until + dt.timedelta(days=i)
                actual = daily.get((a, d), 0)
                same = sum(daily.get((a, h), 0) for h in days if h.weekday() == d.weekday())
                by_weekday.append(abs(actual - same / 8.0))
                flat.append(abs(actual - sum(daily.get((a, h), 0) for h in days) / 56.0))
        return by_weekday, flat

    earlier = cutoff - dt.timedelta(days=28)
    seen = {a for a, d in daily if earlier - dt.timedelta(days=55) <= d <= earlier}
    weekday_before, flat_before = errors(earlier, seen)
    airports = {r[0] for r in clean.select("aeropuerto").distinct().collect()}
    weekday_errs, flat_errs = errors(cutoff, airports)
    errs = weekday_errs if sum(weekday_before) < sum(flat_before) else flat_errs
    assert row.as_of == cutoff and row.rows == len(errs)
    assert row.mae == pytest.approx(sum(errs) / len(errs))
    assert row.flat_mae == pytest.approx(sum(flat_errs) / len(flat_errs))
