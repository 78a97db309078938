"""Streaming jobs: stop after one batch, resume, and compare with the batch result."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedworks.plans.cleaning import clean_both_periods, clean_flights, rental_analytics
from feedworks.sources.feeds import FeedSet
from feedworks.streaming.ingest import (
    daily_airport_counts,
    ingest_flight_files,
    ingest_rental_files,
    read_daily_counts,
    read_ingested,
)
from feedworks.plans.connections import flight_leg_times
from feedworks.streaming.legs import close, match_flight_files
from tests.conftest import as_bag


def _table() -> str:
    return f"stream_tests.t_{uuid.uuid4().hex[:12]}"


def _arrivals(spark, folder, feeds, incoming):
    for feed in feeds:
        spark.read.parquet(f"{folder}/{feed}.parquet").repartition(3).write.mode("append").parquet(incoming)


def test_flight_ingest_resumes_without_loss_or_repeats(spark, odd_dir, tmp_path):
    incoming, out, ck = str(tmp_path / "in"), _table(), str(tmp_path / "ck")
    _arrivals(spark, odd_dir, ("flights_2021", "flights_2022"), incoming)
    ingest_flight_files(spark, incoming, out, ck, max_files_per_trigger=1, max_batches=1)
    partial = read_ingested(spark, out).count()
    ingest_flight_files(spark, incoming, out, ck)
    f = FeedSet(spark, odd_dir)
    want = clean_both_periods(f.flights_2021, f.flights_2022)
    got = read_ingested(spark, out).select(*want.columns)
    assert 0 < partial < want.count()
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_rental_ingest_matches_batch_analytics(spark, odd_dir, tmp_path):
    incoming, out, ck = str(tmp_path / "in"), _table(), str(tmp_path / "ck")
    _arrivals(spark, odd_dir, ("rental_listings",), incoming)
    f = FeedSet(spark, odd_dir)
    ingest_rental_files(spark, incoming, f.us_states, out, ck, max_files_per_trigger=1, max_batches=1)
    ingest_rental_files(spark, incoming, f.us_states, out, ck)
    want = rental_analytics(f.rental_listings, f.us_states)
    assert as_bag(read_ingested(spark, out).collect()) == as_bag(want.collect())


def test_daily_counts_count_late_rows_and_survive_restart(spark, odd_dir, tmp_path):
    incoming, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    # The later period arrives first, so the earlier one is entirely late.
    _arrivals(spark, odd_dir, ("flights_2022", "flights_2021"), incoming)
    table = _table()
    daily_airport_counts(spark, incoming, table, ck, max_files_per_trigger=1, max_batches=2)
    daily_airport_counts(spark, incoming, table, ck)
    f = FeedSet(spark, odd_dir)
    want = (
        clean_both_periods(f.flights_2021, f.flights_2022)
        .where(F.col("fecha").isNotNull())
        .groupBy("aeropuerto", F.col("fecha").alias("day"))
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").cast("bigint").alias("passengers"))
    )
    assert as_bag(read_daily_counts(spark, table).collect()) == as_bag(want.collect())


def test_batch_limit_beyond_the_files_still_returns(spark, odd_dir, tmp_path):
    incoming, out, ck = str(tmp_path / "in"), _table(), str(tmp_path / "ck")
    spark.read.parquet(f"{odd_dir}/flights_2022.parquet").coalesce(1).write.parquet(incoming)
    ingest_flight_files(spark, incoming, out, ck, max_files_per_trigger=1, max_batches=5)
    f = FeedSet(spark, odd_dir)
    want = clean_flights(f.flights_2022)
    assert read_ingested(spark, out).count() == want.count()


def test_a_renamed_header_stops_the_stream_until_the_file_is_mended(spark, odd_dir, tmp_path):
    incoming, out, ck = str(tmp_path / "in"), _table(), str(tmp_path / "ck")
    raw = spark.read.parquet(f"{odd_dir}/flights_2022.parquet").coalesce(1)
    raw.write.parquet(incoming)
    ingest_flight_files(spark, incoming, out, ck)
    raw.withColumnRenamed("clasificacion_vuelo", "clasificacion").write.mode("append").parquet(incoming)
    broken = max((tmp_path / "in").glob("part-*.parquet"), key=lambda f: f.stat().st_mtime_ns)
    with pytest.raises(Exception, match=f"{broken.name} lacks required headers: clasificacion_vuelo"):
        ingest_flight_files(spark, incoming, out, ck)
    want = clean_flights(raw)
    assert read_ingested(spark, out).count() == want.count()
    raw.write.parquet(str(tmp_path / "mended"))
    (mended,) = (tmp_path / "mended").glob("part-*.parquet")
    (tmp_path / "in" / f".{broken.name}.crc").unlink()
    broken.write_bytes(mended.read_bytes())
    ingest_flight_files(spark, incoming, out, ck)
    assert as_bag(read_ingested(spark, out).collect()) == as_bag(want.unionByName(want).collect())


def test_legs_are_matched_across_deliveries(spark, small_dir, tmp_path):
    """Made-up deliveries of ten days each, their rows up to two days late."""
    incoming, table, ck = str(tmp_path / "in"), _table(), str(tmp_path / "ck")
    raw = spark.read.parquet(f"{small_dir}/flights_2022_h2.parquet")
    day = F.try_to_date("fecha", "dd/MM/yyyy")
    late = F.date_add(day, F.pmod(F.xxhash64("hora_utc", "aeronave"), F.lit(3)).cast("int"))
    start = datetime(2022, 6, 20)
    waiting = []
    for n in range(21):
        since, until = (start + timedelta(10 * i) for i in (n, n + 1))
        raw.where((late >= F.lit(since)) & (late < F.lit(until))).coalesce(1).write.mode("append").parquet(incoming)
        if n in (5, 6, 12, 20):
            match_flight_files(spark, incoming, table, ck, latest_days=3, max_files_per_trigger=2)
            waiting.append(spark.table(f"{table}_waiting").count())
    got = close(spark, table)
    assert as_bag(close(spark, table).collect()) == as_bag(got.collect())
    clean = clean_flights(raw)
    assert as_bag(got.collect()) == as_bag(flight_leg_times(clean).collect())
    assert max(waiting) < clean.count() / 4


def test_a_batch_that_runs_again_changes_nothing(spark, small_dir, tmp_path):
    """Stopped after the tables were written but before the batch was committed."""
    incoming, table, ck = str(tmp_path / "in"), _table(), tmp_path / "ck"
    spark.read.parquet(f"{small_dir}/flights_2022_h2.parquet").repartitionByRange(4, F.try_to_date("fecha", "dd/MM/yyyy")).write.parquet(incoming)
    match_flight_files(spark, incoming, table, str(ck), latest_days=400, max_files_per_trigger=1)
    want = as_bag(close(spark, table).collect())
    last = max((ck / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    (ck / "commits" / f".{last.name}.crc").unlink(missing_ok=True)
    match_flight_files(spark, incoming, table, str(ck), latest_days=400, max_files_per_trigger=1)
    assert as_bag(close(spark, table).collect()) == want
