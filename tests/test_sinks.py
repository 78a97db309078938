"""Warehouse sinks: refresh, append, failure safety, schema checks and partition merge."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from feedworks.plans import loads
from feedworks.sinks import warehouse as wh
from feedworks.sources.feeds import MissingHeaders


def _name(prefix: str) -> str:
    return f"sink_tests.{prefix}_{uuid.uuid4().hex[:8]}"


def _rows(spark, n, offset=0):
    return spark.range(offset, offset + n).select(
        F.col("id").cast("int").alias("x"), F.concat(F.lit("v"), F.col("id")).alias("y")
    )


def test_two_refreshes_equal_one(spark):
    t = _name("refresh")
    wh.refresh_table(_rows(spark, 5), t)
    first = sorted(spark.table(t).collect())
    wh.refresh_table(_rows(spark, 5), t)
    assert sorted(spark.table(t).collect()) == first
    wh.refresh_table(_rows(spark, 3, 10), t)
    assert sorted(r.x for r in spark.table(t).collect()) == [10, 11, 12]


def test_two_appends_double_the_rows(spark):
    t = _name("append")
    wh.create_table(_rows(spark, 4), t)
    wh.append_rows(_rows(spark, 4), t)
    assert spark.table(t).count() == 8


def test_failing_input_keeps_old_rows(spark):
    t = _name("failing")
    wh.refresh_table(_rows(spark, 4), t)
    spark.conf.set("spark.sql.ansi.enabled", "true")
    bad = spark.range(3).select(
        (F.col("id").cast("int") / F.lit(0)).cast("int").alias("x"), F.lit("z").alias("y")
    )
    with pytest.raises(Exception):
        wh.refresh_table(bad, t)
    assert spark.table(t).count() == 4


def test_schema_mismatch_raises_before_write(spark):
    t = _name("schema")
    wh.refresh_table(_rows(spark, 2), t)
    with pytest.raises(wh.SchemaMismatch):
        wh.refresh_table(_rows(spark, 2).select("y", "x"), t)
    with pytest.raises(wh.SchemaMismatch):
        wh.append_rows(_rows(spark, 2).withColumn("x", F.col("x").cast("bigint")), t)
    assert spark.table(t).count() == 2


def test_truncate_keeps_schema(spark):
    t = _name("truncate")
    wh.create_table(_rows(spark, 3), t)
    wh.truncate(spark, t)
    assert spark.table(t).count() == 0
    assert spark.table(t).columns == ["x", "y"]


def test_merge_replaces_only_one_partition(spark):
    t = _name("merge")
    wh.merge_partition(_rows(spark, 3), t, "period", "a")
    wh.merge_partition(_rows(spark, 2, 100), t, "period", "b")
    wh.merge_partition(_rows(spark, 1, 50), t, "period", "a")
    wh.merge_partition(_rows(spark, 1, 50), t, "period", "a")
    got = sorted((r.period, r.x) for r in spark.table(t).collect())
    assert got == [("a", 50), ("b", 100), ("b", 101)]


def test_replace_table_accepts_new_columns(spark):
    t = _name("replace")
    wh.replace_table(_rows(spark, 2), t)
    wh.replace_table(_rows(spark, 3).withColumn("z", F.lit("new")), t)
    assert spark.table(t).columns == ["x", "y", "z"] and spark.table(t).count() == 3


@pytest.mark.parametrize("step", ["_define", "_show"])
@pytest.mark.parametrize("parts", [[], ["x"]])
def test_a_stopped_replacement_leaves_the_old_rows(spark, monkeypatch, step, parts):
    t = _name("stopped")
    wh.replace_table(_rows(spark, 4), t, parts)

    def broken(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stop:
        stop.setattr(wh, step, broken)
        with pytest.raises(RuntimeError):
            wh.replace_table(_rows(spark, 2).withColumn("z", F.lit("new")), t, parts)
    assert sorted((r.x, r.y) for r in spark.table(t).collect()) == sorted(map(tuple, _rows(spark, 4).collect()))
    wh.replace_table(_rows(spark, 2).withColumn("z", F.lit("new")), t, parts)
    assert spark.table(t).count() == 2 and "z" in spark.table(t).columns
    names = [n.name for n in spark.catalog.listTables("sink_tests") if n.name.startswith(t.split(".")[1])]
    assert len(names) == 2


def test_a_plain_table_gives_way_to_a_view(spark):
    t = _name("plain")
    wh.create_table(_rows(spark, 3), t)
    wh.replace_table(_rows(spark, 2), t)
    assert spark.table(t).count() == 2


def test_missing_delivery_fails_before_any_write(spark, odd_dir, tmp_path):
    sources = {
        "flights_2021": f"{odd_dir}/flights_2021.parquet",
        "flights_2022": str(tmp_path / "missing.parquet"),
        "airports": f"{odd_dir}/airports.parquet",
    }
    before = spark.catalog.tableExists(loads.landing_table("flights_2021"))
    with pytest.raises(Exception):
        loads.refresh_flights(spark, sources)
    assert spark.catalog.tableExists(loads.landing_table("flights_2021")) == before


def test_missing_header_blocks_the_load(spark, odd_dir, tmp_path):
    broken = str(tmp_path / "airports_without_oaci")
    spark.read.parquet(f"{odd_dir}/airports.parquet").drop("oaci").write.parquet(broken)
    with pytest.raises(MissingHeaders):
        loads.resolve_feeds(spark, {"airports": broken})


def test_refresh_rerun_gives_same_tables(spark, odd_dir):
    sources = {f: f"{odd_dir}/{f}.parquet" for f in ("flights_2021", "flights_2022", "airports")}
    first = {r.table_name: r.rows for r in loads.refresh_flights(spark, sources).collect()}
    second = {r.table_name: r.rows for r in loads.refresh_flights(spark, sources).collect()}
    assert first == second
    assert first[wh.FLIGHTS_TABLE] == spark.table(wh.FLIGHTS_TABLE).count()


def test_create_leaves_existing_tables_untouched(spark):
    t = _name("create")
    assert wh.create_table(_rows(spark, 2), t)
    assert not wh.create_table(_rows(spark, 5), t)
    assert spark.table(t).count() == 2
    cols = wh.table_columns(spark, t).collect()
    assert [(c.position, c.column_name, c.data_type) for c in cols] == [(1, "x", "INT"), (2, "y", "STRING")]


def test_files_left_by_an_earlier_catalog_stay(spark):
    t = _name("left")
    wh.create_table(_rows(spark, 3), t)
    folder = wh.table_location(spark, t)
    spark.sql(f"DROP TABLE {t}")
    assert wh.create_table(_rows(spark, 2, 7), t)
    assert sorted(r.x for r in spark.table(t).collect()) == [7, 8]
    assert spark.read.parquet(folder).count() == 3


def test_a_failure_after_the_write_keeps_the_old_rows(spark, monkeypatch):
    t = _name("late")
    wh.refresh_table(_rows(spark, 4), t)

    def broken(*args):
        raise RuntimeError("stopped before the table is repointed")

    monkeypatch.setattr(wh, "point_at", broken)
    with pytest.raises(RuntimeError):
        wh.refresh_table(_rows(spark, 2, 50), t)
    assert sorted(r.x for r in spark.table(t).collect()) == [0, 1, 2, 3]
    assert [r.tableName for r in spark.sql(f"SHOW TABLES IN sink_tests LIKE '*{t.split('_')[-1]}*'").collect()] \
        == [t.split(".")[1]]


def test_an_unreadable_feed_keeps_all_old_snapshots(spark):
    good = {"first_feed": _rows(spark, 3), "second_feed": _rows(spark, 3)}
    tables = loads.land_snapshots(good)
    broken = _rows(spark, 2).withColumn("y", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception):
        loads.land_snapshots({"first_feed": _rows(spark, 9), "second_feed": broken})
    assert [spark.table(t).count() for t in tables.values()] == [3, 3]


def test_a_failed_flight_load_keeps_both_tables(spark, odd_dir):
    feeds = loads.resolve_feeds(
        spark, {f: f"{odd_dir}/{f}.parquet" for f in ("flights_2021", "flights_2022", "airports")}
    )
    loads.load_flight_tables(feeds)
    before = [spark.table(t).count() for t in (wh.FLIGHTS_TABLE, wh.AIRPORTS_TABLE)]
    broken = feeds["flights_2022"].withColumn("pasajeros", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception):
        loads.load_flight_tables(feeds | {"flights_2022": broken, "airports": feeds["airports"].limit(1)})
    assert [spark.table(t).count() for t in (wh.FLIGHTS_TABLE, wh.AIRPORTS_TABLE)] == before


def test_emptied_tables_keep_their_columns_and_take_rows(spark):
    t = _name("emptied")
    wh.create_table(_rows(spark, 3), t)
    assert [tuple(r) for r in loads.empty_tables(spark, [t]).collect()] == [(t, 3, 0, 2)]
    wh.append_rows(_rows(spark, 2), t)
    assert spark.table(t).count() == 2
    with pytest.raises(Exception):
        loads.empty_tables(spark, ["sink_tests.no_such_table"])


def test_landing_replaces_snapshot_and_keeps_it_on_missing_delivery(spark, odd_dir, small_dir, tmp_path):
    feed = "airports"
    first = loads.land_snapshots(loads.resolve_feeds(spark, {feed: f"{odd_dir}/{feed}.parquet"}))
    odd_rows = spark.read.parquet(f"{odd_dir}/{feed}.parquet").count()
    assert spark.table(first[feed]).count() == odd_rows
    loads.land_snapshots(loads.resolve_feeds(spark, {feed: f"{small_dir}/{feed}.parquet"}))
    small_rows = spark.read.parquet(f"{small_dir}/{feed}.parquet").count()
    assert spark.table(first[feed]).count() == small_rows != odd_rows
    with pytest.raises(Exception):
        loads.land_snapshots(loads.resolve_feeds(spark, {feed: str(tmp_path / "gone.parquet")}))
    assert spark.table(first[feed]).count() == small_rows
