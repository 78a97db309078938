"""Scalar conversions on edge-case text, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedworks.functions import (
    dms_to_degrees,
    haversine_km,
    parse_date,
    parse_time,
    scale_to_int,
    to_float,
    to_int,
    zero_if_missing,
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_date(spark, ansi):
    values = ["01/02/2021", "29/02/2024", "31/02/2021", "1/2/2021", "01/02/21",
              "2021-02-01", "00/00/0000", "sin fecha", "", None]
    expected = [dt.date(2021, 2, 1), dt.date(2024, 2, 29)] + [None] * 8
    assert _apply(spark, values, parse_date) == expected


def test_parse_time(spark, ansi):
    values = ["09:05", "00:00", "23:59", "9:05", "24:00", "12:60", "09:05:30", "xx", None]
    expected = ["09:05", "00:00", "23:59"] + [None] * 6
    assert _apply(spark, values, parse_time) == expected


def test_to_int(spark, ansi):
    values = ["12", " 12 ", "007", "12.7", "-12.7", ".5", "+3", "5.", "1e2", "1,234",
              "2147483648", "2147483647", "-2147483648", "n/a", "$45", "", ".", None]
    expected = [12, 12, 7, 12, -12, 0, 3, 5, None, None, None, 2147483647, -2147483648,
                None, None, None, None, None]
    assert _apply(spark, values, to_int) == expected


def test_scale_to_int_truncates_in_binary(spark, ansi):
    values = ["5.0", "4.92", "4.35", "4.89", "-4.35", "5", "n/a", "4,9", "NaN", "1e12", None]
    expected = [500, 492, 434, 488, -434, 500, None, None, None, None, None]
    assert _apply(spark, values, lambda c: scale_to_int(c, 100)) == expected


def test_float_then_zero_fill(spark, ansi):
    values = ["2.25", "-3", "1e2", " 7.5 ", "1,5", "NaN", "lejos", "", None]
    got = _apply(spark, values, lambda c: zero_if_missing(to_float(c), "float"))
    assert got == [2.25, -3.0, 100.0, 7.5, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_float_keeps_nan_without_fill(spark, ansi):
    got = _apply(spark, ["NaN", "1,5", None], to_float)
    assert got[0] != got[0] and got[1:] == [None, None]


def test_dms_parsing(spark):
    df = spark.createDataFrame(
        [("34°33'12\" S  58°24'57\" W",), ("58°24'57\" W 34°33'12\" N",), ("34°S 58°W",), (None,)],
        "v string",
    )
    lat, lon = dms_to_degrees(F.col("v"))
    rows = df.select(lat.alias("lat"), lon.alias("lon")).collect()
    assert rows[0]["lat"] == pytest.approx(-(34 + 33 / 60 + 12 / 3600))
    assert rows[0]["lon"] == pytest.approx(-(58 + 24 / 60 + 57 / 3600))
    assert rows[1]["lat"] == pytest.approx(34 + 33 / 60 + 12 / 3600)
    assert rows[1]["lon"] == pytest.approx(-(58 + 24 / 60 + 57 / 3600))
    assert rows[2]["lat"] is None and rows[3]["lon"] is None


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(6371.0 * 3.141592653589793 / 180, rel=1e-9)
    assert got[1] == pytest.approx(0.0)
