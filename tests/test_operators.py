"""Generic operators on small hand-built frames, against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedworks.operators.ranking import first_n, rank_top_with_ties, rank_within
from feedworks.operators.relational import (
    any_of,
    append_all,
    as_view,
    distinct_rows,
    enrich,
    equals,
    excludes,
    fill_missing,
    keep,
    newest_first,
    present,
    project,
    rows_in_both,
)


def test_dotted_headers_and_rename(spark):
    df = spark.createDataFrame([("Bay B", "WA", "7")], "`location.city` string, `location.state` string, `owner.id` string")
    out = project(df, {"city": "location.city", "owner_id": F.col("`owner.id`").cast("int")})
    assert out.columns == ["city", "owner_id"] and tuple(out.first()) == ("Bay B", 7)
    assert project(df, ["location.state"]).columns == ["location.state"]


def test_three_valued_filters(spark):
    df = spark.createDataFrame([("TX", "USA"), ("tx", "USA"), (None, "USA"), ("WA", None), ("WA", "USA")],
                               "code string, country string")
    kept = keep(df, excludes("code", "TX"), equals("country", "USA"))
    assert sorted(r.code for r in kept.collect()) == ["WA", "tx"]
    assert df.where(any_of("code", ["TX", "WA"])).count() == 3
    assert df.where(present("code")).count() == 4


def test_fill_missing_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(None, float("nan")), (3, 1.5)], "a int, b double")
    rows = sorted(tuple(r) for r in fill_missing(df, ["a", "b"], 0).collect())
    assert rows == [(0, 0.0), (3, 1.5)]


def test_append_all_keeps_repeats_and_binds_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1)], "s string, n int")
    out = append_all(a, b, a)
    assert out.count() == 3 and out.distinct().count() == 1


def test_enrich_multiplies_on_repeated_keys_and_keeps_unmatched(spark):
    facts = spark.createDataFrame([("DD", 1), ("ZZ", 2), (None, 3)], "k string, v int")
    lookup = spark.createDataFrame([("DD", "one", "x"), ("DD", "two", "y")], "k string, name string, other string")
    out = enrich(facts, lookup, "k", ["name"])
    assert out.columns == ["k", "v", "name"]
    assert sorted((r.v, r.name) for r in out.collect()) == [(1, "one"), (1, "two"), (2, None), (3, None)]


def test_views_answer_sql(spark):
    as_view(spark.createDataFrame([(1,), (2,)], "n int"), "small_numbers")
    assert spark.sql("SELECT sum(n) AS s FROM small_numbers").first().s == 3


def test_distinct_and_rows_in_both_treat_null_as_equal(spark):
    a = spark.createDataFrame([(None, 1), (None, 1), ("x", 2)], "s string, n int")
    b = spark.createDataFrame([(None, 1), ("y", 2)], "s string, n int")
    assert distinct_rows(a).count() == 2
    assert [tuple(r) for r in rows_in_both(a, b).collect()] == [(None, 1)]


def test_newest_first_with_many_equal_dates(spark):
    rows = [(None,)] * 5 + [("2021-01-0%d" % (i % 9 + 1),) for i in range(200)]
    df = spark.createDataFrame(rows, "d string").select(F.to_date("d").alias("d"))
    got = [r.d for r in newest_first(df, "d").collect()]
    dated = [d for d in got if d is not None]
    assert got[-5:] == [None] * 5 and dated == sorted(dated, reverse=True)


def test_ranks_match_brute_force(spark):
    rng = random.Random(7)
    values = [(i, rng.randint(1, 6)) for i in range(300)]
    df = spark.createDataFrame(values, "id int, m int")

    def brute_rank(v):
        return 1 + sum(1 for _, w in values if w > v)

    got = {r.id: r.rank for r in rank_top_with_ties(df, "m", 20).collect()}
    want = {i: brute_rank(m) for i, m in values if brute_rank(m) <= 20}
    assert got == want

    top = [(r.rank, r.id) for r in first_n(df, [F.col("m").desc(), F.col("id").asc()], 5).collect()]
    want_top = sorted(values, key=lambda t: (-t[1], t[0]))[:5]
    assert [i for _, i in sorted(top)] == [i for i, _ in want_top]

    grouped = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("a", 1), ("b", 2)], "g string, m int")
    ranks = sorted((r.g, r.m, r.rank) for r in rank_within(grouped, ["g"], "m", 2).collect())
    assert ranks == [("a", 5, 1), ("a", 5, 1), ("b", 2, 1)]
