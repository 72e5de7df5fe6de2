"""Grouped sums, profiles and ranks."""

from windlass.operators.aggregates import (
    competition_rank,
    distinct_keys,
    profile_columns,
    sum_numeric_columns,
)


def test_sum_numeric_columns_skips_text(spark):
    df = spark.createDataFrame([("a", 1, 2.5, "x"), ("a", 2, None, "y"), ("b", 5, 1.0, None)],
                               "k string, n int, d double, s string")
    got = {r.k: (r.sum_n, r.sum_d) for r in sum_numeric_columns(df, "k").collect()}
    assert got == {"a": (3, 2.5), "b": (5, 1.0)}


def test_distinct_keys_exact_text(spark):
    df = spark.createDataFrame([("AB1234",), ("ab1234",), ("AB1234 ",), (None,), ("AB1234",)], "p string")
    assert sorted(r.p for r in distinct_keys(df, "p").collect()) == ["AB1234", "AB1234 ", "ab1234"]


def test_profile_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "id bigint, s string")
    got = [tuple(r) for r in profile_columns(df).orderBy("position").collect()]
    assert got == [("id", "bigint", 1, 3, 3), ("s", "string", 2, 3, 2)]


def test_competition_rank_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 5), ("d", 1), ("e", 9)], "k string, n bigint")
    got = {r.k: r["rank"] for r in competition_rank(df, "n").collect()}
    assert got == {"b": 1, "e": 1, "a": 3, "c": 3, "d": 5}
