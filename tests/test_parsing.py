"""Text parsing of accelerometer fields, including malformed lines."""

import datetime as dt
import math

from pyspark.sql import functions as F

from windlass.functions.parsing import axis_value, event_time, time_encoding, vector_magnitude


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first().v


def test_time_forms(spark):
    utc = dt.timezone.utc
    cases = {
        "1714802703946": dt.datetime(2024, 5, 4, 6, 5, 3, 946000),
        " 0 ": dt.datetime(1970, 1, 1),
        "2024-05-04 15:13:59.140": dt.datetime(2024, 5, 4, 15, 13, 59, 140000),
        "2024-05-04 15:13:59": dt.datetime(2024, 5, 4, 15, 13, 59),
        "2024-05-04 15:13:59.123456": dt.datetime(2024, 5, 4, 15, 13, 59, 123456),
        "2024-02-30 00:00:00": None,
        "2024-05-04T15:13:59": None,
        "NaT": None,
        "17148o2400123": None,
        "": None,
        None: None,
    }
    for text, want in cases.items():
        got = _one(spark, lambda c: F.unix_micros(event_time(c)), text)
        expected = None if want is None else int(want.replace(tzinfo=utc).timestamp() * 1_000_000)
        assert got == expected, text


def test_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, lambda c: F.unix_micros(event_time(c)), "2024-05-04 00:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1714780800_000000


def test_axis_forms(spark):
    cases = {
        "-0.5": -0.5, ".25": 0.25, "1.5e-05": 1.5e-05, " 0.3 ": 0.3, "+2": 2.0, "1.": 1.0,
        "1.2.3": None, "+-0.5": None, "abc": None, "NaN": None, "inf": None, "-Infinity": None,
        "1e999": None, "": None, " ": None, None: None,
    }
    for text, want in cases.items():
        assert _one(spark, axis_value, text) == want, text


def test_time_encoding(spark):
    cases = {"1714802703946": "epoch_ms", "0": "zero", "000": "zero",
             "2024-05-04 06:00:00.5": "datetime_text", "": "other", "ERR": "other", None: "missing"}
    for text, want in cases.items():
        assert _one(spark, time_encoding, text) == want, text


def test_malformed_lines(spark):
    # Made-up export lines: two good readers A and B, with broken fields.
    rows = [
        ("1704067200000", "A", "3", "4", "12"),
        ("1704067200025", "A", "-1", "-2", "2"),
        ("1704067200050", "B", "0", "0", "0"),
        ("1704067200075", "B", "", "1", "1"),
        ("1704067200100", "B", "abc", "1", "1"),
        ("bad", "A", "2", "3", "6"),
        ("1704067200150", "A", "1", "1", None),
    ]
    df = spark.createDataFrame(rows, "time string, pid string, x string, y string, z string")
    out = df.select(
        event_time("time").alias("t"),
        vector_magnitude(axis_value("x"), axis_value("y"), axis_value("z")).alias("mag"),
    ).collect()
    assert [r.mag for r in out] == [13.0, 3.0, 0.0, None, None, 7.0, None]
    assert out[5].t is None and out[0].t == dt.datetime(2024, 1, 1)


def test_magnitude_laws(spark):
    rows = [(0.3, -1.2, 2.5), (-7.0, 0.0, 1e-3), (1e150, 1e150, 0.0)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = df.select(
        vector_magnitude("x", "y", "z").alias("a"),
        vector_magnitude(-F.col("z"), "x", -F.col("y")).alias("b"),
    ).collect()
    for (x, y, z), r in zip(rows, got):
        assert r.a >= 0
        assert math.isclose(r.a, r.b, rel_tol=1e-15)
