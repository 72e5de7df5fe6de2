"""Key splits and checked casts."""

import pytest

from windlass.operators.projections import (
    cast_double,
    cast_timestamp,
    first_rows,
    project_columns,
    split_by_key,
)


@pytest.fixture()
def lines(spark):
    # Made-up lines with a padded code, a lower-case code and broken fields.
    return spark.createDataFrame(
        [("1", "AB1234", "0.5", "1704067200000"), ("2", "AB1234 ", "abc", "bad"),
         ("3", "ab1234", " ", None), ("4", None, "1e-3", "2024-01-01 00:00:00")],
        "id string, pid string, x string, time string",
    )


def test_split_by_key_exact(spark, lines):
    assert [r.id for r in split_by_key(lines, "pid", ["AB1234", "AB1234"]).collect()] == ["1"]
    assert split_by_key(lines, "pid", []).count() == 0


def test_project_columns_order(lines):
    assert project_columns(lines, ["x", "id"]).columns == ["x", "id"]


def test_lenient_casts(lines):
    got = cast_timestamp(cast_double(lines, ["x"]), "time").orderBy("id").collect()
    assert [r.x for r in got] == [0.5, None, None, 1e-3]
    assert [r.time is None for r in got] == [False, True, True, False]


def test_strict_cast_fails_on_bad_text(lines):
    with pytest.raises(Exception, match="unreadable x"):
        cast_double(lines, ["x"], strict=True).collect()
    ok = lines.where("id IN ('1', '3', '4')")
    assert cast_double(ok, ["x"], strict=True).count() == 3


def test_first_rows_in_order(lines):
    assert [r.id for r in first_rows(lines, 2, ["id"]).collect()] == ["1", "2"]
    assert first_rows(lines, 10, ["id"]).count() == 4
