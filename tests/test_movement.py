"""Movement jobs against plain Python and on made-up values."""

import math

import numpy as np

import pytest

from tests.conftest import data_root
from windlass.operators import rollup
from windlass.plans.movement import gravity_split, magnitude_outliers, movement_types, quantile_rollup, readings, shared_movements, strengths, trailing_moments, usable_lines


def test_windows_fall_into_the_nearest_of_four_types(spark, small_root):
    rows = movement_types(spark, small_root).toPandas()
    assert not rows.duplicated(["pid", "window_start"]).any()
    spread = rows[["sd_x", "sd_y", "sd_z"]].to_numpy()
    scaled = spread / np.where(spread.std(axis=0) > 0, spread.std(axis=0), 1)
    kind = rows["movement_type"].to_numpy()
    means = np.array([scaled[kind == k].mean(axis=0) for k in range(4)])
    nearest = ((scaled[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == kind).mean() >= 0.99
    vigour = [spread[kind == k].sum(axis=1).mean() for k in range(4)]
    assert vigour == sorted(vigour)


def test_no_readings_give_no_types(spark, small_root, scratch_dir):
    spark.read.parquet(f"{small_root}/accel_readings.parquet").limit(0).write.parquet(f"{scratch_dir}/accel_readings.parquet")
    assert movement_types(spark, scratch_dir).count() == 0


def test_trailing_moments_equal_those_of_each_stretch():
    rng = np.random.default_rng(3)
    times = np.sort(rng.integers(0, 400, 300))
    values = rng.normal(size=300)
    values[40] = 1e7
    size, mean, deviation = trailing_moments(times, values, 50)
    for i, t in enumerate(times):
        before = values[(times >= t - 50) & (times < t)]
        assert size[i] == len(before)
        if len(before):
            assert np.allclose([mean[i], deviation[i]], [before.mean(), before.std()])
    assert len(trailing_moments(times[:0], values[:0], 50)[0]) == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gravity_follows_each_reading(spark, scale):
    root = f"{data_root()}/{scale}"
    by_time = {}
    for r in readings(spark.read.parquet(f"{root}/accel_readings.parquet")).collect():
        by_time.setdefault((r.pid, r.micros), []).append((r.x, r.y, r.z))
    want, before = {}, (None, 0, None)
    for (pid, micros), values in sorted(by_time.items()):
        value = np.mean(values, axis=0)
        steady = value
        if pid == before[0]:
            steady = before[2] + (1 - math.exp((before[1] - micros) / 1e6)) * (value - before[2])
        want[pid, micros] = (*steady, math.dist(value, steady))
        before = pid, micros, steady
    rows = gravity_split(spark, root).selectExpr("pid", "unix_micros(time) AS t", "gravity_x", "gravity_y", "gravity_z", "motion").collect()
    got = {(r.pid, r.t): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert max(np.abs(np.subtract(got[k], want[k])).max() for k in want) < 1e-9


def test_a_made_up_swing_gives_back_its_cadence():
    seconds = np.sort(np.random.default_rng(2).uniform(0, 30, 900))
    values = 1 + 0.2 * np.sin(2 * np.pi * 1.8 * seconds)
    found = strengths(np.tile(seconds, 2), np.append(values, np.ones(900)), np.array([0, 900]))
    assert found[0].argmax() + 15 == 54 and found[0].max() > 0.45 and np.isnan(found[1]).all()


def _within_rank_error(rows, lines):
    mags = {}
    for r in lines:
        for period, hours in (("hour", 1), ("day", 24)):
            mags.setdefault((r.pid, period, r.micros // 3_600_000_000 // hours * hours * 3600), []).append(r.mag)
    assert {(r.pid, r.period, r.start) for r in rows} == mags.keys()
    for r in rows:
        values = np.sort(mags[r.pid, r.period, r.start])
        assert r.readings == len(values)
        for name, q in rollup.QUANTILES.items():
            low, high = np.searchsorted(values, r[name], "left") + 1, np.searchsorted(values, r[name], "right")
            rank = math.ceil(round(q * len(values), 9))
            assert low <= high and low - 0.005 * len(values) <= rank <= high + 0.005 * len(values)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_of_hours_and_days(spark, scale):
    root = f"{data_root()}/{scale}"
    rows = quantile_rollup(spark, root).selectExpr("*", "unix_seconds(period_start) AS start").collect()
    _within_rank_error(rows, usable_lines(spark.read.parquet(f"{root}/accel_readings.parquet")).collect())


def test_portions_add_up_in_any_order(spark, scratch_dir):
    rng = np.random.default_rng(4)
    rows = [("A", int(h) * 3_600_000_000, float(v)) for h, v in zip(rng.integers(0, 720, 60_000), rng.normal(size=60_000))]
    df = spark.createDataFrame(rows, "pid string, micros long, mag double")
    for number, part in ((0, "mag > 1"), (1, "mag <= 0"), (1, "mag <= 0"), (2, "mag > 0 and mag <= 1")):
        rollup.add_portion(df.where(part), "mag", scratch_dir, number)
    month = rollup.merged_summaries(rollup.read_summaries(spark, scratch_dir, 2), "pid")
    row, values = rollup.quantiles(month).first(), np.sort([v for *_, v in rows])
    assert row.readings == len(values)
    for name, q in rollup.QUANTILES.items():
        assert abs(np.searchsorted(values, row[name]) / len(values) - q) < 0.005


def test_movements_are_shared_up_to_two_seconds_apart(spark, scratch_dir):
    # Made-up recordings: thirty nearly still readings, then one jolt each.
    jolts = {"A": 10_000, "B": 12_000, "C": 12_001, "D": 8_000, "E": 30_000}
    rows = [(pid, at - 3000 + 100 * i, 1 + i % 2 / 100) for pid, at in jolts.items() for i in range(30)]
    rows += [(pid, at, 5.0) for pid, at in jolts.items()]
    lines = [(i, str(1714802700000 + t), pid, str(x), "0", "0") for i, (pid, t, x) in enumerate(rows)]
    spark.createDataFrame(lines, "line_no long, time string, pid string, x string, y string, z string").write.parquet(
        f"{scratch_dir}/accel_readings.parquet"
    )
    got = sorted((r.pid, r.other_pid) for r in shared_movements(spark, scratch_dir).collect())
    assert got == [("A", "B"), ("A", "D"), ("B", "C")]


def test_outliers_shuffle_each_line_once(spark, small_root, capsys):
    magnitude_outliers(spark, small_root).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1
    # Repeats are looked for after the shuffle, so no task keeps the lines of a whole file.
    assert "Aggregate" not in plan[plan.index("Exchange "):]
