"""Recurring movements against a comparison of every two stretches."""

import numpy as np
import pytest

from tests.conftest import data_root
from windlass.operators.recurrence import meetings, nearest_stretches
from windlass.plans.movement import readings, recurring_movements


def _nearest_by_brute_force(values: dict[int, float]) -> dict[int, tuple[float, dict[int, float]]]:
    """Per first slot: the least distance, and the distance to every stretch apart from it."""
    found = {}
    for slot in values:
        part = [values.get(slot + i) for i in range(50)]
        if None not in part and max(part) - min(part) > 1e-9:
            found[slot] = (np.array(part) - np.mean(part)) / np.std(part)
    result = {}
    for slot, shape in found.items():
        apart = {s: float(np.sqrt(((shape - o) ** 2).sum())) for s, o in found.items() if abs(s - slot) >= 50}
        if apart:
            result[slot] = min(apart.values()), apart
    return result


def _check(rows: list[tuple[str, int, int, float]], series: dict[str, dict[int, float]]) -> int:
    want = {(pid, s): x for pid, values in series.items() for s, x in _nearest_by_brute_force(values).items()}
    assert len(rows) == len(want) and {r[:2] for r in rows} == want.keys()
    for pid, start, match, distance in rows:
        least, apart = want[pid, start]
        assert abs(distance - least) < 1e-4 and abs(apart[match] - least) < 1e-4
    return len(rows)


def test_stretches_match_across_blocks(spark):
    rng = np.random.default_rng(5)
    gesture = rng.normal(size=60)
    # Made-up recordings: A repeats a gesture, pauses and lies still; B is just too short for a match.
    a = dict(enumerate(rng.normal(size=400), -130))
    a |= {s + i: g for s, scale in ((-100, 1), (150, 3)) for i, g in enumerate(scale * gesture + scale)}
    a |= {i: 1.0 for i in range(40, 110)} | {5_000_000 + i: float(v) for i, v in enumerate(rng.normal(size=70))}
    del a[20]
    series = {"A": a, "B": dict(enumerate(rng.normal(size=99))), "C": dict(enumerate(rng.normal(size=100)))}
    df = spark.createDataFrame([(p, s, float(v)) for p, x in series.items() for s, v in x.items()], "pid string, slot long, value double")
    rows = [tuple(r) for r in nearest_stretches(df, block=64).collect()]
    assert _check(rows, series) > 200
    by_start = {r[:2]: r[2:] for r in rows}
    assert by_start["A", -100][0] == 150 and by_start["A", -100][1] < 1e-6
    assert ("B", 0) not in by_start and by_start["C", 0][0] == 50


def test_matches_are_exact_where_many_are_alike(spark):
    rng = np.random.default_rng(6)
    wave = np.sin(np.arange(700) * 2 * np.pi / 7)
    # Made-up recordings: a steady rise, a steady rhythm, and a rhythm that single precision can't tell apart.
    series = {"A": np.arange(300.0), "B": wave[:400], "C": wave + 1e-4 * rng.normal(size=700)}
    series = {p: dict(enumerate(x.tolist())) for p, x in series.items()}
    df = spark.createDataFrame([(p, s, v) for p, x in series.items() for s, v in x.items()], "pid string, slot long, value double")
    assert _check([tuple(r) for r in nearest_stretches(df, block=64, bundle=2).collect()], series) > 1000


def test_short_parts_of_a_recording_are_compared_together(spark):
    # Made-up blocks: A recorded 60 values at a time with long pauses, B without a pause.
    rows = [("A", 100 * i, 60) for i in range(50)] + [("B", i, 1000) for i in range(12)]
    groups = meetings(spark.createDataFrame(rows, "pid string, slice long, size long"), 4000).groupBy("pid", "one", "two").count().collect()
    assert {tuple(r) for r in groups if r.pid == "A"} == {("A", 0, 0, 50)}
    assert {tuple(r) for r in groups if r.pid == "B"} == {("B", a, b, 4 if a == b else 8) for a in range(3) for b in range(a, 3)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recurring_movements_of_a_recording(spark, scale):
    root = f"{data_root()}/{scale}"
    sums: dict[str, dict[int, list[float]]] = {}
    for r in readings(spark.read.parquet(f"{root}/accel_readings.parquet")).collect():
        sums.setdefault(r.pid, {}).setdefault(r.micros // 100_000, []).append(r.mag)
    series = {pid: {s: float(np.mean(v)) for s, v in slots.items()} for pid, slots in sums.items()}
    rows = recurring_movements(spark, root).selectExpr(
        "pid", "unix_micros(start_time) div 100000 AS a", "unix_micros(match_time) div 100000 AS b", "distance"
    ).collect()
    _check([tuple(r) for r in rows], series)


def test_no_readings_give_no_stretches(spark):
    assert nearest_stretches(spark.createDataFrame([], "pid string, slot long, value double")).count() == 0
