"""Phases of steady level against comparing every possible cut."""

import numpy as np
import pytest

from tests.conftest import data_root
from windlass.operators.phases import phase_starts
from windlass.plans.movement import activity_phases, readings


def cost_of(values, starts):
    values = np.asarray(values, float)
    price = np.mean(np.diff(values) ** 2) * np.log(len(values)) if len(values) > 1 else 0
    return sum(((p - p.mean()) ** 2).sum() + price for p in np.split(values, starts[1:]))


def least_cost(values):
    """The cost of the best cut, from the best cuts of all prefixes."""
    values = np.asarray(values, float)
    price = np.mean(np.diff(values) ** 2) * np.log(len(values)) if len(values) > 1 else 0
    best = [0.0]
    for end in range(1, len(values) + 1):
        best.append(min(best[a] + values[a:end].var() * (end - a) for a in range(end)) + price)
    return best[-1]


def test_no_cut_is_cheaper():
    rng = np.random.default_rng(6)
    for n in (1, 2, 3, 5, 17, 60, 150):
        for _ in range(6):
            levels = np.repeat(rng.integers(0, 4, n), rng.integers(1, 30, n))[:n]
            values = levels + rng.normal(size=n) * rng.choice([0, 0.1, 1])
            assert abs(cost_of(values, phase_starts(values)) - least_cost(values)) < 1e-7


def test_levels_give_back_their_changes():
    values = np.concatenate([np.full(40, 0.1), np.full(25, 0.9), np.full(70, 0.4)])
    assert phase_starts(values + np.tile([0.01, -0.01], 68)[:135]).tolist() == [0, 40, 65]
    assert phase_starts(np.full(50, 0.3)).tolist() == [0] and len(phase_starts(np.zeros(0))) == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_phases_of_recordings(spark, scale):
    root = f"{data_root()}/{scale}"
    mags = {}
    for r in readings(spark.read.parquet(f"{root}/accel_readings.parquet")).collect():
        mags.setdefault(r.pid, {}).setdefault(r.micros // 1_000_000, []).append(r.mag)
    found = {}
    rows = activity_phases(spark, root).selectExpr("*", "unix_seconds(phase_start) AS a", "unix_seconds(phase_end) AS b").collect()
    for r in sorted(rows, key=lambda r: r.a):
        found.setdefault(r.pid, []).append(r)
    assert found.keys() == mags.keys()
    for pid, phases in found.items():
        seconds = sorted(mags[pid])
        values = np.array([np.std(mags[pid][s]) for s in seconds])
        starts = [seconds.index(p.a) for p in phases]
        assert starts[0] == 0
        for p, a, b in zip(phases, starts, [*starts[1:], len(seconds)]):
            assert (p.b, p.seconds) == (seconds[b - 1], b - a) and abs(p.level - values[a:b].mean()) < 1e-9
        assert abs(cost_of(values, np.array(starts)) - least_cost(values)) < 1e-7
