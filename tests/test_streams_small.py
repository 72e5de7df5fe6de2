"""Magnitude streams and exports on small made-up lines, and jobs without SQL."""

import glob
import math
import os

import pytest

from tests.conftest import data_root
from windlass.plans import accel, rate

# Made-up export lines, including a padded code, a lower-case code, a missing
# code and broken fields.
LINES = [
    ("1704067200000", "A", "3", "4", "12"),
    ("1704067200025", "AB1234 ", "-1", "-2", "2"),
    ("1704067200050", "ab1234", "0", "0", "0"),
    ("1704067200075", None, "", "1", "1"),
    (" 2024-01-01 00:00:00.5 ", "B", "abc", "1", "1"),
    ("bad", "A", " 2", "3 ", "6"),
    ("1704067200150", "A", "1", "1", None),
]
EXPECTED_MAGS = {("A", 13.0), ("AB1234 ", 3.0), ("ab1234", 0.0), (None, None), ("B", None),
                 ("A", 7.0), ("A", None)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return f"{data_root()}/{request.param}"


def test_quantiles_within_rank_error(spark, root):
    got = {r.pid: r for r in accel.magnitude_quantiles_approx(spark, root).collect()}
    mags = {}
    for r in accel.magnitude_batch(spark, root).where("pid IS NOT NULL AND mag IS NOT NULL").collect():
        mags.setdefault(r.pid, []).append(r.mag)
    assert set(got) == set(mags)
    for pid, values in mags.items():
        values.sort()
        n = len(values)
        assert got[pid].readings == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact = math.ceil(q * n)
            v = getattr(got[pid], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_pids_per_minute_within_five_percent(spark, root):
    got = {r.window_start: r for r in accel.distinct_pids_per_minute_approx(spark, root).collect()}
    exact = {}
    for r in accel.magnitude_batch(spark, root).where("pid IS NOT NULL AND time IS NOT NULL").collect():
        start = r.time.replace(second=0, microsecond=0)
        exact.setdefault(start, []).append(r.pid)
    assert set(got) == set(exact)
    for start, pids in exact.items():
        assert got[start].lines == len(pids)
        true = len(set(pids))
        assert got[start].approx_pids >= 1 and abs(got[start].approx_pids - true) <= 0.05 * true


def test_restarts_do_not_change_the_update_log(spark, small_root):
    one, three = (sorted(map(tuple, rate.streamed_update_log(spark, small_root, runs=n).collect())) for n in (1, 3))
    assert one and one == three


def test_no_ticks_give_an_empty_log(spark, small_root, scratch_dir):
    spark.read.parquet(f"{small_root}/rate_ticks.parquet").limit(0).write.parquet(f"{scratch_dir}/rate_ticks.parquet")
    for job in (rate.tumbling_sum_job, rate.window_latest_totals, rate.update_log_revisions):
        assert job(spark, scratch_dir).count() == 0


def _most_tasks(spark, run_ids):
    """Tasks of the largest stage that the streams ran, the listing of their files included."""
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for r in run_ids for j in tracker.getJobIdsForGroup(str(r))]
    return max(tracker.getStageInfo(s).numTasks for j in jobs for s in j.stageIds if tracker.getStageInfo(s))
