"""Laws the jobs must keep, checked on the small tables."""

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.update_log import windowed_update_log
from windlass.operators.microbatch import assign_delivery_batches
from windlass.plans import accel, rate


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return f"{data_root()}/{request.param}"


def _value_sum(spark, root):
    return spark.read.parquet(f"{root}/rate_ticks.parquet").agg(F.sum("value")).first()[0]


def test_window_totals_add_up(spark, root):
    total = _value_sum(spark, root)
    assert rate.tumbling_window_sums(spark, root).agg(F.sum("total")).first()[0] == total
    assert rate.sliding_window_sums(spark, root).agg(F.sum("total")).first()[0] == 2 * total


def test_arrived_is_kept_plus_dropped(spark, root):
    rows = rate.window_late_counts(spark, root).collect()
    assert all(r.arrived == r.kept + r.dropped for r in rows)
    dropped = rate.watermark_dropped_rows(spark, root).count()
    assert sum(r.dropped for r in rows) == dropped


def test_watermark_never_decreases(spark, root):
    marks = [r.watermark for r in rate.trigger_batches(spark, root).orderBy("batch_id").collect()]
    assert all(a <= b for a, b in zip(marks, marks[1:]))


def test_shares_add_up_to_one(spark, root):
    shares = [r.share for r in accel.hot_share(spark, root).collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-12)


def test_in_order_delivery_drops_nothing(spark, root):
    ticks = spark.read.parquet(f"{root}/rate_ticks.parquet").withColumn("delivered_at", F.col("timestamp"))
    log = windowed_update_log(
        assign_delivery_batches(ticks), event="timestamp", value="value", size="30 seconds"
    )
    latest = {
        r.window_start: r.total
        for r in log.groupBy("window_start").agg(F.max_by("total", "batch_id").alias("total")).collect()
    }
    batch = (
        ticks.groupBy(F.window("timestamp", "30 seconds").start.alias("s"))
        .agg(F.sum("value").alias("t"))
        .collect()
    )
    assert latest == {r.s: r.t for r in batch}


def test_sessions_stitch_across_hours(spark, scratch_dir):
    # Made-up readings of one participant around 01:00, with a 17 s pause.
    times = ["2024-01-01 00:59:50", "2024-01-01 00:59:55", "2024-01-01 01:00:03",
             "2024-01-01 01:00:20", "2024-01-01 01:00:21"]
    rows = [(i, t, "A", "1", "0", "0") for i, t in enumerate(times)] + [(9, "bad", "A", "1", "0", "0")]
    df = spark.createDataFrame(rows, "line_no bigint, time string, pid string, x string, y string, z string")
    df.write.parquet(f"{scratch_dir}/accel_readings.parquet")
    got = sorted((r.readings, r.duration_s) for r in accel.recording_sessions(spark, scratch_dir).collect())
    assert got == [(2, 1.0), (3, 13.0)]
