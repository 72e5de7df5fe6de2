"""Real Structured Streaming runs of the windowed sums, fed batch by batch."""

import math
import os
import random
import time
import datetime as dt

from pyspark.sql import functions as F

from tests.windows_fixtures import BASE, LATE_BATCHES, SCHEMA, at, late_rows
from tests.update_log import windowed_update_log
from windlass.operators.microbatch import assign_delivery_batches
from windlass.streaming.replay import feed_batches, replay_session_settings
from windlass.streaming.windowed_sum import (
    export_memory_log,
    live_window_sums,
    read_changelog,
    read_latest_totals,
    start_changelog,
    start_memory_log,
    windowed_sums,
    write_changelog_batch,
)


def _batches(spark, rows_by_batch):
    return [spark.createDataFrame(rows, SCHEMA) for rows in rows_by_batch]


def _split(rows):
    by = {}
    for r in rows:
        by.setdefault(r[2], []).append(r)
    return [by[k] for k in sorted(by)]


def _replay_memory(spark, scratch, rows_by_batch, slide=None, name="replay_log"):
    replay_session_settings(spark)
    watched = f"{scratch}/in"
    os.makedirs(watched)
    src = spark.readStream.schema(SCHEMA).parquet(watched)
    q = start_memory_log(windowed_sums(src, slide=slide), name, checkpoint=f"{scratch}/ck")
    try:
        feed_batches(q, _batches(spark, rows_by_batch), watched)
        progress = [p["batchId"] for p in q.recentProgress if p["numInputRows"] > 0]
    finally:
        q.stop()
    out = spark.sql(f"SELECT window.start AS s, total FROM {name}").collect()
    return sorted((r.s, r.total) for r in out), progress


def test_stream_late_rows(spark, scratch_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got, batches = _replay_memory(spark, scratch_dir, _split(late_rows()))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert len(got) == 8
    assert batches == [0, 1, 2, 3]
    final = {}
    for s, t in got:
        final[s] = max(final.get(s, t), t)
    assert final == {at(0): 43, at(30): 4, at(60): 336, at(90): 512}


def test_memory_log_json_export(spark, scratch_dir):
    _replay_memory(spark, scratch_dir, _split(late_rows()), name="replay_export")
    export_memory_log(spark, "replay_export", f"{scratch_dir}/json")
    assert len([f for f in os.listdir(f"{scratch_dir}/json") if f.startswith("part-")]) == 1
    back = spark.read.schema("window struct<start: timestamp, end: timestamp>, total bigint").json(
        f"{scratch_dir}/json"
    )
    got = sorted((r.window.start, r.window.end, r.total) for r in back.collect())
    assert len(got) == 8 and got[-1] == (at(90), at(120), 512)


def test_stream_sliding_late_rows(spark, scratch_dir):
    got, _ = _replay_memory(spark, scratch_dir, _split(late_rows()), "15 seconds", "replay_sliding")
    final = {}
    for s, t in got:
        final[s] = max(final.get(s, t), t)
    assert final == {at(-15): 9, at(0): 43, at(15): 6, at(30): 4, at(45): 336,
                     at(60): 336, at(75): 512, at(90): 512}


def _random_feed(seed=11, batches=8):
    """Made-up ticks every 2 s, with some late and some repeated deliveries."""
    rnd = random.Random(seed)
    rows, value = [], 0
    for b in range(batches):
        delivered = BASE + dt.timedelta(seconds=20 * b + 19)
        for k in range(10):
            ts = BASE + dt.timedelta(seconds=20 * b + 2 * k)
            if rnd.random() < 0.15:
                ts -= dt.timedelta(seconds=rnd.choice([8, 25, 70]))
            rows.append((value, ts, delivered))
            if rnd.random() < 0.1:
                rows.append((value, ts, delivered))
            value += 1
    return rows


def test_stream_log_equals_model(spark, scratch_dir):
    rows = _random_feed()
    watched, log_path = f"{scratch_dir}/in", f"{scratch_dir}/log"
    replay_session_settings(spark)
    os.makedirs(watched)
    src = spark.readStream.schema(SCHEMA).parquet(watched)
    q = start_changelog(windowed_sums(src), log_path, f"{scratch_dir}/ck")
    try:
        feed_batches(q, _batches(spark, _split(rows)), watched)
    finally:
        q.stop()
    streamed = sorted(tuple(r) for r in read_changelog(spark, log_path).collect())
    model = windowed_update_log(
        assign_delivery_batches(spark.createDataFrame(rows, SCHEMA)),
        event="timestamp", value="value", size="30 seconds",
    ).select("window_start", "window_end", "batch_id", "total")
    assert streamed == sorted(tuple(r) for r in model.collect())
    latest = {r.window_start: r.total for r in read_latest_totals(spark, log_path).collect()}
    final = {}
    for r in model.collect():
        if r.batch_id >= final.get(r.window_start, (-1, 0))[0]:
            final[r.window_start] = (r.batch_id, r.total)
    assert latest == {k: v[1] for k, v in final.items()}


def test_changelog_survives_restart(spark, scratch_dir):
    rows = _split(late_rows())
    watched, log_path, ck = f"{scratch_dir}/in", f"{scratch_dir}/log", f"{scratch_dir}/ck"
    replay_session_settings(spark)
    os.makedirs(watched)
    for part in (rows[:2], rows[2:]):
        src = spark.readStream.schema(SCHEMA).parquet(watched)
        q = start_changelog(windowed_sums(src), log_path, ck)
        try:
            feed_batches(q, _batches(spark, part), watched)
        finally:
            q.stop()
    latest = {r.window_start: r.total for r in read_latest_totals(spark, log_path).collect()}
    assert latest == {at(0): 43, at(30): 4, at(60): 336, at(90): 512}


def test_live_rate_cadence(spark):
    q = live_window_sums(spark, "live_sums", rows_per_second=20, trigger_interval="1 second")
    deadline = time.monotonic() + 90
    try:
        # The rate source never runs dry, so wait for two triggers that read rows.
        while sum(1 for p in q.recentProgress if p["numInputRows"] > 0) < 2:
            assert time.monotonic() < deadline, "no progress from the live stream"
            assert q.exception() is None
            time.sleep(0.5)
    finally:
        q.stop()
    rows = spark.sql("SELECT window.start AS s, total FROM live_sums").collect()
    assert rows and all(r.total >= 0 for r in rows)


def test_keyed_stream_matches_changelog_model(spark, scratch_dir):
    """Per-participant window stream, fed 500 lines per batch, equals the batch model."""
    from windlass.operators.readings import with_typed_fields
    from windlass.plans import accel
    from tests.conftest import data_root

    lines = spark.read.parquet(f"{data_root()}/sf0.001/accel_readings.parquet").where("line_no < 3000")
    root = f"{scratch_dir}/tables"
    lines.write.parquet(f"{root}/accel_readings.parquet")
    lines = spark.read.parquet(f"{root}/accel_readings.parquet")
    ordered = [r.line_no for r in lines.select("line_no").orderBy("line_no").collect()]
    bounds = [ordered[i] for i in range(0, len(ordered), 500)] + [ordered[-1] + 1]

    replay_session_settings(spark)
    watched, log_path = f"{scratch_dir}/in", f"{scratch_dir}/log"
    os.makedirs(watched)
    raw = spark.readStream.schema(lines.schema).parquet(watched)
    typed = with_typed_fields(raw).where("pid IS NOT NULL AND event_time IS NOT NULL AND mag IS NOT NULL")
    agg = windowed_sums(typed, time="event_time", value="mag", keys=("pid",), count_name="readings")
    q = start_changelog(agg, log_path, f"{scratch_dir}/ck")
    try:
        batches = [lines.where((F.col("line_no") >= lo) & (F.col("line_no") < hi))
                   for lo, hi in zip(bounds, bounds[1:])]
        feed_batches(q, batches, watched)
    finally:
        q.stop()
    streamed = {
        (r.pid, r.window_start, r.batch_id): (r.readings, r.total)
        for r in read_changelog(spark, log_path).collect()
    }
    model = {
        (r.pid, r.window_start, r.batch_id): (r.readings, r.sum_mag)
        for r in accel.magnitude_window_changelog(spark, root).collect()
    }
    assert streamed.keys() == model.keys()
    for k, (n, s) in model.items():
        assert streamed[k][0] == n and math.isclose(streamed[k][1], s, rel_tol=1e-12)


def test_retried_batch_leaves_changelog_unchanged(spark, scratch_dir):
    rows = [((at(0), at(30)), 3), ((at(30), at(60)), 4)]
    batch = spark.createDataFrame(rows, "window struct<start: timestamp, end: timestamp>, total bigint")
    later = spark.createDataFrame([((at(0), at(30)), 11)], batch.schema)
    path = f"{scratch_dir}/log"
    write_changelog_batch(batch, 0, path)
    write_changelog_batch(later, 1, path)
    write_changelog_batch(batch, 0, path)
    got = sorted((r.batch_id, r.window_start, r.total) for r in read_changelog(spark, path).collect())
    assert got == [(0, at(0), 3), (0, at(30), 4), (1, at(0), 11)]
    latest = {r.window_start: r.total for r in read_latest_totals(spark, path).collect()}
    assert latest == {at(0): 11, at(30): 4}
