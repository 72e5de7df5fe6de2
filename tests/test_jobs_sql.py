"""Every job whose result is stated in SQL, compared with that statement on DuckDB.

Runs on the smallest scale and on the small table copy that carries nulls,
repeated rows and repeated keys.
"""

import pytest

from tests.conftest import data_root
from tests.oracle import assert_matches
from windlass.plans import accel, feeds, movement, rate

BATCH_JOBS = [
    (rate.tumbling_window_sums, rate.TUMBLING_WINDOW_SUMS_SQL),
    (rate.sliding_window_sums, rate.SLIDING_WINDOW_SUMS_SQL),
    (rate.replayed_ticks, rate.REPLAYED_TICKS_SQL),
    (rate.trigger_batches, rate.TRIGGER_BATCHES_SQL),
    (rate.watermark_dropped_rows, rate.WATERMARK_DROPPED_ROWS_SQL),
    (rate.window_late_counts, rate.WINDOW_LATE_COUNTS_SQL),
    (rate.window_latest_totals, rate.WINDOW_LATEST_TOTALS_SQL),
    (rate.sliding_latest_totals, rate.SLIDING_LATEST_TOTALS_SQL),
    (rate.tumbling_sum_job, rate.TUMBLING_UPDATE_LOG_SQL),
    (rate.sliding_sum_job, rate.SLIDING_UPDATE_LOG_SQL),
    (rate.window_log_json_roundtrip, rate.TUMBLING_UPDATE_LOG_SQL),
    (accel.parse_time, accel.PARSE_TIME_SQL),
    (accel.cast_axes, accel.CAST_AXES_SQL),
    (accel.magnitude_batch, accel.MAGNITUDE_BATCH_SQL),
    (accel.distinct_pids, accel.DISTINCT_PIDS_SQL),
    (accel.profile, accel.PROFILE_SQL),
    (accel.preview_rows, accel.PREVIEW_ROWS_SQL),
    (accel.axis_sums_by_pid, accel.AXIS_SUMS_BY_PID_SQL),
    (accel.bad_field_counts_by_pid, accel.BAD_FIELD_COUNTS_BY_PID_SQL),
    (accel.time_encoding_mix, accel.TIME_ENCODING_MIX_SQL),
    (accel.repeated_lines, accel.REPEATED_LINES_SQL),
    (accel.late_lines, accel.LATE_LINES_SQL),
    (accel.event_time_range_by_pid, accel.EVENT_TIME_RANGE_BY_PID_SQL),
    (accel.validation_quarantine, accel.VALIDATION_QUARANTINE_SQL),
    (accel.chunk_numbers, accel.CHUNK_NUMBERS_SQL),
    (accel.hot_share, accel.HOT_SHARE_SQL),
    (accel.magnitude_tumbling_stats, accel.MAGNITUDE_TUMBLING_STATS_SQL),
    (accel.magnitude_sliding_stats, accel.MAGNITUDE_SLIDING_STATS_SQL),
    (accel.sample_rate_check, accel.SAMPLE_RATE_CHECK_SQL),
    (accel.magnitude_window_changelog, accel.MAGNITUDE_WINDOW_CHANGELOG_SQL),
    (accel.window_latest_stats, accel.WINDOW_LATEST_STATS_SQL),
    (accel.recording_sessions, accel.RECORDING_SESSIONS_SQL),
    (movement.magnitude_outliers, movement.MAGNITUDE_OUTLIERS_SQL),
    (movement.shared_movements, movement.SHARED_MOVEMENTS_SQL),
    (movement.step_cadence, movement.STEP_CADENCE_SQL),
    (movement.common_rate, movement.COMMON_RATE_SQL),
    (feeds.split_by_plan, feeds.SPLIT_BY_PLAN_SQL),
    (feeds.common_chunk_count, feeds.COMMON_CHUNK_COUNT_SQL),
    (feeds.member_status, feeds.MEMBER_STATUS_SQL),
    (feeds.feed_staging_job, feeds.FEED_STAGING_SQL),
]


def _id(pair):
    return pair[0].__name__


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", BATCH_JOBS, ids=_id)
def test_batch_job_matches_sql(spark, scale, job):
    root = f"{data_root()}/{scale}"
    fn, sql = job
    assert_matches(fn(spark, root), root, sql)
