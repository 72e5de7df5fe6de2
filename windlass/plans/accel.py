"""Batch jobs over the raw accelerometer export.

``accel_readings`` keeps each export line as text: line_no (arrival order),
time, pid, x, y, z. These jobs type the fields, compute vector magnitudes,
profile the table, find repeated, late or malformed lines and summarise each
participant, so keyed streaming work downstream can be planned and checked.

Participant codes are compared exactly as stored: case and white space
distinguish them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlass.functions.parsing import time_encoding
from windlass.operators.aggregates import competition_rank, distinct_keys, profile_columns
from windlass.operators.joins import bounded_side, materialize
from windlass.operators.microbatch import kept_in_window, ordinal_batches
from windlass.operators.projections import first_rows
from windlass.operators.readings import reject_reason, with_typed_fields
from windlass.operators.sequence import max_of_earlier, number_within_key
from windlass.plans.reading_sql import TYPED_LINES_SQL, trim_sql
from windlass.session import conf_set, new_work_dir
from windlass.streaming.magnitude import run_to_completion
from windlass.streaming.windowed_sum import start_changelog
from windlass.sources.tables import read_table

CHUNK_LINES = 500
LATE_AFTER_MICROS = 5_000_000
WINDOW = "30 seconds"
SLIDE = "15 seconds"
# Rank error of the approximate quantiles: at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10_000
# Parts of the export for the totals of a stream that seldom runs.
LARGE_BATCHES = 16
CHANGELOG_SCHEMA = "pid string, window_start timestamp, batch_id bigint, readings bigint, sum_mag double"
# Longest pause, in seconds, inside one recording session.
SESSION_GAP_SECONDS = 10
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accel_readings")


def parse_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time of every line: epoch milliseconds or UTC date-time text."""
    return with_typed_fields(_lines(spark, root)).select("line_no", "event_time")


def cast_axes(spark: SparkSession, root: str) -> DataFrame:
    """x, y and z of every line as finite doubles, NULL when unreadable."""
    t = with_typed_fields(_lines(spark, root))
    return t.select(
        "line_no", F.col("x_num").alias("x"), F.col("y_num").alias("y"), F.col("z_num").alias("z")
    )


def magnitude_batch(spark: SparkSession, root: str) -> DataFrame:
    """Vector magnitude of every line, with its time and exact pid."""
    t = with_typed_fields(_lines(spark, root))
    return t.select("line_no", F.col("event_time").alias("time"), "pid", "mag")


def distinct_pids(spark: SparkSession, root: str) -> DataFrame:
    """The distinct non-null pid texts."""
    return distinct_keys(_lines(spark, root), "pid")


def profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, position, row count and non-null count of every column."""
    return profile_columns(_lines(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of the export in line order (a top-n, not a scan cap)."""
    return first_rows(_lines(spark, root), n, ["line_no"])


def axis_sums_by_pid(spark: SparkSession, root: str) -> DataFrame:
    """Line count and the sum of each parsed axis per non-null pid."""
    t = with_typed_fields(_lines(spark, root)).where(F.col("pid").isNotNull())
    return t.groupBy("pid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("x_num").alias("sum_x"),
        F.sum("y_num").alias("sum_y"),
        F.sum("z_num").alias("sum_z"),
    )


def bad_field_counts_by_pid(spark: SparkSession, root: str) -> DataFrame:
    """Per pid (NULL included): lines with an unreadable time or axis field."""
    t = with_typed_fields(_lines(spark, root))
    return t.groupBy("pid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("event_time").isNull()).alias("bad_time"),
        F.count_if(F.col("x_num").isNull()).alias("bad_x"),
        F.count_if(F.col("y_num").isNull()).alias("bad_y"),
        F.count_if(F.col("z_num").isNull()).alias("bad_z"),
    )


def time_encoding_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per pid (NULL included): how many times are written in each encoding."""
    kinds = ("epoch_ms", "zero", "datetime_text", "other", "missing")
    enc = _lines(spark, root).select("pid", time_encoding("time").alias("enc"))
    return enc.groupBy("pid").agg(
        *[F.count_if(F.col("enc") == F.lit(k)).alias(k) for k in kinds]
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Readings sent more than once: identical time, pid and axis texts."""
    texts = ("time", "pid", "x", "y", "z")
    return (
        _lines(spark, root)
        .groupBy(*texts)
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("first_line", "last_line", "copies", *texts)
    )


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines more than 5 s older than an earlier line of the same pid.

    The running maximum of earlier times is taken per pid in line order, split
    into line ranges so a hot participant is spread over many tasks.
    """
    t = with_typed_fields(_lines(spark, root).where(F.col("pid").isNotNull())).select(
        "line_no", "pid", "event_time"
    )
    lag = F.unix_micros("earlier_max") - F.unix_micros("event_time")
    # Lines without a time count as nothing in the running maximum, and drop
    # out in the final filter (lag is NULL for them).
    return (
        max_of_earlier(t, "pid", "line_no", "event_time", out="earlier_max")
        .where(lag > F.lit(LATE_AFTER_MICROS))
        .select("line_no", "pid", "event_time", F.floor(lag / 1000).cast("bigint").alias("lag_ms"))
    )


def event_time_range_by_pid(spark: SparkSession, root: str) -> DataFrame:
    """Per non-null pid: lines, lines with a parsed time, first and last time."""
    t = with_typed_fields(_lines(spark, root)).where(F.col("pid").isNotNull())
    return t.groupBy("pid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("event_time").alias("timed"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split lines into typed valid readings and a quarantine with reasons.

    Valid lines are written as a typed table (line_no, time, pid, x, y, z);
    failing lines are written unchanged with the first failing check. The
    returned verdict per line is read back from both tables, so every line is
    shown to land in exactly one of them.
    """
    work = new_work_dir(spark, "accel_validation")
    checked = with_typed_fields(_lines(spark, root))
    checked = checked.withColumn("reason", reject_reason(checked))
    # Observed counts are reported with each write; the metrics node also keeps
    # the two filters on reason above the parsing instead of inside the scan.
    checked = checked.observe(
        "accel_validation", F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected")
    )
    valid_path, quarantine_path = f"{work}/valid", f"{work}/quarantine"
    valid_rows = checked.where(F.col("reason").isNull()).select(
        "line_no",
        F.col("event_time").alias("time"),
        "pid",
        F.col("x_num").alias("x"),
        F.col("y_num").alias("y"),
        F.col("z_num").alias("z"),
    )
    rejected_rows = checked.where(F.col("reason").isNotNull()).select(
        "line_no", "time", "pid", "x", "y", "z", "reason"
    )
    # The two writes are independent jobs; submitted together they share the cluster.
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [
            pool.submit(valid_rows.write.parquet, valid_path),
            pool.submit(rejected_rows.write.parquet, quarantine_path),
        ]
        for f in done:
            f.result()
    valid = spark.read.parquet(valid_path).select(
        "line_no", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    rejected = spark.read.parquet(quarantine_path).select(
        "line_no", F.lit(False).alias("valid"), "reason"
    )
    return valid.unionByName(rejected)


def chunk_numbers(spark: SparkSession, root: str, size: int = CHUNK_LINES) -> DataFrame:
    """Number each pid's lines in arrival order and cut them into chunks of ``size``."""
    lines = _lines(spark, root).where(F.col("pid").isNotNull()).select("line_no", "pid")
    numbered = number_within_key(lines, "pid", "line_no", out="seq", total_out="__total")
    chunk = F.floor((F.col("seq") - 1) / F.lit(size)) + 1
    return numbered.select(
        "line_no",
        "pid",
        F.col("seq").cast("bigint").alias("seq"),
        chunk.cast("int").alias("chunk_no"),
        (chunk * F.lit(size) <= F.col("__total")).alias("full"),
    )


def hot_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of all lines per pid (NULL included) and its rank, to expose skew."""
    # One row per pid, read three times below: materialised so the lines are scanned once.
    counts = materialize(
        _lines(spark, root).groupBy("pid").agg(F.count(F.lit(1)).alias("lines"))
    )
    total = counts.select(F.sum("lines")).scalar()
    ranked = competition_rank(counts, "lines")
    return ranked.select(
        "pid", "lines", (F.col("lines") / total).cast("double").alias("share"), "rank"
    )


def _window_stats(spark: SparkSession, root: str, slide: str | None) -> DataFrame:
    # Conditions on parsed values are applied after the aggregate: a filter
    # below it would be pushed into the scan and parse every field twice.
    t = with_typed_fields(_lines(spark, root).where(F.col("pid").isNotNull()))
    win = F.window("event_time", WINDOW, slide) if slide else F.window("event_time", WINDOW)
    return (
        t.groupBy("pid", win.alias("w"))
        .agg(
            F.count("mag").alias("readings"),
            F.avg("mag").alias("mean_mag"),
            F.max("mag").alias("max_mag"),
        )
        .where(F.col("readings") > 0)
        .select("pid", F.col("w.start").alias("window_start"), "readings", "mean_mag", "max_mag")
    )


def magnitude_tumbling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per pid and 30-second window: readings, mean and peak magnitude."""
    return _window_stats(spark, root, None)


def magnitude_sliding_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per pid and 30-second window sliding every 15 s: readings, mean, peak."""
    return _window_stats(spark, root, SLIDE)


def sample_rate_check(spark: SparkSession, root: str) -> DataFrame:
    """Observed readings per active second against each participant's declared rate."""
    t = with_typed_fields(_lines(spark, root).where(F.col("pid").isNotNull()))
    per = t.groupBy("pid").agg(
        F.count("event_time").alias("lines"),
        F.count_distinct(F.floor(F.unix_micros("event_time") / 1_000_000)).alias(
            "active_seconds"
        ),
    )
    people = read_table(spark, root, "participants").select(
        "pid", F.col("sample_hz").alias("declared_hz")
    )
    joined = people.join(per, "pid", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    secs = F.coalesce(F.col("active_seconds"), F.lit(0)).cast("bigint")
    return joined.select(
        "pid",
        "declared_hz",
        lines.alias("lines"),
        secs.alias("active_seconds"),
        F.when(secs > 0, lines / secs).alias("observed_hz"),
    )


def magnitude_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per pid: readings and approximate median, 95th and 99th percentile of mag.

    Each quantile's rank is within count / QUANTILE_ACCURACY of the exact rank;
    the sketches merge map-side, so a hot pid does not gather on one task.
    """
    t = with_typed_fields(_lines(spark, root).where(F.col("pid").isNotNull()))
    q = F.percentile_approx("mag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per = t.groupBy("pid").agg(F.count("mag").alias("readings"), q.alias("q"))
    return per.where(F.col("readings") > 0).select(
        "pid",
        "readings",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def distinct_pids_per_minute_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per one-minute window: exact line count and approximate distinct pids."""
    t = with_typed_fields(_lines(spark, root).where(F.col("pid").isNotNull()))
    return t.groupBy(F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("pid", DISTINCT_RSD).alias("approx_pids"),
    ).select(
        F.col("w.start").alias("window_start"),
        "lines",
        F.greatest(F.col("approx_pids"), F.lit(1)).cast("bigint").alias("approx_pids"),
    )


def magnitude_window_changelog(spark: SparkSession, root: str, batch_lines: int = CHUNK_LINES) -> DataFrame:
    """Update log of per-pid 30-second window counts and magnitude sums.

    Lines count in line order, 500 to a batch, under a 5-second watermark; each
    row is one revision of a (pid, window) by the batch that changed it. The
    numbered lines are written once, and a watermarked stream reads them. It
    reports every batch's share of a window in update mode. Running totals are
    taken from that changelog and stored.
    """
    work = new_work_dir(spark, "pid_window_stream")
    numbered, changes = f"{work}/numbered", f"{work}/changelog"
    usable = F.col("pid").isNotNull() & F.col("event_time").isNotNull() & F.col("mag").isNotNull()
    batch = F.floor((F.col("seq") - 1) / F.lit(batch_lines)).cast("bigint")
    # Unusable lines stay, without a time, because they count towards their batch.
    with_typed_fields(number_within_key(_lines(spark, root), None, "line_no", out="seq")).select(
        "pid", "mag", "seq", F.when(usable, F.col("event_time")).alias("event_time"), batch.alias("line_batch")
    ).write.parquet(numbered)
    typed = spark.read.parquet(numbered)
    if typed.where("event_time is not null").isEmpty():
        return spark.createDataFrame([], CHANGELOG_SCHEMA)
    cutoffs = bounded_side(
        ordinal_batches(typed, seq="seq", event="event_time", batch_rows=batch_lines)
        .withColumnRenamed("batch_id", "line_batch")
    )
    sums = (
        spark.readStream.schema(typed.schema).parquet(numbered)
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", "5 seconds")
        .join(cutoffs, "line_batch", "left")
        .select("pid", F.window("event_time", WINDOW).alias("window"), "line_batch", "drop_cutoff", "mag")
        .where(kept_in_window(F.col("window.end")))
        .groupBy("pid", "window", "line_batch")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("mag").alias("change"))
    )
    with conf_set(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        run_to_completion(start_changelog(sums, changes, f"{work}/checkpoint", trigger={"availableNow": True}))
    log = spark.read.schema(
        "pid string, window_start timestamp, line_batch bigint, lines bigint, change double"
    ).parquet(changes)
    running = Window.partitionBy("pid", "window_start").orderBy("line_batch").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return bounded_side(
        log.select(
            "pid",
            "window_start",
            F.col("line_batch").alias("batch_id"),
            F.sum("lines").over(running).alias("readings"),
            F.sum("change").over(running).alias("sum_mag"),
        )
    )


def window_latest_stats(spark: SparkSession, root: str, batch_lines: int = CHUNK_LINES) -> DataFrame:
    """Final per-pid window counts and magnitude sums after the watermark.

    The latest revision of every (pid, window) in the changelog stream: what a
    dashboard keyed by participant and window shows once all lines are in.
    """
    log = magnitude_window_changelog(spark, root, batch_lines)
    return log.groupBy("pid", "window_start").agg(
        F.max_by("readings", "batch_id").alias("readings"),
        F.max_by("sum_mag", "batch_id").alias("sum_mag"),
        F.max("batch_id").alias("last_batch_id"),
    )


def recording_sessions(
    spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Per-participant recording sessions: runs of readings with no gap over ``gap_seconds`` (at least 1).

    One row per session: pid, session_start, session_end, readings, duration_s
    and mean_mag over lines with a pid, a time and a magnitude. Readings are
    first summed up per second, which no pause can split, so lines that share a
    time (an unset clock, say) become one row. Sessions are then cut within each
    participant's hour, at most 3,600 rows, and the pieces are stitched across
    hour boundaries.
    """
    t = with_typed_fields(_lines(spark, root).where(F.col("pid").isNotNull())).select(
        "pid", "event_time", "mag"
    )
    t = t.observe("accel_sessions", F.count(F.lit(1)).alias("lines")).where(
        F.col("event_time").isNotNull() & F.col("mag").isNotNull()
    )
    gap = F.lit(gap_seconds * 1_000_000)
    seconds = t.groupBy("pid", F.floor(F.unix_micros("event_time") / F.lit(1_000_000)).alias("second")).agg(
        F.min("event_time").alias("__start"),
        F.max("event_time").alias("__end"),
        F.count(F.lit(1)).alias("__n"),
        F.sum("mag").alias("__s"),
    )
    in_hour = Window.partitionBy("pid", "hour").orderBy("second")
    pause = F.unix_micros("__start") - F.unix_micros(F.lag("__end").over(in_hour))
    flagged = seconds.withColumn("hour", F.floor(F.col("second") / F.lit(3600))).withColumn(
        "__new", F.when(pause <= gap, 0).otherwise(1)
    )
    pieces = (
        flagged.withColumn("__piece", F.sum("__new").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("pid", "hour", "__piece")
        .agg(
            F.min("__start").alias("__start"),
            F.max("__end").alias("__end"),
            F.sum("__n").alias("__n"),
            F.sum("__s").alias("__s"),
        )
    )
    by_pid = Window.partitionBy("pid").orderBy("__start", "hour")
    prev_end = F.lag("__end").over(by_pid)
    stitched = pieces.withColumn(
        "__new",
        F.when(
            prev_end.isNull() | (F.unix_micros("__start") - F.unix_micros(prev_end) > gap), 1
        ).otherwise(0),
    ).withColumn("__session", F.sum("__new").over(by_pid.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        stitched.groupBy("pid", "__session")
        .agg(
            F.min("__start").alias("session_start"),
            F.max("__end").alias("session_end"),
            F.sum("__n").alias("readings"),
            (F.sum("__s") / F.sum("__n")).alias("mean_mag"),
        )
        .select(
            "pid",
            "session_start",
            "session_end",
            "readings",
            ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6).alias(
                "duration_s"
            ),
            "mean_mag",
        )
    )


def window_replay_totals(spark: SparkSession, root: str, batches: int = LARGE_BATCHES) -> DataFrame:
    """Final per-pid window counts and sums if the stream took the export in a few large batches.

    Far fewer lines come too late then, as lateness is judged batch by batch.
    """
    return window_latest_stats(spark, root, max(1, -(-_lines(spark, root).count() // batches)))


# --- Result SQL ----------------------------------------------------------------

PARSE_TIME_SQL = f"WITH {TYPED_LINES_SQL} SELECT line_no, t AS event_time FROM typed"

CAST_AXES_SQL = f"WITH {TYPED_LINES_SQL} SELECT line_no, mx AS x, my AS y, mz AS z FROM typed"

MAGNITUDE_BATCH_SQL = f"WITH {TYPED_LINES_SQL} SELECT line_no, t AS time, pid, mag FROM typed"

DISTINCT_PIDS_SQL = "SELECT DISTINCT pid FROM accel_readings WHERE pid IS NOT NULL"

PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n, count(line_no) AS a, count(time) AS b, count(pid) AS c,
         count(x) AS d, count(y) AS e, count(z) AS f
  FROM accel_readings
)
SELECT 'line_no' AS column_name, 'bigint' AS data_type, 1::INTEGER AS position, n AS rows, a AS non_null FROM c
UNION ALL SELECT 'time', 'string', 2, n, b FROM c
UNION ALL SELECT 'pid', 'string', 3, n, c FROM c
UNION ALL SELECT 'x', 'string', 4, n, d FROM c
UNION ALL SELECT 'y', 'string', 5, n, e FROM c
UNION ALL SELECT 'z', 'string', 6, n, f FROM c
"""

PREVIEW_ROWS_SQL = "SELECT * FROM accel_readings ORDER BY line_no LIMIT 5"

AXIS_SUMS_BY_PID_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT pid, count(*) AS lines, sum(mx) AS sum_x, sum(my) AS sum_y, sum(mz) AS sum_z
FROM typed WHERE pid IS NOT NULL GROUP BY pid
"""

BAD_FIELD_COUNTS_BY_PID_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT pid, count(*) AS lines, count(*) FILTER (WHERE t IS NULL) AS bad_time,
       count(*) FILTER (WHERE mx IS NULL) AS bad_x, count(*) FILTER (WHERE my IS NULL) AS bad_y,
       count(*) FILTER (WHERE mz IS NULL) AS bad_z
FROM typed GROUP BY pid
"""

TIME_ENCODING_MIX_SQL = f"""
WITH e AS (
  SELECT pid, CASE WHEN time IS NULL THEN 'missing'
                   WHEN regexp_full_match({trim_sql("time")}, '0+') THEN 'zero'
                   WHEN regexp_full_match({trim_sql("time")}, '[0-9]+') THEN 'epoch_ms'
                   WHEN regexp_full_match({trim_sql("time")},
                        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                     THEN 'datetime_text'
                   ELSE 'other' END AS enc
  FROM accel_readings
)
SELECT pid, count(*) FILTER (WHERE enc = 'epoch_ms') AS epoch_ms,
       count(*) FILTER (WHERE enc = 'zero') AS zero,
       count(*) FILTER (WHERE enc = 'datetime_text') AS datetime_text,
       count(*) FILTER (WHERE enc = 'other') AS other,
       count(*) FILTER (WHERE enc = 'missing') AS missing
FROM e GROUP BY pid
"""

REPEATED_LINES_SQL = """
SELECT min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS copies,
       time, pid, x, y, z
FROM accel_readings GROUP BY time, pid, x, y, z HAVING count(*) > 1
"""

LATE_LINES_SQL = f"""
WITH {TYPED_LINES_SQL}, m AS (
  SELECT line_no, pid, t,
         max(t) OVER (PARTITION BY pid ORDER BY line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS em
  FROM typed WHERE pid IS NOT NULL AND t IS NOT NULL
)
SELECT line_no, pid, t AS event_time, (epoch_us(em) - epoch_us(t)) // 1000 AS lag_ms
FROM m WHERE epoch_us(em) - epoch_us(t) > 5000000
"""

EVENT_TIME_RANGE_BY_PID_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT pid, count(*) AS lines, count(t) AS timed, min(t) AS first_time, max(t) AS last_time
FROM typed WHERE pid IS NOT NULL GROUP BY pid
"""

VALIDATION_QUARANTINE_SQL = f"""
WITH {TYPED_LINES_SQL}, r AS (
  SELECT line_no,
         CASE WHEN pid IS NULL OR {trim_sql("pid")} = '' THEN 'pid_missing'
              WHEN t IS NULL THEN 'time_invalid'
              WHEN x IS NULL OR {trim_sql("x")} = '' OR y IS NULL OR {trim_sql("y")} = ''
                   OR z IS NULL OR {trim_sql("z")} = '' THEN 'axis_missing'
              WHEN mx IS NULL OR my IS NULL OR mz IS NULL THEN 'axis_invalid' END AS reason
  FROM typed
)
SELECT line_no, reason IS NULL AS valid, reason FROM r
"""

CHUNK_NUMBERS_SQL = """
WITH s AS (
  SELECT line_no, pid, row_number() OVER (PARTITION BY pid ORDER BY line_no) AS seq,
         count(*) OVER (PARTITION BY pid) AS n
  FROM accel_readings WHERE pid IS NOT NULL
)
SELECT line_no, pid, seq, ((seq - 1) // 500 + 1)::INTEGER AS chunk_no,
       ((seq - 1) // 500 + 1) * 500 <= n AS full
FROM s
"""

HOT_SHARE_SQL = """
WITH c AS (SELECT pid, count(*) AS lines FROM accel_readings GROUP BY pid)
SELECT pid, lines, lines / sum(lines) OVER () AS share,
       (rank() OVER (ORDER BY lines DESC))::INTEGER AS rank
FROM c
"""

MAGNITUDE_TUMBLING_STATS_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT pid, make_timestamp(epoch_us(t) // 30000000 * 30000000) AS window_start,
       count(*) AS readings, avg(mag) AS mean_mag, max(mag) AS max_mag
FROM typed WHERE pid IS NOT NULL AND t IS NOT NULL AND mag IS NOT NULL
GROUP BY pid, epoch_us(t) // 30000000
"""

MAGNITUDE_SLIDING_STATS_SQL = f"""
WITH {TYPED_LINES_SQL}, s AS (
  SELECT pid, mag, (epoch_us(t) // 15000000 - i) * 15000000 AS w
  FROM typed, range(2) r(i)
  WHERE pid IS NOT NULL AND t IS NOT NULL AND mag IS NOT NULL
)
SELECT pid, make_timestamp(w) AS window_start, count(*) AS readings,
       avg(mag) AS mean_mag, max(mag) AS max_mag
FROM s GROUP BY pid, w
"""

SAMPLE_RATE_CHECK_SQL = f"""
WITH {TYPED_LINES_SQL}, per AS (
  SELECT pid, count(*) AS lines, count(DISTINCT epoch_us(t) // 1000000) AS secs
  FROM typed WHERE pid IS NOT NULL AND t IS NOT NULL GROUP BY pid
)
SELECT p.pid, p.sample_hz AS declared_hz, coalesce(per.lines, 0) AS lines,
       coalesce(per.secs, 0) AS active_seconds,
       CASE WHEN coalesce(per.secs, 0) > 0 THEN per.lines / per.secs END AS observed_hz
FROM participants p LEFT JOIN per ON p.pid = per.pid
"""

def _changelog_sql(batch_rows: str = "500") -> str:
    return f"""
WITH {TYPED_LINES_SQL}, s AS (
  SELECT *, (row_number() OVER (ORDER BY line_no) - 1) // ({batch_rows}) AS b FROM typed
), u AS (
  SELECT pid, t, mag, b FROM s WHERE pid IS NOT NULL AND t IS NOT NULL AND mag IS NOT NULL
), bm AS (
  SELECT b, max(epoch_us(t)) AS m FROM u GROUP BY b
), cut AS (
  SELECT ab.b, (SELECT max(m) FROM bm WHERE bm.b <= ab.b - 2) - 5000000 AS cutoff
  FROM (SELECT DISTINCT b FROM s) ab
), kept AS (
  SELECT u.pid, epoch_us(u.t) // 30000000 * 30000000 AS w, u.b, u.mag
  FROM u JOIN cut ON u.b = cut.b
  WHERE cut.cutoff IS NULL OR epoch_us(u.t) // 30000000 * 30000000 + 30000000 > cut.cutoff
), per AS (
  SELECT pid, w, b, count(*) AS n, sum(mag) AS sm FROM kept GROUP BY pid, w, b
)
SELECT pid, make_timestamp(w) AS window_start, b AS batch_id,
       (sum(n) OVER (PARTITION BY pid, w ORDER BY b))::BIGINT AS readings,
       sum(sm) OVER (PARTITION BY pid, w ORDER BY b) AS sum_mag
FROM per
"""


MAGNITUDE_WINDOW_CHANGELOG_SQL = _changelog_sql()

WINDOW_LATEST_STATS_SQL = f"""
WITH log AS ({MAGNITUDE_WINDOW_CHANGELOG_SQL})
SELECT pid, window_start, arg_max(readings, batch_id) AS readings,
       arg_max(sum_mag, batch_id) AS sum_mag, max(batch_id) AS last_batch_id
FROM log GROUP BY pid, window_start
"""

RECORDING_SESSIONS_SQL = f"""
WITH {TYPED_LINES_SQL}, u AS (
  SELECT pid, t, mag FROM typed WHERE pid IS NOT NULL AND t IS NOT NULL AND mag IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY pid ORDER BY t) IS NULL
                   OR epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY pid ORDER BY t)) > 10000000
                 THEN 1 ELSE 0 END AS new
  FROM u
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY pid ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT pid, min(t) AS session_start, max(t) AS session_end, count(*) AS readings,
       (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS duration_s, avg(mag) AS mean_mag
FROM s GROUP BY pid, sid
"""

WINDOW_REPLAY_TOTALS_SQL = f"""
WITH log AS ({_changelog_sql("SELECT ceil(count(*) / 16.0)::BIGINT FROM accel_readings")})
SELECT pid, window_start, arg_max(readings, batch_id) AS readings,
       arg_max(sum_mag, batch_id) AS sum_mag, max(batch_id) AS last_batch_id
FROM log GROUP BY pid, window_start
"""
