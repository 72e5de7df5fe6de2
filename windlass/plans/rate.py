"""Windowed sums over the recorded rate feed.

``rate_ticks`` holds a rate source's rows (value, timestamp) with the time each
reached the stream (delivered_at). The stream sums value per 30-second event
window under a 5-second watermark and reports on a 20-second trigger. The jobs
here give the plain batch sums, describe the micro-batches the trigger forms,
and recompute the stream's update log, its late drops and its latest totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windlass.operators.joins import bounded_side
from windlass.operators.microbatch import (
    assign_delivery_batches,
    delivery_batches,
    kept_in_window,
)
from windlass.session import new_work_dir
from windlass.sinks.files import export_single_json, read_window_log_json
from windlass.sources.tables import read_table
from windlass.streaming.replay import run_deliveries
from windlass.streaming.windowed_sum import (
    read_changelog,
    read_upserts,
    start_changelog,
    start_upserts,
)

WINDOW = "30 seconds"
SLIDE = "15 seconds"
TRIGGER_SECONDS = 20
DELAY_SECONDS = 5
TRIGGER = {"processingTime": f"{TRIGGER_SECONDS} seconds"}
LOG_SCHEMA = "window_start timestamp, window_end timestamp, batch_id bigint, kept bigint, total bigint"


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_ticks")


def _batch_sums(ticks: DataFrame, slide: str | None) -> DataFrame:
    win = F.window("timestamp", WINDOW, slide) if slide else F.window("timestamp", WINDOW)
    return (
        ticks.groupBy(win.alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "rows",
            "total",
        )
    )


def tumbling_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sum of value per 30-second window over all ticks, nothing dropped."""
    return _batch_sums(_ticks(spark, root), None)


def sliding_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sum of value per 30-second window sliding every 15 seconds."""
    return _batch_sums(_ticks(spark, root), SLIDE)


def replayed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Tick values delivered more than once, with their copy count.

    Copies of a value are identical rows, so the first timestamp stands for all.
    """
    return (
        _ticks(spark, root)
        .groupBy("value")
        .agg(F.first("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def trigger_batches(spark: SparkSession, root: str) -> DataFrame:
    """The micro-batches a 20-second trigger forms, with the watermark after each."""
    return delivery_batches(
        _ticks(spark, root), interval_seconds=TRIGGER_SECONDS, delay_seconds=DELAY_SECONDS
    ).select("batch_id", "interval_start", "rows", "max_timestamp", "watermark")


def _batched(spark: SparkSession, root: str) -> DataFrame:
    return assign_delivery_batches(
        _ticks(spark, root), interval_seconds=TRIGGER_SECONDS, delay_seconds=DELAY_SECONDS
    )


def watermark_dropped_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery the watermark discards from the tumbling-window stream."""
    rows = _batched(spark, root).withColumn("w", F.window("timestamp", WINDOW))
    return rows.where(~kept_in_window(F.col("w.end"))).select(
        "value", "timestamp", "delivered_at", "batch_id", F.col("w.start").alias("window_start")
    )


def window_late_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tumbling window: ticks arrived, kept and dropped as late."""
    rows = _batched(spark, root).withColumn("w", F.window("timestamp", WINDOW))
    kept = kept_in_window(F.col("w.end"))
    return rows.groupBy(F.col("w.start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(~kept, 1)).alias("dropped"),
    )


def _stream_ticks(
    spark: SparkSession, root: str, work: str, start: Callable[[DataFrame], StreamingQuery], *,
    slide: str | None, runs: int, seconds: int,
) -> bool:
    """Stream the ticks into sums per window and recorded trigger; False if there are none.

    Ticks are delivered in ``runs`` parts of whole trigger intervals, each run
    from the checkpoint the last one left. A tick counts for the trigger that
    took it and is dropped by the watermark that trigger had, so the sums do not
    depend on the number of runs.
    """
    watched, ticks = f"{work}/watched", _ticks(spark, root)
    triggers = bounded_side(
        delivery_batches(ticks, interval_seconds=seconds, delay_seconds=DELAY_SECONDS).select(
            "interval", F.col("batch_id").alias("trigger_id"), "drop_cutoff"
        )
    )
    cuts = triggers.agg(F.percentile_approx("interval", [i / runs for i in range(runs + 1)])).first()[0]
    if cuts is None:
        return False
    edges = [None, *sorted({*cuts[1:-1]} - {cuts[-1]}), None]

    def delivery(after: int | None, to: int | None) -> DataFrame:
        def end(interval: int) -> Column:
            return F.timestamp_micros(F.lit((interval + 1) * seconds * 1_000_000))

        part = ticks if after is None else ticks.where(F.col("delivered_at") >= end(after))
        return part if to is None else part.where(F.col("delivered_at") < end(to))

    ticks.limit(0).write.parquet(watched)
    interval = F.floor(F.unix_micros("delivered_at") / F.lit(seconds * 1_000_000))
    win = F.window("timestamp", WINDOW, slide) if slide else F.window("timestamp", WINDOW)
    sums = (
        spark.readStream.schema(ticks.schema).parquet(watched)
        .withWatermark("timestamp", f"{DELAY_SECONDS} seconds")
        .withColumn("interval", interval)
        .join(triggers, "interval")
        .select(win.alias("window"), "trigger_id", "drop_cutoff", "value")
        .where(kept_in_window(F.col("window.end")))
        .groupBy("window", "trigger_id")
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("kept"))
    )
    run_deliveries(spark, (delivery(*pair) for pair in zip(edges[:-1], edges[1:])), watched, lambda: start(sums))
    return True


def streamed_update_log(
    spark: SparkSession, root: str, slide: str | None = None, *, runs: int = 1, seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """The update log of a watermarked stream of the ticks: one row per window and trigger that changed it.

    The stream reports each window's sum per trigger in update mode, and a
    retried batch replaces its own rows. Running totals are taken from that
    changelog and stored.
    """
    work = new_work_dir(spark, "rate_stream")
    changes = f"{work}/changelog"

    def start(sums: DataFrame) -> StreamingQuery:
        return start_changelog(sums, changes, f"{work}/checkpoint", trigger=TRIGGER)

    if not _stream_ticks(spark, root, work, start, slide=slide, runs=runs, seconds=seconds):
        return spark.createDataFrame([], LOG_SCHEMA)
    running = Window.partitionBy("window_start").orderBy("trigger_id").rowsBetween(Window.unboundedPreceding, 0)
    read_changelog(spark, changes).select(
        "window_start", "window_end", F.col("trigger_id").alias("batch_id"),
        F.sum("kept").over(running).alias("kept"), F.sum("total").over(running).alias("total"),
    ).write.parquet(f"{work}/log")
    return spark.read.parquet(f"{work}/log")


def _latest_totals(spark: SparkSession, root: str, slide: str | None = None, seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """One row per window, kept up to date by the stream; it stops and resumes halfway."""
    work = new_work_dir(spark, "rate_totals")
    table, keys = f"{work}/table", ("window_start", "window_end")

    def start(sums: DataFrame) -> StreamingQuery:
        rows = sums.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "total", "kept",
            F.col("trigger_id").alias("last_batch_id"),
        )
        return start_upserts(rows, table, f"{work}/checkpoint", keys, "last_batch_id", trigger=TRIGGER)

    if not _stream_ticks(spark, root, work, start, slide=slide, runs=2, seconds=seconds):
        return spark.createDataFrame([], LOG_SCHEMA.replace("batch_id", "last_batch_id"))
    return read_upserts(spark, table)


def window_latest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final total per tumbling window, from a table that every batch of the stream updates."""
    return _latest_totals(spark, root).select("window_start", "window_end", "total", "kept", "last_batch_id")


def sliding_latest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final total per sliding window under the watermark."""
    return _latest_totals(spark, root, SLIDE).select("window_start", "window_end", "total", "kept")


def _publish_and_export(spark: SparkSession, log: DataFrame, job: str) -> DataFrame:
    """Publish the log as a queryable view and export it as one JSON Lines file."""
    work = new_work_dir(spark, job)
    log.createOrReplaceTempView(job)
    export = f"{work}/export"
    export_single_json(
        spark.sql(f"SELECT * FROM {job}").select(
            F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias(
                "window"
            ),
            "batch_id",
            "total",
        ),
        export,
    )
    return read_window_log_json(spark, export)


def tumbling_sum_job(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling-window update log, published as a view and exported as one JSON file.

    The log is the one a 20-second-trigger stream of the ticks emits; the
    returned rows are read back from the export.
    """
    return _publish_and_export(spark, streamed_update_log(spark, root), "rate_tumbling_log")


def sliding_sum_job(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window update log, published as a view and exported as one JSON file."""
    return _publish_and_export(spark, streamed_update_log(spark, root, SLIDE), "rate_sliding_log")


def changelog_restart(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling-window update log of a stream that stops halfway through the feed.

    The second run resumes from the first one's checkpoint with its watermark,
    and both write to the same stored log, which equals that of one run.
    """
    return streamed_update_log(spark, root, runs=2).drop("kept")


def update_log_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each revision in the stream's stored log changed its window's total.

    The log is stored as a table of its own name, from which the revisions are
    read; ``latest`` marks each window's last one.
    """
    work = new_work_dir(spark, "tumbling_update_log")
    table = work.rsplit("/", 1)[1].replace("-", "_")
    streamed_update_log(spark, root).write.option("path", f"{work}/table").saveAsTable(table)
    by_batch = Window.partitionBy("window_start").orderBy("batch_id")
    return spark.table(table).select(
        "window_start", "batch_id",
        F.row_number().over(by_batch).cast("bigint").alias("revision"),
        "total",
        (F.col("total") - F.lag("total", 1, 0).over(by_batch)).alias("change"),
        F.lead("batch_id").over(by_batch).isNull().alias("latest"),
    )


def window_log_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the tumbling update log as one JSON Lines file, read it back, flatten."""
    return _publish_and_export(spark, streamed_update_log(spark, root), "rate_tumbling_log_export")


def hourly_replay_totals(spark: SparkSession, root: str) -> DataFrame:
    """Latest total per window if the stream had run once an hour, when far fewer ticks come too late."""
    return _latest_totals(spark, root, seconds=3600).select("window_start", "window_end", "total", "last_batch_id")


# Shared pieces of the result SQL: delivery batches and the watermark.
def _batches_sql(interval_us: int = 20_000_000) -> str:
    return f"""
iv AS (
  SELECT epoch_us(delivered_at) // {interval_us} AS iv, count(*) AS rows,
         max(epoch_us("timestamp")) AS max_us
  FROM rate_ticks GROUP BY 1
), b AS (
  SELECT iv, rows, max_us, row_number() OVER (ORDER BY iv) - 1 AS batch_id,
         max(max_us) OVER (ORDER BY iv ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           - 5000000 AS wm_us
  FROM iv
), bc AS (
  SELECT *, lag(wm_us, 2) OVER (ORDER BY iv) AS cutoff_us FROM b
), t AS (
  SELECT r.value, epoch_us(r."timestamp") AS ts_us, r."timestamp", r.delivered_at,
         bc.batch_id, bc.cutoff_us
  FROM rate_ticks r JOIN bc ON epoch_us(r.delivered_at) // {interval_us} = bc.iv
)"""


_BATCHES_SQL = _batches_sql()

TUMBLING_WINDOW_SUMS_SQL = """
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end,
       count(*) AS rows, sum(value)::BIGINT AS total
FROM (SELECT value, epoch_us("timestamp") // 30000000 * 30000000 AS w FROM rate_ticks)
GROUP BY w
"""

SLIDING_WINDOW_SUMS_SQL = """
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end,
       count(*) AS rows, sum(value)::BIGINT AS total
FROM (SELECT value, (epoch_us("timestamp") // 15000000 - i) * 15000000 AS w
      FROM rate_ticks, range(2) r(i))
GROUP BY w
"""

REPLAYED_TICKS_SQL = """
SELECT value, make_timestamp(min(epoch_us("timestamp"))) AS "timestamp", count(*) AS copies
FROM rate_ticks GROUP BY value HAVING count(*) > 1
"""

TRIGGER_BATCHES_SQL = f"""
WITH {_BATCHES_SQL}
SELECT batch_id, make_timestamp(iv * 20000000) AS interval_start, rows,
       make_timestamp(max_us) AS max_timestamp, make_timestamp(wm_us) AS watermark
FROM bc
"""

WATERMARK_DROPPED_ROWS_SQL = f"""
WITH {_BATCHES_SQL}
SELECT value, make_timestamp(ts_us) AS "timestamp",
       make_timestamp(epoch_us(delivered_at)) AS delivered_at, batch_id,
       make_timestamp(ts_us // 30000000 * 30000000) AS window_start
FROM t WHERE cutoff_us IS NOT NULL AND ts_us // 30000000 * 30000000 + 30000000 <= cutoff_us
"""

WINDOW_LATE_COUNTS_SQL = f"""
WITH {_BATCHES_SQL}, k AS (
  SELECT ts_us // 30000000 * 30000000 AS w,
         (cutoff_us IS NULL OR ts_us // 30000000 * 30000000 + 30000000 > cutoff_us) AS kept
  FROM t
)
SELECT make_timestamp(w) AS window_start, count(*) AS arrived,
       count(*) FILTER (WHERE kept) AS kept, count(*) FILTER (WHERE NOT kept) AS dropped
FROM k GROUP BY w
"""

def _tumbling_log_sql(interval_us: int = 20_000_000) -> str:
    return f"""
WITH {_batches_sql(interval_us)}, k AS (
  SELECT ts_us // 30000000 * 30000000 AS w, batch_id, value FROM t
  WHERE cutoff_us IS NULL OR ts_us // 30000000 * 30000000 + 30000000 > cutoff_us
), per AS (
  SELECT w, batch_id, sum(value) AS delta, count(*) AS n FROM k GROUP BY w, batch_id
), log AS (
  SELECT w, batch_id,
         sum(delta) OVER (PARTITION BY w ORDER BY batch_id) AS total,
         sum(n) OVER (PARTITION BY w ORDER BY batch_id) AS kept
  FROM per
)"""


_TUMBLING_LOG_SQL = _tumbling_log_sql()

_SLIDING_LOG_SQL = f"""
WITH {_BATCHES_SQL}, s AS (
  SELECT (ts_us // 15000000 - i) * 15000000 AS w, batch_id, value, cutoff_us
  FROM t, range(2) r(i)
), k AS (
  SELECT w, batch_id, value FROM s WHERE cutoff_us IS NULL OR w + 30000000 > cutoff_us
), per AS (
  SELECT w, batch_id, sum(value) AS delta, count(*) AS n FROM k GROUP BY w, batch_id
), log AS (
  SELECT w, batch_id,
         sum(delta) OVER (PARTITION BY w ORDER BY batch_id) AS total,
         sum(n) OVER (PARTITION BY w ORDER BY batch_id) AS kept
  FROM per
)"""

TUMBLING_UPDATE_LOG_SQL = f"""
{_TUMBLING_LOG_SQL}
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end,
       batch_id, total::BIGINT AS total
FROM log
"""

UPDATE_LOG_REVISIONS_SQL = f"""
{_TUMBLING_LOG_SQL}
SELECT make_timestamp(w) AS window_start, batch_id, row_number() OVER o AS revision, total::BIGINT AS total,
       (total - lag(total, 1, 0) OVER o)::BIGINT AS change, lead(batch_id) OVER o IS NULL AS latest
FROM log WINDOW o AS (PARTITION BY w ORDER BY batch_id)
"""

SLIDING_UPDATE_LOG_SQL = f"""
{_SLIDING_LOG_SQL}
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end,
       batch_id, total::BIGINT AS total
FROM log
"""

WINDOW_LATEST_TOTALS_SQL = f"""
{_TUMBLING_LOG_SQL}
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end,
       arg_max(total, batch_id)::BIGINT AS total, arg_max(kept, batch_id)::BIGINT AS kept,
       max(batch_id) AS last_batch_id
FROM log GROUP BY w
"""

SLIDING_LATEST_TOTALS_SQL = f"""
{_SLIDING_LOG_SQL}
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end,
       arg_max(total, batch_id)::BIGINT AS total, arg_max(kept, batch_id)::BIGINT AS kept
FROM log GROUP BY w
"""

HOURLY_REPLAY_TOTALS_SQL = f"""
{_tumbling_log_sql(3_600_000_000)}
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end,
       arg_max(total, batch_id)::BIGINT AS total, max(batch_id) AS last_batch_id
FROM log GROUP BY w
"""
