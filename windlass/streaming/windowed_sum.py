"""Watermarked windowed sums as a Structured Streaming query.

The stream sums a value per event-time window (tumbling, or sliding when a
slide is given) under a watermark, and reports in update mode: every trigger
emits the new running total of each window that changed. The window column is
referenced by name after ``withWatermark``; a column handle taken from the
frame before the watermark would silently disable it.

Outputs:

* a memory table (:func:`start_memory_log`), queryable with SQL while the
  stream runs; it lives on the driver, so only for small logs;
* a changelog folder (:func:`start_changelog`), one partition per batch id,
  rewritten whole when a batch is retried, from which the latest total per
  window is read (:func:`read_latest_totals`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windlass.session import conf_set, state_partitions
from windlass.sinks.files import export_single_json
from windlass.sources.rate import rate_stream


def windowed_sums(
    df: DataFrame,
    *,
    time: str = "timestamp",
    value: str = "value",
    size: str = "30 seconds",
    slide: str | None = None,
    delay: str = "5 seconds",
    keys: tuple[str, ...] = (),
    count_name: str | None = None,
) -> DataFrame:
    """Sum ``value`` per event-time window of ``time`` under a ``delay`` watermark.

    With ``keys`` the windows are per key (one state row per key and window);
    with ``count_name`` the rows of each window are counted as well.
    """
    marked = df.withWatermark(time, delay)
    win = F.window(time, size, slide) if slide else F.window(time, size)
    aggs = [F.sum(value).alias("total")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return marked.groupBy(*keys, win.alias("window")).agg(*aggs)


def _start(writer, spark: SparkSession, partitions: int | None):
    """Start ``writer`` with the stream's state spread over ``partitions``."""
    with conf_set(spark, "spark.sql.shuffle.partitions", str(state_partitions(spark, partitions))):
        return writer.start()


def _writer(agg: DataFrame, checkpoint: str | None, trigger: dict | None):
    w = agg.writeStream.outputMode("update")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w


def start_memory_log(
    agg: DataFrame,
    name: str,
    *,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Publish the update log as the in-memory table ``name``."""
    w = _writer(agg, checkpoint, trigger).format("memory").queryName(name)
    return _start(w, agg.sparkSession, partitions)


def export_memory_log(spark: SparkSession, name: str, path: str) -> None:
    """Export the memory table ``name`` as one JSON Lines file, window nested.

    Fails if ``path`` exists, so an earlier export is never overwritten.
    """
    export_single_json(spark.sql(f"SELECT * FROM {name}"), path)


def write_changelog_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of windowed results as partition ``batch_id`` of ``path``.

    Dynamic partition overwrite replaces only that batch's partition, so a batch
    retried after a failure leaves the folder as one clean run would.
    """
    others = [c for c in batch.columns if c != "window"]
    (
        batch.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            *others,
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_changelog(
    agg: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    query_name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Write each batch's revisions to ``path/batch_id=<id>`` as Parquet.

    See :func:`write_changelog_batch` for why a retried batch is harmless.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_changelog_batch(batch, batch_id, path)

    w = _writer(agg, checkpoint, trigger).foreachBatch(write_batch)
    if query_name:
        w = w.queryName(query_name)
    return _start(w, agg.sparkSession, partitions)


def upsert_sums(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], latest: str) -> None:
    """Add a batch of sums to the table at ``path``, one row per ``keys``.

    Each batch writes the table's next version from the one before it, so a
    retried batch leaves the table as one clean run would. Columns are added up,
    but for ``latest``, whose greatest value is kept.
    """
    spark = batch.sparkSession
    if batch_id > 0:
        batch = batch.unionByName(spark.read.schema(batch.schema).parquet(f"{path}/version={batch_id - 1}"))
    sums = (F.sum(c).alias(c) for c in batch.columns if c not in (*keys, latest))
    batch.groupBy(*keys).agg(*sums, F.max(latest).alias(latest)).write.mode("overwrite").parquet(f"{path}/version={batch_id}")


def start_upserts(
    sums: DataFrame, path: str, checkpoint: str, keys: Sequence[str], latest: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep one up-to-date row per ``keys`` from a stream of sums; see :func:`upsert_sums`."""
    writer = _writer(sums, checkpoint, trigger)
    return _start(writer.foreachBatch(lambda batch, number: upsert_sums(batch, number, path, keys, latest)), sums.sparkSession, None)


def read_upserts(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table that :func:`start_upserts` keeps."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """The changelog: window_start, window_end, batch_id, then keys and aggregates."""
    log = spark.read.parquet(path)
    rest = [c for c in log.columns if c not in ("window_start", "window_end", "batch_id")]
    return log.select("window_start", "window_end", "batch_id", *rest)


def read_latest_totals(
    spark: SparkSession, path: str, keys: tuple[str, ...] = ()
) -> DataFrame:
    """The upserted table: the latest revision of every (key and) window in the changelog."""
    log = read_changelog(spark, path)
    values = [c for c in log.columns if c not in ("window_start", "window_end", "batch_id", *keys)]
    return log.groupBy(*keys, "window_start", "window_end").agg(
        *[F.max_by(c, "batch_id").alias(c) for c in values],
        F.max("batch_id").alias("last_batch_id"),
    )


def live_window_sums(
    spark: SparkSession,
    name: str,
    *,
    rows_per_second: int = 1,
    trigger_interval: str = "20 seconds",
    slide: str | None = None,
) -> StreamingQuery:
    """Sum the rate source live per 30 s window on a processing-time trigger."""
    agg = windowed_sums(rate_stream(spark, rows_per_second), slide=slide)
    return start_memory_log(agg, name, trigger={"processingTime": trigger_interval})
