"""Replaying recorded deliveries into a running stream, one micro-batch each.

A file stream reads whatever files are new at each trigger. Writing one
delivery batch, then waiting until the query has processed it, makes every
micro-batch exactly one recorded batch, so a replay reproduces the watermark
decisions of the recorded run. Extra no-data batches would shift those
decisions, so a replayed query must be started with
``spark.sql.streaming.noDataMicroBatches.enabled`` set to false (see
:func:`replay_session_settings`).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windlass.session import conf_set


def replay_session_settings(spark: SparkSession) -> None:
    """Turn off no-data micro-batches before a replayed query starts."""
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")


def feed_batches(query: StreamingQuery, batches: Iterable[DataFrame], watched: str) -> None:
    """Append each batch to ``watched`` as Parquet and let ``query`` process it."""
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(watched)
        query.processAllAvailable()


def stop_after_input(query: StreamingQuery) -> None:
    """Stop a query on a fixed cadence once it has committed a batch of input.

    Its first trigger fires at once and takes every file that is there.
    """
    try:
        while query.isActive and not any(p["numInputRows"] for p in query.recentProgress):
            time.sleep(0.05)
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    finally:
        query.stop()


def run_deliveries(
    spark: SparkSession, deliveries: Iterable[DataFrame], watched: str, start: Callable[[], StreamingQuery]
) -> None:
    """Append each delivery while the stream is stopped, then run it on its checkpoint.

    The stream never sees half a delivery, however many files it has, and each
    one is a micro-batch, so none may be empty. Every run but the first is a
    restart from the checkpoint.
    """
    with conf_set(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        for delivery in deliveries:
            delivery.write.mode("append").parquet(watched)
            stop_after_input(start())
