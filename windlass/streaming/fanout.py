"""Fan-out: one magnitude stream per key, each with its own sink and checkpoint.

Separate sinks keep separate commit logs: streams sharing one sink folder
would share one log and skip each other's batch ids. For many keys, prefer a
single query whose sink is partitioned by the key (see
:func:`windlass.streaming.magnitude.start_csv_sink`), which costs one
checkpoint instead of one per key.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windlass.session import brief_listing
from windlass.streaming.magnitude import magnitude_stream, read_csv_sink, start_csv_sink

READY_MESSAGE = "Waiting for data to arrive"

# Schema of a status report row.
STATUS_SCHEMA = (
    "query_name string, key string, active boolean, message string, "
    "data_available boolean, trigger_active boolean, batches bigint"
)


@dataclass
class KeyedStream:
    """A running stream for one key: where it reads, writes and checkpoints."""

    key: str
    source: str
    sink: str
    checkpoint: str
    query: StreamingQuery | None = field(default=None, repr=False)


def start_fanout(
    spark: SparkSession,
    sources: dict[str, str],
    sink_root: str,
    checkpoint_root: str,
    *,
    name_prefix: str = "magnitude",
) -> list[KeyedStream]:
    """Start one magnitude stream per ``key -> source folder``.

    Sink and checkpoint of key k are ``<sink_root>/k<i>`` and
    ``<checkpoint_root>/k<i>``, numbered so that no key text ends up in a path.
    """
    streams = [
        KeyedStream(key, source, f"{sink_root}/k{i}", f"{checkpoint_root}/k{i}")
        for i, (key, source) in enumerate(sorted(sources.items()))
    ]

    def start(i: int) -> None:
        s = streams[i]
        s.query = start_csv_sink(
            magnitude_stream(spark, s.source), s.sink, s.checkpoint, query_name=f"{name_prefix}_{i}"
        )

    # Starting a query is mostly planning on the driver; a few at a time overlap it.
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(streams)))) as pool:
        futures = [pool.submit(start, i) for i in range(len(streams))]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        stop_all(streams)
        raise errors[0]
    return streams


@contextmanager
def running(
    spark: SparkSession, sources: dict[str, str], sink_root: str, checkpoint_root: str
) -> Iterator[list[KeyedStream]]:
    """The started streams of :func:`start_fanout`, all stopped when the block ends."""
    with brief_listing(spark):
        streams = start_fanout(spark, sources, sink_root, checkpoint_root)
        try:
            yield streams
        finally:
            stop_all(streams)


def wait_until_ready(streams: list[KeyedStream], timeout_s: float | None = None) -> list[tuple]:
    """Wait until every stream waits for data; return each one's status row then.

    A waiting stream still polls its source now and then, so each row is taken
    at a moment its stream reports ready. Raises if a stream fails, stops or is
    not ready before a deadline that the caller sets.
    """
    deadline = float("inf") if timeout_s is None else time.monotonic() + timeout_s
    rows = []
    for s in streams:
        polls = 0
        while True:
            st = s.query.status
            if st["message"] == READY_MESSAGE and not st["isTriggerActive"]:
                rows.append(_status_row(s, st))
                break
            polls += 1
            if polls % 50 == 0:
                if s.query.exception() is not None:
                    raise RuntimeError(str(s.query.exception()))
                if not s.query.isActive:
                    raise RuntimeError(f"stream {s.query.name} stopped early")
            if time.monotonic() > deadline:
                raise TimeoutError(f"stream {s.query.name} not ready in {timeout_s}s")
            time.sleep(0.002)
    return rows


def _status_row(s: KeyedStream, st: dict) -> tuple:
    progress = s.query.lastProgress
    return (
        s.query.name,
        s.key,
        s.query.isActive,
        st["message"],
        st["isDataAvailable"],
        st["isTriggerActive"],
        None if progress is None else int(progress["batchId"]) + 1,
    )


def status_rows(streams: list[KeyedStream]) -> list[tuple]:
    """One status tuple per stream, in :data:`STATUS_SCHEMA` order."""
    return [_status_row(s, s.query.status) for s in streams]


def status_table(spark: SparkSession, streams: list[KeyedStream]) -> DataFrame:
    """The streams' current status as a small DataFrame (one row per stream)."""
    return spark.createDataFrame(status_rows(streams), STATUS_SCHEMA)


def drain(streams: list[KeyedStream]) -> None:
    """Block until every stream has processed all the files present now."""
    for s in streams:
        s.query.processAllAvailable()


def stop_all(streams: list[KeyedStream]) -> None:
    """Stop every stream that is still running."""
    for s in streams:
        if s.query is not None and s.query.isActive:
            s.query.stop()


def union_outputs(spark: SparkSession, streams: list[KeyedStream]) -> DataFrame | None:
    """Bag union of the streams' sinks, each read through its own commit log.

    Reading each sink root separately keeps uncommitted files out; a single
    glob over all of them would not.
    """
    parts = [read_csv_sink(spark, s.sink) for s in streams]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
