"""The micro-batch model of a watermarked windowed aggregation.

Structured Streaming decides lateness per micro-batch: with an event-time
watermark of ``delay``, batch *b* drops a row from a window when the window ends
at or before W(b - 2), where W(b) is the greatest event time seen in batches
0..b minus ``delay`` (the late-row filter uses the watermark of the previous
batch, which was computed from batches up to b - 2). Rows of batches 0 and 1
are never dropped.

Given recorded delivery times, the batches a processing-time trigger would have
formed are the non-empty trigger intervals, so it is known for every row which
batch took it and whether it came too late.

The per-batch table has one row per non-empty interval, so its size grows with
the time span covered, not with the row count; it is checked before it is
broadcast to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlass.operators.joins import join_bounded
from windlass.operators.sequence import max_of_earlier

MICROS = 1_000_000


def _seconds(c: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(c) / F.lit(seconds * MICROS))


def delivery_batches(
    df: DataFrame,
    *,
    delivered: str = "delivered_at",
    event: str = "timestamp",
    interval_seconds: int = 20,
    delay_seconds: int = 5,
    filter_lag: int = 2,
) -> DataFrame:
    """One row per micro-batch a ``interval_seconds`` trigger makes of ``df``.

    Columns: interval (index of the trigger interval), batch_id, interval_start,
    rows, max_timestamp, watermark W(batch_id) and drop_cutoff
    W(batch_id - filter_lag), NULL for the first batches.
    """
    per = df.groupBy(_seconds(F.col(delivered), interval_seconds).alias("interval")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(event).alias("max_timestamp")
    )
    order = Window.orderBy("interval")
    delay = F.make_interval(secs=F.lit(delay_seconds))
    return (
        per.withColumn("batch_id", (F.row_number().over(order) - 1).cast("bigint"))
        .withColumn(
            "interval_start",
            F.timestamp_micros(F.col("interval") * F.lit(interval_seconds * MICROS)),
        )
        .withColumn(
            "watermark",
            F.max("max_timestamp").over(order.rowsBetween(Window.unboundedPreceding, 0))
            - delay,
        )
        .withColumn("drop_cutoff", F.lag("watermark", filter_lag).over(order))
    )


def assign_delivery_batches(
    df: DataFrame,
    *,
    delivered: str = "delivered_at",
    event: str = "timestamp",
    interval_seconds: int = 20,
    delay_seconds: int = 5,
) -> DataFrame:
    """Add batch_id and drop_cutoff to every row of ``df``."""
    batches = delivery_batches(
        df,
        delivered=delivered,
        event=event,
        interval_seconds=interval_seconds,
        delay_seconds=delay_seconds,
    ).select("interval", "batch_id", "drop_cutoff")
    keyed = df.withColumn("interval", _seconds(F.col(delivered), interval_seconds))
    return join_bounded(keyed, batches, "interval").drop("interval")


def ordinal_batches(
    df: DataFrame,
    *,
    seq: str,
    event: str,
    batch_rows: int,
    delay_seconds: int = 5,
) -> DataFrame:
    """Late-row cutoffs when batches are consecutive runs of ``batch_rows`` rows.

    ``seq`` numbers all rows 1, 2, ... in arrival order, so batch ids are dense;
    ``event`` is NULL for rows that do not reach the watermark. Returns one row
    per batch from 1 on: batch_id and drop_cutoff = W(batch_id - 2), NULL when
    there is no earlier event time. The running maximum over batches is split
    into ranges (see :func:`windlass.operators.sequence.max_of_earlier`), so the
    per-batch table may grow with the input.
    """
    per = df.groupBy(
        F.floor((F.col(seq) - 1) / F.lit(batch_rows)).cast("bigint").alias("batch_id")
    ).agg(F.max(event).alias("__max"))
    earlier = max_of_earlier(per, None, "batch_id", "__max", out="__earlier")
    delay = F.make_interval(secs=F.lit(delay_seconds))
    # max over batches < k is W(k + 1 - 2) + delay: it decides batch k + 1.
    return earlier.select(
        (F.col("batch_id") + 1).alias("batch_id"), (F.col("__earlier") - delay).alias("drop_cutoff")
    )


def kept_in_window(window_end: Column) -> Column:
    """True unless the row's batch drops it from the window ending at ``window_end``."""
    cutoff = F.col("drop_cutoff")
    return cutoff.isNull() | (window_end > cutoff)
