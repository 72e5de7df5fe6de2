"""One clean table of readings from a stream of raw export lines.

Every micro-batch is split into usable readings and lines set aside with a
reason. A reading that was sent before, however long ago, is recognised by a
look at the stored table. That is kept by event hour, so a batch reads back only
the hours that it has readings of.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windlass.functions.parsing import clean_text, is_blank
from windlass.operators.joins import bounded_side
from windlass.operators.readings import AXES, with_typed_fields
from windlass.sources.csv import READING_FIELDS

READING = ("pid", "time", *AXES)
CURATED_SCHEMA = (
    "line_no bigint, pid string, device string, sample_hz int, time timestamp, x double, y double, z double, hour bigint, batch bigint"
)


def judged_lines(lines: DataFrame, participants: DataFrame) -> DataFrame:
    """Lines as they are, each with its ``reading`` and the first ``reason`` against it, null if usable.

    Codes count without white space around them and with a-z as capitals, and
    must then be a participant's. A time of 0 means that the clock was not set.
    """
    code = F.translate(clean_text("pid"), string.ascii_lowercase, string.ascii_uppercase)
    known = participants.select(F.col("pid").alias("known_pid"), "device", "sample_hz")
    typed = with_typed_fields(lines).join(known, code == F.col("known_pid"), "left")
    axes = [F.col(f"{c}_num") for c in AXES]
    reason = (
        F.when(is_blank("pid"), "pid_missing")
        .when(F.col("known_pid").isNull(), "pid_unknown")
        .when(F.col("event_time").isNull(), "time_invalid")
        .when(F.unix_micros("event_time") == 0, "clock_unset")
        .when(F.greatest(*(a.isNull() for a in axes)), "axis_invalid")
    )
    reading = F.struct(
        F.col("known_pid").alias("pid"), "device", "sample_hz", F.col("event_time").alias("time"),
        *(a.alias(c) for a, c in zip(axes, AXES)), F.floor(F.unix_micros("event_time") / 3_600_000_000).alias("hour"),
    )
    return typed.select("line_no", *READING_FIELDS, reading.alias("reading"), reason.alias("reason"))


def add_to_curated(lines: DataFrame, batch_id: int, participants: DataFrame, path: str) -> None:
    """Store one batch of lines below ``path``: new readings in ``clean``, the rest in ``set_aside``.

    A retried batch replaces its own rows and compares only with earlier ones.
    The judged lines are stored and read in parts by column, since a task would
    have to read a cached part whole.
    """
    spark = lines.sparkSession
    judged = bounded_side(judged_lines(lines, participants))
    aside = judged.where("reason is not null").drop("reading")
    aside.write.mode("overwrite").parquet(f"{path}/set_aside/batch={batch_id}")
    rows = judged.where("reason is null").select("line_no", "reading.*")
    first = F.min_by(F.struct("line_no", "device", "sample_hz", "hour"), "line_no").alias("first")
    new = rows.groupBy(*READING).agg(first).select("first.*", *READING)
    if batch_id > 0:
        # One row per hour that the batch has readings of.
        hours = [r.hour for r in rows.select("hour").distinct().collect()]
        stored = read_curated(spark, path).where((F.col("batch") < batch_id) & F.col("hour").isin(hours))
        new = new.join(stored.select(*READING), list(READING), "left_anti")
    new.write.mode("overwrite").partitionBy("hour").parquet(f"{path}/clean/batch={batch_id}")


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The clean table, with the event hour and the batch that each reading came in."""
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{path}/clean")


def start_curated(
    lines: DataFrame, participants: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the clean table at ``path`` from a stream of lines (line_no, time, pid, x, y, z)."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: add_to_curated(batch, number, participants, path)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
