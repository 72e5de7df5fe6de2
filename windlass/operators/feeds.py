"""Feed plans: which participants to stream together and in what chunks.

A plan lists participant codes (one stream each), a chunk size and an optional
cap on the number of chunks. A plan streams only as many full chunks as every
listed participant can supply, so all its streams run the same number of
batches. Codes are matched to ``accel_readings.pid`` exactly.

Plans are a small, fixed-size table; the member list derived from them is
checked before it is broadcast against the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.operators.joins import bounded_side, join_bounded, materialize
from windlass.operators.sequence import apply_numbering, numbering_offsets


def plan_members(plans: DataFrame) -> DataFrame:
    """One row per plan and distinct listed code: plan_name, pid, batch_size, max_batches."""
    return plans.select(
        "plan_name",
        F.explode(F.array_distinct("pids")).alias("pid"),
        "batch_size",
        "max_batches",
    )


def member_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """The lines of every plan member, with the plan's columns: one row per plan and line."""
    return join_bounded(lines, members, "pid", "inner")


def member_line_counts(lines: DataFrame, members: DataFrame) -> DataFrame:
    """members plus ``lines``: how many lines each listed code has (0 when none).

    Lines are first cut down to the listed codes with a broadcast semi-join,
    then counted per code with a partial aggregate.
    """
    members = materialize(members)
    codes = members.select("pid").distinct()
    counted = (
        join_bounded(lines.select("pid"), codes, "pid", "left_semi")
        .groupBy("pid")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return members.join(counted, "pid", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    )


def usable_chunks(plans: DataFrame, counts: DataFrame) -> DataFrame:
    """Per plan: the full chunks every listed code can supply, capped by max_batches.

    A code without lines makes it 0, and so does an empty list.
    """
    per_plan = counts.groupBy("plan_name").agg(
        F.min(F.floor(F.col("lines") / F.col("batch_size"))).alias("__least")
    )
    least = F.coalesce(F.col("__least"), F.lit(0))
    capped = F.when(F.col("max_batches").isNull(), least).otherwise(
        F.least(least, F.col("max_batches"))
    )
    return plans.join(per_plan, "plan_name", "left").select(
        "plan_name", capped.cast("int").alias("chunks")
    )


def staged_chunks(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """The lines each plan feeds, numbered into chunks.

    Each code's lines are numbered 1, 2, ... by line_no (skew-safe, see
    :func:`windlass.operators.sequence.number_within_key`); line k goes to chunk
    ceil(k / batch_size), and only chunks 1..usable count are kept. The
    numbering's per-range counts also give each code's line count, so the lines
    are scanned twice in all: once to count, once to number. One row per plan
    and kept line: plan_name, pid, chunk_no, line_no and the raw text fields.
    """
    members = materialize(plan_members(plans))
    codes = bounded_side(members.select("pid").distinct())
    own = lines.join(codes, "pid", "left_semi")
    offsets = materialize(numbering_offsets(own, "pid", "line_no"))
    totals = offsets.groupBy("pid").agg(F.sum("__n").alias("lines"))
    counts = members.join(totals, "pid", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    )
    plan_cols = members.join(usable_chunks(plans, counts), "plan_name", "inner").select(
        "plan_name", "pid", "batch_size", "chunks"
    )
    numbered = apply_numbering(own, bounded_side(offsets), "pid", "line_no", out="seq")
    placed = numbered.join(bounded_side(plan_cols), "pid", "inner")
    chunk = (F.floor((F.col("seq") - 1) / F.col("batch_size")) + 1).cast("int")
    return placed.withColumn("chunk_no", chunk).where(F.col("chunk_no") <= F.col("chunks")).select(
        "plan_name", "pid", "chunk_no", "line_no", "time", "x", "y", "z"
    )
