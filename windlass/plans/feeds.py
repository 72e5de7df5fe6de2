"""Feed-plan jobs: split the export per plan, size and stage each plan's chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.operators.feeds import (
    member_line_counts,
    member_lines,
    plan_members,
    staged_chunks,
    usable_chunks,
)
from windlass.session import new_work_dir
from windlass.sinks.files import write_chunk_files
from windlass.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "accel_readings"), read_table(spark, root, "feed_plans")


def split_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per plan, the lines of the participants it lists (codes matched exactly)."""
    lines, plans = _inputs(spark, root)
    return member_lines(lines.select("line_no", "pid"), plan_members(plans)).select(
        "plan_name", "line_no", "pid"
    )


def common_chunk_count(spark: SparkSession, root: str) -> DataFrame:
    """Per plan, the full chunks every listed participant can supply, capped."""
    lines, plans = _inputs(spark, root)
    return usable_chunks(plans, member_line_counts(lines, plan_members(plans)))


def member_status(spark: SparkSession, root: str) -> DataFrame:
    """Per plan and listed code: enrolled or not, lines, full chunks and tail lines."""
    lines, plans = _inputs(spark, root)
    counts = member_line_counts(lines, plan_members(plans))
    enrolled = read_table(spark, root, "participants").select(
        "pid", F.lit(True).alias("enrolled")
    )
    full = F.floor(F.col("lines") / F.col("batch_size")).cast("bigint")
    return counts.join(enrolled, "pid", "left").select(
        "plan_name",
        "pid",
        F.coalesce(F.col("enrolled"), F.lit(False)).alias("enrolled"),
        "lines",
        full.alias("full_chunks"),
        (F.col("lines") - full * F.col("batch_size")).cast("bigint").alias("tail_lines"),
    )


def stage_plan_chunks(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Write each plan's chunks below ``work`` and return the staged lines.

    ``work/manifest`` holds every staged line as Parquet; ``work/chunks`` holds
    one headerless CSV file per plan, participant and chunk, at
    ``plan=<plan>/member=<pid>/chunk=<n>/``, with fields time, pid, x, y, z in
    line order. Both are complete before this returns, so streams may start.
    """
    lines, plans = _inputs(spark, root)
    manifest = f"{work}/manifest"
    staged_chunks(lines, plans).write.parquet(manifest)
    staged = spark.read.parquet(manifest)
    write_chunk_files(
        staged.select(
            F.col("plan_name").alias("plan"),
            F.col("pid").alias("member"),
            F.col("chunk_no").alias("chunk"),
            "line_no",
            "time",
            "pid",
            "x",
            "y",
            "z",
        ),
        f"{work}/chunks",
        folders=("plan", "member", "chunk"),
        fields=("time", "pid", "x", "y", "z"),
        order="line_no",
    )
    return staged


def feed_staging_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage every plan's chunk files in a fresh folder; return the staged lines."""
    return stage_plan_chunks(spark, root, new_work_dir(spark, "feed_staging"))


_MEMBERS_SQL = """
members AS (
  SELECT DISTINCT plan_name, unnest(pids) AS pid, batch_size, max_batches FROM feed_plans
), counts AS (
  SELECT m.*, (SELECT count(*) FROM accel_readings a WHERE a.pid = m.pid) AS lines FROM members m
), usable AS (
  SELECT p.plan_name,
         CASE WHEN p.max_batches IS NULL THEN coalesce(u.least_chunks, 0)
              ELSE least(coalesce(u.least_chunks, 0), p.max_batches) END AS chunks
  FROM feed_plans p
  LEFT JOIN (SELECT plan_name, min(lines // batch_size) AS least_chunks FROM counts GROUP BY plan_name) u
    ON p.plan_name = u.plan_name
)"""

SPLIT_BY_PLAN_SQL = f"""
WITH {_MEMBERS_SQL}
SELECT m.plan_name, a.line_no, a.pid FROM members m JOIN accel_readings a ON a.pid = m.pid
"""

COMMON_CHUNK_COUNT_SQL = f"WITH {_MEMBERS_SQL} SELECT plan_name, chunks::INTEGER AS chunks FROM usable"

MEMBER_STATUS_SQL = f"""
WITH {_MEMBERS_SQL}
SELECT c.plan_name, c.pid, EXISTS (SELECT 1 FROM participants p WHERE p.pid = c.pid) AS enrolled,
       c.lines, (c.lines // c.batch_size)::BIGINT AS full_chunks,
       (c.lines - c.lines // c.batch_size * c.batch_size)::BIGINT AS tail_lines
FROM counts c
"""

# Staged lines: each listed code's lines numbered by line_no, cut into chunks.
STAGED_LINES_SQL = f"""
{_MEMBERS_SQL}, numbered AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.pid ORDER BY a.line_no) AS seq
  FROM accel_readings a WHERE a.pid IN (SELECT pid FROM members)
), staged AS (
  SELECT m.plan_name, n.pid, ((n.seq - 1) // m.batch_size + 1)::INTEGER AS chunk_no,
         n.line_no, n.time, n.x, n.y, n.z
  FROM members m JOIN numbered n ON n.pid = m.pid JOIN usable u ON u.plan_name = m.plan_name
  WHERE (n.seq - 1) // m.batch_size + 1 <= u.chunks
)"""

FEED_STAGING_SQL = f"WITH {STAGED_LINES_SQL} SELECT * FROM staged"
