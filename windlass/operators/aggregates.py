"""Grouped sums, distinct keys, column profiles and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def sum_numeric_columns(
    df: DataFrame, by: str | Sequence[str], cols: Sequence[str] | None = None
) -> DataFrame:
    """Grouped sum of the named columns, or of every numeric non-key column.

    Sums run as partial aggregates before the shuffle, so a hot key costs one
    row per map task, not one row per input row.
    """
    keys = [by] if isinstance(by, str) else list(by)
    if cols is None:
        cols = [
            f.name
            for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in keys
        ]
    return df.groupBy(*keys).agg(*[F.sum(c).alias(f"sum_{c}") for c in cols])


def distinct_keys(df: DataFrame, column: str, *, keep_null: bool = False) -> DataFrame:
    """The distinct values of ``column``; NULL is dropped unless ``keep_null``."""
    out = df.select(column)
    if not keep_null:
        out = out.where(F.col(column).isNotNull())
    return out.distinct()


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type, 1-based position, rows and non-nulls.

    All counts come from a single aggregation pass; the one-row result is then
    unpivoted with ``stack``.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    parts = []
    for i, f in enumerate(fields):
        name = f.name.replace("'", "\\'")
        parts.append(f"'{name}', '{f.dataType.simpleString()}', {i + 1}, __nn{i}")
    stacked = f"stack({len(fields)}, {', '.join(parts)}) as (column_name, data_type, position, non_null)"
    return counts.selectExpr("__rows as rows", stacked).select(
        "column_name",
        "data_type",
        F.col("position").cast("int").alias("position"),
        "rows",
        F.col("non_null").cast("bigint").alias("non_null"),
    )


def competition_rank(df: DataFrame, value: str, *, out: str = "rank") -> DataFrame:
    """Rank rows by ``value`` descending: ties share the lowest rank, gaps follow.

    The rank of a value is 1 + the number of rows with a larger value. It is
    computed on the histogram of distinct values, so no single task has to sort
    every row.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        value, (F.coalesce(F.sum("__n").over(above), F.lit(0)) + 1).cast("int").alias(out)
    )
    return df.join(ranks, value, "inner")
