"""The built-in rate source, for live windowed-sum runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def rate_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Stream ``(timestamp, value)`` rows, ``value`` counting up from 0."""
    return (
        spark.readStream.format("rate")
        .option("rowsPerSecond", int(rows_per_second))
        .load()
    )
