"""Hourly quantile summaries of readings, kept in a table and merged for longer periods.

A summary is a sketch with a bounded rank error that merging does not raise, so
quantiles of a day, or of any other set of hours, need no second look at the
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sketch size: the rank error stays near 0.15 % of the readings.
SKETCH = 4000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def hourly_summaries(readings: DataFrame, value: str) -> DataFrame:
    """One row per pid and UTC hour of ``micros``: their number and the sketch of ``value``."""
    hour = F.floor(F.col("micros") / F.lit(3_600_000_000))
    return readings.groupBy("pid", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double(value, SKETCH).alias("sketch")
    )


def merged_summaries(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH).alias("sketch")
    )


def add_portion(readings: DataFrame, value: str, path: str, number: int) -> None:
    """Add portion ``number`` (0, 1, ...) of the readings to the summaries at ``path``.

    Each portion writes the table's next version from the one before it, so
    adding a portion again after a failure changes nothing.
    """
    new = hourly_summaries(readings, value)
    if number > 0:
        older = read_summaries(readings.sparkSession, path, number - 1)
        new = merged_summaries(older.unionByName(new), "pid", "hour")
    new.write.mode("overwrite").parquet(f"{path}/version={number}")


def read_summaries(spark: SparkSession, path: str, number: int) -> DataFrame:
    """The summaries after portion ``number``."""
    return spark.read.parquet(f"{path}/version={number}")


def quantiles(summaries: DataFrame) -> DataFrame:
    """Replace each sketch by its quantiles."""
    return summaries.withColumns(
        {name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in QUANTILES.items()}
    ).drop("sketch")
