"""Loading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown, so callers select only
    the columns they need and Catalyst narrows the scan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
