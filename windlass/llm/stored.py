"""Keeping an intermediate result on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlass.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The work behind ``df`` is then done once, and an executor that is lost
    later costs a re-read and not the whole lineage. Sums per key are kept this
    way before they are joined back to their rows: the join then has a shuffle
    of its own on both sides, and Spark can split a key that holds many rows.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
