"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windlass.session import checkpoint_root, new_work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small derived tables that are read more than once, so their input
    is scanned a single time and a lost executor does not recompute them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_side(df: DataFrame) -> DataFrame:
    """Store a small derived table as Parquet, so that joins know its size in bytes.

    Spark then broadcasts it below ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles it beyond.
    """
    path = f"{new_work_dir(df.sparkSession, 'derived')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_bounded(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``big`` with a derived ``small`` side that is computed once and stored."""
    return big.join(bounded_side(small), on, how)
