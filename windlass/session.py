"""Session settings and the shared work folder.

Jobs that stage files, keep checkpoints or cut lineage write below the folder
the cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting gets a fresh folder of its own, created here.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions.

    On a cluster the folder must be on shared storage, so a missing setting is
    an error rather than a silent fall-back to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage"
            )
        root = tempfile.mkdtemp(prefix="windlass-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of ``job`` below the shared root.

    Each run gets its own folder, so nothing earlier is overwritten or deleted.
    """
    path = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    if _is_local(spark) and ("://" not in path or path.startswith("file:")):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone, so timestamps print and bucket in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def conf_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of the block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def brief_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List folders of many files in a few tasks per core, not in one task per file.

    A stream's source lists its files at every trigger, so let it run inside the block.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    return conf_set(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))


def state_partitions(spark: SparkSession, wanted: int | None = None) -> int:
    """Partitions for a stream's state: ``wanted``, else the cluster's parallelism.

    A stateful query fixes its partition count at its first start and keeps it
    in the checkpoint. The batch default (often 200) would make every
    micro-batch of a small state run hundreds of tasks.
    """
    return int(wanted or spark.sparkContext.defaultParallelism)
