"""Cluster utilities for shared storage, checkpointing, caching and size-checked broadcasts."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BROADCAST_LIMIT_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 64


def is_local_mode(spark: SparkSession) -> bool:
    """Return True in local mode, where all tasks share one JVM and one disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Return a unique path under the shared directory for a run with no output location."""
    return f"{get_shared_dir(spark)}/shelfcast/{job}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def small_tasks(spark: SparkSession, size: str) -> Iterator[None]:
    """Temporarily set the AQE advisory partition size to `size`, unless it is already configured.

    With a high compute cost per byte, a few long tasks leave most cores idle in the last wave.
    """
    if spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None):
        yield
        return
    spark.conf.set(ADVISORY_PARTITION_SIZE_KEY, size)
    try:
        yield
    finally:
        spark.conf.unset(ADVISORY_PARTITION_SIZE_KEY)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of `rows` is within the broadcast limit. Triggers a job."""
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    (total_bytes,) = rows.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast join hint if `rows` is within the broadcast limit.

    AQE can also switch to a broadcast join, but only after the other side has been shuffled.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
