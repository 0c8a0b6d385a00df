"""Helpers for creating a Spark session and sharing it between jobs."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch generates more classes than the default codegen cache holds, forcing recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# The minimum limits task overhead; the maximum keeps a sort or aggregation within a few hundred megabytes.
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 1_000_000
# An invoice line takes 10-20 bytes in Parquet, so Spark's default split size would hold ten times MAX_ROWS_PER_TASK.
MAX_BYTES_PER_TASK = 16 * 2**20


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("pricewright").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the number of cores, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def compute_partition_count(
    spark: SparkSession, rows: int, max_rows_per_task: int | None = None
) -> int:
    """Return a partition count that caps rows per task. Counts above the core count round up to a multiple of it."""
    cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(rows / (max_rows_per_task or MAX_ROWS_PER_TASK))
    if min_partitions > cores:
        return cores * math.ceil(min_partitions / cores)
    return max(min_partitions, min(math.ceil(rows / MIN_ROWS_PER_TASK), cores), 1)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with an independent copy of the given session's configuration."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def clone_session_for_size(spark: SparkSession, stored_bytes: int) -> SparkSession:
    """Return a session with enough scan and shuffle partitions for ``stored_bytes``. The original is not modified."""
    min_partitions = math.ceil(stored_bytes / MAX_BYTES_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    if min_partitions <= cores:
        return spark
    cloned_session = clone_session(spark)
    for key in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
        cloned_session.conf.set(
            key,
            max(
                cores * math.ceil(min_partitions / cores), int(spark.conf.get(key) or 0)
            ),
        )
    return cloned_session


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
