"""SparkSession creation, default configuration and session-level utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Settings the jobs' query plans rely on. All can be set on a running session.
PLAN_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use sort aggregation to collect lists in one pass when the input is already sorted by key.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Ratings compress to about five bytes per row, so even small partitions justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Additional defaults applied by `build_session`.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative and streaming jobs repeat their plans; these two settings enable codegen reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults.

    `settings` overrides all defaults; `spark-submit` options override all but `STARTUP_SETTINGS`.
    """
    builder_config = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tastemill").config(map=builder_config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    return apply_default_settings(spark, PLAN_SETTINGS | SESSION_SETTINGS)


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str] = PLAN_SETTINGS
) -> SparkSession:
    """Apply `defaults` for any config keys that are not already set, and return the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write within the context.

    Otherwise shuffle files remain until garbage collection and accumulate on disk in loops.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def task_slots(spark: SparkSession) -> int:
    """Return the default parallelism, the minimum partition count for compute-heavy stages."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return a fixed partition count for small, compute-heavy shuffles AQE must not coalesce."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to use idle task slots, and return results in order.

    Steps inherit the caller's job group and scratch scope. Errors are raised after all finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame with `id` 0, for selecting literals."""
    return spark.range(0, 1, numPartitions=1)


def empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
