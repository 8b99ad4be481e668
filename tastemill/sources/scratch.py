"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, survives executor loss, keeps generated ids stable, and
gives the planner accurate size statistics, so Spark broadcasts it only when it is actually small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tastemill.sources.folders import (
    make_application_folder,
    make_temp_folder,
    temporary_folder,
)

Job = TypeVar("Job", bound=Callable)

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastemill-"))
    return sc.getCheckpointDir()


def _scratch_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = make_application_folder(spark, root)
    return _scope_folder.get() or _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    return f"{_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _use_scratch_folder(folder: str) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the context."""
    with temporary_folder(spark, _scratch_folder(spark)) as folder, _use_scratch_folder(
        folder
    ):
        yield


class IterationScratch:
    """Manage scratch tables for a loop where each iteration reads only the previous one's tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._remove_earlier = lambda: None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Scope one iteration, deleting the previous iteration's tables once it succeeds."""
        folder, cleanup = make_temp_folder(self._spark, _scratch_folder(self._spark))
        with _use_scratch_folder(folder):
            yield
        self._remove_earlier()
        self._remove_earlier = cleanup


def clears_scratch(job: Job) -> Job:
    """Wrap a job in a `scratch_scope`. It must take the session first and persist all its results."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> Any:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch Parquet and return a DataFrame that reads it back."""
    path = scratch_path(df.sparkSession, "table")
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized_df, metrics["rows"]
