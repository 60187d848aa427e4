"""Materialization of intermediate results so that they survive executor loss.

Lineage is truncated by writing Parquet to the shared directory set by ``spark.checkpoint.dir``. This
also gives Spark the actual data size, so broadcast joins are not planned from estimates.
"""

import atexit
import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelspark.session import unless_set
from reelspark.sources.filesystem import FileSystem

T = TypeVar("T")

# Spark reads up to a row group at a time, so small row groups bound memory use even with large array columns.
# Combined with small pages, they also let a filter on a sorted column skip nearly all of a file.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "8",
    "parquet.page.size.row.check.max": "256",
    "parquet.page.row.count.limit": "8192",
}
# Delete shuffle files once a result is written; otherwise they remain until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_paths: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar(
    "scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory removed when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="reelspark-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/reelspark/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_shared_path` registered for cleanup by the enclosing :func:`scratch_scope`, if any."""
    path = new_shared_path(spark, prefix)
    tracked_paths = _scratch_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and return a scan of the result, in ``spark`` or the original session."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    with unless_set(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def attach_observation(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are collected when ``rows`` is computed, without an extra pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result together with the values of the named aggregate metrics."""
    rows, observation = attach_observation(rows, **metrics)
    return materialize(rows), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created inside the block.

    Use it around work whose results are written to a store; DataFrames built inside are unusable afterwards.
    """
    with removable(spark) as cleanup:
        try:
            yield
        finally:
            cleanup()


@contextmanager
def removable(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Yield a callback that deletes the directories that :func:`materialize` created inside the block.

    It may be called at any time. If it is never called, cleanup is left to the enclosing :func:`scratch_scope`.
    """
    parent_paths = _scratch_paths.get()
    tracked_paths = []

    def cleanup() -> None:
        fs = FileSystem(spark, get_shared_dir(spark))
        while tracked_paths:
            fs.remove(tracked_paths.pop())

    token = _scratch_paths.set(tracked_paths)
    try:
        yield cleanup
    finally:
        _scratch_paths.reset(token)
        if parent_paths is not None:
            parent_paths.extend(tracked_paths)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
