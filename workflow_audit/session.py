"""Spark session defaults and helpers for materializing intermediate results on shared storage."""

from __future__ import annotations

import itertools
import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from workflow_audit.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PREVIOUS_SETTINGS: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_SETTING_LOCK = threading.Lock()

# Typical size of a Parquet row group, which Spark cannot split.
SPREAD_BYTES = 2**27

# Applied only to keys that are not already set on the session.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text lengths vary widely, so a row limit alone would not bound Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state grows with the number of keys, so it must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class WriteResult(NamedTuple):
    """A DataFrame persisted to shared storage, with the row count and metrics observed during the write."""

    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]


def create_session(
    app_name: str = "workflow-audit", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for audit jobs. The master, memory and partition counts come from ``spark-submit``."""
    base_config = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return apply_defaults(
        SparkSession.builder.appName(app_name)
        .config(map=base_config | (config or {}))
        .getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults that the jobs rely on, without overriding existing session config."""
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="workflow-audit-")
        )
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary(prefix)


def save(
    rows: DataFrame,
    path: str | None = None,
    partition_by: str | None = None,
    **metrics: Column,
) -> WriteResult:
    """Write rows as Parquet and read them back. ``path`` must not exist yet and defaults to a scratch location."""
    spark = rows.sparkSession
    path = path or f"{create_scratch_dir(spark, 'table')}/rows"
    observed_df, observation = _observe(rows, metrics)
    observed_df.write.parquet(path, partitionBy=partition_by)
    return _build_write_result(
        spark.read.schema(rows.schema).parquet(path), observation
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once into a scratch table, which allows column pruning and gives Spark accurate size statistics."""
    return save(rows).rows


@contextmanager
def workspace(
    spark: SparkSession, prefix: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for the steps of a long job. Its tables are deleted when the context exits.

    Each step is persisted to shared storage, so its shuffle files are cleaned up as soon as it finishes.
    """
    table_ids = itertools.count()
    with Folder(spark, get_checkpoint_dir(spark)).temporary(
        prefix
    ) as temp_dir, _shuffle_cleanup_enabled(spark):
        yield lambda rows: save(rows, f"{temp_dir}/{next(table_ids)}").rows


def checkpoint(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Truncate the lineage of narrow rows with a reliable checkpoint, which starts faster than a table write."""
    get_checkpoint_dir(rows.sparkSession)
    observed_df, observation = _observe(rows, metrics)
    return _build_write_result(observed_df.checkpoint(), observation)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(F.inline(F.array().cast(f"ARRAY<STRUCT<{schema}>>")))
        .limit(0)
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input is small enough for a single task."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if size_bytes <= SPREAD_BYTES
        else rows
    )


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with the row count to bound per-task aggregation memory.

    Adaptive query execution only coalesces a fixed initial number of partitions, and does so by compressed size.
    A hash table needs many times that much memory.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(min(row_count, parallelism), row_count // rows_per_task + 1), *key
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that a small job does not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup session-wide. If contexts overlap, only the last to exit restores the setting."""
    with _SETTING_LOCK:
        _PREVIOUS_SETTINGS.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _SETTING_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _PREVIOUS_SETTINGS[spark].pop())


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count("*").alias("row_count"), *metric_columns),
        observation,
    )


def _build_write_result(rows: DataFrame, observation: Observation) -> WriteResult:
    metrics = observation.get
    return WriteResult(rows, metrics.pop("row_count"), metrics)
