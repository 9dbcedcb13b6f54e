"""Spark session configuration and task sizing for the jobs."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with wide decimals are small on disk but expensive to process, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One load generates more classes than the default cache size of 100, forcing recompilation for every day or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid launching a Spark job just to list a month or two of daily partitions.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
ROWS_PER_TASK_SETTING = "spark.daybook.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 250_000
_MIN_TASKS_TO_BOUND = 8
_FILE_BYTES_PER_ROW = 128
_SHUFFLE_BYTES_PER_ROW = 32


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition count are left to the deployment."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("daybook").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for sorts and aggregations."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Estimate how many tasks a row count needs to keep each task small and the cores busy."""
    return max(
        rows // task_rows(spark) + 1,
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily cap partition sizes so that a job on ``rows`` rows uses more tasks instead of larger ones.

    Wide decimals take several times more space in memory than on disk, so default-sized tasks spill.
    Stricter existing settings are kept, and all changes are reverted on exit. Small jobs are unaffected.
    """
    rows_per_task, overrides = task_rows(spark), {}
    if rows >= _MIN_TASKS_TO_BOUND * rows_per_task:
        byte_limits = {
            "spark.sql.files.maxPartitionBytes": _FILE_BYTES_PER_ROW * rows_per_task,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES_PER_ROW
            * rows_per_task,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": _SHUFFLE_BYTES_PER_ROW
            * rows_per_task
            // 4,
        }
        overrides = {
            key: limit
            for key, limit in byte_limits.items()
            if limit < _parse_bytes(spark.conf.get(key))
        }
        initial_partitions_key = (
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        if rows // rows_per_task > int(
            spark.conf.get(initial_partitions_key, None)
            or get_shuffle_partitions(spark)
        ):
            overrides[initial_partitions_key] = rows // rows_per_task
    original_conf = {key: spark.conf.getAll.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit)
