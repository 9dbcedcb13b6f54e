"""Checkpoints and temporary tables that survive executor loss.

Intermediate results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.folders import COMPRESSION, get_file_system, write_table


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate results.

    It must be configured except in local mode, which falls back to a temporary directory removed when Python exits.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="daybook-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        root_dir = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/daybook-{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and sort order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


class ScratchSpace:
    """A context manager for a directory of temporary tables that is deleted on exit.

    Unlike a checkpoint, a written table has a known size and supports column pruning,
    so Spark plans joins on it from its actual size instead of compounding estimates.
    Each instance uses a new directory under ``inside`` if given, or under the scratch root otherwise.
    """

    def __init__(self, spark: SparkSession, inside: str | None = None) -> None:
        self._spark = spark
        self._folder = (
            new_scratch_path(spark, "scratch")
            if inside is None
            else f"{inside}/{uuid.uuid4().hex}"
        )

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary table and read it back."""
        return write_table(df, self.new_path(), COMPRESSION)

    def close(self) -> None:
        """Delete the scratch directory and its contents."""
        fs, scratch_dir = get_file_system(self._spark, self._folder)
        fs.delete(scratch_dir, True)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()
