"""Readers for source files, including formats other than Parquet."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.skew import skew_join
from daybook.scratch import checkpointed

# Text formats are read as strings and cast to the fixed schemas, since an inferred double would lose precision.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": "true", "mode": "FAILFAST"},
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}


def read_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a file or directory in a format listed in ``FORMAT_OPTIONS``, without applying a fixed schema."""
    return (
        spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format]).load(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are still read in parallel. Each task numbers the lines in its own file block, and the
    numbers are then offset by the line count of the preceding blocks.
    """
    lines = checkpointed(
        spark.read.text(path, lineSep="\n").select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    block_keys = ["file_path", "file_block_start"]
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
        .select(*block_keys, (cumulative_line_count - F.col("last")).alias("shift"))
    )
    line_no = F.col("serial") + F.col("shift")
    return skew_join(lines, block_offsets, block_keys).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )
