"""Helpers for streaming a directory of Parquet files and processing its micro-batches.

None of the jobs set a watermark, so late data is never dropped. Instead of keeping all history
in a state store, each job keeps it in day-partitioned tables and reads only the partitions that
a batch touches. All writes are idempotent, so a batch that Spark replays after a restart is
neither lost nor duplicated.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from daybook.scratch import new_scratch_path
from daybook.sources.folders import list_dir
from daybook.sources.ledger import read_source, get_source_path
from daybook.sources.schemas import SOURCE_SCHEMAS, conform_to_schema

BatchHandler = Callable[[DataFrame, int], None]

# Per-type sentinel defaults for columns missing from a file, which Spark would otherwise read as nulls.
_MISSING_COLUMN_SENTINELS = {
    "long": "-8765432109876543219L",
    "decimal": "-876543210987654.32109877BD",
    "date": "DATE '-8765-04-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0008-07-06 05:04:03.210987'",
    "string": "'absent 8765432109876543219'",
}


def read_feed(
    spark: SparkSession, path: str, source_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving in ``path`` using the fixed schema for ``source_name``.

    A missing column is an error rather than being read as nulls. ``SchemaError`` is raised immediately
    if the first file lacks it; for any other file, the batch fails.
    """
    schema = SOURCE_SCHEMAS[source_name]
    if any(not entry.startswith(("_", ".")) for entry in list_dir(spark, path)):
        conform_to_schema(spark.read.parquet(path), schema)
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.typeName()]
        for field in schema
    }
    fields_with_defaults = [
        StructField(
            field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinels[field.name]}
        )
        for field in schema
    ]
    reader = spark.readStream.schema(StructType(fields_with_defaults))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    validated_columns = (
        F.expr(
            f"if({column} = {sentinel}, raise_error('a file of the feed lacks the column {column}'), {column})"
        )
        for column, sentinel in sentinels.items()
    )
    return reader.parquet(path).select(*validated_columns).toDF(*schema.names)


def replay_source(
    spark: SparkSession, data_dir: str, source_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay all rows of a stored source, unchanged, as a stream of roughly ``num_batches`` micro-batches.

    Spark streams whole files from a directory, so a source with too few files is first split into more.
    """
    source_df = read_source(spark, data_dir, source_name)
    path = get_source_path(data_dir, source_name)
    if len(source_df.inputFiles()) < max(num_batches, 2):
        path = new_scratch_path(spark, "feed")
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / num_batches)
        ).parquet(path)
    files = spark.read.schema(source_df.schema).parquet(path).inputFiles()
    return read_feed(spark, path, source_name, math.ceil(len(files) / num_batches))


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query on ``stream_df``, resuming from any checkpoint at ``checkpoint_path``.

    With a ``trigger_interval`` such as "1 minute", the query runs until it is stopped.
    Without one, it processes the available files and terminates.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).foreachBatch(handler).start()
