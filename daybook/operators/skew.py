"""Utilities for handling data skew caused by hot keys, such as a bank's own fee account."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from daybook.scratch import checkpointed
from daybook.session import get_shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.daybook.maxBroadcastRows"
BROADCAST_BYTES_SETTING = "spark.daybook.maxBroadcastBytes"
MIN_HOT_KEY_ROWS = 10_000

_BROADCAST_DEFAULTS = {
    BROADCAST_ROWS_SETTING: 2_000_000,
    BROADCAST_BYTES_SETTING: 128 << 20,
}
_SLOT_BYTES = 8
_REPEATS_PER_CHUNK = 10_000
_BUCKETS_PER_FREQUENT_KEY = 32


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` so that Spark can split skewed partitions.

    Unless ``lookup_df`` is broadcast, both sides are shuffled and adaptive query execution (AQE) splits
    oversized partitions across tasks. AQE only does this when both sides were shuffled for the join itself,
    which is not true of a table just grouped by the key. Adding the key's hash as a join key forces that shuffle.

    Apart from the join keys, the two sides must not share any column names.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    equalities = [f"{key} = {alias}" for key, alias in aliases.items()]
    join_expr = F.expr(
        " AND ".join(
            [
                *equalities,
                f"hash({', '.join(aliases)}) = hash({', '.join(aliases.values())})",
            ]
        )
    )
    if condition is not None:
        join_expr &= condition
    return df.join(lookup_df.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, source: DataFrame | None = None, growth: int = 1
) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row and byte limits; otherwise return it unchanged.

    To avoid computing ``df`` twice, pass a ``source`` to measure instead; ``df`` must be at most ``growth`` times its size.
    Spark's automatic broadcast relies on file sizes, which are unavailable for sources such as database tables.
    """
    return (
        F.broadcast(df)
        if is_broadcastable(df if source is None else source, growth)
        else df
    )


def prepare_lookup_table(
    df: DataFrame, source: DataFrame | None = None, growth: int = 1
) -> DataFrame:
    """Add a join hint to a lookup table with few rows per key, so the large side of the join is never sorted.

    The table is broadcast if ``source`` shows it is small enough (see ``broadcast_if_small``), or if it is within the
    limits once checkpointed. Otherwise it uses a shuffle hash join, where each task builds a hash table of its partition.
    """
    if source is not None and is_broadcastable(source, growth):
        return F.broadcast(df)
    df = checkpointed(df)
    return F.broadcast(df) if is_broadcastable(df) else df.hint("shuffle_hash")


def is_broadcastable(df: DataFrame, growth: int = 1) -> bool:
    """Return whether the row count and estimated size of ``df``, scaled by ``growth``, fit the broadcast limits."""
    max_rows, max_bytes = get_broadcast_limits(df.sparkSession)
    struct_df = df.select(F.struct("*").alias("row"))
    row_count, size_bytes = struct_df.agg(
        F.count("*"), F.sum(_estimate_bytes(F.col("row"), df.schema))
    ).first()
    return row_count * growth <= max_rows and (size_bytes or 0) * growth <= max_bytes


def get_broadcast_limits(spark: SparkSession) -> tuple[int, int]:
    """Return the maximum number of rows and bytes allowed in a single broadcast."""
    max_rows, max_bytes = (
        int(spark.conf.get(name, str(default)))
        for name, default in _BROADCAST_DEFAULTS.items()
    )
    return max_rows, max_bytes


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Join per-group statistics to ``df``. ``stats_df`` must have each group's row count in ``count_col``.

    Statistics for the N largest groups (N = shuffle partitions) are broadcast, so those groups' rows are never
    shuffled. No remaining group can exceed an average partition in size. Both inputs are read twice.
    """
    largest_groups = stats_df.orderBy(F.desc(count_col), *keys).limit(
        get_shuffle_partitions(df.sparkSession)
    )
    remaining_df = df.join(
        F.broadcast(largest_groups.select(*keys)), list(keys), "left_anti"
    )
    return skew_join(remaining_df, stats_df, keys).unionByName(
        df.join(F.broadcast(largest_groups), list(keys))
    )


def repeat_rows(
    df: DataFrame,
    num_copies: Column,
    index: str = "copy_no",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Emit ``num_copies`` copies of each row, numbered from 1 in the ``index`` column.

    Large counts are split into chunks, which are repartitioned across all tasks before being exploded. Chunks are
    hash-partitioned on their offset and the ``spread_by`` columns, or all columns if none are given.
    """
    chunks = (
        df.withColumn("_times", num_copies.cast("long"))
        .where("_times > 0")
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), "_times", F.lit(_REPEATS_PER_CHUNK))),
        )
    )
    chunk_end = F.least(F.col("_first") + (_REPEATS_PER_CHUNK - 1), "_times")
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *(spread_by or df.columns), "_first"
    )
    return repartitioned.withColumn(
        index, F.explode(F.sequence("_first", chunk_end))
    ).drop("_times", "_first")


def find_frequent_keys(
    df: DataFrame, key: str, share: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null keys with at least ``share`` of their group's rows, with ``key_rows`` and ``group_rows``.

    The first pass counts rows in a fixed number of hash buckets; the second counts only the few keys in
    buckets that reach the threshold. This keeps shuffles small regardless of key cardinality
    (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    bucket = F.pmod(F.xxhash64(key), math.ceil(_BUCKETS_PER_FREQUENT_KEY / share))
    bucketed_keys = df.where(F.col(key).isNotNull()).select(
        *group_cols, key, bucket.alias("_bucket")
    )
    frequent_buckets = (
        bucketed_keys.groupBy(*group_cols, "_bucket")
        .count()
        .withColumn("group_rows", F.sum("count").over(Window.partitionBy(*group_cols)))
        .where(F.col("count") >= F.col("group_rows") * share)
    )
    # Safe to broadcast: there are at most 1 / share frequent buckets per group.
    return (
        bucketed_keys.join(F.broadcast(frequent_buckets), [*group_cols, "_bucket"])
        .groupBy(*group_cols, key)
        .agg(F.count("*").alias("key_rows"), F.max("group_rows").alias("group_rows"))
        .where(F.col("key_rows") >= F.col("group_rows") * share)
    )


def build_hot_key_filter(
    df: DataFrame, key: str, min_rows: int = MIN_HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate matching keys that fill at least half an average shuffle partition, or None if none do.

    Keys with fewer than ``min_rows`` rows are excluded because they are not worth splitting.
    """
    frequent_keys = find_frequent_keys(
        df, key, share=0.5 / get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = [
        row[key] for row in frequent_keys.where(F.col("key_rows") >= min_rows).collect()
    ]
    return F.col(key).isin(hot_keys) if hot_keys else None


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes. Fixed-width columns are not read."""
    if isinstance(data_type, StructType):
        sizes = [
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        ]
    elif isinstance(data_type, MapType):
        keys_and_values = (
            (F.map_keys(value), data_type.keyType),
            (F.map_values(value), data_type.valueType),
        )
        sizes = [
            _estimate_bytes(array, ArrayType(element_type))
            for array, element_type in keys_and_values
        ]
    elif isinstance(data_type, ArrayType):
        sizes = [
            F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            )
        ]
    elif isinstance(data_type, StringType | BinaryType):
        sizes = [F.octet_length(value)]
    else:
        return F.lit(
            3 * _SLOT_BYTES if isinstance(data_type, DecimalType) else _SLOT_BYTES
        )
    return sum(map(F.zeroifnull, sizes), F.lit(_SLOT_BYTES).cast("long"))
