"""Row numbers, running totals and percentiles over groups too large for one task.

A standard window processes each group in a single task. Here rows are range-partitioned evenly,
regardless of group boundaries; each partition is processed independently and then offset by the
total of the preceding partitions. The sorted rows are checkpointed because partition boundaries
are sampled and must not change if an executor is lost.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.frames import before, cumulative_window
from daybook.functions.money import coalesce_zero, add_totals
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.scratch import checkpointed
from daybook.session import get_shuffle_partitions

_SKETCH_ACCURACY = 2_000
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by`` and add a global row number starting at 1."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_stats = sorted_df.groupBy("_slice").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offset = _partition_offset("_rows", []) - F.col("_first") + 1
    # The offsets have one row per partition, so they are always small enough to broadcast.
    joined_df = sorted_df.join(
        F.broadcast(partition_stats.select("_slice", offset.alias("_shift"))), "_slice"
    )
    return joined_df.withColumn(output_col, F.col("_serial") + F.col("_shift")).drop(
        "_slice", "_serial", "_shift"
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
    position: str | None = None,
) -> DataFrame:
    """Add the exact, inclusive running total of ``value_col`` per group and, optionally, a row number named ``position``."""
    # Wrap the join key in a struct so null group values match each other.
    sorted_df = _sort_into_partitions(df, [*group_cols, *order_by]).withColumn(
        "_part", F.struct("_slice", *group_cols)
    )
    subtotals = sorted_df.groupBy("_slice", *group_cols).agg(
        F.sum(value_col).alias("_total"), F.count("*").alias("_rows")
    )
    # Only a partition's first group can have preceding rows, so this has at most one row per partition.
    offsets = subtotals.select(
        F.struct("_slice", *group_cols).alias("_part"),
        _partition_offset("_total", group_cols).alias("_total_before"),
        _partition_offset("_rows", group_cols).alias("_rows_before"),
    ).where("_rows_before > 0")
    partition_window = cumulative_window(
        Window.partitionBy("_slice", *group_cols).orderBy("_serial")
    )
    new_cols = {
        output_col: add_totals(
            coalesce_zero("_total_before"), F.sum(value_col).over(partition_window)
        )
    }
    if position is not None:
        new_cols[position] = coalesce_zero("_rows_before") + F.row_number().over(
            partition_window
        )
    return (
        sorted_df.repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
        .join(F.broadcast(offsets), "_part", "left")
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``row_count``, ``lowest``, ``highest`` and exact nearest-rank percentiles ``p<n>`` per group.

    The input rows are never sorted. A quantile sketch with bounded rank error brackets each percentile.
    A second pass counts the rows between the brackets and keeps only the values inside them.
    Null values are ignored; a null group key is treated as a regular group.
    """
    values_df = df.where(F.col(value_col).isNotNull()).select(
        F.struct(*group_cols).alias("group"), F.col(value_col).alias("value")
    )
    double_value = F.col("value").cast("double")
    quantiles = [
        min(max(n / 100 + margin, 0.0), 1.0)
        for n in percentiles
        for margin in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    sketches = values_df.groupBy("group").agg(
        F.percentile_approx(double_value, quantiles, _SKETCH_ACCURACY).alias("edges"),
        F.count("*").alias("row_count"),
    )

    brackets = [
        (F.col("edges")[2 * i], F.col("edges")[2 * i + 1])
        for i in range(len(percentiles))
    ]
    bucket_index = reduce(
        add,
        (
            (double_value >= low).cast("int") + (double_value > high).cast("int")
            for low, high in brackets
        ),
    )
    in_bracket = reduce(
        or_, (double_value.between(low, high) for low, high in brackets)
    )
    histogram = (
        skew_join(
            values_df,
            broadcast_if_small(checkpointed(sketches)),
            ["group"],
            how="inner",
        )
        .groupBy(
            "group",
            "row_count",
            bucket_index.alias("zone"),
            F.when(in_bracket, F.col("value")).alias("kept"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    cumulative_histogram = with_running_total(
        histogram, ["group"], ["lowest"], "rows", "rows_so_far"
    )

    def percentile(n: int) -> Column:
        reaches_rank = F.col("rows_so_far").cast("long") * 100 >= F.col("row_count") * n
        bucket = F.min(F.when(reaches_rank, F.struct("lowest", "kept")))
        return F.coalesce(
            bucket["kept"], F.raise_error(f"percentile {n} lies outside its bracket")
        ).alias(f"p{n}")

    min_max_aggs = [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    result = cumulative_histogram.groupBy("group", "row_count").agg(
        *min_max_aggs, *map(percentile, percentiles)
    )
    return result.select("group.*", *result.columns[1:])


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return checkpointed(df.orderBy(*order_by).withColumns(position_cols))


def _partition_offset(value_col: str, group_cols: Sequence[str]) -> Column:
    """Sum ``value_col`` over the group's preceding partitions, given one row per partition and group."""
    preceding_window = before(Window.partitionBy(*group_cols).orderBy("_slice"))
    return coalesce_zero(F.sum(value_col).over(preceding_window))
