"""Bin packing of document pieces into training sequences, with lower bounds that measure packing quality.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing.
A partition whose sequence count equals its lower bound is provably optimal and is not processed further. The rest
are assigned to small groups, and each group pools and repacks the pieces of its underfilled sequences.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from daybook.llm.arrays import (
    group_indices_by_value,
    flatten_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from daybook.llm.best_fit import best_fit_decreasing, compute_bin_lower_bound
from daybook.llm.rows import unpack_row_struct, row_struct
from daybook.llm.tokenizing import TOKEN_ID_DTYPE, tokenize_into_pieces
from daybook.operators.ordered import with_row_number
from daybook.operators.skew import broadcast_if_small, skew_join, repeat_rows
from daybook.scratch import checkpointed

_PARTITIONS_PER_GROUP = 4
# A sequence id holds the partition id in its high bits and the index within the partition in this many low bits.
_SEQUENCE_BITS = 24
_RESULT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 4096,
    min_gain: float = 0.0,
) -> DataFrame:
    """Pack ``pieces`` by ``length``, returning each row with its ``sequence_id`` and its ``offset`` in that sequence.

    Each row also gets its ``partition``, that partition's sequence count ``partition_sequences``, and
    ``partition_bound``, a lower bound on that count. Repacking continues until at most one partition exceeds its
    bound, or a round saves no more than a ``min_gain`` fraction of all sequences (by default, until it saves none).

    The result does not depend on row order or partitioning; ties in length are broken by hash. Duplicate rows are
    each packed, and are spread across partitions. A length that is null or outside 1 to ``capacity`` raises an error.
    Other columns should be narrow, and are preserved unless their name collides with a result column. Empty input
    gives empty output.
    """
    length = F.col("row.length").cast("long")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"lengths must be 1 to {capacity}")
    )
    numbered_rows = repeat_rows(
        pieces.select(row_struct()).groupBy("row").count(), F.col("count")
    )
    rows = checkpointed(
        numbered_rows.select(
            "row",
            validated_length.alias("length"),
            F.xxhash64("row", "copy_no").alias("ticket"),
        )
    )
    schema = StructType(
        [*rows.schema, *(StructField(name, LongType()) for name in _RESULT_COLUMNS)]
    )

    num_partitions = max(1, math.ceil(rows.count() / partition_pieces))
    partitioned = rows.withColumn(
        "partition", F.pmod("ticket", F.lit(num_partitions))
    ).groupBy("partition")
    packed = checkpointed(
        partitioned.applyInArrow(lambda table: _pack_partition(table, capacity), schema)
    )
    total_sequences, num_above_bound, pending_sequences = _compute_packing_stats(packed)
    optimal_dfs, sequences_saved = [], math.inf
    while num_above_bound > 1 and sequences_saved > min_gain * total_sequences:
        optimal_dfs.append(packed.where("partition_sequences = partition_bound"))
        groups = _assign_partition_groups(
            packed.where("partition_sequences > partition_bound"),
            num_above_bound,
            len(optimal_dfs),
        ).groupBy("team")
        packed = checkpointed(
            groups.applyInArrow(lambda table: _repack_group(table, capacity), schema)
        )
        sequences_before = pending_sequences
        sequences_after, num_above_bound, pending_sequences = _compute_packing_stats(
            packed
        )
        sequences_saved = sequences_before - sequences_after
    return unpack_row_struct(
        reduce(lambda acc, df: acc.union(df), optimal_dfs, packed),
        {n: F.col(n) for n in _RESULT_COLUMNS},
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return each tokenized piece's placement. The ``ids_crc32`` checksum replaces the ids to avoid shuffling them.

    See ``tokenize_into_pieces`` and ``pack_pieces`` for edge case handling.
    """
    pieces = tokenize_into_pieces(documents, tokenizer_file, capacity, end_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def build_packed_sequences(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per packed sequence: its ``sequence_id``, ordered ``pieces`` and unpadded ``input_ids``.

    See ``tokenize_into_pieces`` and ``pack_pieces`` for edge case handling.
    """
    pieces = tokenize_into_pieces(documents, tokenizer_file, capacity, end_id)
    pieces = checkpointed(pieces.withColumn("serial", F.monotonically_increasing_id()))
    placements = pack_pieces(pieces.select("serial", "length"), capacity).select(
        "serial", "sequence_id", "offset"
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = (
        pieces.join(placements, "serial")
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
    )
    concatenated = sequences.select(
        "sequence_id",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "input_ids"
        ),
    )
    return concatenated.mapInArrow(
        _unpack_ids,
        concatenated.withColumn("input_ids", F.lit(None).cast("array<int>")).schema,
    )


def _compute_packing_stats(packed: DataFrame) -> tuple[int, int, int]:
    """Count all sequences, the partitions above their lower bound, and the sequences in those partitions."""
    partition_stats = packed.selectExpr(
        "partition", "partition_sequences AS n", "partition_bound AS bound"
    ).distinct()
    totals = partition_stats.selectExpr(
        "sum(n)", "count_if(n > bound)", "sum(if(n > bound, n, 0))"
    ).first()
    return tuple(value or 0 for value in totals)


def _assign_partition_groups(
    pieces: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Assign partitions to groups round-robin in random order, so groups are balanced and none is a singleton."""
    ranked_partitions = with_row_number(
        pieces.select("partition").distinct(),
        [F.xxhash64("partition", F.lit(seed))],
        "seat",
    )
    assignments = ranked_partitions.select(
        "partition",
        (F.col("seat") % math.ceil(num_partitions / _PARTITIONS_PER_GROUP)).alias(
            "team"
        ),
    )
    return skew_join(
        pieces, broadcast_if_small(assignments), ["partition"], how="inner"
    )


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by("ticket")
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _placed(
        pieces, (pieces["partition"].to_numpy() << _SEQUENCE_BITS) + bins, capacity
    )


def _repack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack a group's underfilled sequences together, reusing their ids. Keep the result only if it saves sequences."""
    pieces = pieces.sort_by("ticket")
    lengths = pieces["length"].to_numpy()
    sequence_ids = pieces["sequence_id"].to_numpy().copy()
    unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    is_underfilled = np.bincount(sequence_indices, lengths) < capacity
    repack_mask = is_underfilled[sequence_indices]
    bins = best_fit_decreasing(lengths[repack_mask], capacity)
    if bins.max() + 1 < is_underfilled.sum():
        sequence_ids[repack_mask] = unique_ids[is_underfilled][bins]
    return _placed(pieces, sequence_ids, capacity)


def _placed(pieces: pa.Table, sequence_ids: np.ndarray, capacity: int) -> pa.Table:
    order = np.lexsort([-pieces["length"].to_numpy(), sequence_ids])
    pieces = pieces.select(["row", "length", "ticket"]).take(order)
    sequence_ids = sequence_ids[order]
    lengths = pieces["length"].to_numpy()
    run_offsets = find_run_offsets(sequence_ids)
    token_offsets = lengths_to_offsets(lengths)
    partition_ids = sequence_ids >> _SEQUENCE_BITS
    sequence_counts, lower_bounds = np.empty((2, len(pieces)), np.int64)
    for indices in group_indices_by_value(partition_ids):
        sequence_counts[indices], lower_bounds[indices] = len(
            np.unique(sequence_ids[indices])
        ), compute_bin_lower_bound(lengths[indices], capacity)
    results = (
        sequence_ids,
        token_offsets[:-1]
        - token_offsets[run_offsets][offsets_to_segment_ids(run_offsets)],
        partition_ids,
        sequence_counts,
        lower_bounds,
    )
    return pa.table(
        [*pieces.columns, *results], [*pieces.column_names, *_RESULT_COLUMNS]
    )


def _unpack_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_strings(batch["input_ids"])
        ids = pa.ListArray.from_arrays(
            offsets // TOKEN_ID_DTYPE.itemsize,
            data.view(TOKEN_ID_DTYPE).astype(np.int32),
        )
        yield batch.drop_columns("input_ids").append_column("input_ids", ids)
