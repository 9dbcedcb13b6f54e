"""Range sharding by sampled splitters, with built-in functions only.

Keys are sampled in proportion to their size, and the quantiles of the sample cut the key space into
ranges. The ranges are then measured exactly. One that is overfull, because it is too large for a task or
would overfill a shard, is sampled and subdivided in turn. Consecutive ranges make up a shard.

A record's ``place`` is its key, its tie-breaker and a serial number, so even a key or a repeated row that
holds most of the data can be subdivided. Only samples and totals are collected, a fixed number per range.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.rows import unpack_row_struct, row_struct
from daybook.scratch import checkpointed
from daybook.session import get_shuffle_partitions

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SORT_KEY_FIELDS = ("key", "tie", "serial")
_SAMPLES_PER_RANGE = 16
_MAX_BOUNDARY_SPLITS = 32

SortKey = tuple[int | str, int, int]


@dataclass(frozen=True)
class _RangeStats:
    number: int
    rows: int
    size: int
    before: int
    first: SortKey
    last: SortKey

    @property
    def depth(self) -> int:
        """How many leading parts of a place all its records share: 1 or more for a single key."""
        return next(
            (i for i in range(len(_SORT_KEY_FIELDS)) if self.first[i] != self.last[i]),
            len(_SORT_KEY_FIELDS),
        )


def assign_shards(
    records: DataFrame,
    key: Column,
    size: Column,
    shards: int,
    tie: Column | None = None,
    tolerance: float = 0.02,
) -> DataFrame:
    """Every record with its ``shard``, from 0, and its ``slot`` there, gapless from 0.

    Shards are consecutive ranges of ``key``, an integer or a string; hash it to shuffle. Equal keys are
    ordered by the integer ``tie``. The ``size`` of each shard differs from the mean by at most the slack:
    ``tolerance`` times the mean, or the largest record if that is more. Records of one key stay in one shard
    unless together they exceed the slack.

    Null keys and ties come first, and a size that is null or below 1 counts as 1. Repeated rows each get a
    slot. A very large record is never cut, so it may leave shards empty, as may having few records. Other
    columns are kept, unless they have a result's name. No rows give no rows.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("there must be at least one shard and a positive tolerance")
    key_type = "string" if records.select(key).dtypes[0][1] == "string" else "bigint"
    place = F.struct(
        F.coalesce(
            key.cast(key_type), F.lit("" if key_type == "string" else _LOWEST)
        ).alias("key"),
        F.coalesce(
            (F.lit(None) if tie is None else tie).cast("long"), F.lit(_LOWEST)
        ).alias("tie"),
        F.monotonically_increasing_id().alias("serial"),
    )
    weight = F.greatest(size.cast("long"), F.lit(1))
    rows = checkpointed(
        records.select(row_struct(), place.alias("place"), weight.alias("size"))
    )
    splitters, ranges = _choose_ranges(rows, shards, tolerance)

    total = sum(part.size for part in ranges)
    starts: list[dict | None] = [None] * (len(splitters) + 1)
    filled: Counter[int] = Counter()
    for part in ranges:
        shard = (2 * part.before + part.size) * shards // (2 * total)
        starts[part.number] = {"shard": shard, "slot": filled[shard]}
        filled[shard] += part.rows
    start = _array_literal(starts, "array<struct<shard: int, slot: bigint>>")[
        F.col("range")
    ]
    slot = (
        start["slot"]
        + F.row_number().over(Window.partitionBy("range").orderBy("place"))
        - 1
    )
    return unpack_row_struct(
        _with_range_id(rows, splitters), {"shard": start["shard"], "slot": slot}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write what ``assign_shards`` returned as Parquet, a folder per shard, each file a run of slots in order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _choose_ranges(
    rows: DataFrame, shards: int, tolerance: float
) -> tuple[list[SortKey], list[_RangeStats]]:
    total, largest = rows.agg(F.sum("size"), F.max("size")).first()
    if total is None:
        return [], []
    border_size = tolerance * total / shards
    task_size = total / get_shuffle_partitions(rows.sparkSession)

    def parts_wanted(part: _RangeStats) -> int:
        if part.depth and part.size <= max(border_size, largest):
            return 1
        borders = (
            (part.before + part.size) * shards - 1
        ) // total - part.before * shards // total
        for_tasks = math.ceil(3 * part.size / task_size) if part.size > task_size else 1
        for_shards = (
            math.ceil(3 * part.size / border_size) if part.size > border_size else 1
        )
        return max(for_tasks, min(for_shards, borders * _MAX_BOUNDARY_SPLITS))

    splitters: list[SortKey] = []
    while True:
        ranges = _compute_range_stats(_with_range_id(rows, splitters))
        overfull = {part: parts for part in ranges if (parts := parts_wanted(part)) > 1}
        if not overfull:
            return splitters, ranges
        samples = _sample_split_candidates(_with_range_id(rows, splitters), overfull)
        found = (
            place
            for part, parts in overfull.items()
            for place in _choose_splitters(part, samples[part.number], parts)
        )
        splitters = sorted({*splitters, *found})


def _compute_range_stats(rows: DataFrame) -> list[_RangeStats]:
    totals = sorted(
        rows.groupBy("range")
        .agg(F.count("*"), F.sum("size"), F.min("place"), F.max("place"))
        .collect()
    )
    ranges, before = [], 0
    for number, count, size, first, last in totals:
        ranges.append(
            _RangeStats(number, count, size, before, tuple(first), tuple(last))
        )
        before += size
    return ranges


def _sample_split_candidates(
    rows: DataFrame, overfull: dict[_RangeStats, int]
) -> dict[int, list[tuple[SortKey, float]]]:
    """Per overfull range, places where it may be cut, drawn by size, each with the size that it stands for."""
    plans: list[dict | None] = [None] * (max(part.number for part in overfull) + 1)
    for part, parts in overfull.items():
        plans[part.number] = {
            "depth": part.depth,
            "step": part.size / (parts * _SAMPLES_PER_RANGE),
        }
    plan = F.get(
        _array_literal(plans, "array<struct<depth: int, step: double>>"), F.col("range")
    )
    cut = f"struct(place.key, if(depth > 0, place.tie, {_LOWEST}L), if(depth > 1, place.serial, {_LOWEST}L))"
    draws = (
        rows.select(
            "range",
            "place",
            "size",
            plan["depth"].alias("depth"),
            plan["step"].alias("step"),
        )
        .where("step IS NOT NULL")
        .groupBy("range", "step", F.expr(cut).alias("cut"))
        .agg(F.sum("size").alias("size"))
        .where(
            F.pmod(F.xxhash64("cut", "step"), 2**53) / 2**53 * F.col("step")
            < F.col("size")
        )
    )
    samples = defaultdict(list)
    for number, place, weight in sorted(
        draws.select("range", "cut", F.greatest("size", "step")).collect()
    ):
        samples[number].append((tuple(place), weight))
    return samples


def _choose_splitters(
    part: _RangeStats, sample: list[tuple[SortKey, float]], parts: int
) -> list[SortKey]:
    """Splitters for a range. At least one lies strictly inside, so subdividing always ends."""

    def padded(place: SortKey, padding: int) -> SortKey:
        return (*place[: part.depth + 1], padding, padding)[: len(_SORT_KEY_FIELDS)]

    reached = list(accumulate(weight for _, weight in sample))
    hits = Counter(
        sample[bisect_right(reached, reached[-1] * i / parts)][0]
        for i in range(1, parts)
        if sample
    )
    inside = [place for place in hits if place > part.first] or [
        padded(part.last, _LOWEST)
    ]
    # A key that spans several quantiles is closed off, to be subdivided on its own.
    return inside + [
        padded(place, _HIGHEST) for place, times in hits.items() if times > 1
    ]


def _with_range_id(rows: DataFrame, splitters: list[SortKey]) -> DataFrame:
    """Add ``range``: how many splitters are at or below the place, by binary search."""
    places = [dict(zip(_SORT_KEY_FIELDS, place, strict=True)) for place in splitters]
    bounds = _array_literal(
        places, f"array<{rows.schema['place'].dataType.simpleString()}>"
    )
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "array<int>"
    )

    def advance(passed: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, passed + step - 1) <= F.col("place"), passed + step
        ).otherwise(passed)

    return rows.withColumn("range", F.aggregate(steps, F.lit(0), advance))


def _array_literal(values: list, data_type: str) -> Column:
    """A list as one literal; ``lit`` would build an expression for each element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
