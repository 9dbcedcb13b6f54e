"""Edges of the payment graph, directed from the debited account to the credited account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.skew import MIN_HOT_KEY_ROWS, build_hot_key_filter
from daybook.scratch import ScratchSpace
from daybook.session import get_shuffle_partitions

MIN_EDGES_PER_TASK = 25_000


def build_payment_edges(postings: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one ``source`` to ``target`` edge for each posting between two different accounts."""
    non_self_postings = postings.where(
        F.col("debet_account_rk") != F.col("credit_account_rk")
    )
    return non_self_postings.select(
        F.col("debet_account_rk").alias("source"),
        F.col("credit_account_rk").alias("target"),
        *extra_columns,
    )


def add_reverse_edges(links: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    other_columns = [name for name in links.columns if name not in ("source", "target")]
    return links.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *other_columns
    )


class PartitionedAdjacency:
    """Edges pre-partitioned by source, so that each iteration shuffles only per-account rows.

    The edges of a hub (a hot source key) are salted across all partitions. Edges are cached for the duration
    of a ``with`` block and backed by a scratch table from which lost partitions are recomputed.
    """

    def __init__(self, links: DataFrame, scratch: ScratchSpace) -> None:
        self.links = scratch.table(links)
        self.size = self.links.count()
        shuffle_partitions = get_shuffle_partitions(links.sparkSession)
        is_hub = (
            build_hot_key_filter(self.links, "source")
            if self.size >= MIN_HOT_KEY_ROWS
            else None
        )
        self._salts = (
            None if is_hub is None else F.when(is_hub, shuffle_partitions).otherwise(1)
        )
        self._keys = ["source"] if is_hub is None else ["source", "_salt"]
        salted = (
            self.links
            if is_hub is None
            else self.links.withColumn("_salt", F.pmod(F.hash("target"), self._salts))
        )
        num_partitions = min(shuffle_partitions, self.size // MIN_EDGES_PER_TASK + 1)
        self._partitioned = salted.repartition(
            num_partitions, *self._keys
        ).sortWithinPartitions(*self._keys)

    def follow(self, accounts: DataFrame) -> DataFrame:
        """Join ``accounts`` (one row per ``account_rk``) to their outgoing edges, renaming the key to ``source``."""
        sources = accounts.withColumnRenamed("account_rk", "source")
        if self._salts is not None:
            sources = sources.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
            )
        return self._partitioned.join(sources.hint("merge"), self._keys)

    def __enter__(self) -> PartitionedAdjacency:
        self._partitioned.persist()
        return self

    def __exit__(self, *error: object) -> None:
        self._partitioned.unpersist()
