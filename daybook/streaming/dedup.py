"""Streaming ingestion of postings with deduplication of redelivered records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daybook.operators.skew import broadcast_if_small
from daybook.scratch import ScratchSpace
from daybook.session import bounded_tasks
from daybook.sources.day_table import DayPartitionedTable, collect_distinct_days
from daybook.sources.schemas import LONG, POSTING_BODY, create_empty_df, build_schema
from daybook.streaming.feeds import start

LANDED_POSTINGS = StructType(
    [*POSTING_BODY, *build_schema(fingerprint=LONG, batch_id=LONG)]
)


class PostingDeduplicator:
    """Store the first occurrence of each posting under ``root``, dropping duplicates however late they arrive."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._postings = DayPartitionedTable(
            spark,
            f"{root}/postings",
            LANDED_POSTINGS,
            "oper_date",
            ["fingerprint"],
            rebalances=False,
        ).create()

    def start(
        self, postings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting a stream of postings."""
        return start(
            postings.select(*POSTING_BODY.names),
            self._land,
            f"{self._root}/checkpoint",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the deduplicated postings ingested so far."""
        return self._postings.read().drop("fingerprint", "batch_id")

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self._postings.spark
        # Plan the batch in the table's session rather than the streaming query's cloned session.
        incoming_df = create_empty_df(spark, POSTING_BODY).unionByName(batch_df)
        with ScratchSpace(spark) as scratch, bounded_tasks(spark, incoming_df.count()):
            # The fingerprint only finds candidate duplicates; the actual comparison uses all columns.
            candidates_df = self._suspects(incoming_df, batch_id, scratch).select(
                *POSTING_BODY.names, F.lit(True).alias("stored")
            )
            grouped = (
                incoming_df.withColumn("stored", F.lit(False))
                .unionByName(candidates_df)
                .groupBy(*POSTING_BODY.names)
            )
            first_seen_df = (
                grouped.agg(F.max("stored").alias("stored"))
                .where("NOT stored")
                .drop("stored")
            )
            rebalanced_df = first_seen_df.hint("rebalance", "oper_date")
            self._postings.put_batch(
                rebalanced_df.select("*", _fingerprint_column()), batch_id
            )

    def _suspects(
        self, incoming_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the stored postings that share a fingerprint with an incoming posting.

        Duplicates have the same business date, so only those partitions are scanned for fingerprints. The other
        columns are read only from partitions with a match, between the first and last matching batch.
        """
        days = collect_distinct_days(incoming_df, "oper_date") & self._postings.days()
        history_df = self._postings.read(days).where(F.col("batch_id") < batch_id)
        if not days:
            return history_df
        fingerprints_df = incoming_df.select(_fingerprint_column())
        matches_df = history_df.join(
            broadcast_if_small(fingerprints_df.distinct(), fingerprints_df),
            "fingerprint",
            "left_semi",
        )
        matches_df = scratch.table(
            matches_df.select("oper_date", "batch_id", "fingerprint")
        )
        batch_ranges = (
            matches_df.groupBy("oper_date")
            .agg(F.min("batch_id"), F.max("batch_id"))
            .collect()
        )
        stored_df = self._postings.read({row.oper_date for row in batch_ranges})
        batch_bounds = [bound for row in batch_ranges for bound in row[1:]]
        in_batch_range = F.col("batch_id").between(
            min(batch_bounds, default=0), max(batch_bounds, default=0)
        )
        matched_fingerprints_df = broadcast_if_small(matches_df.select("fingerprint"))
        return stored_df.where(in_batch_range).join(
            matched_fingerprints_df, "fingerprint", "left_semi"
        )


def _fingerprint_column() -> Column:
    return F.xxhash64(*POSTING_BODY.names).alias("fingerprint")
