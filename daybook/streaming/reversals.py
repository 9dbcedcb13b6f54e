"""Alerts for postings that are reversed soon after they arrive."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.dates import arrival_date, interval_lit, time_bucket
from daybook.functions.money import AMOUNT_TYPE
from daybook.operators.reversals import REVERSAL_KEY, select_reversal_candidates
from daybook.operators.skew import broadcast_if_small, skew_join, repeat_rows
from daybook.period import ONE_DAY
from daybook.sources.day_table import DayPartitionedTable, collect_distinct_days
from daybook.sources.schemas import DAY, FLAG, LONG, TIME, build_schema
from daybook.streaming.feeds import start

_KEY = {
    "credit_account_rk": LONG,
    "debet_account_rk": LONG,
    "credit_amount": AMOUNT_TYPE,
    "debet_amount": AMOUNT_TYPE,
}
ARRIVALS = build_schema(
    **_KEY,
    is_reversal=FLAG,
    loaded_at=TIME,
    copies=LONG,
    arrival_day=DAY,
    batch_id=LONG,
)
ALERTS = build_schema(
    **_KEY,
    original_loaded_at=TIME,
    reversal_loaded_at=TIME,
    month_start=DAY,
    batch_id=LONG,
)


class ReversalDetector:
    """Emit one alert per pair of an original posting and an exact reversal arriving up to ``max_delay`` later.

    Either row may be delivered first; the batch that completes the pair writes the alert under ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = timedelta(hours=72)
    ) -> None:
        self._root = root
        self._within = max_delay
        self._arrivals = DayPartitionedTable(
            spark, f"{root}/arrivals", ARRIVALS, "arrival_day", ["is_reversal"]
        ).create()
        self._alerts = DayPartitionedTable(
            spark, f"{root}/alerts", ALERTS, "month_start"
        ).create()

    def start(
        self, postings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume detecting reversals in a stream of postings."""
        candidates_df = select_reversal_candidates(
            postings, "loaded_at", arrival_date().alias("arrival_day")
        )
        return start(
            candidates_df,
            self._raise_alerts,
            f"{self._root}/checkpoint",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the alerts emitted so far, with the accounts and amounts of the original posting."""
        return self._alerts.read().drop("month_start", "batch_id")

    def _raise_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        # Collapse exact duplicates into one row for matching, and expand them only when writing the alerts.
        self._arrivals.put_batch(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("copies")),
            batch_id,
        )
        max_days = math.ceil(self._within / ONE_DAY)
        days = {
            day + offset * ONE_DAY
            for day in collect_distinct_days(batch_df, "arrival_day")
            for offset in range(-max_days, max_days + 1)
        }
        arrivals_df = self._arrivals.read(days)
        incoming_df = arrivals_df.where(F.col("batch_id") == batch_id)
        history_df = arrivals_df.where(F.col("batch_id") < batch_id)

        def find_history_matches(df: DataFrame) -> DataFrame:
            return skew_join(
                history_df,
                broadcast_if_small(df.select(*REVERSAL_KEY)),
                REVERSAL_KEY,
                how="left_semi",
            )

        reversals_df = incoming_df.unionByName(
            find_history_matches(incoming_df.where("NOT is_reversal"))
        )
        pairs_df = self._pairs(incoming_df, reversals_df).unionByName(
            self._pairs(
                find_history_matches(incoming_df.where("is_reversal")), incoming_df
            )
        )
        self._alerts.put_batch(
            repeat_rows(pairs_df, F.col("originals") * F.col("reversals")), batch_id
        )

    def _pairs(self, originals_df: DataFrame, reversals_df: DataFrame) -> DataFrame:
        # Include the time bucket in the join key to avoid comparing rows that are far apart in time.
        bucket = time_bucket(F.col("loaded_at"), self._within)
        bucketed_originals_df = originals_df.where("NOT is_reversal").select(
            *REVERSAL_KEY,
            bucket.alias("slot"),
            F.col("loaded_at").alias("original_loaded_at"),
            F.col("copies").alias("originals"),
        )
        bucketed_reversals_df = reversals_df.where("is_reversal").select(
            *REVERSAL_KEY,
            F.explode(F.array(bucket - 1, bucket)).alias("slot"),
            F.col("loaded_at").alias("reversal_loaded_at"),
            F.col("copies").alias("reversals"),
            F.trunc("arrival_day", "month").alias("month_start"),
        )
        original_loaded_at = F.col("original_loaded_at")
        within_max_delay = F.col("reversal_loaded_at").between(
            original_loaded_at, original_loaded_at + interval_lit(self._within)
        )
        return bucketed_originals_df.join(
            bucketed_reversals_df, [*REVERSAL_KEY, "slot"]
        ).where(within_max_delay)
