"""Posting feed metrics over sliding windows of arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.dates import arrival_delay_days
from daybook.functions.money import TOTAL_TYPE, total
from daybook.scratch import ScratchSpace
from daybook.sources.day_table import DayPartitionedTable, collect_distinct_days
from daybook.sources.schemas import DAY, LONG, POSTING_BODY, TIME, build_schema
from daybook.streaming.feeds import start

WINDOW_TOTALS = build_schema(
    month_start=DAY,
    window_start=TIME,
    window_end=TIME,
    posting_count=LONG,
    backdated_count=LONG,
    incomplete_count=LONG,
    debet_total=TOTAL_TYPE,
)


class FeedMonitor:
    """Aggregate volume and backdated and incomplete posting counts per window, and store them under ``root``.

    The state store holds one small row per window, so it grows with time but not with feed volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        self._root = root
        self._window = F.window("loaded_at", length, slide)
        self._totals = DayPartitionedTable(
            spark, f"{root}/windows", WINDOW_TOTALS, "month_start", ["window_start"]
        ).create()

    def start(
        self, postings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume monitoring a stream of postings."""
        is_incomplete = F.expr(
            " OR ".join(f"{name} IS NULL" for name in POSTING_BODY.names)
        )
        window_totals_df = postings.groupBy(self._window).agg(
            F.count("*").alias("posting_count"),
            F.count_if(arrival_delay_days() > 0).alias("backdated_count"),
            F.count_if(is_incomplete).alias("incomplete_count"),
            total("debet_amount").alias("debet_total"),
        )
        return start(
            window_totals_df,
            self._store,
            f"{self._root}/checkpoint",
            trigger_interval,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Return the totals for every window that contains at least one posting."""
        return self._totals.read().drop("month_start")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_columns = {
            "month_start": F.trunc(F.col("window.start").cast("date"), "month"),
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        with ScratchSpace(batch_df.sparkSession) as scratch:
            updates_df = scratch.table(
                batch_df.withColumns(window_columns).drop("window")
            )
            self._totals.upsert(
                updates_df,
                updates_df.select("window_start"),
                collect_distinct_days(updates_df, "month_start"),
            )
