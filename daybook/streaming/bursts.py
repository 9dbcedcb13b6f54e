"""Detect bursts of debits on an account by sessionizing postings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daybook.functions.dates import interval_lit, time_bucket
from daybook.functions.frames import before, cumulative_window
from daybook.functions.money import TOTAL_TYPE, total
from daybook.operators.skew import prepare_lookup_table, skew_join
from daybook.session import bounded_tasks
from daybook.sources.journal import WriteAheadLog
from daybook.sources.revised_table import MergeOnReadTable
from daybook.sources.schemas import DAY, FLAG, LONG, TIME, create_empty_df, build_schema
from daybook.streaming.feeds import start

SESSIONS = build_schema(
    last_day=DAY,
    account_rk=LONG,
    first_loaded_at=TIME,
    last_loaded_at=TIME,
    posting_count=LONG,
    debet_amount=TOTAL_TYPE,
)
_KEY = ["last_day", "account_rk", "first_loaded_at"]


class DebitBurstDetector:
    """Detects sessions of at least ``min_postings`` debits, each within ``session_gap`` of the previous one.

    All sessions are stored under ``root``, including short ones, because a late posting can extend
    one or merge two. They are partitioned by end date. A batch reads only the partitions from its
    earliest arrival (minus the gap) onward, and rewrites only its own accounts' sessions within the gap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        session_gap: timedelta = timedelta(minutes=10),
        min_postings: int = 5,
    ) -> None:
        self._root = root
        self._pause = session_gap
        self._least_postings = min_postings
        self._sessions, self._bursts = (
            MergeOnReadTable(
                spark, f"{root}/{name}", SESSIONS, "last_day", ["account_rk"], _KEY
            ).create()
            for name in ("sessions", "bursts")
        )
        self._journal = WriteAheadLog(
            spark,
            f"{root}/journal",
            StructType([*SESSIONS, *build_schema(removed=FLAG)]),
        )

    def start(
        self, postings_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume processing a stream of postings."""
        debits_df = postings_df.where(F.col("debet_account_rk").isNotNull())
        return start(debits_df, self._add, f"{self._root}/checkpoint", trigger_interval)

    def read(self) -> DataFrame:
        """Return the bursts detected so far, including ongoing ones."""
        return self._bursts.read().drop("last_day")

    def _add(self, debits_df: DataFrame, batch_id: int) -> None:
        def apply_changes(changes_df: DataFrame) -> None:
            self._sessions.revise(changes_df)
            # Sessions only grow, so a session below the threshold never replaces a burst.
            self._bursts.revise(
                changes_df.where(F.col("posting_count") >= self._least_postings)
            )

        spark = self._sessions.spark
        # Plan the batch in the tables' SparkSession instead of the streaming query's cloned session.
        debits_df = create_empty_df(spark, debits_df.schema).unionByName(debits_df)
        with bounded_tasks(spark, debits_df.count()):
            self._journal.run_once(
                str(batch_id), lambda: self._changes(debits_df), apply_changes
            )

    def _pieces(self, debits_df: DataFrame) -> DataFrame:
        # Debits in the same gap-sized time bucket always share a session. Pre-aggregating them
        # reduces even the busiest account to one row per bucket.
        bucket = time_bucket(F.col("loaded_at"), self._pause).alias("slot")
        partial_sessions_df = debits_df.groupBy(
            F.col("debet_account_rk").alias("account_rk"), bucket
        ).agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count("*").alias("posting_count"),
            total("debet_amount").alias("debet_amount"),
        )
        return partial_sessions_df.drop("slot")

    def _changes(self, debits_df: DataFrame) -> DataFrame:
        """Return the sessions that the debits start or extend, plus ``removed`` tombstones for superseded ones."""
        time_bounds_df = debits_df.groupBy(
            F.col("debet_account_rk").alias("account_rk")
        ).agg(
            (F.min("loaded_at") - interval_lit(self._pause)).alias("since"),
            (F.max("loaded_at") + interval_lit(self._pause)).alias("until"),
        )
        earliest_day = (
            debits_df.agg(
                (F.min("loaded_at") - interval_lit(self._pause)).cast("date")
            ).first()[0]
            or date.max
        )
        recent_df = self._sessions.read(
            day for day in self._sessions.days() if day >= earliest_day
        )
        overlap_condition = F.expr(
            "last_loaded_at >= since AND first_loaded_at <= until"
        )
        reopened_df = skew_join(
            recent_df,
            prepare_lookup_table(time_bounds_df),
            ["account_rk"],
            overlap_condition,
            "left_semi",
        )
        return self._merge(
            self._pieces(debits_df).unionByName(reopened_df, allowMissingColumns=True)
        )

    def _merge(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Merge partial sessions in a single shuffle. Rows with a non-null ``last_day`` are stored sessions."""
        account_window = Window.partitionBy("account_rk").orderBy("first_loaded_at")
        session_window = Window.partitionBy("account_rk", "session")
        previous_end = F.max("last_loaded_at").over(before(account_window))
        is_session_start = F.coalesce(
            F.col("first_loaded_at") > previous_end + interval_lit(self._pause),
            F.lit(True),
        )
        sessions_df = (
            partial_sessions_df.withColumn("opens", is_session_start)
            .withColumn(
                "session",
                F.max(F.when(F.col("opens"), F.col("first_loaded_at"))).over(
                    cumulative_window(account_window)
                ),
            )
            .select(
                "*",
                F.max("last_loaded_at").over(session_window).alias("ended_at"),
                F.sum("posting_count").over(session_window).alias("postings"),
                F.sum("debet_amount")
                .over(session_window)
                .cast(TOTAL_TYPE)
                .alias("amount"),
                F.max(F.isnull("last_day")).over(session_window).alias("has_grown"),
            )
        )
        upsert_values_sql = "opens, date(ended_at), account_rk, session, ended_at, postings, amount, false"
        key_changed_sql = "last_day IS NOT NULL AND (last_day != date(ended_at) OR first_loaded_at != session)"
        columns_sql = ", ".join(SESSIONS.names)
        changes_sql = f"stack(2, {upsert_values_sql}, {key_changed_sql}, {columns_sql}, true) AS (is_due, {columns_sql}, removed)"
        return (
            sessions_df.where("has_grown")
            .selectExpr(changes_sql)
            .where("is_due")
            .drop("is_due")
        )
