"""Entry points for the streaming jobs. Each replays a stored source and returns the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from daybook.defaults import MONTH
from daybook.period import Period
from daybook.plans.queries import create_temp_warehouse
from daybook.scratch import new_scratch_path
from daybook.sources.ledger import Ledger, read_source
from daybook.streaming.accounts import LatestVersionStore
from daybook.streaming.bursts import DebitBurstDetector
from daybook.streaming.dedup import PostingDeduplicator
from daybook.streaming.feeds import replay_source
from daybook.streaming.marts import maintain_balances, maintain_turnover
from daybook.streaming.monitor import FeedMonitor
from daybook.streaming.reversals import ReversalDetector


def stream_turnover_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the postings and return the turnover mart for all dates."""
    warehouse = create_temp_warehouse(spark)
    maintain_turnover(
        warehouse, _build_replay_ledger(spark, data_dir)
    ).awaitTermination()
    return warehouse.turnover.read()


def stream_balance_mart(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Stream the postings and return the balances for ``period``."""
    warehouse = create_temp_warehouse(spark)
    opening_df = read_source(spark, data_dir, "opening")
    maintain_balances(
        warehouse, _build_replay_ledger(spark, data_dir), opening_df, period
    ).awaitTermination()
    return warehouse.balance.read(period)


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed totals over one-hour windows that slide every 15 minutes."""
    monitor = FeedMonitor(spark, new_scratch_path(spark, "monitor"))
    monitor.start(replay_source(spark, data_dir, "postings")).awaitTermination()
    return monitor.read()


def stream_posting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated postings."""
    deduplicator = PostingDeduplicator(
        spark, new_scratch_path(spark, "distinct-postings")
    )
    deduplicator.start(replay_source(spark, data_dir, "postings")).awaitTermination()
    return deduplicator.read()


def stream_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of five or more debits with gaps of at most ten minutes."""
    detector = DebitBurstDetector(spark, new_scratch_path(spark, "bursts"))
    detector.start(replay_source(spark, data_dir, "postings")).awaitTermination()
    return detector.read()


def stream_reversal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for postings that were reversed within three days of arrival."""
    detector = ReversalDetector(spark, new_scratch_path(spark, "reversal-alerts"))
    detector.start(replay_source(spark, data_dir, "postings")).awaitTermination()
    return detector.read()


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each updated account version."""
    version_store = LatestVersionStore(
        spark, new_scratch_path(spark, "latest-versions")
    )
    version_store.start(
        replay_source(spark, data_dir, "account_updates")
    ).awaitTermination()
    return version_store.read()


def _build_replay_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    accounts, rates = (
        read_source(spark, data_dir, name) for name in ("accounts", "rates")
    )
    return Ledger(replay_source(spark, data_dir, "postings"), accounts, rates)
