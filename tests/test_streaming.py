"""Check that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook import Ledger, Warehouse, read_source
from daybook.defaults import MONTH
from daybook.functions.sides import ASSET_CODE
from daybook.plans.staging import LoadError
from daybook.sources import revised_table
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.schemas import POSTINGS, SOURCE_SCHEMAS, SchemaError
from daybook.specs import load_spec_sql
from daybook.streaming.accounts import LatestVersionStore
from daybook.streaming.bursts import DebitBurstDetector
from daybook.streaming.dedup import PostingDeduplicator
from daybook.streaming.feeds import read_feed, replay_source, start
from daybook.streaming.marts import maintain_balances, maintain_turnover
from daybook.streaming.monitor import FeedMonitor
from daybook.streaming.reversals import ReversalDetector
from tests import golden
from tests.results import assert_matches_sql, assert_rows, collect_rows
from tests.tables import make_arrow_table, jan, write_parquet

JOBS = {
    "stream_account_bursts": (DebitBurstDetector, "postings"),
    "stream_account_upsert": (LatestVersionStore, "account_updates"),
    "stream_feed_monitor": (FeedMonitor, "postings"),
    "stream_posting_dedup": (PostingDeduplicator, "postings"),
    "stream_reversal_alerts": (ReversalDetector, "postings"),
}


@pytest.fixture
def deliver_with_a_stop(spark, broken_bank, tmp_path, monkeypatch):
    """Return a function that splits a source into three interleaved files and runs a job after writing each.

    The second run fails right after its first table write, before Spark commits the micro-batch,
    so the third run replays that batch. A compaction is also triggered partway through.
    """
    monkeypatch.setattr(revised_table, "REVISIONS_PER_COMPACTION", 3)
    original_overwrite = DayPartitionedTable._overwrite

    def overwrite_then_fail(self, writer):
        original_overwrite(self, writer)
        raise OSError("stopped on purpose")

    def run_with_failure(source, start_job):
        rows = collect_rows(read_source(spark, broken_bank, source))
        feed_dir = tmp_path / "feed"

        def process_file(part):
            write_parquet(
                feed_dir / f"{part}.parquet", SOURCE_SCHEMAS[source], rows[part::3]
            )
            start_job(read_feed(spark, str(feed_dir), source)).awaitTermination()

        process_file(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(DayPartitionedTable, "_overwrite", overwrite_then_fail)
            process_file(1)
        process_file(2)

    return run_with_failure


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes_without_losing_or_duplicating_rows(
    spark, broken_bank, tmp_path, deliver_with_a_stop, name
):
    job_class, source = JOBS[name]
    root = str(tmp_path / "job")
    deliver_with_a_stop(source, lambda feed: job_class(spark, root).start(feed))
    assert_matches_sql(job_class(spark, root).read(), broken_bank, load_spec_sql(name))


def test_turnover_stream_resumes_and_quarantines_duplicate_keys(
    spark, broken_bank, warehouse, deliver_with_a_stop
):
    static_ledger = Ledger.read(spark, broken_bank)
    deliver_with_a_stop(
        "postings",
        lambda feed: maintain_turnover(
            warehouse, replace(static_ledger, postings=feed)
        ),
    )
    assert_matches_sql(
        warehouse.turnover.read(), broken_bank, load_spec_sql("stream_turnover_mart")
    )
    assert_matches_sql(
        warehouse.quarantined().select(
            "on_date", "account_rk", "credit_amount", "debet_amount"
        ),
        broken_bank,
        """SELECT t.* FROM $account_day_totals t JOIN $account_day_rates USING (on_date, account_rk)
           WHERE versions > 1 AND (credit_amount <> 0 OR debet_amount <> 0)""",
    )


def test_balance_stream_resumes_without_reseeding(
    spark, broken_bank, warehouse, deliver_with_a_stop
):
    static_ledger = Ledger.read(spark, broken_bank)
    opening = read_source(spark, broken_bank, "opening")

    def start_job(feed):
        reopened_warehouse = Warehouse(spark, warehouse.root)
        return maintain_balances(
            reopened_warehouse, replace(static_ledger, postings=feed), opening, MONTH
        )

    deliver_with_a_stop("postings", start_job)
    assert_matches_sql(
        warehouse.balance.read(), broken_bank, load_spec_sql("all_balances")
    )


def test_late_debit_merges_two_sessions_across_midnight(spark, tmp_path):
    midnight = datetime(2018, 1, 10)
    feed_dir = tmp_path / "feed"
    detector = DebitBurstDetector(spark, str(tmp_path / "job"))

    def timestamp_at(minutes):
        return midnight + timedelta(minutes=minutes)

    def process_debits(*minutes):
        write_parquet(
            feed_dir / f"{minutes[0]}.parquet",
            POSTINGS,
            [(jan(9), 2, 1, 1, 1, timestamp_at(minute)) for minute in minutes],
        )
        detector.start(read_feed(spark, str(feed_dir), "postings")).awaitTermination()
        return detector.read()

    assert_rows(
        process_debits(10, -10, -10, -11, -12, -22),
        [(1, timestamp_at(-22), timestamp_at(-10), 5, 5)],
    )
    assert_rows(process_debits(0), [(1, timestamp_at(-22), timestamp_at(10), 7, 7)])


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, broken_bank, tmp_path, files
):
    postings = read_source(spark, broken_bank, "postings")
    postings.repartition(files).write.parquet(str(tmp_path / "postings.parquet"))
    batches = []
    stream_df = replay_source(spark, str(tmp_path), "postings")
    start(
        stream_df,
        lambda batch, _: batches.append(collect_rows(batch)),
        str(tmp_path / "offsets"),
        None,
    ).awaitTermination()
    assert len(batches) == 3
    assert_rows([row for batch in batches for row in batch], postings)


def make_debit(day, account, amount):
    return jan(day), None, account, amount, amount, "2018-01-05 12:00"


def make_stream_starter(spark, warehouse, num_accounts):
    """Return a function that starts the balance stream for `num_accounts` accounts with an exchange rate of 2 RUB."""
    versions = [
        (account, 10, ASSET_CODE, golden.LONG_AGO, golden.FAR_OFF)
        for account in range(num_accounts)
    ]
    static_ledger = golden.ledger(spark, [], versions, [(10, 2, golden.LONG_AGO, None)])
    opening = golden.make_opening_df(spark, [])
    return lambda feed: maintain_balances(
        warehouse, replace(static_ledger, postings=feed), opening, golden.PERIOD
    )


@pytest.mark.parametrize("job", ["marts", "bursts", "versions"])
def test_single_row_batch_writes_only_affected_account(spark, tmp_path, job):
    root = tmp_path / "job"
    feed_dir = tmp_path / "feed"
    if job == "versions":
        source, start_job = (
            "account_updates",
            LatestVersionStore(spark, str(root)).start,
        )
        rows = [
            (account, account, 10, ASSET_CODE, jan(1), None, "2018-01-05 12:00")
            for account in range(500)
        ]
    else:
        source, rows = (
            "postings",
            [make_debit(2, account, 1) for account in range(500)] * 5,
        )
        detector = DebitBurstDetector(spark, str(root))
        start_job = (
            detector.start
            if job == "bursts"
            else make_stream_starter(spark, Warehouse(spark, str(root)), 500)
        )

    def run_and_list_new_files(file_name, batch):
        existing_files = set(root.rglob("*.parquet"))
        write_parquet(feed_dir / file_name, SOURCE_SCHEMAS[source], batch)
        stream = start_job(read_feed(spark, str(feed_dir), source))
        getattr(stream, "query", stream).awaitTermination()
        return (
            set(root.rglob("*.parquet")) - existing_files - set(root.glob("load_log/*"))
        )

    run_and_list_new_files("all.parquet", rows)
    account_columns = [
        pq.ParquetFile(file).read()["account_rk"]
        for file in run_and_list_new_files("one.parquet", [rows[7]])
    ]
    assert {
        account for column in account_columns for account in column.to_pylist()
    } == {7}


@pytest.mark.parametrize("files_per_batch", [3, 2, 1])
def test_transient_overflow_between_batches_does_not_fail(
    spark, warehouse, tmp_path, files_per_batch
):
    large_amount = 3 * 10**14
    for part, rows in enumerate(
        [
            [make_debit(1, 0, large_amount)],
            [make_debit(1, 0, large_amount), make_debit(3, 0, 1)],
            [make_debit(1, 0, -large_amount)],
        ]
    ):
        write_parquet(tmp_path / "feed" / f"{part}.parquet", POSTINGS, rows)
    feed = read_feed(spark, str(tmp_path / "feed"), "postings", files_per_batch)
    make_stream_starter(spark, warehouse, 1)(feed).awaitTermination()
    assert_rows(
        warehouse.turnover.read().select("debet_amount_rub"),
        [(2 * large_amount,), (2,)],
    )
    balance_df = spark.read.parquet(warehouse.balance.path)
    assert_rows(
        balance_df.select("balance_out"),
        [(large_amount,), (large_amount,), (large_amount + 1,), (large_amount + 1,)],
    )
    assert warehouse.quarantined().isEmpty()


@pytest.mark.parametrize(("second_day", "load_name"), [(1, "turnover"), (2, "balance")])
def test_unresolved_overflow_fails_after_feed_is_drained(
    spark, warehouse, tmp_path, second_day, load_name
):
    write_parquet(
        tmp_path / "feed" / "0.parquet",
        POSTINGS,
        [make_debit(day, 0, 3 * 10**14) for day in (1, second_day)],
    )
    with pytest.raises(LoadError, match=rf"{load_name} load: amounts of 10\^15"):
        make_stream_starter(spark, warehouse, 1)(
            read_feed(spark, str(tmp_path / "feed"), "postings")
        ).awaitTermination()
    assert warehouse.balance.days() == {jan(day) for day in range(1, second_day)}


@pytest.mark.parametrize(
    "column", ["oper_date", "debet_account_rk", "debet_amount", "loaded_at"]
)
def test_file_with_missing_column_is_rejected_before_and_after_feed_is_opened(
    spark, tmp_path, column
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    existing_stream_df = read_feed(spark, str(feed_dir), "postings")
    pq.write_table(
        make_arrow_table(POSTINGS, [make_debit(1, 1, 5)]).drop_columns(column),
        feed_dir / "0.parquet",
    )
    with pytest.raises(SchemaError, match=column):
        read_feed(spark, str(feed_dir), "postings")
    with pytest.raises(StreamingQueryException, match=f"lacks the column {column}"):
        start(
            existing_stream_df,
            lambda batch, _: batch.collect(),
            str(tmp_path / "offsets"),
            None,
        ).awaitTermination()
