"""Test that late postings are merged into both marts, the postings table and the load log atomically and exactly once."""

import shutil
import sys

import pytest

from daybook import Period, Warehouse
from daybook.cli import main
from daybook.functions.sides import ASSET_CODE
from daybook.plans import loads
from daybook.plans.marts import join_marts
from daybook.plans.merges import (
    merge_postings,
    open_merge_receipts,
    open_merged_postings,
)
from daybook.plans.staging import LoadError
from daybook.sources.receipts import LoadRejectedError
from daybook.sources.warehouse import (
    BALANCE_TABLE,
    TURNOVER_TABLE,
    IncompleteCommitError,
)
from tests import golden
from tests.golden import FAR_OFF, LONG_AGO, PERIOD, SEED_DATE
from tests.results import assert_rows, sort_rows, collect_rows
from tests.tables import jan

INITIAL_LOAD_COUNT = 2 * len(PERIOD)
INITIAL_STATE = [(jan(2), 10)], [1000, 1010, 1010, 1010]


def make_debit_ledger(spark, *days_and_amounts):
    postings = [(jan(day), None, 1, amount, amount) for day, amount in days_and_amounts]
    return golden.ledger(spark, postings, [(1, 10, ASSET_CODE, LONG_AGO, FAR_OFF)], [])


def read_mart_state(warehouse):
    turnover = sort_rows(
        collect_rows(warehouse.turnover.read().select("on_date", "debet_amount"))
    )
    return turnover, [
        row[2] for row in sort_rows(collect_rows(warehouse.balance.read(PERIOD)))
    ]


def read_later_loads(warehouse):
    return (
        warehouse.log.read()
        .where(f"id > {INITIAL_LOAD_COUNT}")
        .select("table_name", "on_date", "status")
    )


@pytest.fixture(scope="module")
def closed_folder(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("closed")))
    opening_df = golden.make_opening_df(spark, [(SEED_DATE, 1, 10, 1000)])
    loads.load_month(
        warehouse, make_debit_ledger(spark, (2, 10)), opening_df, SEED_DATE, PERIOD
    )
    return warehouse.root


@pytest.fixture
def closed(spark, closed_folder, tmp_path):
    """Return a warehouse with one account that has an opening balance of 1000 and a debit of 10 on January 2."""
    return Warehouse(spark, str(shutil.copytree(closed_folder, tmp_path / "closed")))


def test_merge_stores_and_logs_batch_once_and_propagates_balances_past_period(
    spark, closed
):
    original_files = closed.balance.files([jan(1)])
    batch = [(2, 5), (2, 5), (3, -7), (9, 1)]
    days = Period(jan(1), jan(3))
    assert merge_postings(closed, make_debit_ledger(spark, *batch), "late", days).is_new
    assert not merge_postings(
        closed, make_debit_ledger(spark, *reversed(batch)), "late", days
    ).is_new
    with pytest.raises(LoadRejectedError, match="other content"):
        merge_postings(closed, make_debit_ledger(spark, *batch[1:]), "late", days)

    assert read_mart_state(closed) == (
        [(jan(2), 20), (jan(3), -7)],
        [1000, 1020, 1013, 1013],
    )
    assert closed.balance.files([jan(1)]) == original_files
    assert_rows(
        open_merged_postings(closed).read().select("batch_id", "debet_amount"),
        [("late", row[1]) for row in batch],
    )
    assert [(name, days) for name, _, days in open_merge_receipts(closed).read()] == [
        ("late", {jan(2), jan(3), jan(9)})
    ]
    changed_days = {TURNOVER_TABLE: (2, 3), BALANCE_TABLE: (2, 3, 4)}
    completed_loads = [
        (name, jan(day), "completed")
        for name, table_days in changed_days.items()
        for day in table_days
    ]
    assert_rows(
        read_later_loads(closed),
        [*completed_loads, *((name, None, "error") for name in changed_days)],
    )


@pytest.mark.parametrize("final", [True, False], ids=["alone", "in a feed"])
def test_merge_interrupted_between_marts_is_recovered_before_next_merge(
    spark, closed, final
):
    def exit_after_turnover(path):
        if path.startswith(closed.turnover.path):
            sys.exit()

    with pytest.raises(SystemExit):
        merge_postings(
            closed,
            make_debit_ledger(spark, (2, 5)),
            "stopped",
            PERIOD,
            final=final,
            on_published=exit_after_turnover,
        )
    assert read_mart_state(closed) == ([(jan(2), 15)], INITIAL_STATE[1])
    with pytest.raises(IncompleteCommitError):
        join_marts(closed)

    merge_postings(
        Warehouse(spark, closed.root),
        make_debit_ledger(spark, (4, 1)),
        "next",
        PERIOD,
        final=final,
    )
    assert read_mart_state(closed) == (
        [(jan(2), 15), (jan(4), 1)],
        [1000, 1015, 1015, 1016],
    )
    assert [status for _, _, status in collect_rows(read_later_loads(closed))] == [
        "completed"
    ] * 6


def test_cli_read_fails_until_interrupted_merge_is_recovered(spark, closed):
    with pytest.raises(SystemExit):
        merge_postings(
            closed,
            make_debit_ledger(spark, (2, 5)),
            "stopped",
            PERIOD,
            on_published=sys.exit,
        )
    statement_args = ["statement", "--account", "1"]
    settle_args = ["settle"]
    assert [
        main([*command, "--warehouse", closed.root])
        for command in (statement_args, settle_args, statement_args)
    ] == [1, 0, 0]
    assert read_mart_state(closed)[1] == [1000, 1015, 1015, 1015]


def test_balance_overflow_leaves_marts_unchanged_and_logs_errors(spark, closed):
    with pytest.raises(LoadError, match=r"balance load: amounts of 10\^15"):
        merge_postings(
            closed, make_debit_ledger(spark, (4, 10**15 - 1000)), "huge", PERIOD
        )
    assert (
        read_mart_state(closed) == INITIAL_STATE
        and not open_merge_receipts(closed)
        and not open_merged_postings(closed).days()
    )
    assert_rows(
        read_later_loads(closed),
        [(name, jan(4), "error") for name in (TURNOVER_TABLE, BALANCE_TABLE)],
    )


def test_failure_after_updating_both_marts_rolls_back_merge(spark, closed):
    def fail_on_log_commit(path):
        if path == closed.log.path:
            raise OSError("storage is unavailable")

    with pytest.raises(OSError, match="unavailable"):
        merge_postings(
            closed,
            make_debit_ledger(spark, (2, 5)),
            "late",
            PERIOD,
            on_published=fail_on_log_commit,
        )
    assert read_mart_state(closed) == INITIAL_STATE and not open_merge_receipts(closed)
    assert {status for _, _, status in collect_rows(read_later_loads(closed))} == {
        "error"
    }


def test_merge_writes_and_logs_only_changed_partitions(spark, closed):
    original_files = closed.balance.files([jan(3), jan(4)])
    merge_postings(
        closed,
        make_debit_ledger(spark, (2, 5), (3, -5), (4, 1), (4, -1)),
        "returned",
        PERIOD,
    )
    changed_partitions = [(TURNOVER_TABLE, 2), (TURNOVER_TABLE, 3), (BALANCE_TABLE, 2)]
    assert_rows(
        read_later_loads(closed),
        [(name, jan(day), "completed") for name, day in changed_partitions],
    )
    assert closed.balance.files([jan(3), jan(4)]) == original_files
