from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from daybook import Ledger, Period, read_source
from daybook.controls.marts import find_rollforward_breaks
from daybook.defaults import MONTH, MONTH_CLOSED_AT
from daybook.functions.sides import ASSET_CODE
from daybook.operators.history import merge_rate_updates
from daybook.plans.loads import load_month, load_turnover
from daybook.plans.marts import Marts, join_marts
from daybook.plans.merges import merge_postings
from daybook.plans.restatements import (
    refresh_stale_days,
    restate_late_postings,
    restate_rates,
)
from daybook.plans.staging import LoadError
from daybook.sources import schemas
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.warehouse import TURNOVER_TABLE
from tests import golden
from tests.golden import ACCOUNTS, PERIOD, POSTINGS, SEED_DATE
from tests.results import assert_matches_sql, assert_rows
from tests.tables import jan, table


def test_merge_applies_inserts_updates_and_deletes_idempotently(spark, warehouse):
    load_turnover(warehouse, golden.ledger(spark), PERIOD)
    batch = [
        (jan(1), 9, 3, -7, "1.00000001"),
        (jan(2), 2, None, 4, 4),
        (jan(3), 5, 1, 1, 1),
        (jan(3), 5, 1, -1, -1),
        (jan(4), 1, 1, -3, -3),
        (jan(9), 1, 2, 1, 1),
    ]
    # The RUB amount is converted from the new total, so the old amount and the delta are not rounded up separately.
    updated_amounts = (0, 0, Decimal("2.00000002"), Decimal("1.00000001"))
    for _ in range(2):
        assert_rows(
            merge_postings(
                warehouse, golden.ledger(spark, batch), "late", PERIOD
            ).changes,
            [
                (jan(1), 3, "update", *updated_amounts),
                (jan(1), 9, "delete", None, None, None, None),
                (jan(2), 2, "insert", 4, 4, 0, 0),
                (jan(4), 1, "delete", None, None, None, None),
            ],
        )
    unchanged_rows = [
        row
        for row in golden.TURNOVER
        if row[:2] not in [(jan(1), 3), (jan(1), 9), (jan(4), 1)]
    ]
    assert_rows(
        warehouse.turnover.read(),
        [*unchanged_rows, (jan(1), 3, *updated_amounts), (jan(2), 2, 4, 4, 0, 0)],
    )


def test_interrupted_merge_is_completed_before_next_merge(
    spark, warehouse, monkeypatch
):
    def fail_overwrite(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DayPartitionedTable, "_overwrite", fail_overwrite)
        merge_postings(warehouse, golden.ledger(spark, POSTINGS[::2]), "first", PERIOD)
    merge_postings(warehouse, golden.ledger(spark, POSTINGS[1::2]), "second", PERIOD)
    merge_postings(warehouse, golden.ledger(spark, POSTINGS[::2]), "first", PERIOD)
    assert_rows(warehouse.turnover.read(), golden.TURNOVER)


def test_rejected_batch_can_be_retried_with_fixed_input(spark, warehouse):
    with pytest.raises(LoadError):
        merge_postings(
            warehouse, golden.ledger(spark, accounts=ACCOUNTS * 2), "batch", PERIOD
        )
    assert not warehouse.turnover.days()
    merge_postings(warehouse, golden.ledger(spark), "batch", PERIOD)
    assert_rows(warehouse.turnover.read(), golden.TURNOVER)


def test_key_is_removed_from_quarantine_when_totals_net_to_zero(spark, warehouse):
    accounts = [(1, 10, ASSET_CODE, jan(1), None)] * 2
    for batch_id, (amount, expected_quarantined) in enumerate(
        [(5, [(5,)]), (2, [(7,)]), (-7, [])]
    ):
        batch = golden.ledger(spark, [(jan(1), 1, None, amount, amount)], accounts)
        assert merge_postings(
            warehouse, batch, f"batch-{batch_id}", quarantine=True
        ).changes.isEmpty()
        assert_rows(
            warehouse.quarantined().select("credit_amount"), expected_quarantined
        )


def test_merge_rejects_path_traversal_in_batch_name(spark, warehouse):
    with pytest.raises(ValueError, match="batch name"):
        merge_postings(warehouse, golden.ledger(spark), "../elsewhere")


def test_late_posting_restatement_matches_full_reload(spark, warehouse, unruly_bank):
    ledger = Ledger.read(spark, unruly_bank)
    opening = read_source(spark, unruly_bank, "opening")
    load_month(warehouse, ledger.known_at(MONTH_CLOSED_AT), opening, SEED_DATE, MONTH)
    assert restate_late_postings(
        warehouse, ledger, datetime(2030, 1, 1), MONTH
    ).isEmpty()
    assert not restate_late_postings(
        warehouse, ledger, MONTH_CLOSED_AT, MONTH
    ).isEmpty()
    assert_matches_sql(join_marts(warehouse), unruly_bank, "FROM $month_load")
    assert find_rollforward_breaks(
        Marts.stored(warehouse, ledger.accounts, MONTH)
    ).isEmpty()
    assert_matches_sql(
        warehouse.log.read()
        .where(f"id > {2 * len(MONTH)} AND table_name = '{TURNOVER_TABLE}'")
        .select("on_date"),
        unruly_bank,
        "FROM $month_days SEMI JOIN postings ON oper_date = on_date AND loaded_at >= TIMESTAMP '2018-02-01'",
    )


def test_rate_restatement_matches_full_reload_including_seed(
    spark, warehouse, unruly_bank
):
    ledger = Ledger.read(spark, unruly_bank)
    opening = read_source(spark, unruly_bank, "opening")
    load_month(warehouse, ledger, opening, SEED_DATE, MONTH)
    updates = read_source(spark, unruly_bank, "rate_updates")
    corrected_ledger = replace(ledger, rates=merge_rate_updates(ledger.rates, updates))
    restate_rates(warehouse, corrected_ledger, ledger.rates, opening, SEED_DATE, MONTH)
    full_reload_sql = "WITH merged AS $merged_rates FROM (WITH rates AS (FROM merged) FROM $month_load)"
    assert_matches_sql(join_marts(warehouse), unruly_bank, full_reload_sql)

    last_id = warehouse.log.last_id()
    rerun_ledger = replace(
        ledger, rates=merge_rate_updates(corrected_ledger.rates, updates)
    )
    assert restate_rates(
        warehouse, rerun_ledger, corrected_ledger.rates, opening, SEED_DATE, MONTH
    ).isEmpty()
    assert warehouse.log.last_id() == last_id


def test_failed_rate_restatement_leaves_seed_unchanged(spark, warehouse):
    ledger = golden.ledger(spark)
    opening = golden.make_opening_df(spark)
    load_month(warehouse, ledger, opening, SEED_DATE, PERIOD)
    invalid_ledger = golden.ledger(
        spark, accounts=ACCOUNTS * 2, rates=[(10, 51, SEED_DATE, jan(1))]
    )
    with pytest.raises(LoadError):
        restate_rates(
            warehouse, invalid_ledger, ledger.rates, opening, SEED_DATE, PERIOD
        )
    assert_rows(warehouse.balance.read(), golden.BALANCE)


def test_refresh_reloads_from_first_stale_day(spark, warehouse):
    def make_ledger(postings):
        return replace(
            golden.ledger(spark), postings=table(spark, schemas.POSTINGS, postings)
        )

    late_posting = POSTINGS[5]
    on_time_postings = [
        (*posting, "2018-01-05 00:00")
        for posting in POSTINGS
        if posting != late_posting
    ]
    load_month(
        warehouse,
        make_ledger(on_time_postings),
        golden.make_opening_df(spark),
        SEED_DATE,
        PERIOD,
    )
    ledger = make_ledger(
        [*on_time_postings, (*late_posting, datetime.now(UTC).replace(tzinfo=None))]
    )
    assert refresh_stale_days(warehouse, ledger, PERIOD) == Period(jan(3), jan(4))
    assert_rows(warehouse.balance.read(), golden.BALANCE)
    assert not refresh_stale_days(warehouse, ledger, PERIOD)
