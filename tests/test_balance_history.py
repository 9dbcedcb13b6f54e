"""Tests that the versioned balance history reproduces the balances as of any past date."""

from dataclasses import replace
from datetime import datetime

import pytest

from daybook import Ledger, Period, read_source
from daybook.cli import main
from daybook.defaults import MONTH
from daybook.functions.sides import ASSET_CODE, LIABILITY_CODE
from daybook.period import ONE_DAY
from daybook.plans.balance_history import read_balances_as_of, load_balance_history
from daybook.plans.marts import Marts
from daybook.plans.staging import LoadError
from daybook.sources import schemas
from tests import golden
from tests.golden import FAR_OFF, LONG_AGO, SEED_DATE
from tests.results import assert_rows
from tests.tables import jan, table, cast_rows, write_sources


def make_debit(day, amount, arrival_day):
    return jan(day), None, 1, amount, amount, f"{jan(arrival_day)} 23:59"


def test_cli_stores_and_reads_expected_balance_versions(spark, warehouse, tmp_path):
    tables = {
        # The account is an asset on Jan 1-2, a liability on Jan 3 and, after a one-day gap, an asset again.
        "accounts": [
            (1, 10, ASSET_CODE, LONG_AGO, jan(2)),
            (1, 10, LIABILITY_CODE, jan(3), jan(3)),
            (1, 10, ASSET_CODE, jan(5), FAR_OFF),
        ],
        "rates": [(10, 2, LONG_AGO, FAR_OFF)],
        "opening": [(SEED_DATE, 1, 10, 100)],
        # The two postings that arrive on Jan 9 net to zero from Jan 3 onward.
        "postings": [
            make_debit(1, 10, 3),
            make_debit(2, 1, 1),
            make_debit(2, 5, 9),
            make_debit(3, 5, 9),
        ],
    }
    options = [
        "--warehouse",
        warehouse.root,
        "--first",
        "2018-01-01",
        "--last",
        "2018-01-05",
    ]
    assert (
        main(
            [
                "history",
                "--sources",
                write_sources(tmp_path / "sources", tables),
                *options,
            ]
        )
        == 0
    )
    expected_versions = [
        (jan(1), 1, jan(1), jan(2), 100, 200),
        (jan(1), 1, jan(3), None, 110, 220),
        (jan(2), 1, jan(2), jan(2), 101, 202),
        (jan(2), 1, jan(3), jan(8), 111, 222),
        (jan(2), 1, jan(9), None, 116, 232),
        (jan(3), 1, jan(3), None, 111, 222),
        (jan(5), 1, jan(5), None, 0, 0),
    ]
    assert_rows(warehouse.balance_history.read(), expected_versions)
    assert (
        main(
            [
                "known",
                *options,
                "--on",
                "2018-01-09",
                "--since",
                "2018-01-05",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"), [(jan(2), 1, 111, 222, 116, 232)]
    )


def test_rub_is_rounded_from_cumulative_total_and_overflow_leaves_history_unchanged(
    spark, warehouse
):
    def load_postings(*postings):
        base_ledger = golden.ledger(
            spark,
            [],
            [(1, 10, ASSET_CODE, LONG_AGO, FAR_OFF)],
            [(10, "0.5", LONG_AGO, None)],
        )
        ledger = replace(base_ledger, postings=table(spark, schemas.POSTINGS, postings))
        load_balance_history(
            warehouse, ledger, golden.make_opening_df(spark, []), Period.of(jan(1))
        )

    load_postings(make_debit(1, "1e-8", 1), make_debit(1, "1e-8", 2))
    with pytest.raises(LoadError, match=r"10\^15"):
        load_postings(
            *(
                make_debit(1, sign * 6 * 10**14, arrival_day)
                for sign, arrival_day in [(1, 1), (1, 2), (-1, 3)]
            )
        )
    expected_versions = [
        (jan(1), 1, jan(1), jan(1), "1e-8", "1e-8"),
        (jan(1), 1, jan(2), None, "2e-8", "1e-8"),
    ]
    assert_rows(
        warehouse.balance_history.read(),
        cast_rows(schemas.BALANCE_HISTORY, expected_versions),
    )
    assert_rows(
        warehouse.log.read().select("status", "rows_loaded"),
        [("completed", 2), ("error", None)],
    )


def test_as_of_balances_match_recomputation_from_postings_received_by_that_date(
    spark, broken_bank, warehouse
):
    ledger = Ledger.read(spark, broken_bank)
    opening_df = read_source(spark, broken_bank, "opening")
    load_balance_history(warehouse, ledger, opening_df, MONTH)
    for cutoff in (datetime(2018, 1, 17), datetime(2018, 2, 3), datetime(2030, 1, 1)):
        as_of_date = cutoff.date() - ONE_DAY
        marts = Marts.derived(
            ledger.known_at(cutoff),
            opening_df,
            MONTH.eve,
            Period(MONTH.first, min(as_of_date, MONTH.last)),
        )
        assert_rows(
            read_balances_as_of(warehouse, as_of_date),
            marts.daily_balances().select(*schemas.BALANCE.names),
        )
    assert read_balances_as_of(warehouse, MONTH.eve).isEmpty()
