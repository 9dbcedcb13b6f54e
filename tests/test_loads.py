import shutil
from datetime import date
from decimal import Decimal

import pytest

from daybook import Ledger, Period, Warehouse, read_source
from daybook.defaults import MONTH
from daybook.functions.sides import ASSET_CODE
from daybook.plans import loads
from daybook.plans.marts import join_marts
from daybook.plans.staging import LoadError
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.schemas import BALANCE, LOAD_LOG
from daybook.sources.warehouse import BALANCE_TABLE, TURNOVER_TABLE
from tests import golden
from tests.golden import ACCOUNTS, OPENING, PERIOD, POSTINGS, RATES, SEED_DATE
from tests.results import assert_matches_sql, assert_rows, collect_rows
from tests.tables import jan, table, cast_rows


@pytest.fixture(scope="module")
def golden_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    loads.load_month(
        Warehouse(spark, folder),
        golden.ledger(spark),
        golden.make_opening_df(spark),
        SEED_DATE,
        PERIOD,
    )
    return folder


@pytest.fixture
def loaded(spark, golden_folder, tmp_path):
    """Return a per-test copy of the warehouse preloaded with the golden ledger."""
    return Warehouse(spark, str(shutil.copytree(golden_folder, tmp_path / "loaded")))


def assert_matches_golden(warehouse):
    assert_rows(warehouse.turnover.read(), golden.TURNOVER)
    assert_rows(warehouse.balance.read(), golden.BALANCE)


def collect_later_loads(warehouse):
    return warehouse.log.read().where(f"id > {2 * len(PERIOD)}").orderBy("id").collect()


def accounts_with_overlap(account_rk, day):
    return [*ACCOUNTS, (account_rk, 10, ASSET_CODE, day, day)]


def test_month_load_matches_golden_marts(loaded):
    assert_matches_golden(loaded)


def test_logs_one_record_per_mart_and_day_excluding_seed(loaded):
    log_records = loaded.log.read().collect()
    row_counts = {TURNOVER_TABLE: [4, 4, 4, 1], BALANCE_TABLE: [4, 4, 5, 4]}
    assert_rows(
        [
            (load.table_name, load.on_date, load.status, load.rows_loaded)
            for load in log_records
        ],
        [
            (name, day, "completed", row_count)
            for name in row_counts
            for day, row_count in zip(PERIOD, row_counts[name], strict=True)
        ],
    )
    assert all(
        load.start_time < load.end_time and load.error_message is None
        for load in log_records
    )


def test_month_reload_is_idempotent_except_for_log(spark, loaded):
    loads.load_month(
        loaded,
        golden.ledger(spark, POSTINGS[::-1]),
        golden.make_opening_df(spark),
        SEED_DATE,
        PERIOD,
    )
    assert_matches_golden(loaded)
    assert [load.status for load in collect_later_loads(loaded)] == ["completed"] * 8


def test_daily_loads_match_range_load(spark, warehouse):
    ledger = golden.ledger(spark)
    loads.seed_balances(
        warehouse, golden.make_opening_df(spark), ledger.rates, SEED_DATE
    )
    for day in PERIOD:
        loads.load_turnover(warehouse, ledger, [day])
        loads.load_balances(warehouse, ledger.accounts, Period.of(day))
    assert_matches_golden(warehouse)


def test_split_range_loads_match_month_load(spark, warehouse, broken_bank):
    ledger = Ledger.read(spark, broken_bank)
    opening_df = read_source(spark, broken_bank, "opening")
    loads.seed_balances(warehouse, opening_df, ledger.rates, SEED_DATE, quarantine=True)
    for subperiod in (
        Period(jan(1), jan(13)),
        Period.of(jan(14)),
        Period(jan(15), MONTH.last),
    ):
        loads.load_range(warehouse, ledger, subperiod, quarantine=True)
    assert_matches_sql(join_marts(warehouse), broken_bank, "FROM $month_load")
    assert_matches_sql(
        warehouse.quarantined().select(
            "load_name", "on_date", "account_rk", "row_count"
        ),
        broken_bank,
        "FROM $check_mart_keys WHERE load_name = 'seed' OR on_date <= DATE '2018-01-31'",
    )


def test_reload_clears_partition_with_no_postings(spark, loaded):
    loads.load_turnover(
        loaded, golden.ledger(spark, POSTINGS[:9]), Period(jan(3), jan(4))
    )
    assert_rows(loaded.turnover.read(), golden.TURNOVER[:-1])
    assert [
        (load.on_date, load.rows_loaded) for load in collect_later_loads(loaded)
    ] == [(jan(3), 4), (jan(4), 0)]


def test_non_contiguous_load_preserves_other_partitions(spark, loaded):
    loads.load_turnover(
        loaded, golden.ledger(spark, [(jan(2), 1, 2, 5, 5)]), [jan(1), jan(3)]
    )
    assert_rows(
        loaded.turnover.read(),
        [row for row in golden.TURNOVER if row[0] in (jan(2), jan(4))],
    )


def test_reload_does_not_cascade_to_later_days(spark, loaded):
    loads.load_range(loaded, golden.ledger(spark, POSTINGS[1:]), Period.of(jan(1)))
    account_balances_df = (
        loaded.balance.read(PERIOD).where("account_rk = 1").orderBy("on_date")
    )
    assert [row.balance_out for row in account_balances_df.collect()] == [
        110,
        115,
        116,
        116,
    ]


def test_reversed_range_loads_and_logs_nothing(spark, warehouse):
    loads.load_range(warehouse, golden.ledger(spark), Period(jan(4), jan(1)))
    assert not warehouse.turnover.days() | warehouse.balance.days()
    assert warehouse.log.read().isEmpty()


def test_version_overlap_fails_entire_range_and_logs_errors(spark, loaded):
    with pytest.raises(
        LoadError, match=r"turnover load: null or repeated keys: 1 .*\(2018-01-02, 1\)"
    ):
        loads.load_range(
            loaded,
            golden.ledger(spark, POSTINGS[1:], accounts_with_overlap(1, jan(2))),
            PERIOD,
        )
    assert_matches_golden(loaded)
    failures = collect_later_loads(loaded)
    assert [(load.status, load.rows_loaded) for load in failures] == [
        ("error", None)
    ] * 8
    assert all(
        "repeated keys" in load.error_message and load.end_time for load in failures
    )


def test_version_overlap_on_idle_account_fails_only_balance_load(spark, loaded):
    ledger = golden.ledger(spark, accounts=accounts_with_overlap(2, jan(2)))
    loads.load_turnover(loaded, ledger, [jan(2)])
    with pytest.raises(LoadError, match="balance load"):
        loads.load_balances(loaded, ledger.accounts, Period.of(jan(2)))
    assert_matches_golden(loaded)
    assert [load.status for load in collect_later_loads(loaded)] == [
        "completed",
        "error",
    ]


def test_invalid_balance_key_blocks_turnover_commit(spark, loaded):
    with pytest.raises(LoadError, match=r"balance load.*\(2018-01-04, None\)"):
        loads.load_range(
            loaded,
            golden.ledger(spark, POSTINGS[1:], accounts_with_overlap(None, jan(4))),
            PERIOD,
        )
    assert_matches_golden(loaded)


@pytest.mark.parametrize(
    ("extra", "failing_load"),
    [
        ([(jan(1), 9, 1, 1, 10**14)], "turnover"),
        ([(jan(2), 9, 8, -6 * 10**14, 1), (jan(2), 9, 8, -4 * 10**14, 1)], "turnover"),
        ([(jan(2), 2, 9, 6 * 10**14, 1), (jan(4), 2, 9, 6 * 10**14, 1)], "balance"),
    ],
    ids=["rouble amount", "sum", "balance"],
)
def test_amount_overflow_fails_even_with_quarantine(
    spark, configure, loaded, extra, failing_load
):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(LoadError, match=rf"{failing_load} load: amounts of 10\^15"):
        loads.load_range(
            loaded, golden.ledger(spark, [*POSTINGS, *extra]), PERIOD, quarantine=True
        )
    assert_matches_golden(loaded)


def test_balance_write_failure_rolls_back_turnover(spark, loaded, monkeypatch):
    original_replace = DayPartitionedTable.replace

    def fail_on_balance_write(self, rows, days=()):
        if self.path.endswith(BALANCE_TABLE):
            assert {load.status for load in collect_later_loads(loaded)} == {"started"}
            raise OSError("storage is unavailable")
        original_replace(self, rows, days)

    monkeypatch.setattr(DayPartitionedTable, "replace", fail_on_balance_write)
    with pytest.raises(OSError, match="unavailable"):
        loads.load_range(
            loaded, golden.ledger(spark, POSTINGS[5:]), Period(jan(1), jan(5))
        )
    assert_matches_golden(loaded)
    assert {load.status for load in collect_later_loads(loaded)} == {"error"}


def test_key_stays_quarantined_until_reloaded_with_valid_data(spark, loaded):
    loads.load_range(
        loaded,
        golden.ledger(spark, accounts=accounts_with_overlap(1, jan(2))),
        PERIOD,
        quarantine=True,
    )
    assert_rows(
        loaded.quarantined().drop("balance_out"),
        [
            ("turnover", jan(2), 1, "repeated_key", 2, 5, 0),
            ("balance", jan(2), 1, "repeated_key", 2, None, None),
        ],
    )
    reset_balances_df = (
        loaded.balance.read(PERIOD)
        .where("account_rk = 1")
        .select("on_date", "balance_out")
    )
    assert_rows(reset_balances_df, [(jan(1), 120), (jan(3), 1), (jan(4), 1)])

    loads.load_range(loaded, golden.ledger(spark), PERIOD, quarantine=True)
    assert_matches_golden(loaded)
    assert loaded.quarantined().isEmpty()


@pytest.mark.parametrize(
    ("opening", "rates"),
    [
        (OPENING, [*RATES, (10, 50, SEED_DATE, SEED_DATE)]),
        ([*OPENING, OPENING[0]], RATES),
        ([*OPENING, (None, 7, 10, 1)], RATES),
        ([*OPENING, (SEED_DATE, None, 10, 1)], RATES),
        ([*OPENING, (SEED_DATE, 7, 10, 2 * 10**13)], RATES),
    ],
    ids=["two quotes", "repeated row", "null date", "null account", "oversized"],
)
def test_invalid_seed_writes_nothing(spark, warehouse, opening, rates):
    ledger = golden.ledger(spark, rates=rates)
    with pytest.raises(LoadError, match="seed load"):
        loads.seed_balances(
            warehouse, golden.make_opening_df(spark, opening), ledger.rates, SEED_DATE
        )
    assert not warehouse.balance.days()


def test_seed_appends_rows_for_other_dates_and_rejects_duplicates(spark, warehouse):
    prior_day = date(2017, 12, 30)
    rates_df = golden.ledger(spark).rates
    loads.seed_balances(
        warehouse,
        golden.make_opening_df(spark, [*OPENING, (prior_day, 1, 10, 2)]),
        rates_df,
        SEED_DATE,
    )
    second_seed_df = golden.make_opening_df(spark, [(prior_day, 2, 10, None)])
    loads.seed_balances(warehouse, second_seed_df, rates_df, SEED_DATE)
    assert_rows(
        warehouse.balance.read(), [(prior_day, 1, 2, 100), (prior_day, 2, None, None)]
    )
    with pytest.raises(LoadError, match="stored already"):
        loads.seed_balances(warehouse, second_seed_df, rates_df, SEED_DATE)


def test_resume_runs_only_incomplete_loads_and_overwrites_partial_output(
    spark, warehouse
):
    ledger = golden.ledger(spark)
    loads.load_month(
        warehouse, ledger, golden.make_opening_df(spark), SEED_DATE, Period.of(jan(1))
    )
    loads.load_turnover(warehouse, ledger, [jan(3)])
    warehouse.log.start({BALANCE_TABLE: [jan(2)]})
    warehouse.balance.append(table(spark, BALANCE, [(jan(2), 77, 1, 1)]))

    other_opening_df = golden.make_opening_df(spark, [(SEED_DATE, 1, 10, 12345)])
    for _ in range(2):
        loads.resume_month(
            Warehouse(spark, warehouse.root),
            ledger,
            other_opening_df,
            SEED_DATE,
            PERIOD,
        )
    assert_matches_golden(warehouse)
    completed_df = (
        warehouse.log.read()
        .where("status = 'completed'")
        .select("table_name", "on_date")
    )
    assert_rows(
        completed_df,
        [(name, day) for name in (TURNOVER_TABLE, BALANCE_TABLE) for day in PERIOD],
    )


def test_resume_on_empty_warehouse_runs_full_load(spark, warehouse):
    loads.resume_month(
        warehouse,
        golden.ledger(spark),
        golden.make_opening_df(spark),
        SEED_DATE,
        PERIOD,
    )
    assert_matches_golden(warehouse)


def test_withdrawn_rows_stay_deleted_after_append(spark, loaded):
    loads.withdraw_days(loaded, [jan(2), jan(20)])
    reopened = Warehouse(spark, loaded.root)
    new_row = (jan(2), 1, Decimal(1), Decimal(2))
    loads.append_rows(
        reopened.balance,
        table(spark, BALANCE, [new_row]).select(*reversed(BALANCE.names)),
    )
    assert_rows(
        reopened.turnover.read(), [row for row in golden.TURNOVER if row[0] != jan(2)]
    )
    assert_rows(
        reopened.balance.read(),
        [new_row, *(row for row in golden.BALANCE if row[0] != jan(2))],
    )


@pytest.mark.parametrize(
    "rows", [[(jan(1), 1, 0, 0)], [(jan(9), 1, 0, 0)] * 2, [(None, 1, 0, 0)]]
)
def test_append_rejects_existing_duplicate_and_null_keys(spark, loaded, rows):
    with pytest.raises(LoadError):
        loads.append_rows(
            loaded.balance, table(spark, BALANCE, [(jan(8), 1, 0, 0), *rows])
        )
    assert_matches_golden(loaded)


def test_log_import_preserves_records_and_continues_id_sequence(spark, warehouse):
    existing_records = [
        (7, TURNOVER_TABLE, jan(1), "started", "2018-01-02 01:00", None, None, None),
        (
            40,
            TURNOVER_TABLE,
            jan(1),
            "error",
            "2018-01-02 02:00",
            "2018-01-02 02:01",
            None,
            "disk full",
        ),
    ]
    for _ in range(2):
        warehouse.log.adopt(table(spark, LOAD_LOG, existing_records))
    loads.load_turnover(warehouse, golden.ledger(spark), [jan(1)])
    *imported_records, new_record = collect_rows(warehouse.log.read().orderBy("id"))
    assert imported_records == cast_rows(LOAD_LOG, existing_records)
    assert new_record[:4] == (41, TURNOVER_TABLE, jan(1), "completed")
