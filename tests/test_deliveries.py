"""Tests that a delivery's name acts as an idempotency key and that a load touches only the affected data."""

import re
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from daybook import Period, Warehouse, read_source
from daybook.functions.sides import ASSET_CODE
from daybook.plans.deliveries import Delivery, StoredSources, load_delivery
from daybook.plans.landing import land_postings
from daybook.plans.merges import merge_postings
from daybook.sources import schemas
from daybook.sources.ledger import Ledger
from daybook.sources.receipts import LoadRejectedError
from tests import golden
from tests.golden import FAR_OFF, LONG_AGO, SEED_DATE
from tests.results import assert_matches_sql, assert_rows, capture_plans
from tests.tables import jan, table


def make_debits_df(spark, *days_and_amounts):
    rows = [
        (jan(day), None, 1, amount, amount, "2018-01-05 00:00")
        for day, amount in days_and_amounts
    ]
    return table(spark, schemas.POSTINGS, rows)


def make_posting_lines_df(spark, *lines):
    return table(
        spark,
        schemas.POSTING_LINES,
        [("a.csv", line_no, line) for line_no, line in enumerate(lines, start=1)],
    )


def run_delivery(warehouse, delivery):
    sources = StoredSources(warehouse.spark, f"{warehouse.root}/sources")
    return load_delivery(
        warehouse,
        sources,
        delivery,
        golden.make_opening_df(warehouse.spark, []),
        SEED_DATE,
        jan(4),
    )


def run_merge(warehouse, batch_name, postings_df, last=4):
    ledger = golden.ledger(
        warehouse.spark, [], [(1, 10, ASSET_CODE, LONG_AGO, FAR_OFF)], []
    )
    merge_postings(
        warehouse,
        replace(ledger, postings=postings_df),
        batch_name,
        Period(jan(1), jan(last)),
    )


def list_data_files(warehouse):
    return {
        file
        for file in Path(warehouse.root).rglob("*.parquet")
        if file.parent.name != "load_log"
    }


@pytest.fixture(scope="module")
def delivered_folder(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("delivered")))
    ledger = golden.ledger(spark, [], [(1, 10, ASSET_CODE, LONG_AGO, FAR_OFF)], [])
    # The first day's postings net to zero, so it has no turnover.
    initial_ledger = replace(
        ledger, postings=make_debits_df(spark, (1, 3), (1, -3), (2, 10))
    )
    StoredSources(spark, f"{warehouse.root}/sources").start_from(initial_ledger)
    run_delivery(
        warehouse,
        Delivery(
            "d",
            make_debits_df(spark, (2, 5)),
            make_posting_lines_df(spark, "04.01.2018;;1;;1"),
        ),
    )
    return warehouse.root


@pytest.fixture
def delivered(spark, delivered_folder, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Warehouse(
        spark, str(shutil.copytree(delivered_folder, tmp_path / "delivered"))
    )


def test_conflicting_delivery_or_line_is_rejected_and_logged_without_changing_data(
    spark, delivered
):
    files_before = list_data_files(delivered)
    corrected_lines_df = make_posting_lines_df(spark, "04.01.2018;;1;;2")
    for delivery in (
        Delivery("d", make_debits_df(spark, (2, 7))),
        Delivery("e", make_debits_df(spark, (2, 7)), corrected_lines_df),
    ):
        with pytest.raises(LoadRejectedError, match="other content"):
            run_delivery(delivered, delivery)
    assert list_data_files(delivered) == files_before
    assert (
        delivered.log.read()
        .where("status = 'error' AND error_message LIKE 'RefusedError%'")
        .count()
        == 4
    )
    assert run_delivery(
        delivered, Delivery("e", make_debits_df(spark, (2, 7)))
    ) == Period(jan(2), jan(4))
    assert_rows(delivered.turnover.read().select("debet_amount"), [(22,), (1,)])


def test_empty_delivery_reads_no_sources_and_writes_no_data(spark, delivered):
    files_before = list_data_files(delivered)
    assert not any(
        "/sources/" in plan
        for plan in capture_plans(
            spark, lambda: run_delivery(delivered, Delivery("nothing"))
        )
    )
    assert list_data_files(delivered) == files_before


def test_delivery_reads_only_affected_posting_partitions_and_does_not_rewrite_accounts(
    spark, delivered
):
    files_before = list_data_files(delivered)
    plans = "\n".join(
        capture_plans(
            spark,
            lambda: run_delivery(
                delivered, Delivery("late", make_debits_df(spark, (3, 1)))
            ),
        )
    )
    assert set(
        re.findall(r"/sources/(?:lines/)?postings/oper_date=([\d-]+)", plans)
    ) == {"2018-01-03"}
    assert not any(
        "/sources/accounts/" in str(file)
        for file in list_data_files(delivered) - files_before
    )
    assert_rows(
        delivered.balance.read().select("balance_out"), [(0,), (15,), (16,), (17,)]
    )


def test_merged_batch_is_preserved_by_restatement_and_ingested_once(spark, delivered):
    run_merge(delivered, "d", make_debits_df(spark, (2, 100), (4, 200)), last=3)
    assert run_delivery(
        delivered, Delivery("e", make_debits_df(spark, (2, 7)))
    ) == Period(jan(2), jan(4))
    assert_rows(delivered.turnover.read().select("debet_amount"), [(122,), (201,)])
    assert_rows(
        delivered.balance.read().select("balance_out"), [(0,), (122,), (122,), (323,)]
    )
    assert not run_delivery(delivered, Delivery("nothing"))


def test_postings_merged_and_delivered_under_same_name_are_deduplicated_in_either_order(
    spark, delivered
):
    run_merge(delivered, "d", make_debits_df(spark, (2, 5)))
    run_merge(delivered, "urgent", make_debits_df(spark, (3, 100)))
    run_delivery(delivered, Delivery("urgent", make_debits_df(spark, (3, 100))))
    assert_rows(
        delivered.balance.read().select("balance_out"), [(0,), (15,), (115,), (116,)]
    )


def test_updates_delivered_out_of_order_match_single_merge(
    spark, broken_bank, tmp_path
):
    sources = StoredSources(spark, str(tmp_path))
    sources.start_from(Ledger.read(spark, broken_bank))
    updates = {
        name: read_source(spark, broken_bank, name)
        for name in ("account_updates", "rate_updates")
    }
    for name, predicate in {
        "some": "update_id % 3 = 1",
        "overlapping": "update_id % 2 = 1",
        "all": "true",
    }.items():
        version = sources.take_in(
            Delivery(
                name,
                **{
                    source_name: df.where(predicate)
                    for source_name, df in updates.items()
                },
            )
        )
    merged_accounts_sql = (
        "SELECT * EXCLUDE (origin, shortened) FROM $account_updates_merge"
    )
    assert_matches_sql(
        sources.table("accounts", version), broken_bank, merged_accounts_sql
    )
    assert_matches_sql(
        sources.table("rates", version), broken_bank, "FROM $merged_rates"
    )
    assert (
        sources.last_change("accounts", sources.take_in(Delivery("again", **updates)))
        == version
    )


def test_landing_rejects_different_postings_under_existing_name(spark, tmp_path):
    landing_table = land_postings(make_debits_df(spark, (1, 5)), str(tmp_path), "d")
    with pytest.raises(LoadRejectedError):
        land_postings(make_debits_df(spark, (1, 7)), str(tmp_path), "d")
    assert_rows(landing_table.read().select("debet_amount"), [(5,)])
