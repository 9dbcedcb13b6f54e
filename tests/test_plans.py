"""Test the physical plan properties that the jobs rely on to scale on a large cluster."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from daybook import Ledger, Period
from daybook.catalog import QUERIES
from daybook.defaults import MONTH
from daybook.operators.skew import (
    BROADCAST_BYTES_SETTING,
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
)
from daybook.operators.turnover import gross_rub, compute_turnover_mart
from daybook.operators.valuation import convert_legs_to_rub
from daybook.plans.landing import land_postings
from daybook.plans.loads import load_balances
from daybook.plans.marts import Marts
from daybook.reports.ledgers import compute_running_totals
from daybook.reports.turnover import top_n_per_day
from daybook.sources.schemas import POSTING_BODY
from daybook.sources.warehouse import BALANCE_TABLE
from daybook.specs import load_spec_sql
from tests.results import (
    assert_matches_sql,
    get_executed_plans,
    get_physical_plan,
    capture_plans,
)
from tests.tables import jan

# Simulate large inputs: disable broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture(scope="module")
def hot_bank(spark, small_bank, tmp_path_factory):
    """Write a skewed, multi-file copy of ``small_bank`` where one account has about half the debits and half the credits."""
    folder = tmp_path_factory.mktemp("hot")
    for name in ("accounts", "rates", "opening"):
        shutil.copy(f"{small_bank}/{name}.parquet", folder)
    skewed_cols = {
        name: F.expr(f"if(hash(loaded_at, '{name}') > 0, 10007, {name})")
        for name in POSTING_BODY.names[1:3]
    }
    postings_df = Ledger.read(spark, small_bank).postings.withColumns(skewed_cols)
    postings_df.repartition(8).write.parquet(str(folder / "postings.parquet"))
    return str(folder)


def find_file_scans(df, source):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and f"/{source}.parquet" in line
    ]


def test_marts_share_one_postings_scan_with_filter_pushdown(spark, small_bank):
    (scan,) = find_file_scans(
        Marts.from_folder(spark, small_bank, MONTH).daily_balances(), "postings"
    )
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01), LessThanOrEqual(oper_date,2018-01-31)"
        in scan
    )
    assert "loaded_at" not in scan


def test_daily_load_of_landed_postings_prunes_partitions(spark, small_bank, tmp_path):
    ledger = Ledger.read(spark, small_bank)
    landed_df = land_postings(
        ledger.postings, str(tmp_path / "postings.parquet")
    ).read()
    (scan,) = find_file_scans(
        compute_turnover_mart(
            Ledger.of(landed_df, ledger.accounts, ledger.rates), Period.of(jan(16))
        ),
        "postings",
    )
    assert re.search(r"PartitionFilters: \[[^]]*2018-01-16", scan)


def test_account_statement_pushes_down_account_filter(spark, small_bank):
    statement_df = QUERIES["account_statement"](spark, small_bank)
    for source in ("postings", "accounts", "opening"):
        assert find_file_scans(statement_df, source) and all(
            "account_rk,13631)" in scan
            for scan in find_file_scans(statement_df, source)
        )


def test_daily_balances_forward_fill_after_last_shuffle_without_forced_broadcast(
    spark, configure, small_bank
):
    configure(LARGE_SCALE_CONF)
    plan = get_physical_plan(
        Marts.from_folder(spark, small_bank, MONTH).daily_balances()
    )
    assert plan.index("Generate explode(sequence") < plan.index("Exchange")
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_balance_load_forward_fills_after_last_shuffle(spark, small_bank, warehouse):
    plans = capture_plans(
        spark,
        lambda: load_balances(
            warehouse, Ledger.read(spark, small_bank).accounts, MONTH
        ),
    )
    (write_plan,) = (
        plan for plan in plans if f"/{BALANCE_TABLE}" in plan and "Insert" in plan
    )
    assert write_plan.index("Generate explode(sequence(valid_from") < write_plan.index(
        "Exchange"
    )
    assert {
        len(file_names) for file_names in warehouse.balance.files(MONTH).values()
    } == {1}


def test_running_totals_scan_hot_account_legs_once(spark, hot_bank):
    prior_plans = get_executed_plans(spark)
    totals_df = compute_running_totals(
        Ledger.read(spark, hot_bank).postings, least_busy_legs=1
    )
    plans = [
        plan
        for execution_id, plan in get_executed_plans(spark).items()
        if execution_id not in prior_plans
    ]
    # One scan detects the hot accounts and one materializes their legs. The final plan scans for the remaining accounts.
    assert sum("/postings.parquet" in plan for plan in plans) == 2 < len(plans)
    assert len(find_file_scans(totals_df, "postings")) == 1


@pytest.mark.parametrize(("source_rows", "broadcast"), [(50, True), (51, False)])
def test_broadcast_if_small_respects_row_threshold(
    spark, configure, source_rows, broadcast
):
    configure({**LARGE_SCALE_CONF, BROADCAST_ROWS_SETTING: "100"})
    source_df = spark.range(source_rows)
    joined_df = spark.range(1000).join(
        broadcast_if_small(source_df.union(source_df), source_df, growth=2), "id"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast


def test_currency_conversion_avoids_shuffle_with_small_lookup_tables(
    spark, configure, small_bank
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(convert_legs_to_rub(Ledger.read(spark, small_bank)))
    assert plan.index("postings.parquet") < plan.index("Exchange")


def test_top_n_uses_partial_window_group_limit(spark, small_bank):
    top_accounts_df = top_n_per_day(
        compute_turnover_mart(Ledger.read(spark, small_bank), MONTH),
        [gross_rub().desc()],
        20,
    )
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(top_accounts_df))


def test_uses_skew_join_when_account_history_is_too_large_to_broadcast(
    spark, configure, unruly_bank
):
    configure(LARGE_SCALE_CONF)
    ledger = Ledger.read(spark, unruly_bank)
    legs_df = convert_legs_to_rub(
        Ledger(ledger.postings.repartition(8), ledger.accounts, ledger.rates)
    )
    legs_df.collect()
    assert re.search(r"Join\(skew=true\) \[account_rk", get_physical_plan(legs_df))


def test_small_overlap_set_is_broadcast_regardless_of_account_count(
    spark, configure, small_bank
):
    configure({**LARGE_SCALE_CONF, BROADCAST_ROWS_SETTING: "50"})
    assert Ledger.read(spark, small_bank).accounts.count() > 50
    plan = get_physical_plan(QUERIES["check_mart_keys"](spark, small_bank))
    assert (
        "BroadcastHashJoin [account_rk"
        in plan[: plan.index("postings.parquet")].rpartition("Exchange")[2]
    )


def test_legs_are_preaggregated_before_shuffle_with_large_overlap_set(
    spark, configure, small_bank
):
    configure(LARGE_SCALE_CONF)
    plan = get_physical_plan(QUERIES["check_mart_keys"](spark, small_bank))
    assert (
        "partial_sum"
        in plan[: plan.index("postings.parquet")].rpartition("Exchange")[2]
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_amount_quantiles",
        "audit_sample",
        "counterparty_netting",
        "currency_flow_matrix",
        "double_entry_check",
        "posting_anomaly_scores",
        "source_quality_checks",
    ],
)
def test_posting_level_lookups_use_skew_join_for_hot_account(
    spark, configure, hot_bank, name
):
    configure(LARGE_SCALE_CONF)
    prior_plans = get_executed_plans(spark)
    QUERIES[name](spark, hot_bank).write.format("noop").mode("overwrite").save()
    plans = [
        plan
        for execution_id, plan in get_executed_plans(spark).items()
        if execution_id not in prior_plans
    ]
    assert re.search(r"Join\(skew=true\) \[\w*account_rk", "".join(plans))


@pytest.mark.parametrize(
    "name",
    [
        "account_components",
        "account_updates_merge",
        "audit_sample",
        "balance_percentiles",
        "check_mart_keys",
        "circular_flows",
        "double_entry_check",
        "funds_trace",
        "range_load_quarantined",
        "reversal_matching",
        "source_quality_checks",
        "top_accounts_daily",
    ],
)
def test_results_match_spec_with_large_scale_conf(spark, configure, broken_bank, name):
    configure(LARGE_SCALE_CONF)
    result_df = QUERIES[name](spark, broken_bank)
    assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(result_df))
    assert_matches_sql(result_df, broken_bank, load_spec_sql(name))


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', width)",
        "binary(repeat('ab', width))",
        "array_repeat(id, width)",
        "array(struct(NULL, array(repeat('ab', width))))",
        "map(id, repeat('ab', width))",
    ],
)
def test_broadcast_if_small_respects_byte_threshold_for_wide_rows(
    spark, configure, value
):
    configure(
        {BROADCAST_BYTES_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for width, expect_broadcast in ((10, True), (1000, False)):
        df = (
            spark.range(3)
            .withColumn("width", F.lit(width))
            .selectExpr("id", value, "string(NULL) AS `a.b`")
        )
        assert (
            "Broadcast"
            in get_physical_plan(spark.range(9).join(broadcast_if_small(df), "id"))
        ) == expect_broadcast
