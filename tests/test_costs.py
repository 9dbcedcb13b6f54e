"""Tests that shuffle volume, write volume and rows per task stay bounded. All data is synthetic."""

from datetime import timedelta

import pytest

from daybook.catalog import QUERIES
from daybook.functions.sides import ASSET_CODE
from daybook.operators.skew import BROADCAST_ROWS_SETTING
from daybook.plans.marts import count_changed_rows, snapshot_marts
from daybook.session import ROWS_PER_TASK_SETTING
from daybook.sources.publication import WriteTransaction
from daybook.sources.schemas import BALANCE
from daybook.sources.warehouse import BALANCE_TABLE, TURNOVER_TABLE
from daybook.specs import load_spec_sql
from tests.golden import FAR_OFF, LONG_AGO, SEED_DATE
from tests.results import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from tests.tables import jan, table, write_sources
from tests.work import measure_job

NUM_ACCOUNTS = 1000
BALANCES = POSTINGS = 31 * NUM_ACCOUNTS
FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "1",
    ROWS_PER_TASK_SETTING: "2000",
}


def write_bank_sources(data_dir, postings, extra_account_versions=(), **extra_tables):
    accounts = [
        *(
            (account, 10, ASSET_CODE, LONG_AGO, FAR_OFF)
            for account in range(NUM_ACCOUNTS)
        ),
        *extra_account_versions,
    ]
    opening = [(SEED_DATE, account, 10, account) for account in range(NUM_ACCOUNTS)]
    rates = [(10, 2, LONG_AGO, FAR_OFF)]
    return write_sources(
        data_dir,
        dict(
            postings=postings,
            accounts=accounts,
            opening=opening,
            rates=rates,
            **extra_tables,
        ),
    )


@pytest.fixture(scope="module")
def quiet_bank(tmp_path_factory):
    """Sources with many inactive accounts and three postings, two of which arrive after the month-end close."""
    arrival_times = ["2018-01-01 12:00", "2018-02-01 12:00", "2018-02-02 12:00"]
    return write_bank_sources(
        tmp_path_factory.mktemp("quiet"),
        [(jan(1), 1, 2, 5, 5, arrived_at) for arrived_at in arrival_times],
    )


@pytest.fixture(scope="module")
def busy_bank(tmp_path_factory):
    """Sources in which every account pays another account every day."""
    postings = [
        (
            jan(day),
            (account + day) % NUM_ACCOUNTS,
            account,
            account * day + 1,
            account * day + 1,
            f"{jan(day)} 12:00",
        )
        for day in range(1, 32)
        for account in range(NUM_ACCOUNTS)
    ]
    return write_bank_sources(tmp_path_factory.mktemp("busy"), postings)


@pytest.fixture
def cost(spark, configure):
    """Return a function that runs a query with auto-broadcast disabled, checks its result and returns its metrics."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def measure_query(name, data_dir):
        return measure_job(
            spark,
            lambda: assert_matches_sql(
                QUERIES[name](spark, data_dir), data_dir, load_spec_sql(name)
            ),
        )

    return measure_query


def test_late_batches_do_not_shuffle_balances_of_unaffected_accounts(cost, quiet_bank):
    assert cost("late_batches_to_marts", quiet_bank).shuffled < BALANCES


@pytest.mark.parametrize("suspects", [0, 2, 9])
def test_counts_all_changed_rows_regardless_of_candidate_accounts(
    spark, warehouse, suspects
):
    def overwrite_balances(*rows):
        with WriteTransaction(spark, warehouse.root) as transaction:
            transaction.replace(
                warehouse.balance, table(spark, BALANCE, rows), [jan(1), jan(2)]
            )

    overwrite_balances(
        (jan(1), 0, 1, 1),
        (jan(1), 1, None, None),
        (jan(1), 2, 1, 1),
        (jan(2), 3, None, None),
        (jan(3), 0, 1, 1),
    )
    snapshot = snapshot_marts(warehouse)
    overwrite_balances((jan(1), 0, 7, 7))
    overwrite_balances(
        (jan(1), 0, 1, 2),
        (jan(1), 1, None, None),
        (jan(1), 2, 1, 1),
        (jan(1), 4, None, None),
    )
    counts_df = count_changed_rows(snapshot, spark.range(suspects).toDF("account_rk"))
    assert_rows(counts_df.drop("table_name"), [(jan(1), 2), (jan(2), 1)])


def test_balance_history_scales_partitions_to_bound_task_size(
    spark, cost, configure, busy_bank
):
    configure(FEW_PARTITIONS_CONF)
    original_conf = spark.conf.getAll
    assert cost("balance_version_history", busy_bank).task_rows < BALANCES / 3
    assert spark.conf.getAll == original_conf


def test_delivery_is_diffed_against_previous_marts_in_one_shuffle(cost, quiet_bank):
    assert cost("deliveries_to_marts", quiet_bank).shuffled < 4 * BALANCES


def test_refresh_does_not_rewrite_or_diff_up_to_date_partitions(cost, tmp_path):
    loads = [
        (name, jan(day))
        for name in (TURNOVER_TABLE, BALANCE_TABLE)
        for day in range(1, 32)
    ]
    timestamps = [
        f"2018-02-01 {load_id // 60:02}:{load_id % 60:02}"
        for load_id in range(len(loads))
    ]
    log_rows = [
        (load_id, *load, "completed", timestamps[load_id], timestamps[load_id], 0, None)
        for load_id, load in enumerate(loads)
    ]
    metrics = cost(
        "stale_days_refresh",
        write_bank_sources(
            tmp_path, [(jan(1), 1, 2, 5, 5, "2018-01-01 12:00")], load_log=log_rows
        ),
    )
    assert metrics.written < 2 * BALANCES and metrics.shuffled < 2 * BALANCES


def test_anomaly_scoring_shuffles_postings_once(spark, configure, busy_bank):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        measure_job(
            spark,
            lambda: collect_rows(QUERIES["posting_anomaly_scores"](spark, busy_bank)),
        ).shuffled
        < 2 * POSTINGS
    )


def test_anomaly_scores_are_unchanged_when_skewed_payers_exceed_one_task(
    spark, configure, tmp_path
):
    payers = [*[1, None] * 60, *range(2, 12), *range(2, 12)]
    postings = [
        (jan(1), n % 7 or None, payer, n, n or None, f"{jan(1)} 0{n % 5}:00")
        for n, payer in enumerate(payers)
    ]
    data_dir = write_bank_sources(tmp_path, postings)
    expected = collect_rows(QUERIES["posting_anomaly_scores"](spark, data_dir))
    configure({ROWS_PER_TASK_SETTING: "50", BROADCAST_ROWS_SETTING: "0"})
    assert_rows(QUERIES["posting_anomaly_scores"](spark, data_dir), expected)


def test_deduplicated_postings_are_written_once(cost, busy_bank):
    # Replaying a single file as a stream accounts for the second write.
    assert cost("stream_posting_dedup", busy_bank).written == 2 * POSTINGS


def test_sessions_and_superseded_sessions_are_computed_in_one_pass(cost, busy_bank):
    metrics = cost("stream_account_bursts", busy_bank)
    # One write each for the replay, the journal and the sessions table.
    assert metrics.written == 3 * POSTINGS and metrics.shuffled < 4 * POSTINGS


def test_double_entry_check_does_not_shuffle_postings_when_currency_intervals_are_broadcast(
    cost, configure, busy_bank
):
    configure({BROADCAST_ROWS_SETTING: str(NUM_ACCOUNTS)})
    assert cost("double_entry_check", busy_bank).shuffled < POSTINGS / 2


def test_balance_intervals_scale_partitions_to_bound_task_size(
    cost, configure, busy_bank
):
    configure(FEW_PARTITIONS_CONF)
    assert cost("balance_intervals", busy_bank).task_rows < BALANCES / 3


def test_stored_balances_are_rolled_forward_in_one_shuffle(cost, quiet_bank):
    assert cost("balance_rollforward_breaks", quiet_bank).shuffled < 2 * BALANCES


def test_currency_flows_shuffle_only_aggregates_when_currency_intervals_are_broadcast(
    cost, configure, busy_bank
):
    configure({BROADCAST_ROWS_SETTING: str(NUM_ACCOUNTS)})
    assert cost("currency_flow_matrix", busy_bank).shuffled < POSTINGS / 2


def test_legs_avoid_sort_merge_join_when_accounts_exceed_broadcast_limit(
    spark, configure, busy_bank
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_ROWS_SETTING: str(NUM_ACCOUNTS // 2),
        }
    )
    legs_df = QUERIES["posting_legs_valued"](spark, busy_bank)
    assert "SortMergeJoin" not in get_physical_plan(legs_df)
    assert_matches_sql(legs_df, busy_bank, load_spec_sql("posting_legs_valued"))


def test_restatement_does_not_shuffle_daily_balances_of_unaffected_accounts(
    cost, quiet_bank
):
    assert cost("balance_late_restatement", quiet_bank).shuffled < 2 * BALANCES


def test_turnover_stream_scales_partitions_to_bound_task_size(
    cost, configure, busy_bank
):
    configure({**FEW_PARTITIONS_CONF, ROWS_PER_TASK_SETTING: "1000"})
    assert cost("stream_turnover_mart", busy_bank).task_rows < BALANCES / 3


def test_turnover_stream_does_not_write_changes_twice(cost, busy_bank):
    # One write each for the replay, the per-batch totals, their changes, the revisions and the compacted mart.
    assert cost("stream_turnover_mart", busy_bank).written < 5.5 * BALANCES


def test_revisions_are_compacted_in_one_shuffle(spark, configure, warehouse):
    configure({ROWS_PER_TASK_SETTING: str(NUM_ACCOUNTS // 2)})
    for amount in (1, 2):
        revision_df = table(
            spark,
            BALANCE,
            [
                (jan(1), account, amount, amount)
                for account in range(NUM_ACCOUNTS // amount)
            ],
        )
        warehouse.balance.revise(
            revision_df.selectExpr("*", f"account_rk = {amount} AS removed")
        )
    assert measure_job(spark, warehouse.balance.compact).shuffled < 2 * NUM_ACCOUNTS
    latest_amounts = {
        account: 2 if account < NUM_ACCOUNTS // 2 else 1
        for account in range(NUM_ACCOUNTS)
        if account != 2
    }
    assert_rows(
        warehouse.balance.read(),
        [
            (jan(1), account, amount, amount)
            for account, amount in latest_amounts.items()
        ],
    )


@pytest.fixture(scope="module")
def restless_bank(tmp_path_factory):
    """Sources with many accounts open for only a month, and one whose currency changes daily for 500 days."""
    days = [jan(1) + timedelta(days=offset) for offset in range(500)]
    versions = [
        (NUM_ACCOUNTS, 10 + offset % 2, ASSET_CODE, day, day)
        for offset, day in enumerate(days)
    ]
    versions += [
        (NUM_ACCOUNTS + account, 11, ASSET_CODE, jan(2), jan(30))
        for account in range(1, NUM_ACCOUNTS)
    ]
    postings = [
        (jan(day), NUM_ACCOUNTS + account, account, day, 2 * day, f"{jan(day)} 12:00")
        for day in range(1, 32)
        for account in range(NUM_ACCOUNTS)
    ]
    return write_bank_sources(tmp_path_factory.mktemp("restless"), postings, versions)


@pytest.mark.parametrize(
    ("most_broadcast", "shuffles"), [(3 * NUM_ACCOUNTS, 0), (NUM_ACCOUNTS, 2)]
)
def test_long_account_history_adds_no_shuffle_to_currency_flows(
    cost, configure, restless_bank, most_broadcast, shuffles
):
    configure({BROADCAST_ROWS_SETTING: str(most_broadcast)})
    assert (
        cost("currency_flow_matrix", restless_bank).shuffled < (shuffles + 1) * POSTINGS
    )


def test_legs_avoid_sort_merge_join_when_account_has_long_history(
    spark, configure, restless_bank
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_ROWS_SETTING: "0"}
    )
    legs_df = QUERIES["posting_legs_valued"](spark, restless_bank)
    assert "SortMergeJoin" not in get_physical_plan(legs_df)
    assert_matches_sql(legs_df, restless_bank, load_spec_sql("posting_legs_valued"))
