from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from daybook import Ledger, Warehouse, read_source
from daybook.controls.marts import carry_breaks, stranded_turnover
from daybook.defaults import MONTH
from daybook.plans.loads import load_month
from daybook.plans.marts import Marts
from daybook.reports import balances, estimates, ledgers, positions, queries
from daybook.sources.schemas import ACCOUNTS, POSTING_BODY
from daybook.specs import load_spec_sql
from tests import golden
from tests.results import assert_matches_sql, assert_rows, collect_rows, fetch_sql_rows
from tests.tables import jan, table

MART_REPORTS = {
    "account_month_summary": balances.month_summary,
    "balance_carry_breaks": carry_breaks,
    "balance_concentration": positions.concentration,
    "balance_intervals": balances.intervals,
    "interest_capitalisation": balances.accrued_interest,
    "negative_balance_episodes": balances.negative_episodes,
    "trial_balance": positions.daily_trial_balance,
    "turnover_without_balance": stranded_turnover,
}


@pytest.fixture(scope="module")
def stored_marts(spark, broken_bank, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("marts")))
    ledger = Ledger.read(spark, broken_bank)
    load_month(
        warehouse,
        ledger,
        read_source(spark, broken_bank, "opening"),
        MONTH.eve,
        MONTH,
        quarantine=True,
    )
    return Marts.stored(warehouse, ledger.accounts, MONTH)


@pytest.mark.parametrize("name", MART_REPORTS)
def test_reports_on_stored_marts_match_spec(stored_marts, broken_bank, name):
    assert_matches_sql(
        MART_REPORTS[name](stored_marts), broken_bank, load_spec_sql(name)
    )


@pytest.mark.parametrize("query", [queries.balance_listing, queries.account_statement])
def test_listings_match_spec_row_order(spark, configure, unruly_bank, query):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_rows(query(spark, unruly_bank)) == fetch_sql_rows(
        unruly_bank, load_spec_sql(query.__name__)
    )


def test_running_totals_match_spec_when_skewed_accounts_are_split(
    spark, configure, broken_bank
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals_df = ledgers.compute_running_totals(
        read_source(spark, broken_bank, "postings"), least_busy_legs=1
    )
    assert_matches_sql(totals_df, broken_bank, load_spec_sql("posting_running_totals"))


def test_monetary_unit_sample_hits_cover_total_value(spark, configure, broken_bank):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    interval = 777_777
    sample = ledgers.monetary_unit_sample(
        Ledger.read(spark, broken_bank), MONTH, interval
    ).collect()
    population_sql = "SELECT debet_rub FROM $valued_postings WHERE debet_rub > 0 AND oper_date IN $month_days"
    values = [value for (value,) in fetch_sql_rows(broken_bank, population_sql)]
    assert sum(row.hits for row in sample) == sum(values) // interval
    assert sum(row.value_rub >= interval for row in sample) == sum(
        value >= interval for value in values
    )


def test_interest_is_compounded_and_rounded_daily(spark):
    marts = Marts.derived(
        golden.ledger(spark),
        golden.make_opening_df(spark),
        golden.SEED_DATE,
        golden.PERIOD,
    )
    # Account 5 has a balance of 30 for two days: 0.375 rounds to 0.38, then 30.38 accrues another 0.38.
    assert_rows(
        balances.accrued_interest(marts, Decimal("0.0125")).where("account_rk = 5"),
        [(5, 2, Decimal("0.76"))],
    )
    with pytest.raises(ValueError, match="exactly"):
        balances.accrued_interest(marts, Decimal(1) / 365)


@pytest.mark.parametrize("bank", ["medium_bank", "broken_bank"])
def test_active_account_estimates_are_within_five_percent(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    daily_rows = fetch_sql_rows(
        data_dir,
        "SELECT oper_date, count(*) // 2, list(account_rk) FROM $all_legs GROUP BY oper_date",
    )
    accounts_by_day = {
        day: set(accounts) - {None} for day, _, accounts in daily_rows if day
    }
    result = queries.approx_active_accounts(spark, data_dir).collect()
    assert_rows([row[:2] for row in result], [row[:2] for row in daily_rows if row[0]])
    for day, _, *approx_counts in result:
        for estimate, window_days in zip(approx_counts, (1, 7, day.day), strict=True):
            exact = len(
                set().union(
                    *(
                        accounts_by_day[other]
                        for other in accounts_by_day
                        if 0 <= (day - other).days < window_days
                    )
                )
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_sketches_from_separate_runs_are_merged(spark, tmp_path):
    for postings in (
        [(jan(31), 1, 2, 1, 1), (jan(25), 8, 9, 1, 1)],
        [("2018-02-01", 2, 3, 1, 1)],
    ):
        sketches = estimates.store_activity_sketches(
            table(spark, POSTING_BODY, postings), str(tmp_path)
        )
    assert collect_rows(
        estimates.estimate_active_accounts(sketches.read()).orderBy("oper_date")
    )[-1][1:] == (1, 2, 3, 2)


@pytest.mark.parametrize("bank", ["medium_bank", "broken_bank"])
def test_quantiles_are_input_amounts_within_rank_tolerance(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    debits_sql = "FROM $valued_postings WHERE debet_amount IS NOT NULL GROUP BY debet_currency_rk"
    amounts_by_currency = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT debet_currency_rk, list(debet_amount ORDER BY debet_amount) {debits_sql}",
        )
    )
    result = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(result) == len(amounts_by_currency)
    for currency, count, min_amount, *quantiles, max_amount in result:
        amounts = amounts_by_currency[currency]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert quantiles == sorted(quantiles)
        for amount, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    "step", ["1", "0.00000001"], ids=["distinct doubles", "one double"]
)
def test_quantiles_preserve_decimal_precision(spark, step):
    amounts = [Decimal("123456789012.12345678") + i * Decimal(step) for i in range(5)]
    postings = table(
        spark, POSTING_BODY, [(jan(1), 1, 2, 1, amount) for amount in amounts]
    )
    expected = (None, 5, *(amounts[index] for index in (0, 2, 4, 4, 4)))
    assert_rows(
        estimates.compute_debit_quantiles(postings, table(spark, ACCOUNTS, [])),
        [expected],
    )
