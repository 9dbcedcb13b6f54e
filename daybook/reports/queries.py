"""Entry points that run each report on the source tables in a data directory.

Reports that need the marts derive them on the fly, excluding invalid keys. To report on stored
marts, pass ``Marts.stored`` to the underlying report functions.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import MONTH, STATEMENT_ACCOUNT
from daybook.operators.turnover import compute_turnover_mart
from daybook.operators.valuation import convert_legs_to_rub
from daybook.period import Period
from daybook.plans.marts import Marts
from daybook.reports import (
    activity,
    balances,
    estimates,
    flows,
    ledgers,
    positions,
    turnover,
)
from daybook.scratch import new_scratch_path
from daybook.session import bounded_tasks
from daybook.sources.folders import write_table
from daybook.sources.ledger import Ledger, read_source


def balance_listing(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the full balance mart, sorted and with row numbers."""
    return balances.build_numbered_listing(
        Marts.from_folder(spark, data_dir, period).settled().all_balances()
    )


def account_statement(
    spark: SparkSession,
    data_dir: str,
    account_rk: int = STATEMENT_ACCOUNT,
    period: Period = MONTH,
) -> DataFrame:
    """Return one account's daily balances."""
    # Spark cannot push the account predicate down through the explode into legs, so filter the postings here too.
    involves_account = (F.col("credit_account_rk") == account_rk) | (
        F.col("debet_account_rk") == account_rk
    )
    ledger = Ledger.read(spark, data_dir).where(involves_account)
    marts = Marts.derived(
        ledger, read_source(spark, data_dir, "opening"), period.eve, period
    )
    return balances.get_account_statement(marts.all_balances(), account_rk)


def balance_intervals(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Write the balances as validity intervals and return the written table."""
    marts = Marts.from_folder(spark, data_dir, period)
    with bounded_tasks(spark, marts.most_balances()):
        return write_table(
            balances.intervals(marts), new_scratch_path(spark, "intervals")
        )


def account_month_summary(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return each account's turnover and its opening, closing, minimum, maximum and average balances."""
    return balances.month_summary(Marts.from_folder(spark, data_dir, period))


def negative_balance_episodes(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the date ranges in which an account's balance stays negative."""
    return balances.negative_episodes(Marts.from_folder(spark, data_dir, period))


def interest_capitalisation(
    spark: SparkSession,
    data_dir: str,
    daily_rate: Decimal = balances.DAILY_INTEREST_RATE,
    period: Period = MONTH,
) -> DataFrame:
    """Return the interest accrued on each liability account."""
    return balances.accrued_interest(
        Marts.from_folder(spark, data_dir, period), daily_rate
    )


def trial_balance(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the daily trial balance with subtotals."""
    return positions.daily_trial_balance(Marts.from_folder(spark, data_dir, period))


def currency_position(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the bank's daily open position in each currency."""
    return positions.compute_open_positions(
        Marts.from_folder(spark, data_dir, period),
        read_source(spark, data_dir, "rates"),
    )


def currency_revaluation(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return each account's unrealised gain at the closing rate."""
    return positions.revalue_balances(
        Marts.from_folder(spark, data_dir, period),
        read_source(spark, data_dir, "rates"),
    )


def balance_concentration(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the ranked closing balances with their cumulative shares."""
    return positions.concentration(Marts.from_folder(spark, data_dir, period))


def balance_percentiles(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the daily percentiles of rouble balances on each side."""
    return positions.compute_daily_percentiles(
        Marts.from_folder(spark, data_dir, period).settled()
    )


def top_accounts_daily(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the top 20 accounts by turnover for each day."""
    return turnover.rank_daily_top_accounts(
        compute_turnover_mart(Ledger.read(spark, data_dir), period)
    )


def turnover_spikes(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the days on which an account's turnover exceeds ten times its recent average."""
    return turnover.detect_turnover_spikes(
        compute_turnover_mart(Ledger.read(spark, data_dir), period)
    )


def posting_legs_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both legs of every posting with their rouble values."""
    return convert_legs_to_rub(Ledger.read(spark, data_dir))


def posting_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting leg with its account's running totals."""
    return ledgers.compute_running_totals(read_source(spark, data_dir, "postings"))


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    interval: int = ledgers.SAMPLING_INTERVAL,
    period: Period = MONTH,
) -> DataFrame:
    """Return a monetary-unit sample of the period's postings."""
    return ledgers.monetary_unit_sample(Ledger.read(spark, data_dir), period, interval)


def fifo_aging(spark: SparkSession, data_dir: str, day: date = MONTH.last) -> DataFrame:
    """Return the FIFO aging of each account's unsettled net movement."""
    return activity.compute_fifo_aging(read_source(spark, data_dir, "postings"), day)


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Return the open accounts with no activity for three weeks."""
    return activity.find_dormant_accounts(
        read_source(spark, data_dir, "accounts"),
        read_source(spark, data_dir, "postings"),
        day,
    )


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass-through (transit) accounts."""
    return activity.find_transit_accounts(read_source(spark, data_dir, "postings"))


def counterparty_netting(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the net rouble flow between each pair of accounts."""
    return flows.compute_net_flows(Ledger.read(spark, data_dir), period)


def currency_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly flows between currencies."""
    return flows.compute_currency_flows(
        read_source(spark, data_dir, "postings"),
        read_source(spark, data_dir, "accounts"),
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the posted accounts and use them to estimate distinct account counts."""
    postings = read_source(spark, data_dir, "postings")
    return estimates.estimate_active_accounts(
        estimates.store_activity_sketches(
            postings, new_scratch_path(spark, "sketches")
        ).read()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantiles of debit amounts per currency."""
    return estimates.compute_debit_quantiles(
        read_source(spark, data_dir, "postings"),
        read_source(spark, data_dir, "accounts"),
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that appear in a large share of all postings."""
    return estimates.find_heavy_hitters(read_source(spark, data_dir, "postings"))
