"""Predefined queries that run the controls on a source data directory. None of them writes to a mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.controls.accounts import (
    find_opening_mismatches,
    find_version_defects,
    get_effective_versions,
)
from daybook.controls.loads import plan_reloads, summarise_load_log
from daybook.controls.marts import carry_breaks, reconcile_turnover, stranded_turnover
from daybook.controls.postings import (
    summarise_arrival_delays,
    match_reversals,
    find_duplicate_postings,
    find_unbalanced_postings,
)
from daybook.controls.rates import compute_fallback_exposure, build_rate_calendar
from daybook.controls.sources import find_key_violations, run_quality_checks
from daybook.defaults import BUSINESS_DAY, MONTH, MONTH_AND_WEEK, SEED_DATE
from daybook.operators.turnover import compute_turnover_mart
from daybook.period import Period
from daybook.plans.marts import Marts
from daybook.sources.ledger import Ledger, read_source


def check_mart_keys(
    spark: SparkSession, data_dir: str, period: Period = MONTH_AND_WEEK
) -> DataFrame:
    """Return the null and duplicate keys that would fail the seed or a load of the period."""
    return find_key_violations(
        Ledger.read(spark, data_dir),
        read_source(spark, data_dir, "opening"),
        period.eve,
        period,
    )


def source_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and invalid rows in the four source tables."""
    return run_quality_checks(
        Ledger.read(spark, data_dir), read_source(spark, data_dir, "opening")
    )


def accounts_as_of(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return the account versions effective on ``day``."""
    return get_effective_versions(
        read_source(spark, data_dir, "accounts"),
        read_source(spark, data_dir, "postings"),
        day,
    )


def account_version_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts whose version history causes load failures or lost balances."""
    return find_version_defects(read_source(spark, data_dir, "accounts"))


def opening_reconciliation(
    spark: SparkSession, data_dir: str, seed_date: date = SEED_DATE
) -> DataFrame:
    """Return mismatches between the opening snapshot and the accounts."""
    opening, accounts = (
        read_source(spark, data_dir, name) for name in ("opening", "accounts")
    )
    return find_opening_mismatches(opening, accounts, seed_date)


def daily_rate_calendar(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return each currency's exchange rate on the seed date and on every day of the period."""
    rates, accounts = (
        read_source(spark, data_dir, name) for name in ("rates", "accounts")
    )
    return build_rate_calendar(rates, accounts, Period(period.eve, period.last))


def rate_fallback_exposure(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Report the turnover converted at a default or expired exchange rate."""
    ledger = Ledger.read(spark, data_dir)
    return compute_fallback_exposure(
        compute_turnover_mart(ledger, period), ledger.accounts, ledger.rates, period
    )


def turnover_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Reconcile daily posting totals against the turnover mart."""
    ledger = Ledger.read(spark, data_dir)
    return reconcile_turnover(
        ledger.postings, compute_turnover_mart(ledger, period), period
    )


def turnover_without_balance(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the turnover that is not reflected in any balance."""
    return stranded_turnover(Marts.from_folder(spark, data_dir, period))


def balance_carry_breaks(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the balances that are not carried forward to the next day."""
    return carry_breaks(Marts.from_folder(spark, data_dir, period))


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with incomplete or unbalanced legs."""
    return find_unbalanced_postings(Ledger.read(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that occur more than once."""
    return find_duplicate_postings(read_source(spark, data_dir, "postings"))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reversal with the date of its original posting."""
    return match_reversals(read_source(spark, data_dir, "postings"))


def posting_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting arrival delay statistics per business day."""
    return summarise_arrival_delays(read_source(spark, data_dir, "postings"))


def reload_plan(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Flag the missing or stale days of each mart."""
    return plan_reloads(
        read_source(spark, data_dir, "load_log"),
        read_source(spark, data_dir, "postings"),
        period,
    )


def load_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the load log by table and month."""
    return summarise_load_log(read_source(spark, data_dir, "load_log"))
