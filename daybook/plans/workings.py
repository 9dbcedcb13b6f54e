"""Intermediate load steps, each exposed as a DataFrame for tracing how a value was derived.

The loads fuse these steps into one scan of the postings and one window over the balances, so
the intermediate results are never materialized. This module exposes them in bookkeeping
order. Chained together, they produce the same marts as the loads.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import BUSINESS_DAY, MONTH, SEED_DATE
from daybook.functions.dates import arrival_delay_days, is_valid_on
from daybook.functions.money import (
    TOTAL_TYPE,
    coalesce_one,
    coalesce_zero,
    to_rub,
    total,
)
from daybook.functions.sides import side_name, signed_amount
from daybook.operators.legs import (
    CREDIT,
    DEBET,
    SIDES,
    aggregate_account_days,
    explode_dated_legs,
    has_movement,
    explode_posted_accounts,
)
from daybook.operators.rates import get_latest_rates, with_interval_rate, with_rate
from daybook.operators.runs import explode_days
from daybook.operators.turnover import compute_turnover_mart
from daybook.operators.versions import build_version_spans, with_span
from daybook.period import Period
from daybook.plans.loads import append_rows, load_turnover, seed_balances
from daybook.plans.marts import Marts, compute_control_totals
from daybook.plans.queries import create_temp_warehouse
from daybook.sources.ledger import Ledger, read_source
from daybook.sources.schemas import BALANCE, MART_KEY, TURNOVER_AMOUNT_COLUMNS
from daybook.sources.warehouse import Warehouse

# Reading the sources


def scan_postings_by_date(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Read one business day's postings. The filter is pushed down to the scan, so other days' files are skipped."""
    return _postings(spark, data_dir, Period.of(day))


def scan_typed_source(
    spark: SparkSession, data_dir: str, name: str = "accounts"
) -> DataFrame:
    """Read a source with the same fixed schema that the loads use."""
    return read_source(spark, data_dir, name)


def calendar_days(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return each day in the period with its previous date and posting count."""
    counts = (
        _postings(spark, data_dir, period)
        .groupBy(F.col("oper_date").alias("on_date"))
        .count()
    )
    days = period.calendar(spark).join(counts, "on_date", "left")
    return days.select(
        "on_date",
        F.date_sub("on_date", 1).alias("prev_date"),
        coalesce_zero("count").alias("posting_count"),
    )


def filter_valid_open_ended(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return the account versions that determine turnover currency on ``day``. A null end date is open-ended."""
    return read_source(spark, data_dir, "accounts").where(
        is_valid_on(day, open_ended=True)
    )


def filter_valid_closed(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return the account versions eligible for a balance on ``day``. A null end date never matches."""
    return read_source(spark, data_dir, "accounts").where(
        is_valid_on(day, open_ended=False)
    )


def stamp_business_date(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return the account versions eligible for a balance on ``day``, keyed by date and account."""
    versions = filter_valid_closed(spark, data_dir, day)
    return versions.select(
        F.lit(day).alias("on_date"), "account_rk", "currency_rk", "char_type"
    )


def latest_rate_per_currency(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return each quoted currency's latest rate as of ``day`` and the number of account versions it applies to."""
    version_counts = (
        filter_valid_open_ended(spark, data_dir, day).groupBy("currency_rk").count()
    )
    latest_rates = get_latest_rates(read_source(spark, data_dir, "rates"), day).join(
        version_counts, "currency_rk", "left"
    )
    return latest_rates.select(
        "currency_rk",
        "reduced_course",
        coalesce_zero("count").alias("account_versions"),
    )


def join_rate_interval(
    spark: SparkSession, data_dir: str, seed_date: date = SEED_DATE
) -> DataFrame:
    """Join each opening balance to the count and maximum of the rates whose interval contains the seed date."""
    opening, rates = (
        read_source(spark, data_dir, name) for name in ("opening", "rates")
    )
    return with_interval_rate(opening, rates, seed_date).fillna({"interval_rows": 0})


# From postings to turnover


def union_posted_accounts(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the distinct accounts credited or debited each day. Legs with no account yield one null row per day."""
    return explode_posted_accounts(
        _postings(spark, data_dir, period), F.col("oper_date").alias("on_date")
    ).distinct()


def sum_credit_turnover(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Sum the credit legs by day and account. The sum is null if all amounts are null."""
    return _sum_by_side(_postings(spark, data_dir, period), CREDIT)


def sum_debet_turnover(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Sum the debit legs by day and account. The sum is null if all amounts are null."""
    return _sum_by_side(_postings(spark, data_dir, period), DEBET)


def filter_nonzero_turnover(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the account-days eligible for a turnover row: those with a nonzero credit or debit total."""
    totals = aggregate_account_days(_postings(spark, data_dir, period)).where(
        has_movement()
    )
    return totals.select(
        *MART_KEY, *(F.col(f"{side}_amount").cast(TOTAL_TYPE) for side in SIDES)
    )


def join_account_version(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Inner join posted account-days to account versions, adding the version count and, if it is 1, the currency."""
    spans = build_version_spans(
        read_source(spark, data_dir, "accounts"), period, open_ended=True
    ).drop("side_sign")
    return with_span(
        union_posted_accounts(spark, data_dir, period), spans, "on_date", how="inner"
    )


def join_rate_asof(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """As-of join the posted account-days that have an account version to their currency's latest rate."""
    with_versions = join_account_version(spark, data_dir, period)
    return with_rate(
        with_versions, read_source(spark, data_dir, "rates"), "on_date", period
    )


def join_turnover_sides(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the credit sum, debit sum and exchange rate per posted account-day, each null if missing."""
    ledger = Ledger.read(spark, data_dir).where(period.holds("oper_date"))
    sums = (
        F.sum(f"{side}_amount").cast(TOTAL_TYPE).alias(f"{side}_amount")
        for side in SIDES
    )
    spans = build_version_spans(ledger.accounts, period, open_ended=True)
    with_versions = with_span(
        explode_dated_legs(ledger.postings).groupBy(*MART_KEY).agg(*sums),
        spans,
        "on_date",
    )
    with_rates = with_rate(with_versions, ledger.rates, "on_date", period)
    return with_rates.select(
        *MART_KEY, "credit_amount", "debet_amount", "reduced_course"
    )


def null_defaults(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the turnover sums and exchange rate, defaulting null sums to 0 and null rates to 1."""
    defaults = {f"{side}_amount": coalesce_zero(f"{side}_amount") for side in SIDES}
    turnover = join_turnover_sides(spark, data_dir, period)
    return turnover.withColumns(
        {**defaults, "reduced_course": coalesce_one("reduced_course")}
    )


def convert_to_rub(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """The sums and the course beside the rouble amounts that they give."""
    rub_columns = {
        f"{side}_amount_rub": to_rub(F.col(f"{side}_amount"), "reduced_course").cast(
            TOTAL_TYPE
        )
        for side in SIDES
    }
    return null_defaults(spark, data_dir, period).withColumns(rub_columns)


# From turnover to balances


def join_day_turnover(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Left join each balance-eligible account-day to its turnover, which is null on days with no activity."""
    return _get_days_with_turnover(Ledger.read(spark, data_dir), period).select(
        *MART_KEY, *TURNOVER_AMOUNT_COLUMNS
    )


def sum_rub_turnover(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Sum each account's rouble turnover over its balance-eligible days, returning 0 if it had no activity."""
    account_days = _get_days_with_turnover(Ledger.read(spark, data_dir), period)
    return account_days.groupBy("account_rk").agg(
        *(total(f"{side}_amount_rub").alias(f"{side}_amount_rub") for side in SIDES)
    )


def signed_movement(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the daily change in each balance: debits minus credits for assets, the reverse for liabilities."""

    def build_movement_column(suffix: str) -> Column:
        net = coalesce_zero(f"debet_amount{suffix}") - coalesce_zero(
            f"credit_amount{suffix}"
        )
        return (
            signed_amount(F.col("side_sign"), net)
            .cast(TOTAL_TYPE)
            .alias(f"movement{suffix}")
        )

    account_days = _get_days_with_turnover(Ledger.read(spark, data_dir), period)
    return account_days.select(
        *MART_KEY,
        side_name(F.col("side_sign")).alias("side"),
        build_movement_column(""),
        build_movement_column("_rub"),
    )


def join_previous_day(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Left join each balance-eligible account-day to the previous calendar day's balance, which is null if missing."""
    account_days = _get_days_with_previous_balance(
        Marts.from_folder(spark, data_dir, period)
    )
    return account_days.select(
        *MART_KEY, F.col("balance_out").alias("previous_balance")
    )


def lookup_previous_rub(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Every account-day that gets a balance, with the rouble amount brought forward into it; 0 on a restart."""
    account_days = _get_days_with_previous_balance(
        Marts.from_folder(spark, data_dir, period)
    )
    return account_days.select(
        *MART_KEY, coalesce_zero("balance_out_rub").alias("brought_forward_rub")
    )


def running_balance(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Compute the period's balances as a running total of movements from the seed, without storing them."""
    return (
        Marts.from_folder(spark, data_dir, period)
        .daily_balances()
        .select(*BALANCE.names)
    )


# Storing the result


def create_marts(
    spark: SparkSession, data_dir: str, seed_date: date = SEED_DATE
) -> DataFrame:
    """Create and seed the marts, then reopen them and return the control totals of the stored data."""
    warehouse = create_temp_warehouse(spark)
    opening, rates = (
        read_source(spark, data_dir, name) for name in ("opening", "rates")
    )
    seed_balances(warehouse, opening, rates, seed_date, quarantine=True)
    return compute_control_totals(Warehouse(spark, warehouse.root))


def append_to_mart(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Validate and append the period's turnover to a mart, then return the stored rows."""
    warehouse = create_temp_warehouse(spark)
    append_rows(
        warehouse.turnover, compute_turnover_mart(Ledger.read(spark, data_dir), period)
    )
    return warehouse.turnover.read()


def scan_mart_slice(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY, period: Period = MONTH
) -> DataFrame:
    """Store the period's turnover and read back one day's partition."""
    return _create_warehouse_with_turnover(
        Ledger.read(spark, data_dir), period
    ).turnover.read([day])


def replace_date_slice(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY, period: Period = MONTH
) -> DataFrame:
    """Store turnover from on-time postings, overwrite one day's partition using all postings and return the mart."""
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_warehouse_with_turnover(
        ledger.where(arrival_delay_days() <= 0), period
    )
    load_turnover(warehouse, ledger, [day], quarantine=True)
    return warehouse.turnover.read()


def count_rows_loaded(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Store the period's turnover and return the logged row count for each day."""
    return (
        _create_warehouse_with_turnover(Ledger.read(spark, data_dir), period)
        .log.read()
        .select("on_date", "rows_loaded")
    )


def _postings(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return read_source(spark, data_dir, "postings").where(period.holds("oper_date"))


def _sum_by_side(postings: DataFrame, side: str) -> DataFrame:
    keys = [
        F.col("oper_date").alias("on_date"),
        F.col(f"{side}_account_rk").alias("account_rk"),
    ]
    return postings.groupBy(*keys).agg(
        F.sum(f"{side}_amount").cast(TOTAL_TYPE).alias(f"{side}_amount")
    )


def _get_balance_days(accounts: DataFrame, period: Period) -> DataFrame:
    spans = build_version_spans(accounts, period, open_ended=False)
    return explode_days(spans.where("versions = 1 AND account_rk IS NOT NULL"))


def _get_days_with_turnover(ledger: Ledger, period: Period) -> DataFrame:
    return _get_balance_days(ledger.accounts, period).join(
        compute_turnover_mart(ledger, period), MART_KEY, "left"
    )


def _get_days_with_previous_balance(marts: Marts) -> DataFrame:
    previous_balances = marts.all_balances().withColumn(
        "on_date", F.date_add("on_date", 1)
    )
    return _get_balance_days(marts.accounts, marts.period).join(
        previous_balances, MART_KEY, "left"
    )


def _create_warehouse_with_turnover(ledger: Ledger, period: Period) -> Warehouse:
    warehouse = create_temp_warehouse(ledger.postings.sparkSession)
    load_turnover(warehouse, ledger, period, quarantine=True)
    return warehouse
