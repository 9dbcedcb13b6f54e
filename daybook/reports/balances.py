"""Account-level balance reports.

These operate on runs (date ranges) rather than daily rows and group by account, which is
already the partition key of the runs.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import AMOUNT_TYPE, coalesce_zero, total
from daybook.functions.sides import LIABILITY_SIGN
from daybook.operators.ordered import with_row_number
from daybook.operators.runs import merge_runs, next_day_value, run_days
from daybook.plans.marts import Marts
from daybook.sources.schemas import BALANCE_AMOUNT_COLUMNS, MART_KEY

DAILY_INTEREST_RATE = Decimal("0.0002")

_INTEREST_TYPE = "decimal(17,2)"
_MAX_RATE_DIGITS = 13


def build_numbered_listing(balances: DataFrame) -> DataFrame:
    """Return the balance mart sorted by date and account, with a consecutive ``line_no``."""
    return with_row_number(balances, MART_KEY, "line_no")


def get_account_statement(balances: DataFrame, account_rk: int) -> DataFrame:
    """Return one account's balance history, sorted by date."""
    return balances.where(F.col("account_rk") == account_rk).orderBy("on_date")


def intervals(marts: Marts) -> DataFrame:
    """Merge the period's balances into maximal validity intervals, a compact format for archiving."""
    return merge_runs(marts.runs, BALANCE_AMOUNT_COLUMNS).select(
        "account_rk", "valid_from", "valid_to", *BALANCE_AMOUNT_COLUMNS
    )


def month_summary(marts: Marts) -> DataFrame:
    """Summarise each account's turnover and balances for the period, in roubles.

    The average covers every day of the period, so a day without a balance counts as 0.
    """
    balance_rub = F.col("balance_out_rub")
    opening_balances = marts.opening_balances().select(
        "account_rk", balance_rub.alias("opening_rub")
    )
    turnover_totals = marts.turnover.groupBy("account_rk").agg(
        total("debet_amount_rub").alias("debet_rub"),
        total("credit_amount_rub").alias("credit_rub"),
        F.count("*").alias("active_days"),
    )
    balance_stats = marts.runs.groupBy("account_rk").agg(
        F.max(F.when(F.col("valid_to") == marts.period.last, balance_rub)).alias(
            "closing_rub"
        ),
        F.sum(F.when(balance_rub.isNotNull(), run_days())).alias("balance_days"),
        F.min(balance_rub).alias("min_rub"),
        F.max(balance_rub).alias("max_rub"),
        (
            F.sum(balance_rub * run_days().cast("decimal(7,0)")).cast("double")
            / len(marts.period)
        ).alias("average_rub"),
    )
    return (
        balance_stats.join(turnover_totals, "account_rk", "full")
        .join(opening_balances, "account_rk", "full")
        .select(
            "account_rk",
            "opening_rub",
            coalesce_zero("debet_rub").alias("debet_rub"),
            coalesce_zero("credit_rub").alias("credit_rub"),
            "closing_rub",
            coalesce_zero("active_days").alias("active_days"),
            coalesce_zero("balance_days").alias("balance_days"),
            "min_rub",
            "max_rub",
            "average_rub",
        )
    )


def negative_episodes(marts: Marts) -> DataFrame:
    """Return each streak of days with a negative balance, its lowest balance and whether it recovered."""
    negative_runs = marts.runs.withColumn(
        "recovers", next_day_value("balance_out") >= 0
    ).where("balance_out < 0")
    min_balance = F.min(F.struct("balance_out", "valid_from")).alias("lowest")
    return merge_runs(
        negative_runs, [], min_balance, F.count_if("recovers").alias("recoveries")
    ).select(
        "account_rk",
        F.col("valid_from").alias("first_date"),
        F.col("valid_to").alias("last_date"),
        run_days().alias("day_count"),
        F.col("lowest.balance_out").alias("lowest_balance"),
        F.col("lowest.valid_from").alias("lowest_date"),
        (F.col("recoveries") > 0).alias("recovered"),
    )


def accrued_interest(
    marts: Marts, daily_rate: Decimal = DAILY_INTEREST_RATE
) -> DataFrame:
    """Compute interest on liability accounts, compounded and rounded to two decimal places daily.

    Daily rounding rules out a closed-form formula, so each account's daily balances for the period
    are collected into an array and reduced in date order.
    """
    _, digits, exponent = daily_rate.as_tuple()
    if max(len(digits), -exponent) > _MAX_RATE_DIGITS:
        raise ValueError(
            f"a daily rate with over {_MAX_RATE_DIGITS} digits cannot be applied exactly"
        )

    def build_state(interest: Column, earning_days: Column) -> Column:
        return F.struct(
            interest.cast(_INTEREST_TYPE).alias("interest"),
            earning_days.cast("long").alias("earning_days"),
        )

    def accrue(acc: Column, daily_balance: Column) -> Column:
        principal = daily_balance["balance_out"] + acc["interest"]
        daily_interest = F.round(principal * F.lit(daily_rate), 2)
        return F.when(
            principal > 0,
            build_state(acc["interest"] + daily_interest, acc["earning_days"] + 1),
        ).otherwise(acc)

    sorted_balances = F.sort_array(F.collect_list(F.struct("on_date", "balance_out")))
    return (
        marts.daily_balances()
        .where(F.col("side_sign") == LIABILITY_SIGN)
        .groupBy("account_rk")
        .agg(
            F.aggregate(sorted_balances, build_state(F.lit(0), F.lit(0)), accrue).alias(
                "accrued"
            )
        )
        .select(
            "account_rk",
            "accrued.earning_days",
            F.col("accrued.interest").cast(AMOUNT_TYPE).alias("interest"),
        )
    )
