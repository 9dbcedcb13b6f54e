"""Data quality checks for exchange rates and currency conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import coalesce_one, coalesce_zero, safe_divide, total
from daybook.operators.rates import get_daily_rates, get_interval_rates
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.operators.turnover import gross_rub
from daybook.operators.versions import build_version_spans, with_span
from daybook.period import Period

_CURRENCY_DAY_KEYS = ["currency_rk", "on_date"]


def build_rate_calendar(
    rates: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return each currency's daily rate from both the as-of and interval lookups, to expose gaps, overlaps and jumps."""
    currencies = (
        rates.select("currency_rk")
        .union(accounts.select("currency_rk"))
        .dropna()
        .distinct()
    )
    applied_rate = coalesce_one("reduced_course")
    previous_rate = F.lag(applied_rate).over(
        Window.partitionBy("currency_rk").orderBy("on_date")
    )
    return (
        currencies.withColumn("on_date", period.each_day())
        .join(get_daily_rates(rates, period), _CURRENCY_DAY_KEYS, "left")
        .join(get_interval_rates(rates, period), _CURRENCY_DAY_KEYS, "left")
        .select(
            *_CURRENCY_DAY_KEYS,
            "rate_date",
            F.col("reduced_course").alias("latest_course"),
            applied_rate.alias("applied_course"),
            safe_divide(applied_rate, previous_rate).alias("day_ratio"),
            coalesce_zero("interval_rows").alias("interval_rows"),
            "interval_course",
        )
    )


def compute_fallback_exposure(
    turnover: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Aggregate turnover by currency and reason to show how much used the default rate of 1 or an expired rate."""
    turnover_with_versions = with_span(
        turnover, build_version_spans(accounts, period, open_ended=True), "on_date"
    )
    reason = (
        F.when(F.col("versions").isNull(), "no_version")
        .when(F.col("currency_rk").isNull(), "no_currency")
        .when(F.col("rate_date").isNull(), "no_rate")
        .when(F.col("reduced_course").isNull(), "null_rate")
        .when(F.col("quoted_until") < F.col("on_date"), "expired")
        .otherwise("current")
    )
    return (
        skew_join(
            turnover_with_versions,
            broadcast_if_small(get_daily_rates(rates, period), rates, len(period)),
            _CURRENCY_DAY_KEYS,
        )
        .groupBy("currency_rk", reason.alias("reason"))
        .agg(
            F.count("*").alias("turnover_rows"),
            F.count_distinct("account_rk").alias("account_count"),
            total(F.col("credit_amount") + F.col("debet_amount")).alias("gross_amount"),
            total(gross_rub()).alias("gross_amount_rub"),
        )
    )
