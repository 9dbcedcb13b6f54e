"""As-of and interval lookups for exchange rates.

Turnover uses the *latest quote* starting on or before the day, ignoring its end date. The seed
load uses the quotes whose *validity interval* contains the day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import END_OF_TIME, end_date_or_max
from daybook.operators.runs import lookup_run_value, explode_days
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.period import Period


def build_rate_runs(rates: DataFrame) -> DataFrame:
    """Convert each currency's quotes to runs that are valid until the next quote starts.

    Quotes with the same start date are deduplicated to the highest rate. If all are null the rate
    is null, with no fallback to an earlier quote. ``quoted_until`` is their latest end date.
    """
    quotes = (
        rates.dropna(subset=["currency_rk", "data_actual_date"])
        .groupBy("currency_rk", F.col("data_actual_date").alias("rate_date"))
        .agg(
            F.max("reduced_course").alias("reduced_course"),
            F.max(end_date_or_max()).alias("quoted_until"),
        )
    )
    next_start = F.lead("rate_date").over(
        Window.partitionBy("currency_rk").orderBy("rate_date")
    )
    return quotes.withColumns(
        {
            "valid_from": F.col("rate_date"),
            "valid_to": F.coalesce(F.date_sub(next_start, 1), F.lit(END_OF_TIME)),
        }
    )


def get_latest_rates(rates: DataFrame, day: date) -> DataFrame:
    """Return the latest rate for each currency as of ``day``."""
    latest_quote = F.max(F.struct("data_actual_date", "reduced_course"))
    eligible_quotes = rates.where(
        F.col("currency_rk").isNotNull() & (F.col("data_actual_date") <= day)
    )
    return eligible_quotes.groupBy("currency_rk").agg(
        latest_quote["reduced_course"].alias("reduced_course")
    )


def get_daily_rates(rates: DataFrame, period: Period) -> DataFrame:
    """Return the latest quote for each currency and ``on_date`` in ``period``."""
    return explode_days(_clip_to_period(build_rate_runs(rates), period))


def get_interval_rates(rates: DataFrame, period: Period) -> DataFrame:
    """Return the number of quotes valid per currency and ``on_date``, and their highest rate."""
    quotes = rates.withColumnsRenamed(
        {"data_actual_date": "valid_from", "data_actual_end_date": "valid_to"}
    )
    return (
        explode_days(_clip_to_period(quotes, period))
        .groupBy("currency_rk", "on_date")
        .agg(
            F.count("*").alias("interval_rows"),
            F.max("reduced_course").alias("interval_course"),
        )
    )


def with_rate(
    df: DataFrame, rates: DataFrame, day: str, period: Period | None = None
) -> DataFrame:
    """Add the latest ``reduced_course`` for each row's ``currency_rk`` using an as-of join on the ``day`` column.

    If all dates are known to fall within ``period``, this is a single equi-join to the daily rates.
    """
    if period is None:
        return lookup_run_value(
            df,
            build_rate_runs(rates),
            "currency_rk",
            day,
            "reduced_course",
            source=rates,
        )
    daily_rates = get_daily_rates(rates, period).selectExpr(
        "currency_rk", f"on_date AS {day}", "reduced_course"
    )
    return skew_join(
        df, broadcast_if_small(daily_rates, rates, len(period)), ["currency_rk", day]
    )


def with_interval_rate(df: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Add ``interval_rows`` and ``interval_course`` for each row's ``currency_rk`` on ``day``; null if no quote matches."""
    quotes = get_interval_rates(rates, Period.of(day)).drop("on_date")
    return skew_join(df, broadcast_if_small(quotes, rates), ["currency_rk"])


def _clip_to_period(runs: DataFrame, period: Period) -> DataFrame:
    overlapping_runs = runs.where(
        (F.col("valid_from") <= period.last) & (F.col("valid_to") >= period.first)
    )
    return overlapping_runs.withColumns(
        {
            "valid_from": F.greatest("valid_from", F.lit(period.first)),
            "valid_to": F.least("valid_to", F.lit(period.last)),
        }
    ).where("valid_from <= valid_to")
