"""Forecast each account's daily debits one week ahead."""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import TOTAL_TYPE, coalesce_zero
from daybook.models.fitting import as_training_set, feature_array, linear_score
from daybook.period import ONE_DAY, Period
from daybook.scratch import checkpointed

_WEEK = timedelta(days=7)
_HISTORY_WEEKS = 3


def forecast_debits(postings: DataFrame, observation_period: Period) -> DataFrame:
    """Return next week's daily actual, baseline and forecast debits for accounts debited in ``observation_period``.

    The baseline is the amount seven days earlier. The forecast comes from a single ridge regression
    across all accounts, on ln(1 + amount), with recent weekday and weekend averages as features.
    The model is trained to predict the last observed week from the preceding weeks, so later
    postings cannot leak into it. Missing or negative daily totals are treated as 0.
    """
    start_date = min(
        observation_period.first, observation_period.last - (_HISTORY_WEEKS + 1) * _WEEK
    )
    daily_debits = checkpointed(
        postings.where(
            Period(start_date, observation_period.last + _WEEK).holds("oper_date")
            & F.col("debet_account_rk").isNotNull()
        )
        .groupBy(F.col("debet_account_rk").alias("account_rk"), "oper_date")
        .agg(
            F.greatest(F.sum("debet_amount"), F.lit(0)).cast(TOTAL_TYPE).alias("amount")
        )
    )
    train_period = Period(observation_period.first, observation_period.last - _WEEK)
    if daily_debits.where(train_period.holds("oper_date")).isEmpty():
        log_forecast = F.col("level")
    else:
        train_df = as_training_set(
            _build_forecast_features(daily_debits, train_period),
            F.log1p("actual_amount"),
        )
        log_forecast = linear_score(
            LinearRegression(regParam=0.01, solver="normal").fit(checkpointed(train_df))
        )
    forecast = F.expm1(F.greatest(log_forecast, F.lit(0.0))).alias("forecast_amount")
    return _build_forecast_features(daily_debits, observation_period).select(
        "account_rk", "on_date", "actual_amount", "baseline_amount", forecast
    )


def _build_forecast_features(daily_debits: DataFrame, period: Period) -> DataFrame:
    """Build one row per account debited in ``period`` and day of the next week, with features from before that week."""
    oper_date = F.col("oper_date")
    log_amount = F.log1p("amount")
    week_lag = F.floor(F.datediff(F.lit(period.last), oper_date) / 7)
    is_weekend = F.weekday(oper_date) >= 5

    def mean_log_amount(condition: Column, num_days: int) -> Column:
        return F.sum(F.when(condition, log_amount).otherwise(0.0)) / num_days

    def amount_on(day: date) -> Column:
        return coalesce_zero(F.max(F.when(oper_date == day, F.col("amount"))))

    in_lookback = week_lag.between(0, _HISTORY_WEEKS - 1)
    averages = {
        **{
            f"weekdays_{week}": mean_log_amount((week_lag == week) & ~is_weekend, 5)
            for week in range(_HISTORY_WEEKS - 1)
        },
        "weekends": mean_log_amount(in_lookback & is_weekend, 2 * _HISTORY_WEEKS),
        "level": mean_log_amount(week_lag.between(0, 1), 14),
    }
    forecast_days = [
        F.struct(
            F.lit(target_date).alias("on_date"),
            amount_on(target_date).alias("actual_amount"),
            amount_on(target_date - _WEEK).alias("baseline_amount"),
        )
        for target_date in Period(period.last + ONE_DAY, period.last + _WEEK)
    ]
    account_days = (
        daily_debits.groupBy("account_rk")
        .agg(
            F.bool_or(period.holds("oper_date")).alias("debited"),
            F.array(*forecast_days).alias("days"),
            *(value.alias(name) for name, value in averages.items()),
        )
        .where("debited")
        .select("account_rk", *averages, F.inline("days"))
    )
    weekend_flag = (F.weekday("on_date") >= 5).cast("double")
    lag_features = {
        **{name: F.col(name) for name in averages},
        "week_before": F.log1p("baseline_amount"),
    }
    features = {
        **lag_features,
        "on_weekend": weekend_flag,
        **{f"weekend_{n}": v * weekend_flag for n, v in lag_features.items()},
    }
    return account_days.select("*", feature_array(features))
