"""Predict which active accounts are about to become inactive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.models.fitting import classify_accounts
from daybook.operators.legs import explode_posted_accounts
from daybook.period import Period

_RECENT_DAYS = (3, 7, 14)


def predict_inactivity(
    postings: DataFrame, observation_period: Period, horizon: Period
) -> DataFrame:
    """Predict the probability of no postings in ``horizon`` for each account active in ``observation_period``.

    The frequency and recency features are computed from ``observation_period`` only.
    Postings in ``horizon`` are used only to derive the ``went_idle`` label.
    """
    is_observed = observation_period.holds("oper_date")
    age_days = F.when(
        is_observed, F.datediff(F.lit(observation_period.last), "oper_date")
    )
    profiles = (
        explode_posted_accounts(
            postings.where(is_observed | horizon.holds("oper_date")), "oper_date"
        )
        .dropna()
        .groupBy("account_rk", "oper_date")
        .count()
        .groupBy("account_rk")
        .agg(
            (F.count_if(horizon.holds("oper_date")) == 0).alias("went_idle"),
            F.count(age_days).alias("active_days"),
            F.sum(F.when(is_observed, F.col("count"))).alias("legs"),
            F.min(age_days).alias("idle_days"),
            F.max(age_days).alias("known_days"),
            *(
                F.count_if(age_days < days).alias(f"active_of_{days}")
                for days in _RECENT_DAYS
            ),
        )
        .where("active_days > 0")
    )
    activity_rate = F.col("active_days") / (
        F.col("known_days") - F.col("idle_days") + 7
    )
    features = {
        **{
            name: F.log1p(name)
            for name in profiles.columns
            if name not in ("account_rk", "went_idle")
        },
        "missed_days": F.log1p(activity_rate * F.col("idle_days")),
    }
    return classify_accounts(profiles, features, "went_idle", "idle_probability")
