"""Score postings by how much they deviate from the paying account's other postings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import TOTAL_TYPE
from daybook.operators.legs import DEBET
from daybook.operators.skew import (
    prepare_lookup_table,
    find_frequent_keys,
    join_group_stats,
    skew_join,
)
from daybook.operators.valuation import convert_postings_to_rub
from daybook.scratch import ScratchSpace, checkpointed
from daybook.session import task_rows, estimate_num_tasks
from daybook.sources.ledger import Ledger
from daybook.sources.schemas import POSTINGS

# Weight of the bank-wide prior, as an equivalent number of the account's own postings.
_PRIOR_POSTINGS = 5
# Minimum standard deviation of log amounts: even a standing order may vary by about 10% without being anomalous.
_MIN_SPREAD = 0.1
_PROFILE_KEY = ["payer", "payee", "hour"]
_SIZE_AGGREGATES = {
    "sizes": "count(size)",
    "size_sum": "sum(size)",
    "size_squares": "sum(size * size)",
}


def score_postings(ledger: Ledger) -> DataFrame:
    """Return every posting with an ``anomaly_score``; higher scores are more anomalous.

    Three features are modelled for each debited account: the payment amount in roubles, the hour
    of arrival, and the payee. Each ``*_surprise`` is the posting's negative log-likelihood for one
    feature, and the score is their sum. ``main_reason`` names the largest component. Account
    statistics are leave-one-out, so a posting does not contribute to its own baseline. Accounts
    with few postings are smoothed towards the bank-wide distribution.
    """
    postings = checkpointed(
        convert_postings_to_rub(ledger, DEBET).select(*POSTINGS.names, "debet_rub")
    )
    features = _with_features(postings)
    bank_stats = features.selectExpr(
        "count(*) AS postings", "avg(size) AS mean", "var_pop(size) AS variance"
    ).first()
    hour_counts = features.groupBy("hour").agg(F.count("*").alias("bank_at_hour"))
    payee_counts = prepare_lookup_table(
        features.groupBy("payee").agg(F.count("*").alias("bank_to_payee"))
    )
    with_payee_counts = skew_join(features, payee_counts, ["payee"]).select(
        *postings.columns, "bank_to_payee"
    )

    def negative_log_likelihood(feature: str) -> Column:
        smoothed_count = (
            F.col(f"own_{feature}")
            - 1
            + _PRIOR_POSTINGS * F.col(f"bank_{feature}") / bank_stats.postings
        )
        return F.log((F.col("own") - 1 + _PRIOR_POSTINGS) / smoothed_count)

    num_partitions = estimate_num_tasks(postings.sparkSession, bank_stats.postings)
    if (is_hot_payer := _build_hot_payer_filter(postings, bank_stats.postings)) is None:
        with_stats = _with_payer_stats(with_payee_counts, num_partitions)
    else:
        hot_postings = _with_hot_payer_stats(with_payee_counts.where(is_hot_payer))
        with_stats = _with_payer_stats(
            with_payee_counts.where(~is_hot_payer), num_partitions
        ).unionByName(hot_postings)
    # Safe to broadcast: one row per hour of the day.
    scored = with_stats.join(F.broadcast(hour_counts), "hour", "left").select(
        *POSTINGS.names,
        F.col("debet_rub").cast(TOTAL_TYPE).alias("value_rub"),
        _size_anomaly_score(bank_stats.mean or 0.0, bank_stats.variance or 0.0).alias(
            "amount_surprise"
        ),
        negative_log_likelihood("at_hour").alias("hour_surprise"),
        negative_log_likelihood("to_payee").alias("partner_surprise"),
    )
    components = {
        name: F.col(f"{name}_surprise") for name in ("amount", "hour", "partner")
    }
    max_component = F.greatest(*components.values())
    return scored.select(
        *POSTINGS.names,
        "value_rub",
        *components.values(),
        sum(components.values()).alias("anomaly_score"),
        F.coalesce(
            *(
                F.when(component == max_component, name)
                for name, component in components.items()
            )
        ).alias("main_reason"),
    )


def _with_features(postings: DataFrame) -> DataFrame:
    # Wrap account keys in structs for null-safe joins, so a missing account is treated like any other payer or payee.
    return postings.withColumns(
        {
            "payer": F.struct("debet_account_rk"),
            "payee": F.struct("credit_account_rk"),
            "hour": F.hour("loaded_at"),
            "size": F.log1p(F.abs(F.col("debet_rub").cast("double"))),
        }
    )


def _build_hot_payer_filter(postings: DataFrame, row_count: int) -> Column | None:
    """Return a predicate matching payers with too many postings for one task, or None if there are none."""
    max_task_rows = task_rows(postings.sparkSession)
    payer_hash = F.xxhash64("debet_account_rk")
    if row_count <= max_task_rows:
        return None
    hot_keys = [
        row.payer
        for row in find_frequent_keys(
            postings.select(payer_hash.alias("payer")),
            "payer",
            max_task_rows / row_count,
        ).collect()
    ]
    return payer_hash.isin(hot_keys) if hot_keys else None


def _with_payer_stats(postings: DataFrame, num_partitions: int) -> DataFrame:
    """Add each payer's posting counts (total, per hour and per payee) and log-amount aggregates.

    The postings are repartitioned by payer once, so the window aggregations need no further shuffle.
    """
    payer_window, hour_window, payee_window = (
        Window.partitionBy("debet_account_rk", *keys)
        for keys in ([], ["hour"], ["credit_account_rk"])
    )
    return _with_features(
        postings.repartition(num_partitions, "debet_account_rk")
    ).select(
        "*",
        F.count("*").over(payee_window).alias("own_to_payee"),
        F.count("*").over(hour_window).alias("own_at_hour"),
        F.count("*").over(payer_window).alias("own"),
        *(
            F.expr(agg_expr).over(payer_window).alias(name)
            for name, agg_expr in _SIZE_AGGREGATES.items()
        ),
    )


def _with_hot_payer_stats(postings: DataFrame) -> DataFrame:
    """Add the same statistics for payers too large for one task: pre-aggregate by payee and hour, then join back."""
    postings = _with_features(checkpointed(postings))
    aggregates = [
        F.expr(agg_expr).alias(name)
        for name, agg_expr in {"postings": "count(*)", **_SIZE_AGGREGATES}.items()
    ]
    with ScratchSpace(postings.sparkSession) as scratch:
        group_stats = scratch.table(postings.groupBy(*_PROFILE_KEY).agg(*aggregates))
        size_sums = (F.sum(name).alias(name) for name in _SIZE_AGGREGATES)
        payer_stats = group_stats.groupBy("payer").agg(
            F.sum("postings").alias("own"), *size_sums
        )
        hourly_stats = (
            group_stats.groupBy("payer", "hour")
            .agg(F.sum("postings").alias("own_at_hour"))
            .join(payer_stats, "payer")
        )
        # Both stay small: at most 24 rows per window partition, and 24 broadcast rows per hot payer.
        payee_count = F.sum("postings").over(Window.partitionBy("payer", "payee"))
        with_payee_counts = group_stats.drop(*_SIZE_AGGREGATES).withColumn(
            "own_to_payee", payee_count
        )
        profiles = checkpointed(
            with_payee_counts.join(F.broadcast(hourly_stats), ["payer", "hour"])
        )
    return join_group_stats(postings, profiles, _PROFILE_KEY, "postings").drop(
        "postings"
    )


def _size_anomaly_score(bank_mean: float, bank_variance: float) -> Column:
    """Score how far the posting's log amount deviates from the account's other postings; 0 if the amount is null."""
    log_amount = F.col("size")
    other_count = F.greatest(F.col("sizes") - 1, F.lit(0))
    other_sum = F.coalesce(F.col("size_sum") - log_amount, F.lit(0.0))
    sum_squared_deviations = F.coalesce(
        F.col("size_squares")
        - log_amount * log_amount
        - F.try_divide(other_sum * other_sum, other_count),
        F.lit(0.0),
    )
    # The bank-wide mean and variance act as one pseudo-observation, which is the only data for a new account.
    mean = (other_sum + bank_mean) / (other_count + 1)
    variance = F.greatest(
        (sum_squared_deviations + bank_variance) / (other_count + 1),
        F.lit(_MIN_SPREAD**2),
    )
    # Use Student's t-distribution, which gives heavier tails to accounts with fewer postings.
    degrees_of_freedom = other_count + 2
    return F.coalesce(
        (degrees_of_freedom + 1)
        / 2
        * F.log1p((log_amount - mean) ** 2 / variance / degrees_of_freedom),
        F.lit(0.0),
    )
