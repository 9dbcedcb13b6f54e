"""Cluster accounts by posting frequency and amount."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import coalesce_zero, safe_divide
from daybook.models.fitting import MOST_ITERATIONS, feature_array, require_convergence
from daybook.operators.legs import SIDES, explode_account_legs
from daybook.scratch import checkpointed

MEASURES = ("credit_count", "debet_count", "active_days", "mean_amount")


def usage_profiles(postings: DataFrame) -> DataFrame:
    """Compute each account's leg count per side, number of active days and mean absolute leg amount."""
    count_cols = [f"{side}_count" for side in SIDES]
    return (
        explode_account_legs(postings, "oper_date")
        .groupBy("account_rk", "oper_date")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_count")
                for side in SIDES
            ),
            F.sum(F.abs("amount")).alias("volume"),
            F.count("amount").alias("amounts"),
        )
        .groupBy("account_rk")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.count("oper_date").alias("active_days"),
            coalesce_zero(safe_divide(F.sum("volume"), F.sum("amounts"))).alias(
                "mean_amount"
            ),
        )
    )


def segment_accounts(
    postings: DataFrame, num_segments: int = 6, num_runs: int = 3
) -> DataFrame:
    """Assign each usage profile a ``segment`` using k-means on standardised, log-transformed metrics.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeded runs is used.
    """
    log_features = array_to_vector(
        feature_array({name: F.log1p(name) for name in MEASURES})
    ).alias("features")
    profiles = checkpointed(usage_profiles(postings).select("*", log_features))
    distinct_points = profiles.select(*MEASURES).distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        # Too few points to cluster: each distinct profile is a segment, numbered by its zero-based rank.
        row_point = F.array(*MEASURES)
        rank_terms = (
            (F.lit([float(value) for value in point]) < row_point).cast("int")
            for point in distinct_points
        )
        return profiles.select(
            "account_rk", *MEASURES, sum(rank_terms, F.lit(0)).alias("segment")
        )
    scaled_df = (
        StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
        .fit(profiles)
        .transform(profiles)
    )
    kmeans = KMeans(
        k=num_segments,
        featuresCol="scaled",
        predictionCol="segment",
        initSteps=3,
        tol=0.02,
    )
    models = [
        kmeans.setMaxIter(MOST_ITERATIONS).setSeed(seed).fit(scaled_df)
        for seed in range(num_runs)
    ]
    require_convergence(
        "k-means", max(model.summary.numIter for model in models), MOST_ITERATIONS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select("account_rk", *MEASURES, "segment")
