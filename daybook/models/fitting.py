"""Helpers for fitting and applying Spark ML models on named feature columns."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.scratch import checkpointed

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Models should converge well before this limit. Reaching it is an error.
MOST_ITERATIONS = 1_000

_HOLDOUT_MODULUS = 5


class ConvergenceError(RuntimeError):
    """Raised when an optimiser reaches its iteration limit without converging."""


def require_convergence(algorithm: str, iterations: int, max_iterations: int) -> None:
    """Raise ``ConvergenceError`` if training reached the iteration limit."""
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"{algorithm} did not converge in {max_iterations} iterations"
        )


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble the features into an array column named ``features``, replacing nulls with 0."""
    return F.array(
        *(F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values())
    ).alias("features")


def as_training_set(df: DataFrame, label: Column) -> DataFrame:
    """Convert rows with a feature array to the ``features`` vector and ``label`` columns Spark ML expects."""
    return df.select(
        array_to_vector(F.col("features")).alias("features"),
        label.cast("double").alias("label"),
    )


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor as a column expression, so the model is not serialised to executors."""
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def data_split(label: Column) -> Column:
    """Assign each row to a split, holding out every fifth account key so the split is stable as data grows."""
    is_holdout = F.col("account_rk") % _HOLDOUT_MODULUS == 0
    return F.when(label.isNull(), UNLABELLED).when(is_holdout, TEST).otherwise(TRAIN)


def classify_accounts(
    accounts: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
    probability_col: str,
) -> DataFrame:
    """Fit a logistic regression on the training split and score all accounts.

    If the training split does not contain both classes, every account gets its Laplace-smoothed positive rate.
    """
    split = data_split(F.col(label_col)).alias("data_split")
    examples = checkpointed(
        accounts.select("account_rk", label_col, split, feature_array(features))
    )
    train_df = as_training_set(
        examples.where(F.col("data_split") == TRAIN), F.col(label_col)
    )
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, train_count):
        score = F.lit((positive_count + 1) / (train_count + 2))
    else:
        model = LogisticRegression(
            regParam=0.003, maxIter=MOST_ITERATIONS, tol=1e-4
        ).fit(train_df)
        require_convergence(
            "logistic regression", model.summary.totalIterations, MOST_ITERATIONS
        )
        score = 1 / (1 + F.exp(-linear_score(model)))
    return examples.select(
        "account_rk", label_col, "data_split", score.alias(probability_col)
    )
