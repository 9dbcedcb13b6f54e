"""Entry points that run the models on the source tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.defaults import FOLLOWING_WEEK, MONTH
from daybook.models.anomalies import score_postings
from daybook.models.forecast import forecast_debits
from daybook.models.inactivity import predict_inactivity
from daybook.models.segments import segment_accounts
from daybook.models.sides import classify_sides
from daybook.period import Period
from daybook.sources.ledger import Ledger, read_source


def account_side_classifier(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Predict the probability that each account with postings is an asset."""
    return classify_sides(
        read_source(spark, data_dir, "postings"),
        read_source(spark, data_dir, "accounts"),
        day,
    )


def account_inactivity_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    horizon: Period = FOLLOWING_WEEK,
) -> DataFrame:
    """Predict the probability that each active account has no postings in ``horizon``."""
    return predict_inactivity(read_source(spark, data_dir, "postings"), period, horizon)


def turnover_forecast(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Forecast each account's daily debits for the seven days after ``period``."""
    return forecast_debits(read_source(spark, data_dir, "postings"), period)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage metrics and segment of each account with postings."""
    return segment_accounts(read_source(spark, data_dir, "postings"))


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting with its anomaly score."""
    return score_postings(Ledger.read(spark, data_dir))
