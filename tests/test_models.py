from dataclasses import replace
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook import read_source
from daybook.defaults import FOLLOWING_WEEK, MONTH
from daybook.functions.sides import ASSET_CODE, LIABILITY_CODE
from daybook.models import fitting, queries, segments
from daybook.models.anomalies import score_postings
from daybook.models.forecast import forecast_debits
from daybook.models.inactivity import predict_inactivity
from daybook.models.segments import MEASURES
from daybook.models.sides import classify_sides
from daybook.sources.schemas import POSTINGS
from daybook.specs import load_spec_sql
from tests import golden
from tests.results import assert_matches_sql, assert_rows, collect_rows
from tests.tables import jan, table, write_sources

# (model query, prediction column, name of the SQL spec for the remaining columns)
MODELS = [
    (queries.account_side_classifier, "asset_probability", "side_labels"),
    (queries.account_inactivity_model, "idle_probability", "inactivity_labels"),
    (queries.turnover_forecast, "forecast_amount", "forecast_targets"),
    (queries.account_segments, "segment", "usage_profiles"),
]


def held_out_auc(predictions_df, label_col, probability_col):
    scored_rows = collect_rows(
        predictions_df.where("data_split = 'test'").select(label_col, probability_col)
    )
    positive, negative = (
        np.array([score for label, score in scored_rows if label is target])
        for target in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def best_kmeans_inertia(points, clusters, num_runs=60):
    """Return the lowest inertia over several runs of Lloyd's algorithm with k-means++ initialization."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < clusters:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))
    return best_inertia


@pytest.mark.parametrize(("query", "learned", "statement"), MODELS)
def test_output_matches_spec_and_predictions_are_in_range(
    spark, broken_bank, query, learned, statement
):
    result_df = query(spark, broken_bank)
    assert_matches_sql(result_df.drop(learned), broken_bank, load_spec_sql(statement))
    upper_bound = {"segment": 5, "forecast_amount": 1e30}.get(learned, 1)
    assert all(
        0 <= value <= upper_bound
        for (value,) in collect_rows(result_df.select(learned))
    )


@pytest.mark.parametrize(("query", "learned", "statement"), MODELS)
def test_model_handles_single_posting(spark, tmp_path, query, learned, statement):
    data_dir = write_sources(
        tmp_path, {"postings": [(jan(30), 1, 2, 5, 5, "2018-01-30 10:00")]}
    )
    assert_matches_sql(
        query(spark, data_dir).dropna(subset=[learned]).drop(learned),
        data_dir,
        load_spec_sql(statement),
    )


def test_side_classifier_meets_auc_threshold_without_label_leakage(spark, medium_bank):
    postings_df, accounts_df = (
        read_source(spark, medium_bank, name) for name in ("postings", "accounts")
    )
    result_df = classify_sides(postings_df, accounts_df, MONTH.last)
    assert held_out_auc(result_df, "is_asset", "asset_probability") >= 0.70

    opposite_side = F.translate(
        "char_type", ASSET_CODE + LIABILITY_CODE, LIABILITY_CODE + ASSET_CODE
    )
    is_held_out = F.col("account_rk") % 5 == 0
    flipped_df = accounts_df.withColumn(
        "char_type", F.when(is_held_out, opposite_side).otherwise(F.col("char_type"))
    )
    assert_rows(
        classify_sides(postings_df, flipped_df, MONTH.last).drop("is_asset"),
        result_df.drop("is_asset"),
    )


def test_inactivity_model_meets_auc_threshold_without_label_leakage(spark, medium_bank):
    postings_df = read_source(spark, medium_bank, "postings")
    result_df = predict_inactivity(postings_df, MONTH, FOLLOWING_WEEK)
    assert held_out_auc(result_df, "went_idle", "idle_probability") >= 0.78

    account_cols = ("credit_account_rk", "debet_account_rk")
    masked_cols = {
        name: F.expr(f"IF(oper_date > '2018-01-31' AND {name} % 5 = 0, NULL, {name})")
        for name in account_cols
    }
    relabelled_df = predict_inactivity(
        postings_df.withColumns(masked_cols), MONTH, FOLLOWING_WEEK
    )
    assert_rows(relabelled_df.drop("went_idle"), result_df.drop("went_idle"))


def test_forecast_beats_last_week_baseline_without_lookahead(spark, medium_bank):
    postings_df = read_source(spark, medium_bank, "postings")
    result_df = forecast_debits(postings_df, MONTH)
    actual, baseline, forecast = np.log1p(
        np.array(collect_rows(result_df.drop("account_rk", "on_date")), dtype=float)
    ).T
    assert np.linalg.norm(forecast - actual) <= 0.9 * np.linalg.norm(baseline - actual)

    history_only_df = forecast_debits(
        postings_df.where(F.col("oper_date") <= MONTH.last), MONTH
    )
    assert_rows(history_only_df.drop("actual_amount"), result_df.drop("actual_amount"))


@pytest.mark.parametrize("bank", ["small_bank", "medium_bank", "broken_bank"])
def test_segment_inertia_is_close_to_reference_kmeans(spark, request, bank):
    result_df = queries.account_segments(spark, request.getfixturevalue(bank))
    rows = np.array(collect_rows(result_df.select(*MEASURES, "segment")))
    points = np.log1p(rows[:, :-1])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert compute_inertia(points, rows[:, -1]) <= 1.2 * best_kmeans_inertia(
        points, clusters=6
    )


def test_every_posting_has_finite_anomaly_score(spark, broken_bank):
    scored_df = queries.posting_anomaly_scores(spark, broken_bank)
    assert_rows(
        scored_df.select(POSTINGS.names), read_source(spark, broken_bank, "postings")
    )
    assert all(
        0 <= score < np.inf
        for (score,) in collect_rows(scored_df.select("anomaly_score"))
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = Random(8)

    def make_posting(payer, payee=None, factor=1, hour=None):
        amount = 10**payer * factor * rng.randrange(90, 110)
        return (
            jan(9),
            payee or 100 + payer,
            payer,
            amount,
            amount,
            datetime(2018, 1, 9, hour or 8 + payer),
        )

    # Each injected value is anomalous for its own account but normal for another one.
    postings = [make_posting(payer) for payer in range(1, 6) for _ in range(60)]
    postings += [
        make_posting(1, factor=1000),
        make_posting(2, hour=13),
        make_posting(3, payee=105),
    ]
    ledger = replace(
        golden.ledger(spark, accounts=[]), postings=table(spark, POSTINGS, postings)
    )
    top_anomalies_df = score_postings(ledger).orderBy(F.desc("anomaly_score")).limit(3)
    assert_rows(
        top_anomalies_df.select("debet_account_rk", "main_reason"),
        [(1, "amount"), (2, "hour"), (3, "partner")],
    )


@pytest.mark.parametrize(
    "query", [queries.account_segments, queries.account_side_classifier]
)
def test_fit_raises_convergence_error_at_max_iterations(
    spark, small_bank, monkeypatch, query
):
    for module in (fitting, segments):
        monkeypatch.setattr(module, "MOST_ITERATIONS", 1)
    with pytest.raises(fitting.ConvergenceError):
        query(spark, small_bank)
