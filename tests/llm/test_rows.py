"""Tests that per-key decisions are applied to full rows without shuffling document text."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.llm.rows import document_key, filter_documents_by_key
from daybook.llm.sieve import sparse_lookup
from daybook.operators.skew import BROADCAST_ROWS_SETTING
from tests.llm.corpus import NO_BROADCAST_CONF, make_df
from tests.results import assert_rows, get_physical_plan, collect_rows


def get_shuffle_row_counts(df):
    """Return the row count of each shuffle stage. The DataFrame must already have been collected."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    ]


def test_drops_and_replicates_rows_without_shuffle(spark):
    documents = spark.range(300).selectExpr("id AS doc_id", "string(id) AS text")
    evaluated_keys = documents.select(document_key())
    selected_keys = evaluated_keys.withColumn(
        "copy", F.expr("explode(array_repeat(0, int(key.doc_id % 3)))")
    )
    result = filter_documents_by_key(documents, evaluated_keys, selected_keys)
    assert sorted(row.doc_id for row in result.collect()) == [
        i for i in range(300) for _ in range(i % 3)
    ]
    assert "ShuffleQueryStage" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "filtered"]
)
def test_duplicate_rows_and_null_ids_match_selected_counts(spark, configure, settings):
    configure(settings)
    input_counts = Counter(
        {
            (1, "a"): 3,
            (1, "b"): 1,
            (None, "a"): 2,
            (None, None): 2,
            (2, ""): 2,
            (3, "c"): 1,
        }
    )
    selected_counts = Counter(
        {(1, "a"): 1, (1, "b"): 2, (None, "a"): 5, (None, None): 2}
    )
    documents = make_df(
        spark, [*input_counts.elements(), (4, "never judged")]
    ).withColumn("tags", F.expr("map('k', 1)"))
    evaluated_keys, selected_keys = (
        make_df(spark, counts.elements()).select(document_key())
        for counts in (input_counts, selected_counts)
    )
    assert_rows(
        filter_documents_by_key(documents, evaluated_keys, selected_keys).drop("tags"),
        [*selected_counts.elements(), (4, "never judged")],
    )


def test_lookup_above_broadcast_limit_shuffles_only_matches_and_few_false_positives(
    spark, configure
):
    configure({**NO_BROADCAST_CONF, BROADCAST_ROWS_SETTING: "100"})
    lookup_df = spark.range(0, 50_000, 50).selectExpr("id", "-id AS value")
    joined = sparse_lookup(spark.range(50_000), lookup_df, "id")
    assert sorted(map(tuple, joined.collect())) == [
        (i, None if i % 50 else -i) for i in range(50_000)
    ]
    assert 1000 <= max(get_shuffle_row_counts(joined)) < 1000 + 0.01 * 50_000


def test_empty_lookup_table_matches_no_rows(spark):
    assert collect_rows(
        sparse_lookup(
            spark.range(1), spark.range(0).selectExpr("id", "id AS value"), "id"
        )
    ) == [(0, None)]
