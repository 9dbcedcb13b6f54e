import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm.mixing import MixtureConfig
from daybook.llm.queries import read_table
from daybook.sources.folders import write_table
from tests.llm.corpus import (
    make_df,
    make_edge_case_documents,
    run_spec_sql,
    with_extra_columns,
)
from tests.llm.test_packing import assert_valid_packing_plan
from tests.llm.test_simhash import brute_force_dedup
from tests.results import collect_rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def ids(rows):
    return {row[0] for row in rows}


def count_tokens_by_source(rows):
    totals = Counter()
    for _, text, _, source, _ in rows:
        totals[source] += len(text.encode().split()) + 1
    return totals


def assert_largest_mixture(mixed_rows, input_rows):
    """Assert that the smallest source is kept in full and the others are sampled by weight relative to it.

    Token counts may differ from their targets by up to half the longest document.
    """
    available_tokens = count_tokens_by_source(input_rows)
    sampled_tokens = count_tokens_by_source(mixed_rows)
    sizes = np.array(list(available_tokens.values()), float)
    exponent = MixtureConfig(budget=0.8, max_epochs=1).exponent(
        sizes, np.ones(len(sizes))
    )
    smallest_source = min(available_tokens, key=available_tokens.get)
    assert sampled_tokens[smallest_source] == available_tokens[smallest_source]
    for source, size in available_tokens.items():
        max_doc_tokens = max(
            count_tokens_by_source([row])[source] for row in input_rows
        )
        assert (
            abs(sampled_tokens[source] - sizes.min() * (size / sizes.min()) ** exponent)
            <= max_doc_tokens / 2
        )


def run_each_stage(spark, documents, data_dir):
    """Run each stage independently on the same documents and return the output rows by stage name."""
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda stage: collect_rows(stage(spark, documents, data_dir)),
            STAGES.values(),
        )
        return dict(zip(STAGES, results, strict=True))


def test_each_stage_processes_full_output_of_previous_stage(
    spark, medium_bank, tmp_path, monkeypatch
):
    documents = read_table(spark, medium_bank, "documents")
    # The corpus's existing near-duplicates all differ by more than three SimHash bits, so add closer ones.
    edits = {"doc_id": F.col("doc_id") + 5000, "text": F.concat("text", F.lit(" end"))}
    near_duplicates = documents.where("n_chars > 12000").withColumns(edits)
    documents.union(near_duplicates).write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{medium_bank}/labels.parquet", tmp_path)
    tables = [read_table(spark, str(tmp_path), "documents")]
    monkeypatch.setattr(
        corpus_pipeline,
        "write_table",
        lambda *args: tables.append(write_table(*args)) or tables[-1],
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:5])
    raw, quality_filtered, exact_deduped, near_deduped, mixed = (
        set(collect_rows(table)) for table in tables[:5]
    )
    assert raw > quality_filtered > exact_deduped > near_deduped > mixed

    labels = collect_rows(read_table(spark, medium_bank, "labels"))
    assert sum(
        (doc_id in ids(quality_filtered)) == quality for doc_id, quality, _ in labels
    ) > 0.99 * len(labels)
    assert ids(exact_deduped) == {
        row[1] for row in run_spec_sql("exact_duplicate_groups", documents=tables[1])
    }
    assert ids(near_deduped) == {
        row[2] for row in brute_force_dedup([row[:2] for row in exact_deduped])
    }
    assert_largest_mixture(mixed, near_deduped)
    assert_valid_packing_plan(packed, [row[:2] for row in mixed])


@pytest.mark.parametrize(
    ("sizes", "least_share"),
    [([100], 1), ([100, 100], 1), ([190, 200, 210], 0.95), ([1, 1000], 0.79)],
    ids=["one source", "equal sources", "near equal sources", "a tiny source"],
)
def test_mixing_downsamples_only_as_much_as_weights_require(
    spark, small_bank, sizes, least_share
):
    sources = [
        source
        for source, size in zip([None, "a", "b"], sizes, strict=False)
        for _ in range(size)
    ]
    rows = [(i, "ka lo mi", None, source, 8) for i, source in enumerate(sources)]
    mixed = collect_rows(
        corpus_pipeline.mix(spark, make_df(spark, rows, CORPUS_SCHEMA), small_bank)
    )
    assert len(mixed) == len(ids(mixed)) >= least_share * len(rows)
    assert_largest_mixture(mixed, rows)


def test_each_stage_handles_edge_case_rows_and_preserves_columns(spark, small_bank):
    rows = [(*row, None, None, None) for row in make_edge_case_documents()]
    documents = with_extra_columns(
        make_df(spark, rows, CORPUS_SCHEMA),
        "score",
        "kept",
        "leads",
        "tokens",
        "length",
    )
    input_counts = Counter(collect_rows(documents))
    results = run_each_stage(spark, documents, small_bank)
    # None of these IDs has a label, so the classifier has no basis for dropping any row.
    assert Counter(results["quality_classifier"]) == input_counts
    assert all(Counter(results[name]) <= input_counts for name in list(STAGES)[:-1])
    for name, blank_id in (("exact_dedup", 9002), ("simhash_near_dedup", 9000)):
        assert Counter(row[0] for row in results[name]) == Counter(
            [blank_id, 9003, 9004, 9005, 9006, 9006, None]
        )
    assert Counter(
        row[0] for row in results["best_fit_packing"] if row[1] == 0
    ) == Counter(row[0] for row in rows)


def test_fitted_quality_stage_filters_edge_case_rows_by_text_only(spark, small_bank):
    corpus = read_table(spark, small_bank, "documents")
    labelled = corpus.join(read_table(spark, small_bank, "labels"), "doc_id").where(
        "n_chars > 500"
    )
    bad_text, good_text = (
        labelled.where(F.col("quality") == label).agg(F.min("text")).first()[0]
        for label in (0, 1)
    )
    edge_cases = [
        *make_edge_case_documents(),
        *[(None, good_text), (None, bad_text), (9100, good_text), (9100, bad_text)] * 2,
    ]
    documents = corpus.union(
        make_df(spark, [(*row, None, None, None) for row in edge_cases], CORPUS_SCHEMA)
    )
    documents = with_extra_columns(documents, "score", "verdict")
    accepted = corpus_pipeline.keep_quality(spark, documents, small_bank)
    input_counts = Counter(collect_rows(documents))
    accepted_counts = Counter(collect_rows(accepted))
    accepted_texts = {row[1] or "" for row in accepted_counts}
    assert accepted_counts == {
        row: count
        for row, count in input_counts.items()
        if (row[1] or "") in accepted_texts
    }
    assert good_text in accepted_texts and bad_text not in accepted_texts


def test_each_stage_handles_empty_input(spark, small_bank):
    assert run_each_stage(
        spark, make_df(spark, [], CORPUS_SCHEMA), small_bank
    ) == dict.fromkeys(STAGES, [])
