import struct
from collections import Counter
from itertools import count
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from daybook.llm.mixing import MixtureConfig, mix_sources, sample_with_temperature
from daybook.llm.queries import read_table, source_mixture
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_df,
    make_edge_case_documents,
    collect_records,
    with_extra_columns,
)
from tests.results import assert_rows, collect_rows

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([100.0, 1_000.0, 50_000.0])
ONE_EACH = np.ones(3)


def compute_shares(sizes, exponent):
    return sizes**exponent / (sizes**exponent).sum()


def compute_entropy(exponent):
    return -(
        compute_shares(SIZES, exponent) * np.log(compute_shares(SIZES, exponent))
    ).sum()


def grid_search_weights(sizes, config):
    """Grid-search the exponent for the most uniform weights within the target entropy and the epoch limit."""
    grid = sizes ** np.linspace(0, 1, 1_000_001)[:, None]
    grid /= grid.sum(axis=1, keepdims=True)
    entropies = -(grid * np.log(grid)).sum(axis=1)
    within_entropy_target = entropies <= entropies[-1] + config.flatten * (
        entropies[0] - entropies[-1]
    )
    within_epoch_limit = (grid * config.budget * sizes.sum() / sizes).max(
        axis=1
    ) <= config.max_epochs
    return grid[np.argmax(within_entropy_target & within_epoch_limit)]


def chained_hash(*values):
    """Reproduce Spark's multi-column xxhash64, where each hash seeds the next. Tuples represent 32-bit integers."""
    state = 42
    for value in values:
        packed = struct.pack("<i", *value) if isinstance(value, tuple) else value
        state = xxhash.xxh64_intdigest(
            struct.pack("<q", packed) if isinstance(packed, int) else packed, state
        )
    return state - (state >> 63 << 64)


def assert_mixture(samples, documents, config):
    """Assert that each source is within half a document of its token budget and finishes each epoch before the next."""
    totals = Counter()
    for _, source, tokens in documents:
        totals[source] += tokens
    sizes = np.array(list(totals.values()), float)
    weights = grid_search_weights(sizes, config)
    for source, weight in zip(totals, weights, strict=True):
        doc_tokens = {
            doc_id: tokens
            for doc_id, doc_source, tokens in documents
            if doc_source == source
        }
        source_samples = sorted(
            (row for row in samples if row["source"] == source),
            key=lambda row: row["progress"],
        )
        budget = weight * config.budget * sizes.sum()
        assert (
            abs(sum(doc_tokens[row["doc_id"]] for row in source_samples) - budget)
            <= max(doc_tokens.values()) / 2
        )
        assert [row["epoch"] for row in source_samples] == [
            i // len(doc_tokens) for i in range(len(source_samples))
        ]
        assert len({(row["doc_id"], row["epoch"]) for row in source_samples}) == len(
            source_samples
        )
        assert all(
            row["weight"] == pytest.approx(weight, abs=1e-6) for row in source_samples
        )


def test_exponent_meets_target_entropy():
    exponent = MixtureConfig(flatten=0.5, max_epochs=1e9).exponent(SIZES, ONE_EACH)
    assert compute_entropy(exponent) == pytest.approx(
        (compute_entropy(0) + compute_entropy(1)) / 2
    )
    assert MixtureConfig(flatten=0).exponent(SIZES, ONE_EACH) == pytest.approx(1)
    assert MixtureConfig(flatten=1, max_epochs=1e9).exponent(
        SIZES, ONE_EACH
    ) == pytest.approx(0, abs=1e-6)


def test_exponent_respects_max_epochs():
    exponent = MixtureConfig(budget=2, flatten=1, max_epochs=5).exponent(
        SIZES, ONE_EACH
    )
    assert (
        2 * SIZES.sum() * compute_shares(SIZES, exponent) / SIZES
    ).max() == pytest.approx(5)


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=2, max_epochs=1)


def test_samples_match_sequential_block_shuffle_reference(spark):
    rng = Random(5)
    config = MixtureConfig(seed=3)
    seed = (3,)
    documents = [
        (i, "ka " * rng.randrange(40), source)
        for i, source in enumerate("a" * 700 + "b" * 150 + "c" * 30)
    ]

    def iter_shuffled_documents(source):
        source_docs = [row for row in documents if row[2] == source]
        for epoch in count():
            keyed_rows = []
            for doc_id, text, _ in source_docs:
                tokens = len(text.split()) + 1
                source_bytes = source.encode()
                row_hash = chained_hash(
                    (0,),
                    doc_id,
                    chained_hash(text.encode(), source_bytes),
                    tokens,
                    1,
                    seed,
                )
                block_sort_key = chained_hash(
                    source_bytes, row_hash % -(-len(source_docs) // 64), (epoch,), seed
                )
                keyed_rows.append(
                    (
                        block_sort_key,
                        chained_hash(row_hash, (epoch,)),
                        doc_id,
                        epoch,
                        tokens,
                    )
                )
            yield from (row[2:] for row in sorted(keyed_rows))

    sizes = np.array(
        [
            sum(
                len(text.split()) + 1
                for _, text, doc_source in documents
                if doc_source == source
            )
            for source in "abc"
        ]
    )
    expected = []
    for source, remaining_budget in zip(
        "abc", grid_search_weights(sizes, config) * sizes.sum(), strict=True
    ):
        for doc_id, epoch, tokens in iter_shuffled_documents(source):
            if tokens / 2 >= remaining_budget:
                break
            expected.append((doc_id, epoch))
            remaining_budget -= tokens
    assert_rows(
        sample_with_temperature(
            make_df(spark, documents, SOURCED_DOCUMENT_SCHEMA), config
        ).select("doc_id", "epoch"),
        expected,
    )


def test_skewed_and_null_sources_meet_budgets_regardless_of_partitioning(
    spark, configure
):
    rng = Random(1)
    sources = ["hot"] * 3000 + ["middle"] * 500 + [None] * 100
    documents = [(i, source, rng.randint(1, 200)) for i, source in enumerate(sources)]
    documents_df = make_df(
        spark, documents, "doc_id long, source string, n long"
    ).withColumn("text", F.lit("same"))
    samples_df = sample_with_temperature(
        with_extra_columns(documents_df, "tokens", "epoch"), MixtureConfig(), F.col("n")
    ).drop("key")
    assert_mixture(samples := collect_records(samples_df), documents, MixtureConfig())
    assert max(row["epoch"] for row in samples) == 3

    configure({**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "3"})
    resampled_df = sample_with_temperature(
        documents_df.repartition(5), MixtureConfig(), F.col("n")
    ).drop("key")
    assert_rows(resampled_df, [tuple(row.values()) for row in samples])


def test_corpus_mixture_meets_source_budgets(spark, medium_bank):
    rows = collect_rows(
        read_table(spark, medium_bank, "documents").select("doc_id", "source", "text")
    )
    documents = [
        (doc_id, source, len(text.encode().split()) + 1)
        for doc_id, source, text in rows
    ]
    assert_mixture(
        collect_records(source_mixture(spark, medium_bank)), documents, MixtureConfig()
    )


def test_two_epochs_of_equal_sources_sample_each_edge_case_row_twice(spark):
    rows = [
        (*row, source) for row in make_edge_case_documents() for source in ("a", None)
    ]
    documents_df = with_extra_columns(make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA))
    assert_rows(
        mix_sources(documents_df, MixtureConfig(budget=2)),
        documents_df.union(documents_df),
    )


def test_empty_input_returns_no_rows(spark):
    assert sample_with_temperature(
        make_df(spark, [], SOURCED_DOCUMENT_SCHEMA), MixtureConfig()
    ).isEmpty()
