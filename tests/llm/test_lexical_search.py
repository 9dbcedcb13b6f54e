import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.arrays import lengths_to_offsets
from daybook.llm.lexical_search import LexicalIndex
from daybook.llm.max_score import find_top_k_documents
from daybook.llm.postings import POSTINGS_PER_BLOCK, PostingList, compress_postings
from daybook.llm.queries import benchmark_matches, read_table
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_df,
    make_edge_case_documents,
    random_text,
    run_spec_sql,
    with_extra_columns,
)
from tests.results import assert_rows

ITEM_SCHEMA = "item_id long, text string"
# Exclusive upper bounds for random frequencies and norms: the first two produce many ties, the last the widest integers.
DISTINCT_VALUE_COUNTS = st.sampled_from([2, 4, 10**9])


def build_posting_lists(frequencies, weights, norms):
    """Build a posting list for each row of a term-document frequency matrix."""
    term_indices, doc_indices = np.nonzero(frequencies)
    offsets = lengths_to_offsets(np.count_nonzero(frequencies, axis=1))
    compressed = compress_postings(
        offsets,
        doc_indices.astype(np.int32),
        frequencies[term_indices, doc_indices].astype(np.int32),
        norms,
    )
    return [
        PostingList(weight, **row, norms=norms)
        for weight, row in zip(weights, compressed.to_pylist(), strict=True)
    ]


def brute_force_search(documents, items, k):
    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    corpus = [
        (doc_id, term_freqs, term_freqs.total())
        for doc_id, text in documents
        if (term_freqs := count_terms(text))
    ]
    num_docs = len(corpus)
    total_length = sum(n for _, _, n in corpus)
    doc_freqs = Counter(term for _, term_freqs, _ in corpus for term in term_freqs)

    def compute_score(terms, term_freqs, doc_length):
        norm = 50 + 50 * doc_length * num_docs // total_length
        weights = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            weight * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 20 * norm))
            for term, weight in weights.items()
        )

    for item_id, text in set(items):
        query_terms = count_terms(text).keys()
        scored = sorted(
            (
                -compute_score(term_freqs.keys() & query_terms, term_freqs, n),
                doc_id is None,
                doc_id,
            )
            for doc_id, term_freqs, n in corpus
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        )


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 3000),
    st.integers(1, 8),
    st.integers(1, 80),
    DISTINCT_VALUE_COUNTS,
)
def test_pruning_preserves_top_k_and_tie_order(
    seed, num_docs, num_terms, k, value_limit
):
    rng = np.random.default_rng(seed)
    has_term = rng.random((num_terms, num_docs)) < rng.random((num_terms, 1)) ** 3
    has_term[:, -1] = True
    frequencies = has_term * rng.integers(1, value_limit, has_term.shape)
    weights = rng.integers(1, 5, num_terms) ** 4
    norms = 49 + rng.integers(1, value_limit, num_docs)
    scores = weights @ (10**9 * frequencies // (1000 * frequencies + 20 * norms))
    expected = [
        (scores[doc_index], doc_index)
        for doc_index in np.argsort(-scores, kind="stable")[:k]
        if scores[doc_index]
    ]
    assert (
        find_top_k_documents(
            build_posting_lists(frequencies, weights, norms), num_docs, k
        )
        == expected
    )


def test_block_max_prunes_candidates_that_pass_global_bound():
    num_docs = 100 * POSTINGS_PER_BLOCK
    frequencies = np.ones((2, num_docs), int)
    # Every block of the common term contains candidates from the rare term, but only the first and last score highly.
    frequencies[0], frequencies[1, [0, -8]] = np.arange(num_docs) % 8 == 0, (30, 40)
    rare, common = build_posting_lists(frequencies, [1000, 100], np.full(num_docs, 100))
    assert [
        doc_index for _, doc_index in find_top_k_documents([rare, common], num_docs, 1)
    ] == [num_docs - 8]
    assert not rare.closed_blocks and common.closed_blocks == set(range(4, 99))


def test_persisted_index_matches_brute_force_on_edge_cases_across_shards_and_blocks(
    spark, configure, tmp_path
):
    configure(NO_BROADCAST_CONF)
    rng = Random(1)
    ties = [(doc_id, "KA_lo,mi") for doc_id in (None, *range(300, 330))]
    documents = [
        *((i, f"all {random_text(rng, i % 40)}") for i in range(300)),
        *ties,
        *make_edge_case_documents(),
    ]
    rng.shuffle(documents)
    items = [
        *((i, random_text(rng, 6)) for i in range(9)),
        (1, "ka KA lo"),
        (50, "absent"),
        *make_edge_case_documents(),
    ]

    path = str(tmp_path / "index")
    LexicalIndex.build(
        with_extra_columns(make_df(spark, documents), "term", "shard").repartition(3),
        path,
        2000,
    )
    index = LexicalIndex(spark.read.parquet(path))
    result_df = index.search(
        with_extra_columns(make_df(spark, items, ITEM_SCHEMA), "query", "doc_id"),
        k=7,
        block_queries=5,
    )
    assert_rows(result_df, brute_force_search(documents, items, 7))
    assert index.lists.select("shard").distinct().count() > 10


def test_corpus_results_match_spec_sql(spark, medium_bank):
    tables = {
        name: read_table(spark, medium_bank, name)
        for name in ("documents", "benchmark")
    }
    result_df = benchmark_matches(spark, medium_bank)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result_df, run_spec_sql("benchmark_matches", **tables))


@pytest.mark.parametrize(
    ("documents", "items"),
    [([], [(1, "a")]), ([(1, "?")], [(1, "a")]), ([(1, "a")], [])],
    ids=["no documents", "no terms", "no queries"],
)
def test_empty_index_or_queries_return_no_rows(spark, documents, items):
    assert (
        LexicalIndex.build(make_df(spark, documents))
        .search(make_df(spark, items, ITEM_SCHEMA))
        .isEmpty()
    )
