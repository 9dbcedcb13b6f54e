import math

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.embedding_dedup import LshTables, group_similar_embeddings
from daybook.llm.queries import embedding_duplicates, read_table
from daybook.llm.vector_codes import decode_unit_vectors, encode, find_candidate_pairs
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_df,
    reference_components,
    with_extra_columns,
)
from tests.results import assert_rows, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_dedup(vectors):
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    groups = reference_components(range(len(vectors)), np.argwhere(is_similar).tolist())
    return [
        (i, int(is_similar[i].sum()) - 1, min(group), i == min(group))
        for i, group in groups.items()
    ]


@pytest.mark.parametrize("vectors", [100, 10**6, 10**9])
def test_pairs_at_threshold_share_lsh_bucket_at_any_corpus_size(vectors):
    rng = np.random.default_rng(1)
    base, unrelated = l2_normalize(rng.normal(size=(2, 4000, 64)))
    orthogonal = l2_normalize(
        unrelated - (unrelated * base).sum(axis=1, keepdims=True) * base
    )
    similar = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    tables = LshTables.tuned(vectors, 0.95, 0.999, 512)
    assert (tables.buckets(base) == tables.buckets(similar)).any(axis=1).mean() > 0.99
    assert (tables.buckets(base) == tables.buckets(unrelated)).mean() < max(
        2 * 512 / vectors, 1e-4
    )


def possible_pairs(left_vectors, right_vectors):
    (left, left_errors), (right, right_errors) = encode(left_vectors), encode(
        right_vectors
    )
    left = decode_unit_vectors(pa.array(left))
    right = decode_unit_vectors(pa.array(right))
    return set(
        zip(
            *find_candidate_pairs(
                math.sqrt(0.1), left, left_errors, right, right_errors
            ),
            strict=True
        )
    )


@pytest.mark.parametrize("dimension", [2, 3, 64, 769])
@pytest.mark.parametrize("degrees_of_freedom", [1, 100])
def test_quantized_filter_keeps_pairs_at_threshold_despite_outlier_components(
    dimension, degrees_of_freedom
):
    base, unrelated = l2_normalize(
        np.random.default_rng(3).standard_t(degrees_of_freedom, (2, 500, dimension))
    )
    orthogonal = l2_normalize(
        unrelated - (unrelated * base).sum(axis=1, keepdims=True) * base
    )
    assert possible_pairs(
        base, 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    ) >= {(i, i) for i in range(500)}


def test_quantized_filter_prunes_unrelated_vectors():
    assert not possible_pairs(
        *l2_normalize(np.random.default_rng(4).normal(size=(2, 1000, 64)))
    )


def test_tiled_clusters_chains_and_duplicates_match_brute_force_without_broadcast(
    spark, configure
):
    configure(NO_BROADCAST_CONF)
    rng = np.random.default_rng(2)

    def sample_cluster(centroid, stddev, count):
        return centroid + rng.normal(0, stddev, (count, 16))

    centroid = l2_normalize(rng.normal(size=16))
    angles = np.arange(15)[:, None] * 0.3
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((15, 14))])
    tight_cluster = sample_cluster(centroid, 0.02, 400)
    loose_cluster = sample_cluster(centroid, 0.06, 200)
    vectors = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            sample_cluster(-centroid, 0.03, 100),
            chain,
            3 * chain,
            rng.normal(size=(300, 16)),
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::7]]))
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    assert_rows(
        group_similar_embeddings(embeddings_df, recall=1 - 1e-7, tile_size=64),
        brute_force_dedup(vectors),
    )


def test_pairs_are_counted_once_regardless_of_lsh_collision_count(spark):
    base, unrelated = l2_normalize(np.random.default_rng(5).normal(size=(2, 300, 64)))
    orthogonal = l2_normalize(
        unrelated - (unrelated * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.resize([0.949, 0.951, 0.999], (300, 1))
    offsets = np.sqrt(1 - cosines**2) * orthogonal
    vectors = np.vstack([base, cosines * base + offsets, cosines * base - offsets])
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    assert_rows(
        group_similar_embeddings(embeddings_df, recall=1 - 1e-7, tile_size=16),
        brute_force_dedup(vectors),
    )


def test_invalid_vectors_are_unmatched_and_threshold_is_exact(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.950001, math.sqrt(1 - 0.950001**2)]),
        (3, [0.949999, -math.sqrt(1 - 0.949999**2)]),
        (4, [1.0, 0.0, 0.0]),
        (5, [-1e300, 0.0]),
        (6, [-1e-300, 0.0]),
        *[(7, [0.0, 1.0])] * 2,
        (None, [0.0, 1.0]),
        (None, None),
        *enumerate(invalid_vectors, 10),
    ]
    assert_rows(
        group_similar_embeddings(
            with_extra_columns(make_df(spark, rows, EMBEDDING_SCHEMA), "kept", "vector")
        ),
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            (5, 1, 5, True),
            (6, 1, 5, False),
            *[(7, 2, 7, True)] * 2,
            (None, 2, 7, False),
            *((vec_id, 0, vec_id, True) for vec_id in (3, 4, None, *range(10, 22))),
        ],
    )


def test_corpus_matches_brute_force(spark, small_bank):
    vectors = [
        vector
        for _, vector, _ in sorted(
            collect_rows(read_table(spark, small_bank, "embeddings"))
        )
    ]
    assert_rows(
        embedding_duplicates(spark, small_bank), brute_force_dedup(np.array(vectors))
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(make_df(spark, [], EMBEDDING_SCHEMA)).isEmpty()
