import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from daybook.llm.gray_index import GrayTree
from daybook.llm.queries import read_table, simhash_duplicates
from daybook.llm.simhash import (
    build_candidate_block_pairs,
    find_candidate_node_pairs,
    find_fingerprint_edges,
    simhash_groups,
)
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_df,
    make_edge_case_documents,
    random_text,
    reference_components,
    min_non_null,
    with_extra_columns,
)
from tests.results import assert_rows, get_physical_plan, collect_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def brute_force_dedup(documents):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    fingerprints = [fingerprint for _, fingerprint in rows]
    components = reference_components(fingerprints, find_close_pairs(fingerprints))
    return [
        (
            i,
            f"{fingerprint:016x}",
            min_non_null(j for j, other in rows if other in components[fingerprint]),
        )
        for i, fingerprint in rows
    ]


def make_clustered_fingerprints(count):
    """Generate random fingerprints, plus random walks from them that flip one to five bits per step."""
    rng = Random(count)
    fingerprints = [
        0,
        2**63,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(count // 4)),
    ]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_gray_tree_finds_exactly_the_pairs_within_hamming_distance(distance):
    fingerprints = make_clustered_fingerprints(800)
    tree = GrayTree(np.array(fingerprints, np.uint64))
    pairs = [
        pair
        for a, b in tree.near(tree, distance)
        for pair in zip(a.tolist(), b.tolist(), strict=True)
    ]
    assert sorted(pair for pair in pairs if pair[0] < pair[1]) == find_close_pairs(
        fingerprints, distance
    )


def test_multilevel_index_preserves_connected_components_across_blocks(
    spark, configure
):
    configure(NO_BROADCAST_CONF)
    fingerprints = make_clustered_fingerprints(900)
    signed_df = make_df(
        spark,
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "fingerprint long",
    )
    result = find_fingerprint_edges(signed_df, 3, block_size=12)
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(result))
    edges = [(a % 2**64, b % 2**64) for a, b in collect_rows(result)]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints)
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_finds_edges_for_any_split_of_differing_bits_between_halves(spark, distance):
    rng, fingerprints = Random(distance), []
    for num_high_bits, num_low_bits in [*product(range(distance + 2), repeat=2)] * 8:
        flipped_bits = [
            *rng.sample(range(32, 64), num_high_bits),
            *rng.sample(range(32), num_low_bits),
        ]
        fingerprint = rng.getrandbits(64)
        fingerprints += [
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in flipped_bits),
        ]
    signed_df = make_df(
        spark,
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "fingerprint long",
    )
    edges = {
        tuple(sorted(vertex % 2**64 for vertex in edge))
        for edge in collect_rows(find_fingerprint_edges(signed_df, distance, 1000))
    }
    assert sorted(edges) == find_close_pairs(fingerprints, distance)


def test_fingerprint_replication_stays_low_with_1000_blocks(spark):
    fingerprints = spark.range(30_000).selectExpr("xxhash64(id) AS fingerprint")
    num_replicas = (
        build_candidate_block_pairs(fingerprints, 3, block_size=30)
        .selectExpr("sum(size(left_members))")
        .first()[0]
    )
    assert num_replicas / 30_000 < 12


def test_parent_nodes_prune_block_pairs_whose_shared_bits_exceed_max_distance(spark):
    gray_code = "id ^ shiftright(id, 1)"
    nodes = spark.range(2048).selectExpr(
        "id AS node", f"{gray_code} AS ones", f"2047 - ({gray_code}) AS zeros"
    )
    assert (
        find_candidate_node_pairs(nodes, 2048, max_distance=1).count()
        == 2048 + 2048 * 11 // 2
    )


def test_near_duplicates_and_edge_case_rows_match_brute_force(spark):
    rng = Random(1)
    words = random_text(rng, 900).split()
    near_duplicates = []
    for doc_id in range(60, 0, -1):
        words[rng.randrange(len(words))] = "changed"
        near_duplicates.append((doc_id, " ".join(words)))
    documents = [
        *near_duplicates,
        (70, "Two Words"),
        (71, "two\n\nwords "),
        (72, "É"),
        (73, "é"),
        *make_edge_case_documents(),
    ]
    result = simhash_groups(
        with_extra_columns(make_df(spark, documents), "fingerprint")
    ).drop("leads", "key")
    assert_rows(result, brute_force_dedup(documents))


def test_corpus_matches_brute_force(spark, medium_bank):
    documents = collect_rows(
        read_table(spark, medium_bank, "documents").select("doc_id", "text")
    )
    assert_rows(simhash_duplicates(spark, medium_bank), brute_force_dedup(documents))


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(make_df(spark, [])).isEmpty()
