import os
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm.best_fit import best_fit_decreasing, compute_bin_lower_bound
from daybook.llm.packing import pack_pieces, build_packed_sequences, build_packing_plan
from daybook.llm.queries import packed_pieces, read_table, get_tokenizer_path
from daybook.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tests.llm.corpus import (
    make_df,
    preserves_extra_columns,
    make_edge_case_documents,
    random_text,
    collect_records,
    with_extra_columns,
)
from tests.results import assert_rows, collect_rows

PIECE_SCHEMA = "piece_id long, length long"
EDGE_CASE_FRAGMENTS = [
    *"aJsTΣİßÉíÿ×ЁЯ9'.,!< \n\x1c\x85\u00a0\u0301\u030c\u2003😀\0",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def tokenizer_and_encoder(name):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    return Tokenizer.from_file(str(path)), Encoder(path.read_text(encoding="utf-8"))


def reference_pieces(documents, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, ids[start : start + capacity]


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def validate_and_count_sequences(placements, capacity):
    """Return the sequence count after checking contiguity, capacity, and each partition's reported count and bound."""
    end_offsets = defaultdict(int)
    partitions = defaultdict(list)
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert (
            row["offset"] == end_offsets[row["sequence_id"]] <= capacity - row["length"]
        )
        end_offsets[row["sequence_id"]] += row["length"]
        partitions[
            row["partition"], row["partition_sequences"], row["partition_bound"]
        ].append(row)
    for (_, num_sequences, lower_bound), rows in partitions.items():
        assert len({row["sequence_id"] for row in rows}) == num_sequences >= lower_bound
        assert lower_bound == compute_bin_lower_bound(
            np.array([row["length"] for row in rows]), capacity
        )
    return len(end_offsets)


def assert_valid_packing_plan(plan_df, documents):
    placements = collect_records(plan_df)
    assert_rows(
        [
            (row["doc_id"], row["piece"], row["start"], row["length"], row["ids_crc32"])
            for row in placements
        ],
        [
            (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
            for *piece_key, ids in reference_pieces(documents, 2048)
        ],
    )
    assert (
        validate_and_count_sequences(placements, 2048)
        <= 1.005 * sum(row["length"] for row in placements) / 2048 + 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_tokenizer_ids(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    actual = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_tokenizer_for_code_points_through_cyrillic_block():
    tokenizer, encoder = tokenizer_and_encoder("word_bpe_49k.json")
    text = " ".join(f"{char} a{char} {char}{char}a," for char in map(chr, range(0x500)))
    (ids,) = encoder.encode(pa.array([text]))
    assert (
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 30).flatmap(
        lambda n: st.tuples(
            st.just(n), st.lists(st.integers(1, n), min_size=1, max_size=7)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    lower_bound = compute_bin_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= brute_force_min_bins(lengths, capacity)
        <= bins.max() + 1
    )


def test_best_fit_picks_tightest_bin_and_lower_bound_exceeds_volume_bound():
    assert best_fit_decreasing(np.array([1, 12, 10, 9]), 20).tolist() == [1, 0, 1, 1]
    assert compute_bin_lower_bound(np.array([34] * 10), 100) == 5
    assert compute_bin_lower_bound(np.array([70] * 6 + [31] * 3), 100) == 7


def test_cross_partition_exchanges_reduce_sequence_count_regardless_of_row_order(spark):
    rng = Random(1)
    lengths = [(i, rng.randint(15, 60)) for i in range(600)]
    pieces_df = with_extra_columns(
        make_df(spark, [*lengths, *[(None, 40)] * 200], PIECE_SCHEMA), "offset"
    )
    baseline = collect_records(
        pack_pieces(pieces_df, 100, partition_pieces=40, min_gain=float("inf"))
    )
    exchanged, reordered = (
        collect_records(pack_pieces(df, 100, 40, 0.01))
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert validate_and_count_sequences(exchanged, 100) < validate_and_count_sequences(
        baseline, 100
    )
    assert_rows(
        [(row["piece_id"], row["length"]) for row in exchanged],
        [*lengths, *[(None, 40)] * 200],
    )
    assert_rows(
        [tuple(row.values()) for row in exchanged],
        [tuple(row.values()) for row in reordered],
    )
    assert preserves_extra_columns(exchanged)
    assert len({row["partition"] for row in baseline if row["piece_id"] is None}) > 15


def test_splits_and_packs_edge_case_and_boundary_length_documents(spark):
    documents = [
        *((size, "a " * size) for size in (2046, 2047, 2048, 4095)),
        *make_edge_case_documents(),
    ]
    assert_valid_packing_plan(
        build_packing_plan(
            with_extra_columns(make_df(spark, documents), "length"),
            get_tokenizer_path(),
        ),
        documents,
    )


def test_packs_corpus_with_minimal_padding(spark, small_bank):
    documents = collect_rows(
        read_table(spark, small_bank, "documents").select("doc_id", "text")
    )
    assert_valid_packing_plan(packed_pieces(spark, small_bank), documents)


def test_packed_sequences_contain_all_document_token_ids(spark):
    rng = Random(2)
    documents = [(i, random_text(rng, i)) for i in range(60)]
    actual = [
        (
            piece["doc_id"],
            piece["piece"],
            ids[piece["offset"] : piece["offset"] + piece["length"]],
        )
        for _, pieces, ids in collect_rows(
            build_packed_sequences(make_df(spark, documents), get_tokenizer_path(), 64)
        )
        for piece in pieces
    ]
    assert sorted(actual) == [
        (doc_id, piece, ids)
        for doc_id, piece, _, ids in reference_pieces(documents, 64)
    ]


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(Exception, match="lengths must be 1 to 100"):
        pack_pieces(make_df(spark, [(1, length)], PIECE_SCHEMA), 100)


def test_empty_input_returns_no_rows(spark):
    assert build_packing_plan(make_df(spark, []), get_tokenizer_path()).isEmpty()
