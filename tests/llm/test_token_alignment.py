import hashlib
import json
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm.aligner import Aligner
from daybook.llm.queries import get_alignment_tokenizers, read_table, token_alignments
from daybook.llm.token_alignment import PairCounts, align_tokens, count_pairs
from tests.llm.corpus import make_df, make_edge_case_documents, with_extra_columns
from tests.results import assert_rows, get_physical_plan, collect_rows

WHITESPACE_CHARS = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *[" "] * 20,
    "  ",
    "a",
    "The",
    "'s",
    "12",
    ".",
    "é",
    "漢",
    "𝒳",
    "\0",
    "▁",
    "<s>",
    "<|endoftext|>",
]


@cache
def tokenizers():
    files = get_alignment_tokenizers()
    byte_tokenizer = Tokenizer.from_file(files.byte_file)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=files.piece_file)


@cache
def aligner(wordwise):
    files = get_alignment_tokenizers()
    tokenizer_config = json.loads(Path(files.byte_file).read_text(encoding="utf-8"))
    if not wordwise:
        tokenizer_config["normalizer"] = {"type": "Sequence", "normalizers": []}
    return Aligner(
        json.dumps(tokenizer_config),
        Path(files.piece_file).read_bytes(),
        cache_bytes=5000,
    )


def groups_of(text):
    """Tokenize the whole text and return the A and B token IDs of each alignment group.

    A is the byte-level tokenizer and B is SentencePiece. Each character of an A token represents one byte.
    """
    byte_tokenizer, sp_tokenizer = tokenizers()
    a, b = byte_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ), sp_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if piece.startswith("<0x")
            else piece.replace("▁", " ").encode()
        )
        for piece in sp_tokenizer.id_to_piece(b)
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    a_ends, b_ends = (
        {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (a.tokens, b_bytes)
    )
    boundaries, a = sorted(a_ends.keys() & b_ends.keys()), a.ids
    return [
        (a[a_ends[start] : a_ends[end]], b[b_ends[start] : b_ends[end]])
        for start, end in pairwise(boundaries)
    ]


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force_alignment(documents, training_texts=None):
    aligned = [(doc_id, groups_of(text)) for doc_id, text in documents]
    corpus = (
        [groups for _, groups in aligned]
        if training_texts is None
        else map(groups_of, training_texts)
    )
    counts = Counter((a[-1], b[-1]) for groups in corpus for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(groups),
            sum(0 < counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            written(groups),
        )
        for doc_id, groups in aligned
    ]


@pytest.mark.parametrize("wordwise", [True, False])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_alignment_matches_whole_text_alignment(wordwise, texts):
    assert aligner(wordwise).align(pa.array(texts)).groups().to_pylist() == [
        written(groups_of(text)) for text in texts
    ]


def test_unseen_pair_has_no_slot():
    counts = PairCounts.zeros(np.arange(0, 2000, 2))
    slots = counts.slots(np.arange(2000))
    assert sorted(slots[::2]) == list(range(1000)) and set(slots[1::2]) == {-1}


def test_edge_case_rows_match_brute_force_with_multilevel_tree_aggregation(spark):
    documents = [
        *make_edge_case_documents(),
        (1, "a▁b c"),
        (2, "<s> <|endoftext|> "),
        (3, " "),
        (4, "𝒳"),
    ]
    df = with_extra_columns(make_df(spark, documents), "groups", "n_a").repartition(6)
    files = get_alignment_tokenizers()
    counts = count_pairs(df, files, fan_in=2)
    actual = collect_rows(align_tokens(df, files, counts))
    assert_rows(actual, brute_force_alignment(documents))
    assert {row[0] for row in actual if row[1:] == (0, 0, 0, 0, 0, 0, "")} == {
        1,
        9000,
        9001,
        None,
    }
    assert sum(
        num_links for _, _, num_links, _ in collect_rows(counts.table(spark))
    ) == sum(row[4] for row in actual)


def test_pair_counts_from_one_corpus_can_score_another(spark):
    training_texts = ["the cat sat", "the hat"]
    documents = [(1, "the dog sat"), (2, "unheard")]
    counts = count_pairs(
        make_df(spark, enumerate(training_texts)), get_alignment_tokenizers()
    )
    assert_rows(
        align_tokens(make_df(spark, documents), get_alignment_tokenizers(), counts),
        brute_force_alignment(documents, training_texts),
    )


def test_corpus_matches_brute_force_without_shuffle_in_second_pass(spark, small_bank):
    expected = brute_force_alignment(
        collect_rows(
            read_table(spark, small_bank, "documents").select("doc_id", "text")
        )
    )
    result = token_alignments(spark, small_bank)
    assert_rows(
        result,
        [
            (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
            for *row, groups in expected
        ],
    )
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("documents", [[], [(1, None)]], ids=["no rows", "no tokens"])
def test_aligns_corpus_with_no_token_pairs(spark, documents):
    assert_rows(
        align_tokens(make_df(spark, documents), get_alignment_tokenizers()),
        brute_force_alignment(documents),
    )
