"""Splitting texts into passages and extracting language-agnostic numeric features from each."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from daybook.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    splitmix64,
)
from daybook.llm.words import Words

# Byte classes: these four, then all other ASCII (symbols), then the bytes of non-ASCII characters.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, ".,;:'\"()-")
_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _NON_ASCII = range(6)
_CASES, _MARK_COUNTS = 4, 4
_LENGTH_BIN_EDGES = (2, 3, 5, 7, 10, 14, 20)
_WORD_BUCKETS = 64
_NUM_PASSAGE_LEVEL_FEATURES = 6
_PRIOR_WORDS = 8

NUM_FEATURES = (
    (_NON_ASCII + 1)
    + _CASES * _MARK_COUNTS
    + len(_LENGTH_BIN_EDGES)
    + 1
    + _WORD_BUCKETS
    + _NUM_PASSAGE_LEVEL_FEATURES
)


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most ``passage_words`` words, which together cover every word.
    A text without words gets one all-zero row. The features are the relative frequencies of byte classes, word
    shapes, word lengths, hashed words, repeated words and bigrams, and line breaks, plus the passage size.
    """
    words = Words(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    row_offsets = lengths_to_offsets(passage_counts)
    text_ids = offsets_to_segment_ids(row_offsets)
    passage_starts = (
        words.bounds[text_ids]
        + (np.arange(len(text_ids)) - row_offsets[text_ids])
        * word_counts[text_ids]
        // passage_counts[text_ids]
    )
    word_offsets = np.append(passage_starts, len(words.ids))
    passage_ids = offsets_to_segment_ids(word_offsets)
    sizes = np.diff(word_offsets)
    inverse_sizes = 1 / np.maximum(sizes, 1)[:, None]

    def count_per_passage(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(sizes))

    def category_frequencies(categories: np.ndarray, num_categories: int) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_categories + categories[words.ids],
            minlength=len(sizes) * num_categories,
        )
        return counts.reshape(-1, num_categories) * inverse_sizes

    class_counts, shapes, hashes = _compute_word_features(words.vocabulary)
    passage_class_counts = np.stack(
        [
            np.diff(lengths_to_offsets(counts[words.ids])[word_offsets])
            for counts in class_counts
        ],
        axis=1,
    )
    bigram_ends = np.flatnonzero(passage_ids[1:] == passage_ids[:-1]) + 1
    word_hashes = hashes[words.ids]
    bigram_hashes = (
        word_hashes[bigram_ends - 1] * np.uint64(31) + word_hashes[bigram_ends]
    )
    repeated_words, max_word_repeats = _count_repeats(
        passage_ids, word_hashes, len(sizes)
    )
    repeated_bigrams, _ = _count_repeats(
        passage_ids[bigram_ends], bigram_hashes, len(sizes)
    )
    consecutive_repeats = count_per_passage(
        passage_ids[bigram_ends][words.ids[bigram_ends] == words.ids[bigram_ends - 1]]
    )
    line_breaks = count_per_passage(
        passage_ids[np.setdiff1d(words.line_bounds(), words.bounds)]
    )

    surface_features = [
        passage_class_counts
        / np.maximum(passage_class_counts.sum(axis=1, keepdims=True), 1),
        category_frequencies(shapes, _CASES * _MARK_COUNTS),
        category_frequencies(
            np.digitize(class_counts.sum(axis=0), _LENGTH_BIN_EDGES),
            len(_LENGTH_BIN_EDGES) + 1,
        ),
        category_frequencies(
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64), _WORD_BUCKETS
        ),
        np.stack(
            [
                repeated_words,
                max_word_repeats,
                repeated_bigrams,
                consecutive_repeats,
                line_breaks,
            ],
            axis=1,
        )
        * inverse_sizes,
    ]
    # Frequencies from short passages are noisy, so shrink them towards zero.
    shrinkage_factor = (sizes / (sizes + _PRIOR_WORDS))[:, None]
    return (
        np.hstack(
            [np.hstack(surface_features) * shrinkage_factor, shrinkage_factor]
        ).astype(np.float32),
        row_offsets,
    )


def _compute_word_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's byte counts by class (one row per class), its shape and its hash."""
    data, offsets = flatten_strings(vocabulary)
    byte_to_class = np.where(np.arange(256) < 128, _SYMBOL, _NON_ASCII)
    for class_id, characters in enumerate(_CHAR_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    word_ids = offsets_to_segment_ids(offsets)
    vocab_size = len(vocabulary)
    flat_counts = np.bincount(
        byte_to_class[data] * vocab_size + word_ids,
        minlength=(_NON_ASCII + 1) * vocab_size,
    )
    class_counts = flat_counts.reshape(_NON_ASCII + 1, vocab_size)
    casing = (class_counts[_LOWER] > 0) + 2 * (class_counts[_UPPER] > 0)
    mark_counts = np.minimum(
        class_counts[_PUNCTUATION] + class_counts[_SYMBOL], _MARK_COUNTS - 1
    )
    positional_hashes = splitmix64(
        (np.arange(len(data)) - offsets[word_ids]) * 256 + data
    )
    return (
        class_counts,
        casing * _MARK_COUNTS + mark_counts,
        np.add.reduceat(positional_hashes, offsets[:-1]),
    )


def _count_repeats(
    passage_ids: np.ndarray, hashes: np.ndarray, num_passages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per passage, the items that duplicate an earlier one and the repeats of the most frequent item."""
    keys = np.sort((passage_ids << 32) | (hashes >> 32).astype(np.int64))
    run_offsets = find_run_offsets(keys)
    run_passage_ids = keys[run_offsets[:-1]] >> 32
    repeats = np.diff(run_offsets) - 1
    max_repeats = np.zeros(num_passages, np.int64)
    np.maximum.at(max_repeats, run_passage_ids, repeats)
    return np.bincount(run_passage_ids, repeats, num_passages), max_repeats
