"""Compressed posting lists for one shard of an inverted index.

A shard numbers its documents from 0 in ``doc_id`` order. Each posting list is split into blocks. A posting is a
delta-encoded document number and a term frequency, both stored as varints. Each block also has an uncompressed
header with its last document number, its maximum impact and its end byte offset.
"""

from collections.abc import Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import (
    build_binary_array,
    flatten_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from daybook.llm.words import Words

POSTINGS_PER_BLOCK = 64

_BLOCK_HEADER_DTYPE = np.dtype([("last", "<i4"), ("impact", "<i4"), ("end", "<i4")])
# Terms consist of letters, digits and non-ASCII bytes. Every other byte maps to a space.
_TERM_BYTE_TABLE = np.frombuffer(
    bytes(
        byte if byte > 0x7F or chr(byte) in ascii_letters + digits else 0x20
        for byte in range(256)
    ).lower(),
    np.uint8,
)


def compute_impacts(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Compute the BM25 saturated term frequency (k1 = 2), scaled by 1,000,000."""
    frequencies = frequencies.astype(np.int64)
    return 1_000_000_000 * frequencies // (1000 * frequencies + 20 * norms)


def compute_length_norms(
    lengths: np.ndarray, total_docs: int, total_terms: int
) -> np.ndarray:
    """Compute the BM25 length normalisation (b = 0.5), scaled by 100, from corpus-wide document and term counts."""
    return np.array(
        [50 + 50 * length * total_docs // total_terms for length in lengths.tolist()],
        np.int64,
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Count the terms in each non-null text, including duplicates."""
    data, offsets = flatten_strings(texts)
    is_term_byte = _TERM_BYTE_TABLE[data] != 0x20
    follows_term_byte = np.append(False, is_term_byte)
    follows_term_byte[offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(is_term_byte & ~follows_term_byte[:-1]), offsets)
    )


class TermFrequencies(NamedTuple):
    """Sparse document-term counts over ``vocabulary`` for one batch, excluding documents with no terms."""

    doc_ids: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    documents: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray


def compute_term_frequencies(doc_ids: pa.Array, texts: pa.Array) -> TermFrequencies:
    """Compute per-document term frequencies for non-null texts."""
    data, offsets = flatten_strings(texts)
    words = Words(build_binary_array(_TERM_BYTE_TABLE[data], offsets))
    doc_offsets = np.unique(words.bounds)
    pairs, frequencies = np.unique(
        offsets_to_segment_ids(doc_offsets) << 32 | words.ids, return_counts=True
    )
    coo_arrays = (
        values.astype(np.int32) for values in (pairs >> 32, pairs, frequencies)
    )
    return TermFrequencies(
        doc_ids.filter(np.diff(words.bounds) > 0),
        np.diff(doc_offsets),
        words.vocabulary,
        *coo_arrays,
    )


def build_inverted_index(
    batches: Sequence[TermFrequencies], total_docs: int, total_terms: int
) -> tuple[pa.Table, pa.Array, np.ndarray]:
    """Build one shard: a table with one posting list per term, the sorted document ids (nulls last) and their norms."""
    doc_ids = pa.concat_arrays([batch.doc_ids for batch in batches])
    sort_order = pc.sort_indices(doc_ids).to_numpy()
    norms = compute_length_norms(
        np.concatenate([batch.lengths for batch in batches])[sort_order],
        total_docs,
        total_terms,
    )
    vocabulary = pa.concat_arrays(
        [batch.vocabulary for batch in batches]
    ).dictionary_encode()

    doc_numbers = np.split(
        np.argsort(sort_order),
        np.cumsum([len(batch.doc_ids) for batch in batches[:-1]], dtype=int),
    )
    term_ids = np.split(
        vocabulary.indices.to_numpy(),
        np.cumsum([len(b.vocabulary) for b in batches[:-1]], dtype=int),
    )
    keys = np.concatenate(
        [
            batch_term_ids[batch.terms].astype(np.int64) << 32
            | batch_doc_numbers[batch.documents]
            for batch, batch_term_ids, batch_doc_numbers in zip(
                batches, term_ids, doc_numbers, strict=True
            )
        ]
    )
    frequencies = np.concatenate([batch.frequencies for batch in batches])[
        np.argsort(keys)
    ]
    keys.sort()
    posting_lists = compress_postings(
        find_run_offsets(keys >> 32), keys.astype(np.int32), frequencies, norms
    )
    return (
        posting_lists.append_column("term", vocabulary.dictionary.cast(pa.binary())),
        doc_ids.take(sort_order),
        norms,
    )


def compress_postings(
    offsets: np.ndarray,
    doc_numbers: np.ndarray,
    frequencies: np.ndarray,
    norms: np.ndarray,
) -> pa.Table:
    """Return the ``size``, block ``headers`` and compressed ``postings`` of each list delimited by ``offsets``."""
    deltas = np.diff(doc_numbers, prepend=np.int32(0))
    deltas[offsets[:-1]] = doc_numbers[offsets[:-1]]
    data, widths = _encode_varints(np.stack([deltas, frequencies], axis=1).ravel())

    block_offsets = lengths_to_offsets(-(-np.diff(offsets) // POSTINGS_PER_BLOCK))
    list_ids = offsets_to_segment_ids(block_offsets)
    block_starts = (
        offsets[list_ids]
        + (np.arange(len(list_ids)) - block_offsets[list_ids]) * POSTINGS_PER_BLOCK
    )
    byte_offsets = lengths_to_offsets(
        np.add.reduceat(widths, 2 * block_starts, dtype=np.int64)
    )
    headers = np.empty(len(block_starts), _BLOCK_HEADER_DTYPE)
    headers["last"] = np.maximum.reduceat(doc_numbers, block_starts)
    headers["impact"] = np.maximum.reduceat(
        compute_impacts(frequencies, norms[doc_numbers]), block_starts
    )
    headers["end"] = byte_offsets[1:] - byte_offsets[block_offsets[list_ids]]
    return pa.table(
        {
            "size": np.diff(offsets),
            "headers": build_binary_array(
                headers.view(np.uint8), block_offsets * _BLOCK_HEADER_DTYPE.itemsize
            ).cast(pa.binary()),
            "postings": build_binary_array(data, byte_offsets[block_offsets]).cast(
                pa.binary()
            ),
        }
    )


class PostingList:
    """A term's scored postings in one shard. Blocks are decompressed lazily and cached."""

    def __init__(
        self, weight: int, size: int, headers: bytes, postings: bytes, norms: np.ndarray
    ) -> None:
        blocks = np.frombuffer(headers, _BLOCK_HEADER_DTYPE)
        self._weight = weight
        self._postings = np.frombuffer(postings, np.uint8)
        self._norms = norms
        self._lasts = blocks["last"].astype(np.int64)
        self._starts = [0, *blocks["end"].tolist()]
        # An empty sentinel block covers the documents after the last posting.
        self._block_maxima = np.append(blocks["impact"].astype(np.int64) * weight, 0)
        self.bound = int(self._block_maxima.max())
        self.closed_blocks = set(range(len(blocks)))
        # Until a block is decompressed, its entries hold its last document number so that the array stays sorted.
        self._documents = np.append(
            self._lasts.repeat(POSTINGS_PER_BLOCK)[:size], len(norms)
        )
        self._scores = np.zeros(size + 1, np.int64)

    def block_maxima(self, doc_numbers: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's score, using only the block headers."""
        return self._block_maxima[self._lasts.searchsorted(doc_numbers)]

    def scores(self, doc_numbers: np.ndarray) -> np.ndarray:
        """Return each document's score, or 0 if it does not contain the term."""
        if self.closed_blocks:
            self._open(self._lasts.searchsorted(doc_numbers).tolist())
        indices = self._documents.searchsorted(doc_numbers)
        return self._scores[indices] * (self._documents[indices] == doc_numbers)

    def between(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents in ``[start, end)`` that contain the term, and their scores."""
        if self.closed_blocks:
            self._open(
                range(
                    self._lasts.searchsorted(start),
                    self._lasts.searchsorted(end - 1) + 1,
                )
            )
        range_slice = slice(*self._documents.searchsorted((start, end)))
        return self._documents[range_slice], self._scores[range_slice]

    def _open(self, blocks: Sequence[int]) -> None:
        for block in self.closed_blocks.intersection(blocks):
            self.closed_blocks.remove(block)
            values = _decode_varints(
                self._postings[self._starts[block] : self._starts[block + 1]]
            )
            doc_numbers = values[::2].cumsum() + (
                self._lasts[block - 1] if block else 0
            )
            block_slice = slice(
                block * POSTINGS_PER_BLOCK,
                block * POSTINGS_PER_BLOCK + len(doc_numbers),
            )
            self._documents[block_slice] = doc_numbers
            self._scores[block_slice] = self._weight * compute_impacts(
                values[1::2], self._norms[doc_numbers]
            )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints, returning the encoded bytes and each value's width in bytes."""
    widths = sum(
        (values >= 1 << shift for shift in range(7, 31, 7)),
        np.ones(len(values), np.uint8),
    )
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    offsets = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[offsets] = (values & 0x7F).astype(np.uint8) | has_more * np.uint8(0x80)
        values, offsets = values[has_more] >> 7, offsets[has_more] + 1
    return data, widths


def _decode_varints(data: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.append(True, data[:-1] < 0x80))
    shifts = 7 * (np.arange(len(data)) - starts[np.cumsum(data < 0x80) - (data < 0x80)])
    return np.add.reduceat((data & 0x7F).astype(np.int64) << shifts, starts)
