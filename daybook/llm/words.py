"""Vectorised word splitting for batches of texts, so that Python processes each distinct word only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import build_binary_array, flatten_strings, lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """The dictionary-encoded words of non-null texts, split on ASCII whitespace.

    ``data`` holds the concatenated texts, each terminated by a line feed, and ``text_starts`` holds their offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]`` and equals ``vocabulary[ids[i]]``. Text ``t`` contains the words
    from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, line_feed
        )
        self.data, self.text_starts = flatten_strings(terminated_texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        encoded = build_binary_array(
            self.data[is_word_byte], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)

    def distinct(self) -> list[bytes]:
        """Return the vocabulary as a list of bytes."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def line_bounds(self) -> np.ndarray:
        """Return the index of the first word of each non-blank line, followed by the total word count."""
        return np.union1d(
            [0], np.searchsorted(self.starts, np.flatnonzero(self.data == 0x0A))
        )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash over each window of ``width`` consecutive uint64 hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * _powers(
        pow(_HASH_BASE, -1, 2**64), num_windows
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
