"""Small NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 2 << 20


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into about ``size`` bytes of text each, so memory use is independent of Spark's batch size."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _slice_by_bytes(batch[column], size)
        )
    release_idle_memory()


def release_idle_memory() -> None:
    """Release unused allocator memory. Workers are reused across tasks and would otherwise hold it in later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_array_by_bytes(
    texts: pa.Array, size: int = _BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split ``texts`` into arrays of about ``size`` bytes each."""
    return (texts[row_slice] for row_slice in _slice_by_bytes(texts, size))


def _slice_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    return starmap(slice, pairwise(find_run_offsets(start_offsets // size).tolist()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment defined by ``offsets``. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_indices_by_value(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices at which each distinct value occurs."""
    order = np.argsort(values, kind="stable")
    return (
        order[start:end]
        for start, end in pairwise(find_run_offsets(values[order]).tolist())
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offset of each string within them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and 64-bit ``offsets``. This is the inverse of ``flatten_strings``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 output function, which is bijective."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
