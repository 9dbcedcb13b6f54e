"""Find repeated substrings in the concatenated token streams of pages using a suffix array."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daybook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from daybook.llm.html_blocks import Block
from daybook.llm.words import Words, rolling_hashes

_SEGMENTS_PER_RUN = 4


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` symbols using prefix doubling (Manber and Myers, 1993).

    Returns the suffix positions and their ranks. Suffixes with equal prefixes share a rank and stay in text order.
    Sorting deeper is unnecessary, since any longer repeat is a chain of repeats of length ``depth``.
    """
    ranks, prefix_length = symbols, 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        pairs = ranks * (ranks.max(initial=0) + 2)
        pairs[:-step] += ranks[step:] + 1
        prefix_length += step
        # Packed pairs already sort correctly, so re-rank them only when two of them would not fit in 63 bits.
        can_skip_ranking = prefix_length < depth and pairs.max(initial=0) < 1 << 31
        ranks = pairs if can_skip_ranking else np.unique(pairs, return_inverse=True)[1]
    sorted_keys = np.sort((ranks << 32) | np.arange(len(ranks)))
    return sorted_keys & 0xFFFFFFFF, sorted_keys >> 32


class TokenStream:
    """The tokenized blocks of several pages: each block's tag, followed by its words.

    A run is an n-gram of ``length`` tokens within one page. ``starts_run`` marks the tokens at which a run starts,
    and ``digests`` holds run hashes that are consistent across all streams of the same host.
    """

    def __init__(
        self, pages: Sequence[Sequence[Block]], length: int, host: int
    ) -> None:
        words = Words(
            pa.array(
                [f"\0{block.tag} {block.text}" for page in pages for block in page],
                pa.large_string(),
            )
        )
        self.pages, self.length = pages, length
        self.symbols = words.ids
        self.block_bounds = words.bounds
        self.page_bounds = lengths_to_offsets(
            np.array([len(page) for page in pages], np.int64)
        )
        page_starts = words.bounds[self.page_bounds]
        self.page = offsets_to_segment_ids(page_starts)
        self.starts_run = (
            np.arange(len(self.symbols)) + length <= page_starts[self.page + 1]
        )
        self._hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.distinct()), np.uint64
        )[words.ids]
        self.digests = rolling_hashes(self._hashes, length).view(np.int64) ^ host

    def anchors(self, starts: np.ndarray) -> np.ndarray:
        """Return the minimizer of each run at ``starts``: the minimum hash of a few segments (Roberts et al., 2004).

        Equal runs share a minimizer, as do most overlapping runs, so a stream has far fewer minimizers than runs.
        """
        num_segments = min(_SEGMENTS_PER_RUN, self.length)
        segment_hashes = rolling_hashes(self._hashes, self.length - num_segments + 1)
        return np.minimum.reduce(
            [segment_hashes[starts + shift] for shift in range(num_segments)]
        )

    def distinct_runs(self, content_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct run's first position, and whether it occurs in pages with different ``content_ids``."""
        suffixes, ranks = build_suffix_array(self.symbols, self.length)
        is_full_run = self.starts_run[suffixes]
        suffixes = suffixes[is_full_run]
        group_starts = find_run_offsets(ranks[is_full_run])[:-1]
        run_content_ids = content_ids[self.page[suffixes]]
        return suffixes[group_starts], np.minimum.reduceat(
            run_content_ids, group_starts
        ) != np.maximum.reduceat(run_content_ids, group_starts)

    def covered_by(self, digests: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens covered by a run whose digest is in ``digests``."""
        is_match = pc.is_in(self.digests, pa.array(digests)).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(is_match & self.starts_run[: len(is_match)])
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(self.symbols) + 1)
            for positions in (starts, starts + self.length)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0
