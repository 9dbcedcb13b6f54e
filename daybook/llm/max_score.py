"""Top-k retrieval within a shard using Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., 2011).

Documents are scanned in order, one window at a time, while a min-heap holds the current top k. Posting lists whose
combined upper bounds cannot exceed the heap's minimum score are *non-essential*: only documents in the essential
lists are candidates. A candidate's upper bound is its score in the essential lists plus the block maxima of the
non-essential lists. Each non-essential list in turn replaces its block maximum with the exact score, and is
decompressed only where an upper bound still exceeds the threshold.
"""

from bisect import bisect_right
from collections.abc import Sequence
from heapq import heappush, heappushpop
from itertools import accumulate

import numpy as np

from daybook.llm.postings import POSTINGS_PER_BLOCK, PostingList

# Early windows are short, so that the threshold rises before most documents are scanned.
_WINDOW_GROWTH = 4


def find_top_k_documents(
    posting_lists: Sequence[PostingList], num_documents: int, k: int
) -> list[tuple[int, int]]:
    """Return (score, document index) for the top ``k`` documents, best first. Ties go to the lower index."""
    posting_lists = sorted(posting_lists, key=lambda postings: postings.bound)
    cumulative_bounds = list(accumulate(postings.bound for postings in posting_lists))
    heap: list[tuple[int, int]] = []
    threshold = 0
    start = 0
    end = _WINDOW_GROWTH * max(k, POSTINGS_PER_BLOCK)
    while start < num_documents and (
        split := bisect_right(cumulative_bounds, threshold)
    ) < len(posting_lists):
        candidates, scores = _score_essential_lists(
            posting_lists[split:], start, min(end, num_documents)
        )
        candidates, scores = _complete_scores(
            candidates, scores, posting_lists[:split], threshold
        )
        for entry in zip(scores.tolist(), (-candidates).tolist(), strict=True):
            (heappush if len(heap) < k else heappushpop)(heap, entry)
        threshold = heap[0][0] if len(heap) == k else 0
        start, end = end, _WINDOW_GROWTH * end
    return [
        (score, -negated_index) for score, negated_index in sorted(heap, reverse=True)
    ]


def _score_essential_lists(
    essential_lists: Sequence[PostingList], start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.zeros(end - start, np.int64)
    for postings in essential_lists:
        doc_indices, scores = postings.between(start, end)
        totals[doc_indices - start] += scores
    candidates = np.flatnonzero(totals)
    return candidates + start, totals[candidates]


def _complete_scores(
    candidates: np.ndarray,
    scores: np.ndarray,
    non_essential_lists: Sequence[PostingList],
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates that exceed the threshold, with their full scores. Ties go to the earlier document."""
    upper_bounds = sum(
        (postings.block_maxima(candidates) for postings in non_essential_lists), scores
    )
    for postings in reversed(non_essential_lists):
        is_competitive = upper_bounds > threshold
        candidates, upper_bounds = (
            candidates[is_competitive],
            upper_bounds[is_competitive],
        )
        if not len(candidates):
            break
        upper_bounds += postings.scores(candidates) - postings.block_maxima(candidates)
    return candidates[upper_bounds > threshold], upper_bounds[upper_bounds > threshold]
