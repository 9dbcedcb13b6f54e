"""The lower levels of the Gray-order index: the tree over one block of fingerprints.

Neighbours in Gray order share most of their leading bits. Each node records the bits that are set in
all its fingerprints and those that are clear in all. The conflicting bits of two nodes give a lower bound on
Hamming distance that grows with depth. Once it exceeds the limit, all pairs below those nodes are pruned
(Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A fingerprint's Gray rank is the prefix XOR of its bits, computed with these shifts.
RANK_SHIFTS = (1, 2, 4, 8, 16, 32)
HALF_BITS = 32

_PAIRS_PER_BATCH = 1 << 14


class GrayTree:
    """A binary tree over distinct unsigned fingerprints, split where their Gray ranks first differ.

    Node 0 is the root. A node's children are ``first_child`` and ``first_child + 1``. A leaf is its own
    first child and has no second child; its ``ones`` mask equals its fingerprint.
    """

    def __init__(self, fingerprints: np.ndarray) -> None:
        ranks = fingerprints.copy()
        for shift in RANK_SHIFTS:
            ranks ^= ranks >> shift
        ranks.sort()
        num_nodes = 2 * len(ranks) - 1
        self.first_child = np.arange(num_nodes)
        self.inner = np.zeros(num_nodes, bool)
        self.ones = np.empty(num_nodes, np.uint64)

        levels = []
        nodes = np.array([0])
        starts = np.array([0])
        ends = np.array([len(ranks) - 1])
        while len(nodes):
            self.ones[nodes] = ranks[starts] ^ (ranks[starts] >> 1)
            is_inner = starts < ends
            parents = nodes[is_inner]
            starts = starts[is_inner]
            ends = ends[is_inner]
            diff_mask = ranks[starts] ^ ranks[ends]
            for shift in RANK_SHIFTS:
                diff_mask |= diff_mask >> shift
            splits = np.searchsorted(ranks, ranks[ends] & ~(diff_mask >> 1))
            nodes = nodes[-1] + 1 + np.arange(2 * len(parents))
            self.first_child[parents], self.inner[parents] = nodes[::2], True
            starts = np.stack([starts, splits], 1).ravel()
            ends = np.stack([splits - 1, ends], 1).ravel()
            levels.append(parents)

        self.zeros = ~self.ones
        for parents in reversed(levels):
            children = self.first_child[parents]
            self.ones[parents] = self.ones[children] & self.ones[children + 1]
            self.zeros[parents] = self.zeros[children] & self.zeros[children + 1]

    def near(
        self, other: GrayTree, max_distance: int, max_leading_distance: int = HALF_BITS
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all pairs of unequal fingerprints from this tree and ``other`` within ``max_distance``.

        At most ``max_leading_distance`` of the differing bits may lie in the leading half.
        """
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            left, right = stack.pop()
            diff_bits = (self.ones[left] & other.zeros[right]) | (
                self.zeros[left] & other.ones[right]
            )
            leading_distance = np.bitwise_count(diff_bits >> HALF_BITS)
            in_range = np.flatnonzero(
                (np.bitwise_count(diff_bits) <= max_distance)
                & (leading_distance <= max_leading_distance)
            )
            left, right = left[in_range], right[in_range]
            has_children = self.inner[left] | other.inner[right]
            if (is_match := ~has_children & (diff_bits[in_range] != 0)).any():
                yield self.ones[left[is_match]], other.ones[right[is_match]]
            left, right = self._descend(left[has_children], right[has_children])
            right, left = other._descend(right, left)
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                stack.append(
                    (
                        left[start : start + _PAIRS_PER_BATCH],
                        right[start : start + _PAIRS_PER_BATCH],
                    )
                )

    def _descend(
        self, nodes: np.ndarray, paired_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        children = self.first_child[nodes]
        inner = np.flatnonzero(self.inner[nodes])
        return np.concatenate([children, children[inner] + 1]), np.concatenate(
            [paired_nodes, paired_nodes[inner]]
        )
