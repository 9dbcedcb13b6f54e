"""Bin packing within a single partition: best-fit decreasing and a lower bound on the number of bins."""

from bisect import bisect_left, insort

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index. Items are placed longest first, each in the fullest bin that fits it."""
    bin_ids = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual feasible functions (Fekete and Schepers, 2001).

    A dual feasible function transforms the lengths so that any items that fit in one bin still do. The
    transformed total divided by the capacity is therefore also a lower bound, and often a tighter one.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)

    # Items shorter than the threshold count as zero; items that leave less free space than it count as a full bin.
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    cumulative_counts = np.cumsum(counts)
    cumulative_volume = np.cumsum(counts * sizes)
    medium_volume = (
        cumulative_volume[capacity - thresholds] - cumulative_volume[thresholds - 1]
    )
    threshold_bounds = (
        cumulative_counts[-1]
        - cumulative_counts[capacity - thresholds]
        - (-medium_volume // capacity)
    )

    # Round lengths down to multiples of 1/(k + 1) of a bin, then count each multiple as 1/k of a bin.
    k = np.arange(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)[:, None]
    steps, remainder = np.divmod((k + 1) * sizes, capacity)
    staircase_bounds = -(
        -(np.where(remainder == 0, k * sizes, steps * capacity) @ counts)
        // (k[:, 0] * capacity)
    )
    return int(max(threshold_bounds.max(), staircase_bounds.max()))
