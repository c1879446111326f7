"""Bin packing within a single task: best-fit decreasing and a lower bound on the bin count."""

from bisect import bisect_left, insort

import numpy as np

_MAX_STEPS = 12
_MAX_CUTOFFS = 128


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin that it fits in.

    Returns each item's bin id and its offset within that bin.
    """
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        fit_idx = bisect_left(free_sizes, length)
        if fit_idx == len(free_sizes):
            bin_id = num_bins
            free_size = capacity
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del bins_by_free_size[free_size], free_sizes[fit_idx]
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_size
        if free_size := free_size - length:
            if free_size not in bins_by_free_size:
                insort(free_sizes, free_size)
            bins_by_free_size.setdefault(free_size, []).append(bin_id)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales items so that any set that fit in a bin still fits, which
    makes the sum of the rescaled sizes a valid bound. This uses the functions from Fekete and
    Schepers, "New Classes of Fast Lower Bounds for Bin Packing Problems" (2001): items below a
    cutoff count as zero and their complements as full bins, and the result is either used directly
    or rounded down to discrete steps.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    cutoffs = np.append(0, capacity + 1 - sizes[2 * sizes > capacity][::-1])
    cutoffs = np.append(cutoffs[:: -(-len(cutoffs) // _MAX_CUTOFFS)], cutoffs[-1])[
        :, None
    ]
    scaled = np.where(
        sizes > capacity - cutoffs, capacity, np.where(sizes < cutoffs, 0, sizes)
    )
    best_bound = -(-(scaled @ counts).max() // capacity)
    for steps in range(1, _MAX_STEPS + 1):
        quotient, remainder = np.divmod(scaled * (steps + 1), capacity)
        rounded = np.where(remainder == 0, scaled * steps, quotient * capacity)
        best_bound = max(best_bound, -(-(rounded @ counts).max() // (steps * capacity)))
    return int(best_bound)
