"""Sort-and-sweep search for overlapping intervals or boxes, vectorised across independent groups.

The number of pairs can be quadratic, so they are processed in fixed-size batches.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallyward.operators.spatial.rings import expand_ranges

ITEMS_PER_STEP = 1 << 17

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def batch_slices(counts: np.ndarray, size: int | None = None) -> list[slice]:
    """Split ``counts`` into one or more consecutive slices that each sum to about ``size``."""
    ends = np.flatnonzero(np.diff(np.cumsum(counts) // (size or ITEMS_PER_STEP))) + 1
    return [slice(*bounds) for bounds in pairwise([0, *ends, len(counts)])]


def composite_sort_key(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Encode (group, value) pairs as complex numbers, which NumPy orders lexicographically."""
    return group + 1j * value


def run_start_indices(group: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    is_run_start = np.diff(group, prepend=-1) != 0
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def group_extents(group: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return the minimum start and maximum end of each group's spans."""
    low, high = np.full((2, group.max(initial=-1) + 1), [[np.inf], [-np.inf]])
    np.minimum.at(low, group, spans[0])
    np.maximum.at(high, group, spans[1])
    return np.stack([low, high])


def overlapping_spans(
    group: np.ndarray, spans: np.ndarray, side: np.ndarray | None = None
) -> PairBatches:
    """Yield index pairs of spans that overlap or touch within a group.

    If ``side`` is given, each pair has one span from side 0 and one from side 1, in either order.
    """
    starts, ends = composite_sort_key(group, spans)
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = ends[order]
    ranks = np.arange(len(order))
    sides = (
        [ranks]
        if side is None
        else [ranks[side[order] == side_id] for side_id in (0, 1)]
    )
    for probes, candidates in zip(sides, reversed(sides), strict=True):
        offsets = np.searchsorted(candidates, probes, side="right")
        counts = (
            np.searchsorted(starts[candidates], ends[probes], side="right") - offsets
        )
        for chunk in batch_slices(counts):
            probe_idx, candidate_idx = expand_ranges(offsets[chunk], counts[chunk])
            yield order[probes[chunk][probe_idx]], order[candidates[candidate_idx]]


def overlapping_boxes(
    group: np.ndarray, boxes: np.ndarray, side: np.ndarray
) -> PairBatches:
    """Yield unique (side 0, side 1) index pairs of boxes that overlap or touch within a group.

    Each group is partitioned into strips of its mean box height, and each strip is swept from left
    to right (Arge et al. 1998), so boxes are only compared if they are close on both axes.
    """
    x_spans, y_spans = boxes.T[::2], boxes.T[1::2]
    group_sizes, (min_y, max_y) = np.bincount(group), group_extents(group, y_spans)
    total_height = np.maximum(
        np.bincount(group, y_spans[1] - y_spans[0]), max_y - min_y
    )[group]
    strip_height = np.where(total_height > 0, total_height / group_sizes[group], 1)
    first_strip, last_strip = ((y_spans - min_y[group]) // strip_height).astype(
        np.int64
    )
    box_idx, strip = expand_ranges(first_strip, last_strip - first_strip + 1)
    strip_offsets = np.cumsum(group_sizes + 1) - group_sizes
    for span_a, span_b in overlapping_spans(
        strip_offsets[group[box_idx]] + strip, x_spans[:, box_idx], side[box_idx]
    ):
        box_a, box_b = box_idx[span_a], box_idx[span_b]
        overlaps_y = (y_spans[0, box_a] <= y_spans[1, box_b]) & (
            y_spans[0, box_b] <= y_spans[1, box_a]
        )
        is_match = overlaps_y & (
            strip[span_a] == np.maximum(first_strip[box_a], first_strip[box_b])
        )
        yield tuple(np.where(side[box_a], [box_b, box_a], [box_a, box_b])[:, is_match])
