"""Partition a geometry problem with many long edges into small, independently solvable *bands*.

An edge that spans a whole vertical strip without touching another edge splits that strip: edges
below it never intersect edges above it. A dense band is split along all such edges. Any band that
is still dense is bisected at the median x of its vertices and crossings, then split again (after
Balaban 1995). Each edge therefore ends up in a logarithmic number of bands, plus one per crossing.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyward.operators.spatial.pairing import (
    group_extents,
    composite_sort_key,
    run_start_indices,
)
from tallyward.operators.spatial.rings import Rings

# Edges closer than this, in metres, are coincident. This is a few float64 ULPs at world scale.
COORDINATE_TOLERANCE = 1e-8

# A band is dense if, on average, its edges overlap more than this many others along the x axis.
NEIGHBOURS_PER_EDGE = 16


@dataclass(frozen=True)
class Edges:
    """Directed edges for a batch of problems, each tagged with its source layer and problem."""

    layer: np.ndarray
    problem: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, layers: Sequence[Rings]) -> "Edges":
        return cls(
            np.repeat(np.arange(len(layers)), [len(rings.points) for rings in layers]),
            np.concatenate([rings.point_owner() for rings in layers]),
            np.concatenate([rings.points for rings in layers]),
            np.concatenate([rings.points[rings.following()] for rings in layers]),
        )

    def __getitem__(self, index: np.ndarray) -> "Edges":
        return Edges(
            self.layer[index], self.problem[index], self.start[index], self.end[index]
        )

    @cached_property
    def heading(self) -> np.ndarray:
        """The x direction of each edge: 1 for right (interior above), -1 for left, otherwise 0."""
        return np.sign(self.end.real - self.start.real).astype(np.int64)

    @cached_property
    def slope(self) -> np.ndarray:
        """The slope of each edge, or 0 for vertical edges."""
        delta = self.end - self.start
        return np.divide(
            delta.imag, delta.real, np.zeros(len(delta)), where=delta.real != 0
        )

    @cached_property
    def slack(self) -> np.ndarray:
        """The vertical tolerance of each edge: ``COORDINATE_TOLERANCE`` scaled up with slope."""
        return COORDINATE_TOLERANCE * (1 + np.abs(self.slope))

    def heights(self, edge_idx: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Interpolate the y coordinates of the given edges at ``x``."""
        start = self.start[edge_idx]
        return start.imag + (x - start.real) * self.slope[edge_idx]

    def end_heights(self, edge_idx: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return :meth:`heights` at both segment endpoints, with no rounding error at vertices."""
        end = self.end[edge_idx]
        at_end = x == end.real
        at_end[0] &= self.heading[edge_idx] != 0
        return np.where(at_end, end.imag, self.heights(edge_idx, x))

    def crossings(
        self, one: np.ndarray, other: np.ndarray, x: np.ndarray
    ) -> np.ndarray:
        """Return the x at which each edge pair crosses between the two rows of ``x``, or NaN."""
        gap = self.heights(one, x) - self.heights(other, x)
        tolerance = np.minimum(self.slack[one], self.slack[other])
        crosses = (gap.min(axis=0) < -tolerance) & (gap.max(axis=0) > tolerance)
        fraction = np.divide(
            gap[0], gap[0] - gap[1], np.full(len(one), np.nan), where=crosses
        )
        return (x[0] + (x[1] - x[0]) * fraction).clip(*x)


@dataclass(frozen=True)
class Stretches:
    """Edge segments: each ``edge`` clipped to a ``band``, between the two rows of ``x``."""

    edge: np.ndarray
    band: np.ndarray
    x: np.ndarray
    # Total weight of the edges that pass below the band.
    below: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Stretches":
        return Stretches(
            self.edge[index], self.band[index], self.x[:, index], self.below[index]
        )

    def limits(self) -> np.ndarray:
        """Return the x extent of each segment's band."""
        return group_extents(self.band, self.x)[:, self.band]


def partition_into_bands(
    edges: Edges, x_ranges: np.ndarray, weights: np.ndarray
) -> Iterator[Stretches]:
    """Split the edges' ``x_ranges`` into batches of bands that are sparse or indivisible.

    Within a ring, ``weights`` must equal a single constant times each edge's heading.
    """
    pending = Stretches(
        np.arange(len(weights)), edges.problem, x_ranges, np.zeros_like(weights)
    )
    needs_split = _is_dense_band(pending)
    yield pending[~needs_split]
    pending = pending[needs_split]
    while len(pending.edge):
        pending, crossings = _subdivide_bands(pending, edges, weights)
        split_x = _median_event_x(pending, crossings)
        needs_split = _is_dense_band(pending) & ~np.isnan(split_x)
        yield pending[~needs_split]
        pending = _bisect_bands(pending[needs_split], split_x[needs_split])


def _is_dense_band(segments: Stretches) -> np.ndarray:
    band_sizes = np.bincount(segments.band)
    candidates = segments[band_sizes[segments.band] > 2 * NEIGHBOURS_PER_EDGE]
    spans = composite_sort_key(candidates.band, candidates.x)
    start_rank, end_rank = np.searchsorted(np.sort(spans[0]), spans)
    neighbour_counts = np.bincount(
        candidates.band, end_rank - start_rank, len(band_sizes)
    )
    return (neighbour_counts > NEIGHBOURS_PER_EDGE * band_sizes)[segments.band]


def _subdivide_bands(
    segments: Stretches, edges: Edges, weights: np.ndarray
) -> tuple[Stretches, np.ndarray]:
    """Assign segments to sub-bands and return them with a crossing x each (NaN if none found)."""
    limits = segments.limits()
    within = (segments.x[1] > limits[0]) & (segments.x[0] < limits[1])
    segments = segments[within]
    limits = limits[:, within]
    y = edges.end_heights(segments.edge, segments.x)
    spans_band = (segments.x == limits).all(axis=0)
    spanning, inner = np.flatnonzero(spans_band), np.flatnonzero(~spans_band)
    spanning = spanning[
        np.argsort(
            composite_sort_key(segments.band[spanning], y[:, spanning].sum(axis=0)),
            kind="stable",
        )
    ]

    # Number the levels of all bands bottom to top: one per edge cluster and one per adjacent gap.
    cluster, lines = _group_intersecting_edges(
        segments.band[spanning],
        y[:, spanning],
        2 * edges.slack[segments.edge[spanning]],
    )
    levels = np.tile(segments.band, (2, 1))
    levels[:, spanning] += 2 * cluster + 1
    fraction = (segments.x[:, inner] - limits[0, inner]) / (
        limits[1, inner] - limits[0, inner]
    )
    levels[:, inner] += _count_lines_below(
        lines, segments.band[inner], fraction, y[:, inner]
    )
    min_level = levels.min(axis=0)
    max_level = levels.max(axis=0)
    end_counts = np.bincount(max_level)
    start_counts = np.bincount(min_level, minlength=len(end_counts))
    is_band_end = (np.cumsum(start_counts - end_counts) == 0) & (end_counts > 0)
    band = (np.cumsum(is_band_end) - is_band_end)[min_level]

    band_weights, parent = np.zeros((2, is_band_end.sum()), np.int64)
    np.add.at(
        band_weights,
        band,
        np.where(segments.x[0] == limits[0], weights[segments.edge], 0),
    )
    parent[band] = segments.band
    weight_below = np.cumsum(band_weights) - band_weights
    weight_below -= weight_below[run_start_indices(parent)]

    crossings = np.full(len(band), np.nan)
    lower, upper = (
        indices[np.diff(cluster) == 0] for indices in (spanning[:-1], spanning[1:])
    )
    crossings[lower] = edges.crossings(
        segments.edge[lower], segments.edge[upper], segments.x[:, lower]
    )
    return (
        Stretches(segments.edge, band, segments.x, segments.below + weight_below[band]),
        crossings,
    )


def _group_intersecting_edges(
    band: np.ndarray, y: np.ndarray, tolerance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign cluster IDs to sorted, band-spanning edges, grouping those that touch or cross.

    Also returns each cluster's lower and upper bounding lines, as (band, y) at both endpoints.
    """
    upper = np.maximum.accumulate(composite_sort_key(band, y + tolerance), axis=1)
    lower = np.minimum.accumulate(
        composite_sort_key(band, y - tolerance)[:, ::-1], axis=1
    )[:, ::-1]
    is_start = np.ones(len(band), bool)
    is_start[1:] = (lower[:, 1:] > upper[:, :-1]).all(axis=0)
    lines = np.stack([lower[:, is_start], upper[:, np.roll(is_start, -1)]], axis=2)
    return np.cumsum(is_start) - 1, lines.reshape(2, 2 * is_start.sum())


def _count_lines_below(
    lines: np.ndarray, band: np.ndarray, fraction: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Binary search for the number of lines before each point, a ``fraction`` across its band."""
    low, high = (
        np.tile(lines[0].real.searchsorted(band + offset), (2, 1)) for offset in (0, 1)
    )
    while (active := low < high).any():
        mid = (low + high) // 2
        left_y, right_y = lines.imag[:, mid.clip(max=lines.shape[1] - 1)]
        is_below = active & (left_y + (right_y - left_y) * fraction < y)
        low = np.where(is_below, mid + 1, low)
        high = np.where(is_below, high, mid)
    return low


def _median_event_x(segments: Stretches, crossings: np.ndarray) -> np.ndarray:
    """Return the median x of the endpoints and crossings inside each segment's band, or NaN."""
    (left, right), x = segments.limits(), np.vstack([segments.x, crossings])
    events = np.sort(composite_sort_key(segments.band, x)[(x > left) & (x < right)])
    counts = np.bincount(
        events.real.astype(int), minlength=segments.band.max(initial=0) + 1
    )
    medians = np.full(len(counts), np.nan)
    medians[counts > 0] = events.imag[(np.cumsum(counts) - 1 - counts // 2)[counts > 0]]
    return medians[segments.band]


def _bisect_bands(segments: Stretches, split_x: np.ndarray) -> Stretches:
    half, indices = np.nonzero([segments.x[0] < split_x, segments.x[1] > split_x])
    halves = segments[indices]
    left = np.minimum(halves.x, split_x[indices])
    right = np.maximum(halves.x, split_x[indices])
    return Stretches(
        halves.edge, 2 * halves.band + half, np.where(half, right, left), halves.below
    )
