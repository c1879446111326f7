"""Polygon intersection and union within a tile, using slab decomposition.

Each row of a batch is an independent problem clipped to its own *window*, a bounding box. Problems
with many long edges are first partitioned into bands (see ``bands``). Each band is split into
vertical slabs at every vertex and edge intersection. Edges cannot cross within a slab, so
accumulating winding numbers from bottom to top identifies the edges that bound the result. Only
those are traced (see ``tracing``). All problems in a batch are solved together by sorting on
composite (group, value) keys.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tallyward.operators.spatial.bands import (
    COORDINATE_TOLERANCE,
    Edges,
    Stretches,
    partition_into_bands,
)
from tallyward.operators.spatial.pairing import (
    PairBatches,
    composite_sort_key,
    overlapping_spans,
    run_start_indices,
    batch_slices,
)
from tallyward.operators.spatial.rings import Rings, cross, expand_ranges
from tallyward.operators.spatial.strips import find_candidate_edge_pairs
from tallyward.operators.spatial.tracing import trace_borders

# Union a few shapes at a time, since n overlapping shapes have O(n^2) edge intersections.
UNION_FAN_IN = 8
# Intersection tests use a strip tree if both shapes have more edges than this in their window.
FEW_EDGES = 64

# Areas below this fraction of the window are rounding error from cancelling signed areas.
_CANCELLATION_TOLERANCE = 1e-12
# An intersection this close to a vertex or another intersection is snapped to the same x.
_X_TOLERANCE = 1e-11
# The winding numbers of up to three layers are bit-packed into one integer.
_BITS_PER_LAYER = 21


@dataclass(frozen=True)
class Region:
    """The area of each problem's result region and, if requested, its polygons."""

    areas: np.ndarray
    outlines: Rings | None


@dataclass(frozen=True)
class _SlabEdges:
    """The edges in a batch of slabs, sorted from bottom to top within each slab."""

    edge: np.ndarray
    slab: np.ndarray
    # The slab's left and right x coordinates, and the edge's mean y between them.
    x: np.ndarray
    level: np.ndarray
    # The cumulative weight of this edge and all edges below it.
    total: np.ndarray


def intersect_layers(
    layers: Sequence[Rings], windows: np.ndarray, with_outlines: bool = True
) -> Region:
    """Intersect each problem's window with its shape in each of one or two layers.

    The outline of each connected component is one shell followed by its holes.
    """
    layers = [*layers, Rings.from_boxes(windows)]
    origins = _local_origins(windows)
    edges, span = _edges_within(layers, windows, origins)
    weights = edges.heading << _BITS_PER_LAYER * edges.layer
    areas, boundaries = np.zeros(len(windows)), []
    for slab_edges in _iter_slab_edges(edges, span, weights):
        boundary_idx, is_lower = _find_region_boundaries(
            slab_edges, edges, weights, len(layers)
        )
        edge_idx = slab_edges.edge[boundary_idx]
        x = slab_edges.x[:, boundary_idx]
        signed_areas = (
            np.where(is_lower, x[0] - x[1], x[1] - x[0])
            * slab_edges.level[boundary_idx]
        )
        areas += np.bincount(edges.problem[edge_idx], signed_areas, len(windows))
        if with_outlines:
            boundaries.append((edge_idx, x, is_lower))
    if not with_outlines:
        return Region(areas.clip(0), None)
    rings = _trace_outlines(
        edges, windows[:, 1::2].T - origins.imag, *map(np.hstack, zip(*boundaries))
    )
    translated = replace(rings, points=rings.points + origins[rings.point_owner()])
    return Region(areas.clip(0), translated.without_repeats())


def _local_origins(windows: np.ndarray) -> np.ndarray:
    """Choose a local origin near each window to preserve floating-point precision.

    The origin has integer coordinates and is no further from 0 than any point in the window, so
    translating those points is exact.
    """
    return composite_sort_key(*np.trunc(np.clip(0, windows[:, :2], windows[:, 2:])).T)


def _edges_within(
    layers: Sequence[Rings], windows: np.ndarray, origins: np.ndarray
) -> tuple[Edges, np.ndarray]:
    """Return the edges in each window's x range and their clipped spans, in local coordinates."""
    edges = Edges.of(layers)
    min_x, max_x = windows[edges.problem, ::2].T
    span = _min_max(edges.start.real, edges.end.real)
    in_range = np.flatnonzero((span[1] > min_x) & (span[0] < max_x))
    edges, origin = edges[in_range], origins[edges.problem[in_range]]
    translated = replace(edges, start=edges.start - origin, end=edges.end - origin)
    return translated, span.clip(min_x, max_x)[:, in_range] - origin.real


def _iter_slab_edges(
    edges: Edges, span: np.ndarray, weights: np.ndarray
) -> Iterator[_SlabEdges]:
    """Yield each edge once for every slab it spans, in fixed-size batches."""
    for band_segments in partition_into_bands(edges, span, weights):
        segments = band_segments[band_segments.x[0] < band_segments.x[1]]
        boundaries = _slab_boundaries(edges, segments)
        slab_ranges = np.searchsorted(
            boundaries, composite_sort_key(segments.band, segments.x)
        )
        start_counts, end_counts = (
            np.bincount(bound, minlength=len(boundaries)) for bound in slab_ranges
        )
        for batch in batch_slices(np.cumsum(start_counts - end_counts)):
            start, stop = slab_ranges.clip(batch.start, batch.stop)
            segment_idx, slab = expand_ranges(start, stop - start)
            x = boundaries.imag[np.stack([slab, slab + 1])]
            mean_y = edges.heights(segments.edge[segment_idx], x).mean(axis=0)
            order = np.argsort(composite_sort_key(slab, mean_y), kind="stable")
            segment_idx = segment_idx[order]
            slab = slab[order]
            edge_idx = segments.edge[segment_idx]
            total = np.cumsum(weights[edge_idx])
            total += (
                segments.below[segment_idx]
                - (total - weights[edge_idx])[run_start_indices(slab)]
            )
            yield _SlabEdges(edge_idx, slab, x[:, order], mean_y[order], total)


def _slab_boundaries(edges: Edges, segments: Stretches) -> np.ndarray:
    """Return the sorted (band, x) keys of all segment endpoints and intersections."""
    candidates = [*composite_sort_key(segments.band, segments.x)]
    x = segments.x
    for left, right in _iter_bbox_overlaps(
        segments.band, x, _min_max(*edges.heights(segments.edge, x))
    ):
        crossing_x = edges.crossings(
            *segments.edge[[left, right]], x[:, left].clip(*x[:, right])
        )
        candidates.append(
            composite_sort_key(segments.band[left], crossing_x)[~np.isnan(crossing_x)]
        )
    boundaries = np.concatenate(candidates)
    order = np.argsort(boundaries, kind="stable")
    boundaries = boundaries[order]
    is_endpoint = order < x.size
    is_close = np.abs(np.diff(boundaries, prepend=-1)) <= _X_TOLERANCE
    boundaries = boundaries[
        is_endpoint | ~(is_close | np.roll(is_close & is_endpoint, -1))
    ]
    return boundaries[np.diff(boundaries, prepend=-1) != 0]


def _iter_bbox_overlaps(
    group: np.ndarray, x: np.ndarray, y: np.ndarray, side: np.ndarray | None = None
) -> PairBatches:
    for left, right in overlapping_spans(group, x, side):
        overlaps_y = (y[0, left] <= y[1, right]) & (y[0, right] <= y[1, left])
        yield left[overlaps_y], right[overlaps_y]


def _find_region_boundaries(
    slab_edges: _SlabEdges, edges: Edges, weights: np.ndarray, num_layers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of slab edges bounding the intersection, and a lower-boundary mask."""

    def is_inside(packed_winding: np.ndarray) -> np.ndarray:
        shifts = _BITS_PER_LAYER * np.arange(num_layers)
        top_bit = 1 << _BITS_PER_LAYER - 1
        top_bits, bias = ((value << shifts).sum() for value in (top_bit, top_bit - 1))
        return (packed_winding + bias) & top_bits == top_bits

    tolerance = edges.slack[slab_edges.edge]
    is_run_start = np.ones(len(slab_edges.edge), bool)
    is_distinct = np.diff(slab_edges.level) > np.minimum(tolerance[1:], tolerance[:-1])
    is_run_start[1:] = is_distinct | (np.diff(slab_edges.slab) != 0)
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.flatnonzero(np.roll(is_run_start, -1))
    is_inside_above = is_inside(slab_edges.total[run_ends])
    is_boundary = is_inside_above != is_inside(
        slab_edges.total[run_starts] - weights[slab_edges.edge[run_starts]]
    )
    return run_ends[is_boundary], is_inside_above[is_boundary]


def _trace_outlines(
    edges: Edges,
    y_bounds: np.ndarray,
    edge_idx: np.ndarray,
    x: np.ndarray,
    is_lower: np.ndarray,
) -> Rings:
    """Trace boundaries into polygons, snapping nearby vertices to the window's ``y_bounds``."""
    problem, y = edges.problem[edge_idx], edges.end_heights(edge_idx, x)
    min_y, max_y = y_bounds[:, problem]
    y = np.where(
        y < min_y + COORDINATE_TOLERANCE,
        min_y,
        np.where(y > max_y - COORDINATE_TOLERANCE, max_y, y),
    )
    is_vertex = (x == edges.start.real[edge_idx]) | (x == edges.end.real[edge_idx])
    error_bounds = np.where(is_vertex, 0, edges.slack[edge_idx])
    endpoints, error_bounds = (
        np.where(is_lower, pair, pair[::-1]) for pair in (x + 1j * y, error_bounds)
    )
    return as_polygons(
        trace_borders(problem, edge_idx, endpoints, error_bounds, y_bounds.shape[1])
    )


def as_polygons(rings: Rings) -> Rings:
    """Reorder non-crossing rings so that each shell is followed by its holes."""
    areas = rings.ring_areas()
    if (areas > 0).all():
        return rings
    area_order = np.lexsort((-areas, rings.owner))
    shell_idx = area_order[run_start_indices(rings.owner)]
    shell_counts, hole_counts = (
        np.bincount(rings.owner, mask, rings.count) for mask in (areas > 0, areas < 0)
    )
    ambiguous = np.flatnonzero(((shell_counts > 1) & (hole_counts > 0))[rings.owner])
    if len(ambiguous):
        is_shell = areas[ambiguous] > 0
        signatures = _enclosing_shell_signatures(rings.take_rings(ambiguous), is_shell)
        shell_by_signature = dict(
            zip(
                signatures[is_shell].tolist(), ambiguous[is_shell].tolist(), strict=True
            )
        )
        matched_shells = np.array(
            list(
                map(
                    shell_by_signature.get,
                    signatures.tolist(),
                    shell_idx[ambiguous].tolist(),
                )
            )
        )
        shell_idx[ambiguous] = matched_shells
    shell_idx[areas > 0] = np.flatnonzero(areas > 0)
    return rings.take_rings(np.lexsort((areas < 0, shell_idx)))


def _enclosing_shell_signatures(rings: Rings, is_shell: np.ndarray) -> np.ndarray:
    """Return a signature per ring: the summed random weights of the shells enclosing its region.

    A hole shares its signature with its own shell and with no other.
    """
    edges = Edges.of([rings])
    ring_ids = np.repeat(np.arange(len(is_shell)), rings.sizes)
    shell_weights = (
        np.random.default_rng(0).integers(1, 1 << 62, len(is_shell)) * is_shell
    )
    span = _min_max(edges.start.real, edges.end.real)
    signatures = np.zeros_like(shell_weights)
    max_width = np.zeros(len(shell_weights))
    for slab_edges in _iter_slab_edges(
        edges, span, edges.heading * shell_weights[ring_ids]
    ):
        edge_rings = ring_ids[slab_edges.edge]
        width = (slab_edges.x[1] - slab_edges.x[0]) * edges.heading[slab_edges.edge]
        np.maximum.at(max_width, edge_rings, width)
        is_widest = width == max_width[edge_rings]
        signatures[edge_rings[is_widest]] = slab_edges.total[is_widest]
    return signatures


def intersection_area(first: Rings, second: Rings, windows: np.ndarray) -> np.ndarray:
    """Compute :func:`intersect_layers` areas for two valid shapes, without self-intersection tests.

    A shape is the signed sum of the trapezoids under its edges, so the intersection is the signed
    sum, over edge pairs, of the area under both. This is faster when one shape has few edges.
    """
    edges, span = _edges_within([first, second], windows, 1j * windows[:, 1])
    edges = edges[span[0] < span[1]]
    span = span[:, span[0] < span[1]]
    sign = edges.heading
    width, height = (windows[:, 2:] - windows[:, :2]).T
    areas = np.zeros(len(windows))
    for edge_a, edge_b in overlapping_spans(edges.problem, span, edges.layer):
        x = span[:, edge_a].clip(*span[:, edge_b])
        problem = edges.problem[edge_a]
        y_a, y_b = edges.heights(edge_a, x), edges.heights(edge_b, x)
        dy, min_y = y_a - y_b, np.minimum(y_a, y_b)
        crossing_t = np.divide(
            dy[0], dy[0] - dy[1], np.zeros(len(edge_a)), where=dy[0] * dy[1] < 0
        )
        crossing_y = np.minimum(
            *(y[0] + crossing_t * (y[1] - y[0]) for y in (y_a, y_b))
        )
        left_height, right_height = _mean_height_above(
            min_y, crossing_y, 0
        ) - _mean_height_above(min_y, crossing_y, height[problem])
        area_under_both = (x[1] - x[0]) * (
            crossing_t * left_height + (1 - crossing_t) * right_height
        )
        areas += np.bincount(
            problem, sign[edge_a] * sign[edge_b] * area_under_both, len(windows)
        )
    return np.where(areas > _CANCELLATION_TOLERANCE * width * height, areas, 0)


def _mean_height_above(
    start: np.ndarray, end: np.ndarray, level: np.ndarray | int
) -> np.ndarray:
    """Return the mean of ``max(y - level, 0)`` as y varies linearly from ``start`` to ``end``."""
    start, end = start - level, end - level
    above = np.maximum(start, 0) + np.maximum(end, 0)
    extent = np.abs(start) + np.abs(end)
    return above * np.divide(above, 2 * extent, np.zeros_like(above), where=extent > 0)


def union_by_group(
    shapes: Rings, group: np.ndarray, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, Rings]]:
    """Yield each group's union in its window as (groups, rings). ``group`` must be ascending."""
    while len(group):
        is_chunk_start = (
            np.arange(len(group)) - np.searchsorted(group, group)
        ) % UNION_FAN_IN == 0
        chunk_ids = np.cumsum(is_chunk_start) - 1
        group = group[is_chunk_start]
        chunks = replace(shapes, owner=chunk_ids[shapes.owner], count=len(group))
        shapes = intersect_layers([chunks], windows[group]).outlines
        is_complete = np.bincount(group)[group] == 1
        if is_complete.any():
            yield group[is_complete], shapes.take(np.flatnonzero(is_complete))
        shapes = shapes.take(np.flatnonzero(~is_complete))
        group = group[~is_complete]


def intersects(first: Rings, second: Rings, windows: np.ndarray) -> np.ndarray:
    """Return whether, in each window, the boundaries intersect or one shape contains the other."""
    edges = Edges.of([first, second])
    edges = edges[_edge_bbox_intersects(edges.start, edges.end, windows[edges.problem])]
    has_intersection = np.zeros(len(windows), bool)
    for left, right in _iter_candidate_edges(edges, has_intersection):
        has_intersection[
            left.problem[_straddles(left, right) & _straddles(right, left)]
        ] = True

    # If the boundaries do not intersect, one point-in-polygon test per ring decides containment.
    for inner, outer in ((first, second), (second, first)):
        owner = inner.point_owner()
        candidates = np.flatnonzero(
            ~has_intersection[owner]
            & _edge_bbox_intersects(inner.points, inner.points, windows[owner])
        )
        ring_ids = np.searchsorted(inner.starts(), candidates, side="right")
        sample_idx = candidates[np.diff(ring_ids, prepend=0) != 0]
        for batch in batch_slices(outer.points_per_shape()[owner[sample_idx]]):
            problem = owner[sample_idx[batch]]
            points = inner.points[sample_idx[batch]]
            has_intersection[problem[contains(outer.take(problem), points)]] = True
    return has_intersection


def _iter_candidate_edges(
    edges: Edges, is_resolved: np.ndarray
) -> Iterator[tuple[Edges, Edges]]:
    """Yield cross-layer edge pairs whose bounding boxes overlap, including all that intersect."""
    edge_counts = np.bincount(
        2 * edges.problem + edges.layer, minlength=2 * len(is_resolved)
    )
    is_complex = (np.minimum(edge_counts[::2], edge_counts[1::2]) > FEW_EDGES)[
        edges.problem
    ]
    simple_edges = edges[~is_complex]
    complex_edges = edges[is_complex]
    for left, right in _iter_bbox_overlaps(
        simple_edges.problem, *_edge_spans(simple_edges), simple_edges.layer
    ):
        yield simple_edges[left], simple_edges[right]
    for pair in find_candidate_edge_pairs(complex_edges, is_resolved):
        left, right = (complex_edges[edge_idx] for edge_idx in pair)
        (min_x, max_x), (min_y, max_y) = _edge_spans(right)
        overlaps = _edge_bbox_intersects(
            left.start, left.end, np.column_stack([min_x, min_y, max_x, max_y])
        )
        yield left[overlaps], right[overlaps]


def _edge_spans(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    return _min_max(edges.start.real, edges.end.real), _min_max(
        edges.start.imag, edges.end.imag
    )


def contains(shapes: Rings, points: np.ndarray) -> np.ndarray:
    """Return whether each shape contains its point. Points on the boundary count as inside."""
    owner = shapes.point_owner()
    start = shapes.points - points[owner]
    end = start[shapes.following()]
    candidates = np.flatnonzero(start.imag * end.imag <= 0)
    owner = owner[candidates]
    start = start[candidates]
    end = end[candidates]
    orientation = cross(start, end)
    crosses_up = (start.imag <= 0) & (end.imag > 0) & (orientation > 0)
    crosses_down = (start.imag > 0) & (end.imag <= 0) & (orientation < 0)
    is_inside = (
        np.bincount(owner, crosses_up.astype(int) - crosses_down, shapes.count) > 0
    )
    is_inside[owner[(orientation == 0) & (start.real * end.real <= 0)]] = True
    return is_inside


def _min_max(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.stack([np.minimum(one, other), np.maximum(one, other)])


def _edge_bbox_intersects(
    start: np.ndarray, end: np.ndarray, boxes: np.ndarray
) -> np.ndarray:
    """Return whether each edge's bounding box overlaps or touches the corresponding box."""
    (left, right), (bottom, top) = _min_max(start.real, end.real), _min_max(
        start.imag, end.imag
    )
    min_x, min_y, max_x, max_y = boxes.T
    return (right >= min_x) & (top >= min_y) & (left <= max_x) & (bottom <= max_y)


def _straddles(edges: Edges, lines: Edges) -> np.ndarray:
    """Return whether each edge crosses or touches the corresponding infinite line."""
    direction = lines.end - lines.start
    return (
        cross(direction, edges.start - lines.start)
        * cross(direction, edges.end - lines.start)
        <= 0
    )
