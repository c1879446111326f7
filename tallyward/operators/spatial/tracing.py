"""Assembly of unordered boundary edges into rings. Every edge has its region on its left."""

import numpy as np

from tallyward.operators.spatial.bands import COORDINATE_TOLERANCE
from tallyward.operators.spatial.pairing import composite_sort_key, run_start_indices
from tallyward.operators.spatial.rings import Rings


def trace_borders(
    owner: np.ndarray,
    source_edge: np.ndarray,
    endpoints: np.ndarray,
    error_bounds: np.ndarray,
    num_regions: int,
) -> Rings:
    """Build each region's rings from its boundary segments, inferring the vertical ones.

    ``endpoints`` has a row of start points and a row of end points. Endpoints that differ only by
    rounding are snapped to the one with the smallest error bound. Segments split from the same
    ``source_edge`` are merged again, unless another segment touches them at the split point.
    """
    tail, head = node_ids = _assign_node_ids(owner, endpoints, COORDINATE_TOLERANCE)
    num_nodes = node_ids.max(initial=-1) + 1
    min_error = np.full(num_nodes, np.inf)
    points = np.zeros(num_nodes, complex)
    node_owners = np.zeros(num_nodes, int)
    np.minimum.at(min_error, node_ids.ravel(), error_bounds.ravel())
    has_min_error = error_bounds == min_error[node_ids]
    points[node_ids[has_min_error]], node_owners[node_ids] = (
        endpoints[has_min_error],
        owner,
    )

    # In-degree and out-degree must balance at each x, so add vertical edges to close the gaps.
    in_degree = np.bincount(head, minlength=num_nodes)
    out_degree = np.bincount(tail, minlength=num_nodes)
    upward_flow = np.cumsum(in_degree - out_degree)
    lower_nodes = np.repeat(np.arange(num_nodes), np.abs(upward_flow))
    vertical_edges = lower_nodes + np.stack(
        [upward_flow[lower_nodes] < 0, upward_flow[lower_nodes] > 0]
    )

    is_pass_through = (in_degree == 1) & (out_degree == 1) & (upward_flow == 0)
    order = np.lexsort((np.where(tail < head, tail, -tail), source_edge))
    tail = tail[order]
    head = head[order]
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (
        (np.diff(source_edge[order]) != 0)
        | (tail[1:] != head[:-1])
        | ~is_pass_through[tail[1:]]
    )
    merged_edges = np.stack([tail[is_run_start], head[np.roll(is_run_start, -1)]])
    return _build_rings(
        points, node_owners, *np.hstack([merged_edges, vertical_edges]), num_regions
    )


def trace_edges(owner: np.ndarray, endpoints: np.ndarray, num_regions: int) -> Rings:
    """Build each region's rings from all of its edges, whose ``endpoints`` must match exactly."""
    node_ids = _assign_node_ids(owner, endpoints, 0)
    points, node_owners = (
        np.zeros(node_ids.max(initial=-1) + 1, dtype) for dtype in (complex, int)
    )
    points[node_ids], node_owners[node_ids] = endpoints, owner
    return _build_rings(points, node_owners, *node_ids, num_regions)


def _assign_node_ids(
    owner: np.ndarray, endpoints: np.ndarray, tolerance: float
) -> np.ndarray:
    """Assign node IDs in (owner, x, y) order, merging endpoints at equal x and nearly equal y."""
    sort_keys = composite_sort_key(owner, endpoints.real).ravel()
    y = endpoints.imag.ravel()
    order = np.argsort(y)
    order = order[np.argsort(sort_keys[order], kind="stable")]
    is_new_node = (np.diff(sort_keys[order], prepend=-1) != 0) | (
        np.diff(y[order], prepend=0) > tolerance
    )
    node_ids = np.empty_like(order)
    node_ids[order] = np.cumsum(is_new_node) - 1
    return node_ids.reshape(endpoints.shape)


def _build_rings(
    points: np.ndarray,
    node_owners: np.ndarray,
    tail: np.ndarray,
    head: np.ndarray,
    num_regions: int,
) -> Rings:
    """Link directed edges into simple rings, dropping slivers caused by rounding.

    Taking the leftmost turn at every node separates regions that touch only at a point. If that
    walk visits a node twice, taking the rightmost turn instead separates the shell from its holes.
    """
    order = np.argsort(tail, kind="stable")
    tail, head = tail[order], head[order]
    angles = np.angle([points[head] - points[tail], points[tail] - points[head]])
    cycle_ids, distances = _find_cycles(_next_edges(tail, head, angles, leftmost=True))
    if (np.diff(tail) == 0).any():
        cycle_offsets = cycle_ids * len(points)
        cycle_ids, distances = _find_cycles(
            _next_edges(
                cycle_offsets + tail, cycle_offsets + head, angles, leftmost=False
            )
        )
    sizes = np.bincount(cycle_ids)
    vertices = np.empty(len(tail), complex)
    vertices[(np.cumsum(sizes) - sizes)[cycle_ids] + -distances % sizes[cycle_ids]] = (
        points[tail]
    )
    rings = Rings(
        vertices,
        sizes[sizes > 0],
        node_owners[tail[np.flatnonzero(sizes)]],
        num_regions,
    )
    has_area = np.abs(rings.ring_areas()) > COORDINATE_TOLERANCE * rings.ring_lengths()
    return rings if has_area.all() else rings.take_rings(np.flatnonzero(has_area))


def _next_edges(
    tail: np.ndarray, head: np.ndarray, angles: np.ndarray, leftmost: bool
) -> np.ndarray:
    """Return each edge's successor. Incoming and outgoing edges alternate around every node."""
    forward, backward = angles
    outgoing = np.argsort(composite_sort_key(tail, forward), kind="stable")
    incoming = np.argsort(composite_sort_key(head, backward), kind="stable")
    run_starts = run_start_indices(head[incoming])
    shift = (forward[outgoing[run_starts]] < backward[incoming[run_starts]]) - int(
        leftmost
    )
    offsets = (np.arange(len(run_starts)) - run_starts + shift) % np.bincount(
        run_starts
    )[run_starts]
    successors = np.empty_like(outgoing)
    successors[incoming] = outgoing[run_starts + offsets]
    return successors


def _find_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the lowest edge index in each edge's cycle and the distance to it by pointer jumping."""
    cycle_ids = np.arange(len(successors))
    distances = np.zeros_like(successors)
    stride = 1
    while (is_lower := cycle_ids[successors] < cycle_ids).any():
        distances = np.where(is_lower, distances[successors] + stride, distances)
        cycle_ids = np.minimum(cycle_ids, cycle_ids[successors])
        successors = successors[successors]
        stride = 2 * stride
    return cycle_ids, distances
