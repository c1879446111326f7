"""Strip tree search for candidate edge intersections between two complex boundaries.

Consecutive edges are grouped into a hierarchy of chains. Each chain is bounded by a *strip*, an
oriented bounding box aligned with its edges, which stays tight even around long diagonal spikes
(after Ballard 1981). The search descends into two chains only if their strips intersect, which
avoids testing every pair of edges with overlapping spans.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyward.operators.spatial.bands import Edges
from tallyward.operators.spatial.pairing import (
    PairBatches,
    run_start_indices,
    batch_slices,
)
from tallyward.operators.spatial.rings import expand_ranges

LINKS_PER_CHAIN = 4

# Strip padding relative to coordinate magnitude, so that rounding never hides an intersection.
_MARGIN = 1e-13


@dataclass(frozen=True)
class _Strips:
    """One level of the strip tree. Each node has ``links`` children, starting at ``first``."""

    problem: np.ndarray
    first: np.ndarray
    links: np.ndarray
    centre: np.ndarray
    direction: np.ndarray
    half_length: np.ndarray
    half_width: np.ndarray

    def reach(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return whether the strips overlap on both axes of ``one`` (separating axis test)."""
        rotation = self.direction[one].conj()
        offset = (self.centre[other] - self.centre[one]) * rotation
        relative_dir = self.direction[other] * rotation
        cos = np.abs(relative_dir.real)
        sin = np.abs(relative_dir.imag)
        half_length = self.half_length[other]
        half_width = self.half_width[other]
        overlaps_lengthwise = (
            np.abs(offset.real)
            <= self.half_length[one] + half_length * cos + half_width * sin
        )
        return overlaps_lengthwise & (
            np.abs(offset.imag)
            <= self.half_width[one] + half_length * sin + half_width * cos
        )


def find_candidate_edge_pairs(edges: Edges, is_resolved: np.ndarray) -> PairBatches:
    """Yield candidate (layer 0, layer 1) edge pairs per problem, including all that intersect.

    Every problem must have edges in both layers. The caller can stop the search for a problem
    early by flagging it in ``is_resolved``.
    """
    if not len(edges.problem):
        return
    group = edges.layer * len(is_resolved) + edges.problem
    positions = np.arange(len(group)) - run_start_indices(group)
    chain_starts = np.arange(len(group))
    levels = [_build_strips(edges, chain_starts, chain_starts)]
    while positions[chain_starts].any():
        first_child = np.flatnonzero(
            positions[chain_starts] % LINKS_PER_CHAIN ** len(levels) == 0
        )
        levels.append(_build_strips(edges, chain_starts, first_child))
        chain_starts = chain_starts[first_child]
    yield from _traverse_strip_tree(
        levels, *np.split(np.arange(len(chain_starts)), 2), is_resolved
    )


def _build_strips(edges: Edges, child_starts: np.ndarray, first: np.ndarray) -> _Strips:
    """Build one tree level from each child's starting edge and each node's ``first`` child."""
    chain_starts = child_starts[first]
    chain_ids = np.repeat(
        np.arange(len(chain_starts)), np.diff(chain_starts, append=len(edges.problem))
    )
    # Squaring makes opposite directions equivalent and gives longer edges more weight.
    direction = np.exp(
        0.5j * np.angle(np.add.reduceat((edges.end - edges.start) ** 2, chain_starts))
    )
    origin = edges.start[chain_starts]
    endpoints = (
        np.stack([edges.start, edges.end]) - origin[chain_ids]
    ) * direction.conj()[chain_ids]
    rotated_coords = np.stack([endpoints.real, endpoints.imag])
    mins = np.minimum.reduceat(rotated_coords.min(axis=1), chain_starts, axis=1)
    maxs = np.maximum.reduceat(rotated_coords.max(axis=1), chain_starts, axis=1)
    midpoint = (maxs + mins) / 2
    half_extents = (maxs - mins) / 2
    half_extents += _MARGIN * (np.abs(origin) + half_extents.sum(axis=0))
    centre = origin + (midpoint[0] + 1j * midpoint[1]) * direction
    child_counts = np.diff(first, append=len(child_starts))
    return _Strips(
        edges.problem[chain_starts],
        first,
        child_counts,
        centre,
        direction,
        *half_extents
    )


def _traverse_strip_tree(
    levels: Sequence[_Strips],
    one: np.ndarray,
    other: np.ndarray,
    is_resolved: np.ndarray,
) -> PairBatches:
    *lower_levels, strips = levels
    overlaps = strips.reach(one, other) & strips.reach(other, one)
    one, other = one[overlaps], other[overlaps]
    if not lower_levels:
        yield one, other
        return
    pair_counts = strips.links[one] * strips.links[other]
    for batch in batch_slices(pair_counts):
        active_counts = np.where(
            is_resolved[strips.problem[one[batch]]], 0, pair_counts[batch]
        )
        pair_ids, positions = expand_ranges(np.zeros_like(active_counts), active_counts)
        left_nodes = one[batch][pair_ids]
        right_nodes = other[batch][pair_ids]
        left_offsets, right_offsets = np.divmod(positions, strips.links[right_nodes])
        child_pairs = (
            strips.first[left_nodes] + left_offsets,
            strips.first[right_nodes] + right_offsets,
        )
        yield from _traverse_strip_tree(lower_levels, *child_pairs, is_resolved)
