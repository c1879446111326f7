"""Nearest-neighbour search over a codebook, pruning candidates once per cell of a coarse grid.

Every entry has a minimum and a maximum distance to a cell's bounding box. An entry whose minimum
distance exceeds another entry's maximum is dominated: it cannot be nearest to any point in the
cell. The remaining entries are cached as the cell's *candidates*, and distances are computed only
to those. All arithmetic uses integers, so the result exactly matches a brute-force search.
"""

import numpy as np

from tallyward.llm.arrays import GOLDEN_GAMMA, mix64, run_starts

CACHE_BYTES = 2 << 20
# Smaller cells have fewer candidates but a lower cache hit rate.
_SPACINGS_PER_DIAGONAL = 1.25


class CellCache:
    """Searches a codebook, caching the candidates of recent cells in a fixed-size hash table."""

    def __init__(
        self, entries: np.ndarray, side: int | None = None, max_bytes: int = CACHE_BYTES
    ):
        num_entries, num_dims = entries.shape
        bitmask_bytes = -(-num_entries // 8)
        num_slots = max(1, max_bytes // (8 * num_dims + bitmask_bytes))
        self.entries = entries
        self.side = side or _estimate_cell_size(entries)
        self.cells_examined = self.distances_measured = 0
        self._cells = np.zeros((num_slots, num_dims), np.int64)
        # One bit per entry. Every cell has a candidate, so an all-zero bitmask marks an empty slot.
        self._rivals = np.zeros((num_slots, bitmask_bytes), np.uint8)
        self._factors = mix64(
            np.arange(1, num_dims + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and the squared distance to it.

        Ties are broken by the lowest index.
        """
        point_indices, entry_indices = np.nonzero(
            np.unpackbits(self._rivals_in(points // self.side), axis=1)
        )
        deltas = points[point_indices] - self.entries[entry_indices]
        distances = np.einsum("ij,ij->i", deltas, deltas)
        self.distances_measured += len(distances)
        min_distances = np.minimum.reduceat(
            distances, np.flatnonzero(run_starts(point_indices))
        )
        nearest_pairs = np.flatnonzero(distances == min_distances[point_indices])
        return (
            entry_indices[nearest_pairs[run_starts(point_indices[nearest_pairs])]],
            min_distances,
        )

    def _rivals_in(self, cells: np.ndarray) -> np.ndarray:
        """Return each cell's candidate bitmask. Cells that hash to one slot evict each other."""
        slots = mix64(cells.view(np.uint64) @ self._factors) % np.uint64(
            len(self._cells)
        )
        candidate_masks = self._rivals[slots]
        pending = np.arange(len(cells))
        while True:
            key_matches = (self._cells[slots[pending]] == cells[pending]).all(axis=1)
            pending = pending[~(key_matches & candidate_masks[pending].any(axis=1))]
            if not len(pending):
                return candidate_masks
            slots_to_fill, first_indices = np.unique(slots[pending], return_index=True)
            self._cells[slots_to_fill] = cells[pending[first_indices]]
            self._rivals[slots_to_fill] = self._undominated(self._cells[slots_to_fill])
            candidate_masks[pending] = self._rivals[slots[pending]]

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        self.cells_examined += len(cells)
        lower_deltas = cells[:, None] * self.side - self.entries
        upper_deltas = -lower_deltas - (self.side - 1)
        nearest_deltas = np.maximum(np.maximum(lower_deltas, upper_deltas), 0)
        farthest_deltas = np.minimum(lower_deltas, upper_deltas)
        min_distances, max_distances = (
            np.einsum("ijk,ijk->ij", deltas, deltas)
            for deltas in (nearest_deltas, farthest_deltas)
        )
        return np.packbits(
            min_distances <= max_distances.min(axis=1, keepdims=True), axis=1
        )


def _estimate_cell_size(entries: np.ndarray) -> int:
    """Estimate the cell side length from the median nearest-neighbour distance between entries."""
    unique_entries = np.unique(entries, axis=0).astype(float)
    if len(unique_entries) < 2:
        return max(1, int(np.abs(unique_entries).max()))
    squared_spacings = [
        np.partition(((unique_entries - entry) ** 2).mean(axis=1), 1)[1]
        for entry in unique_entries
    ]
    return max(1, int(_SPACINGS_PER_DIAGONAL * np.sqrt(np.median(squared_spacings))))
