"""Flat array representation of the polygon rings in an Arrow batch, for vectorized processing.

Points are complex numbers x + iy. Bounding boxes are rows of (min_x, min_y, max_x, max_y).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_POINT_BYTES = np.dtype(np.complex128).itemsize


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their individual indices, returned as (range ID, index) arrays."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - (np.cumsum(lengths) - lengths))[range_ids],
    )


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _list_lengths(list_array: pa.Array) -> np.ndarray:
    return list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Rings:
    """The rings of ``count`` shapes, sorted by ``owner`` (shape index), without closing points.

    Shells are counterclockwise and holes clockwise. A point is therefore inside a shape when its
    winding number is positive, and combining the rings of several shapes represents their union.
    """

    points: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray
    count: int

    @classmethod
    def from_shapes(cls, shapes: pa.Array) -> "Rings":
        """Build from a ``geom`` column, whose rings are closed and may have either orientation."""
        polygons = shapes.flatten()
        x, y = (axis.to_numpy() for axis in polygons.flatten().flatten().flatten())
        polygon_ids, ring_positions = expand_ranges(
            np.zeros(len(polygons), int), _list_lengths(polygons)
        )
        owner = np.repeat(np.arange(len(shapes)), _list_lengths(shapes))[polygon_ids]
        sizes = _list_lengths(polygons.flatten())
        is_nonempty = sizes > 0
        rings = cls(
            x + 1j * y, sizes[is_nonempty], owner[is_nonempty], len(shapes)
        ).without_repeats()
        is_reversed = (rings.ring_areas() > 0) != (ring_positions[is_nonempty] == 0)
        ring_ids, point_idx = expand_ranges(rings.starts(), rings.sizes)
        reversed_idx = (2 * rings.starts() + rings.sizes - 1)[ring_ids] - point_idx
        points = rings.points[np.where(is_reversed[ring_ids], reversed_idx, point_idx)]
        return cls(points, rings.sizes, rings.owner, rings.count)

    @classmethod
    def from_boxes(cls, boxes: np.ndarray) -> "Rings":
        corners = boxes[:, [0, 2, 2, 0]] + 1j * boxes[:, [1, 1, 3, 3]]
        return cls(
            corners.ravel(), np.full(len(boxes), 4), np.arange(len(boxes)), len(boxes)
        )

    def to_shapes(self) -> pa.Array:
        """Convert to a ``geom`` column. Each shell must be followed by its holes."""
        ring_ids, positions = expand_ranges(
            np.zeros(len(self.sizes), int), self.sizes + 1
        )
        closed = self.points[self.starts()[ring_ids] + positions % self.sizes[ring_ids]]
        nested = pa.StructArray.from_arrays(
            [closed.real.copy(), closed.imag.copy()], ["x", "y"]
        )
        shells = np.flatnonzero(
            (self.ring_areas() > 0) | (np.diff(self.owner, prepend=-1) != 0)
        )
        rings_per_polygon = np.diff(shells, append=len(self.sizes))
        polygons_per_shape = np.bincount(self.owner[shells], minlength=self.count)
        for lengths in (self.sizes + 1, rings_per_polygon, polygons_per_shape):
            nested = pa.ListArray.from_arrays(_offsets(lengths), nested)
        return nested

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Rings":
        """Deserialize the output of :meth:`pack`."""
        rings = packed.flatten().cast(pa.large_binary())
        _, offsets_buffer, data = rings.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[rings.offset :][
            : len(rings) + 1
        ]
        points = np.frombuffer(data[offsets[0] : offsets[-1]], np.complex128)
        owner = np.repeat(np.arange(len(packed)), _list_lengths(packed))
        return cls(points, np.diff(offsets) // _POINT_BYTES, owner, len(packed))

    def pack(self) -> pa.Array:
        """Serialize to an ``array<binary>`` column, which avoids per-point overhead in Spark."""
        offsets = pa.py_buffer(_offsets(self.sizes * _POINT_BYTES))
        data = pa.py_buffer(self.points)
        rings = pa.Array.from_buffers(
            pa.binary(), len(self.sizes), [None, offsets, data]
        )
        return pa.ListArray.from_arrays(_offsets(self.rings_per_shape()), rings)

    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def point_owner(self) -> np.ndarray:
        return np.repeat(self.owner, self.sizes)

    def rings_per_shape(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.count)

    def points_per_shape(self) -> np.ndarray:
        return np.bincount(self.owner, self.sizes, self.count).astype(np.int64)

    def following(self) -> np.ndarray:
        """Return the index of each point's successor on its ring."""
        next_idx = np.arange(1, len(self.points) + 1)
        next_idx[np.cumsum(self.sizes) - 1] = self.starts()
        return next_idx

    def ring_areas(self) -> np.ndarray:
        """Return the signed area of each ring, which is negative for clockwise rings."""
        ring_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        local_points = self.points - self.points[self.starts()][ring_ids]
        return (
            np.bincount(
                ring_ids,
                cross(local_points, local_points[self.following()]),
                len(self.sizes),
            )
            / 2
        )

    def ring_lengths(self) -> np.ndarray:
        return np.add.reduceat(
            np.abs(self.points[self.following()] - self.points), self.starts()
        )

    def boxes(self) -> np.ndarray:
        """Return each shape's bounding box. Empty shapes get an inverted box (min > max)."""
        coords = np.column_stack([self.points.real, self.points.imag])
        mins = np.full((self.count, 2), np.inf)
        maxs = np.full((self.count, 2), -np.inf)
        np.minimum.at(mins, self.owner, np.minimum.reduceat(coords, self.starts()))
        np.maximum.at(maxs, self.owner, np.maximum.reduceat(coords, self.starts()))
        return np.hstack([mins, maxs])

    def take(self, shape_idx: np.ndarray) -> "Rings":
        """Select shapes by index. Indices may repeat."""
        lengths = self.rings_per_shape()
        owner, ring_idx = expand_ranges(
            (np.cumsum(lengths) - lengths)[shape_idx], lengths[shape_idx]
        )
        _, point_idx = expand_ranges(self.starts()[ring_idx], self.sizes[ring_idx])
        return Rings(
            self.points[point_idx], self.sizes[ring_idx], owner, len(shape_idx)
        )

    def take_rings(self, ring_idx: np.ndarray) -> "Rings":
        """Select rings by index, preserving shape indices. The rings must be sorted by owner."""
        _, point_idx = expand_ranges(self.starts()[ring_idx], self.sizes[ring_idx])
        return Rings(
            self.points[point_idx],
            self.sizes[ring_idx],
            self.owner[ring_idx],
            self.count,
        )

    def without_repeats(self) -> "Rings":
        """Remove consecutive duplicate points, keeping at least one point per ring."""
        keep_mask = self.points != self.points[self.following()]
        starts = self.starts()
        keep_mask[starts[~np.logical_or.reduceat(keep_mask, starts)]] = True
        return self._keep(keep_mask)

    def thin(self, is_outside: np.ndarray) -> "Rings":
        """Simplify each run of points outside a half-plane to its two endpoints.

        Edges and shape interiors are unchanged within the half-plane and on its boundary. Unlike
        clipping, this creates no new points, so it introduces no rounding error.
        """
        next_idx = self.following()
        is_prev_outside = np.empty_like(is_outside)
        is_prev_outside[next_idx] = is_outside
        return self._keep(~(is_outside & is_prev_outside & is_outside[next_idx]))

    def thin_to(self, boxes: np.ndarray) -> "Rings":
        """Apply :meth:`thin` to each shape along all four sides of its box."""
        rings = self
        for side, axis in enumerate((np.real, np.imag, np.real, np.imag)):
            coords = axis(rings.points)
            bounds = np.repeat(boxes[rings.owner, side], rings.sizes)
            rings = rings.thin(coords < bounds if side < 2 else coords > bounds)
        return rings

    def _keep(self, mask: np.ndarray) -> "Rings":
        sizes = np.add.reduceat(mask, self.starts(), dtype=np.int64)
        return Rings(
            self.points[mask], sizes[sizes > 0], self.owner[sizes > 0], self.count
        )


def cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the 2D cross product, which is positive when ``v`` points to the left of ``u``."""
    return u.real * v.imag - u.imag * v.real


def bisect_into_tiles(
    rings: Rings, min_tile: np.ndarray, max_tile: np.ndarray, size: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, Rings]]:
    """Split each shape over its inclusive tile range, yielding (shape, tile, rings) batches.

    Repeated bisection visits each point about once per level instead of once per tile.
    """
    shape_ids = np.arange(rings.count)
    while len(shape_ids):
        is_nonempty = (rings.rings_per_shape() > 0) & (min_tile <= max_tile).all(axis=1)
        is_single_tile = (min_tile == max_tile).all(axis=1)
        done_idx = np.flatnonzero(is_nonempty & is_single_tile)
        if len(done_idx):
            yield shape_ids[done_idx], min_tile[done_idx], rings.take(done_idx)
        parents = np.repeat(np.flatnonzero(is_nonempty & ~is_single_tile), 2)
        shape_ids = shape_ids[parents]
        min_tile = min_tile[parents]
        max_tile = max_tile[parents]
        rings = rings.take(parents)
        row = np.arange(len(parents))
        axis = (max_tile - min_tile).argmax(axis=1)
        is_upper = row % 2 == 1
        mid_tile = (min_tile[row, axis] + max_tile[row, axis] + 1) // 2
        min_tile[row, axis] = np.where(is_upper, mid_tile, min_tile[row, axis])
        max_tile[row, axis] = np.where(is_upper, max_tile[row, axis], mid_tile - 1)
        owner = rings.point_owner()
        coords = np.where(axis[owner] == 0, rings.points.real, rings.points.imag)
        split_coords = (mid_tile * size[shape_ids])[owner]
        rings = rings.thin(
            np.where(is_upper[owner], coords < split_coords, coords > split_coords)
        )
