"""Geometric measurements of multipolygon shapes.

A shape is an array of polygons. Each polygon is an array of closed rings (its shell, then its
holes), and each ring is an array of vertices. Rings may have either winding order.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.arithmetic import array_sum
from tallyward.functions.names import ColumnOrName, as_column

SHAPE_TYPE = "array<array<array<struct<x:double,y:double>>>>"
BOUNDS = ("min_x", "min_y", "max_x", "max_y")


def vertices(shape: ColumnOrName) -> Column:
    """Flatten a shape into an array of vertices, including closing and duplicate vertices."""
    return F.flatten(F.flatten(as_column(shape)))


def map_vertices(shape: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to each vertex, preserving the polygon and ring structure."""
    return F.transform(
        shape, lambda rings: F.transform(rings, lambda ring: F.transform(ring, fn))
    )


def vertex_count(shape: ColumnOrName) -> Column:
    """Return the number of stored vertices, or null for a null shape."""
    return F.array_size(vertices(shape))


def has_shape(shape: ColumnOrName) -> Column:
    """Check whether a shape is non-null and non-empty. Never returns null."""
    # Short-circuit on the first ring, which avoids copying the vertices for nearly all shapes.
    first_ring = F.get(F.get(as_column(shape), 0), 0)
    return ((F.array_size(first_ring) > 0) | (vertex_count(shape) > 0)).eqNullSafe(True)


def bounds(shape: ColumnOrName) -> dict[str, Column]:
    """Return the bounding box coordinates, keyed by the names in ``BOUNDS``."""
    points = vertices(shape)
    return {
        "min_x": F.array_min(points["x"]),
        "min_y": F.array_min(points["y"]),
        "max_x": F.array_max(points["x"]),
        "max_y": F.array_max(points["y"]),
    }


def planar_area(shape: ColumnOrName) -> Column:
    """Return the area of all shells minus their holes, in squared coordinate units."""

    def signed_ring_area(ring: Column, index: Column) -> Column:
        return F.when(index == 0, 1.0).otherwise(-1.0) * ring_area(ring)

    def polygon_area(rings: Column) -> Column:
        return F.greatest(array_sum(F.transform(rings, signed_ring_area)), F.lit(0.0))

    return array_sum(F.transform(as_column(shape), polygon_area))


def ring_length(ring: Column) -> Column:
    """Return the perimeter of a closed ring."""
    return _sum_over_edges(ring, F.hypot)


def sum_squared_edge_lengths(shape: ColumnOrName) -> Column:
    """Sum the squared edge lengths. The result is large for shapes with long spikes."""

    def sum_ring(ring: Column) -> Column:
        return _sum_over_edges(ring, lambda dx, dy: F.pow(dx, 2) + F.pow(dy, 2))

    return array_sum(F.transform(F.flatten(as_column(shape)), sum_ring))


def _sum_over_edges(
    ring: Column, measure: Callable[[Column, Column], Column]
) -> Column:
    def measure_edge(end: Column, index: Column) -> Column:
        start = ring[F.greatest(index - 1, F.lit(0))]
        return measure(end["x"] - start["x"], end["y"] - start["y"])

    return array_sum(F.transform(ring, measure_edge))


def ring_area(ring: Column) -> Column:
    """Return the area of a closed ring, using the trapezoid form of the shoelace formula."""

    # Measure y from the first vertex to preserve precision for small shapes far from the origin.
    def shoelace_term(end: Column, index: Column) -> Column:
        start = ring[F.greatest(index - 1, F.lit(0))]
        base_y = ring[0]["y"]
        return (end["x"] - start["x"]) * ((end["y"] - base_y) + (start["y"] - base_y))

    return F.abs(array_sum(F.transform(ring, shoelace_term))) / 2
