"""Test shapes and slow, exact reference geometry in rational arithmetic to verify the fast code.

A shape is a list of polygons, each a list of closed rings of (x, y) pairs.
"""

import math
import random
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, pairwise, product

Shape = list[list[list[tuple[float, float]]]]


def box(min_x: float, min_y: float, max_x: float, max_y: float) -> Shape:
    return [
        [
            [
                (min_x, min_y),
                (max_x, min_y),
                (max_x, max_y),
                (min_x, max_y),
                (min_x, min_y),
            ]
        ]
    ]


def with_hole(shell: Shape, hole: Shape) -> Shape:
    return [[shell[0][0], hole[0][0]]]


def random_shape(rng: random.Random, spread: int = 6, scale: int = 1) -> Shape:
    """Generate a concave shape on a coarse grid, so shared vertices and collinear edges are common."""
    x = rng.randint(-spread, spread)
    y = rng.randint(-spread, spread)
    directions = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]

    def random_ring(min_radius: int, max_radius: int) -> list[tuple[float, float]]:
        radii = [scale * rng.randint(min_radius, max_radius) for _ in directions]
        points = [
            (x + dx * radius, y + dy * radius)
            for (dx, dy), radius in zip(directions, radii)
        ]
        points = points[:: rng.choice([1, -1])]
        return points + [points[0]] * rng.choice([1, 2])

    kind = rng.choice(["plain", "holed", "exclave", "box"])
    if kind == "holed":
        return [[random_ring(4, 6), random_ring(1, 3)]]
    if kind == "exclave":
        return [[random_ring(1, 3)], *box(x + 4 * scale, y, x + 5 * scale, y + scale)]
    return (
        [[random_ring(1, 4)]]
        if kind == "plain"
        else box(x, y, x + scale * rng.randint(1, 4), y + scale)
    )


def as_geom(shape: Shape | None) -> list | None:
    """Convert a shape to a ``geom`` column value."""
    if shape is None:
        return None
    return [
        [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]
        for rings in shape
    ]


def from_geom(geom: list) -> Shape:
    return [
        [[(point["x"], point["y"]) for point in ring] for ring in rings]
        for rings in geom
    ]


def _edges(shape: Shape) -> list:
    rings = [
        [(Fraction(x), Fraction(y)) for x, y in ring]
        for rings in shape
        for ring in rings
    ]
    return [edge for ring in rings for edge in pairwise(ring)]


def _cross_product(a, b, c) -> Fraction:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _edge_crossings_at_x(edges: list, x: Fraction) -> list[Fraction]:
    return [
        a[1] + (x - a[0]) * (b[1] - a[1]) / (b[0] - a[0])
        for a, b in edges
        if (a[0] <= x) != (b[0] <= x)
    ]


def exact_area(*layers: Sequence[Shape]) -> float:
    """Return the intersection area of the layers, treating each as the union of its shapes."""
    outlines = [[_edges(shape) for shape in layer] for layer in layers]
    edges = [edge for layer in outlines for outline in layer for edge in outline]
    x_breakpoints = {a[0] for a, _ in edges}
    for (a, b), (c, d) in combinations(edges, 2):
        if max(a[0], b[0]) > min(c[0], d[0]) and max(c[0], d[0]) > min(a[0], b[0]):
            cross_a = _cross_product(c, d, a)
            cross_b = _cross_product(c, d, b)
            if (
                cross_a * cross_b < 0
                and _cross_product(a, b, c) * _cross_product(a, b, d) < 0
            ):
                x_breakpoints.add(a[0] + (b[0] - a[0]) * cross_a / (cross_a - cross_b))
    area = Fraction(0)
    for left, right in pairwise(sorted(x_breakpoints)):
        crossings = [
            [_edge_crossings_at_x(outline, (left + right) / 2) for outline in layer]
            for layer in outlines
        ]
        for low, high in pairwise(
            sorted({y for layer in crossings for ys in layer for y in ys})
        ):
            if all(
                any(sum(y <= low for y in ys) % 2 for ys in layer)
                for layer in crossings
            ):
                area += (right - left) * (high - low)
    return float(area)


def exactly_contains(shape: Shape, point: tuple[float, float]) -> bool:
    edges = _edges(shape)
    p = tuple(map(Fraction, point))
    on_boundary = any(
        min(a, b) <= p <= max(a, b) and _cross_product(a, b, p) == 0 for a, b in edges
    )
    return (
        on_boundary or sum(y < p[1] for y in _edge_crossings_at_x(edges, p[0])) % 2 == 1
    )


def exactly_intersects(left: Shape, right: Shape) -> bool:
    return (
        any(exactly_contains(right, start) for start, _ in _edges(left))
        or any(exactly_contains(left, start) for start, _ in _edges(right))
        or exact_area([left], [right]) > 0
    )


def summed_area(shape: Shape) -> float:
    """Sum the areas of polygons without holes, counting any overlap twice."""
    return math.fsum(
        abs(sum(_cross_product((0, 0), a, b) for a, b in _edges([rings]))) / 2
        for rings in shape
    )


def star(spikes: int, inner_radius: float, outer_radius: float) -> list:
    """Build a star centered on the origin, with vertices alternating between two radii."""
    vertices = [
        (math.pi * step / spikes, (outer_radius, inner_radius)[step % 2])
        for step in range(2 * spikes)
    ]
    ring = [
        (radius * math.cos(angle), radius * math.sin(angle))
        for angle, radius in vertices
    ]
    return [[[*ring, ring[0]]]]


def _all_cells(size: int) -> list[tuple]:
    """Build a sheared grid of squares, each split into four triangles, with a one-square margin."""
    cells = []
    for x, y in product(range(-2, 2 * size + 2, 2), repeat=2):
        corners = [(x, y), (x + 2, y), (x + 2, y + 2), (x, y + 2), (x, y)]
        cells += [(*side, (x + 1, y + 1)) for side in pairwise(corners)]
    return [tuple((3 * x - 8, x + 2 * y - 8) for x, y in cell) for cell in cells]


def random_cells(rng: random.Random, size: int) -> list[tuple]:
    """Sample grid triangles densely enough that they often form holes and touch at single points."""
    cells = _all_cells(size)
    sample_fraction = rng.uniform(0.5, 0.9)
    interior_cells = [
        cell
        for cell_index, cell in enumerate(cells)
        if all(0 < index <= size for index in divmod(cell_index // 4, size + 2))
    ]
    return rng.sample(interior_cells, int(sample_fraction * len(interior_cells)))


def _sides(cell: tuple) -> list[frozenset]:
    return [frozenset(side) for side in combinations(cell, 2)]


def _find_connected_components(cells: set[tuple]) -> list[set[tuple]]:
    """Group cells into components connected by shared sides."""
    cells_by_side = defaultdict(set)
    unvisited = set(cells)
    components = []
    for cell in cells:
        for side in _sides(cell):
            cells_by_side[side].add(cell)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            neighbors = [
                cells_by_side[side] for cell in frontier for side in _sides(cell)
            ]
            frontier = set().union(*neighbors) - component
        unvisited -= component
        components.append(component)
    return components


def expected_outline_metrics(cells: Sequence[tuple]) -> list[tuple]:
    """Return each connected component's area, hole count and perimeter, for grids up to 9 by 9."""
    grid, metrics = set(_all_cells(9)), []
    for component in _find_connected_components(set(cells)):
        side_counts = Counter(side for cell in component for side in _sides(cell))
        perimeter = math.fsum(
            math.dist(*side) for side, count in side_counts.items() if count == 1
        )
        area = sum(_cross_product(*cell) for cell in component) / 2
        metrics.append(
            (
                round(area, 4),
                len(_find_connected_components(grid - component)) - 1,
                round(perimeter, 4),
            )
        )
    return sorted(metrics)


def measure_outline_metrics(polygons: Shape) -> list[tuple]:
    """Measure polygons as in :func:`expected_outline_metrics`. Rings must not self-touch."""
    metrics = []
    for rings in polygons:
        assert all(len(set(ring)) == len(ring) - 1 for ring in rings)
        perimeter = math.fsum(
            math.dist(*side) for ring in rings for side in pairwise(ring)
        )
        metrics.append(
            (round(summed_area([rings]), 4), len(rings) - 1, round(perimeter, 4))
        )
    return sorted(metrics)
