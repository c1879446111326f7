"""The array geometry that runs inside tasks, against exact arithmetic."""

import math
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.operators.spatial import bands, pairing, strips, sweep
from tallyward.operators.spatial.rings import Rings, bisect_into_tiles
from tallyward.operators.spatial.sweep import (
    intersection_area,
    intersect_layers,
    contains,
    intersects,
    union_by_group,
)
from tests.geometry import (
    as_geom,
    box,
    expected_outline_metrics,
    exact_area,
    exactly_contains,
    exactly_intersects,
    from_geom,
    measure_outline_metrics,
    random_cells,
    random_shape,
    star,
    summed_area,
    with_hole,
)

# Far from the origin, as real places are on a web map, a double has few digits left for detail.
LARGE_OFFSET = (-17_000_000, 3_200_000)
given_seeded_rng = given(dice=st.integers(0, 10**6).map(random.Random))
deterministic_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


@pytest.fixture(
    params=[bands.NEIGHBOURS_PER_EDGE, 1], ids=["slabs", "bands"], scope="module"
)
def either_way(request):
    """Run a test as usual, and again with even the smallest problems divided into bands."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bands, "NEIGHBOURS_PER_EDGE", request.param)
        yield


@pytest.fixture(params=[sweep.FEW_EDGES, 0], ids=["sweep", "strips"], scope="module")
def either_search(request):
    """Run a test as usual, and again with even the plainest shapes compared chain by chain."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sweep, "FEW_EDGES", request.param)
        yield


def rings_of(*shapes, at=(0, 0)) -> Rings:
    rings = Rings.from_shapes(pa.array([as_geom(shape) for shape in shapes]))
    return Rings(rings.points + complex(*at), rings.sizes, rings.owner, rings.count)


def make_windows(count: int, *corners: float, at=(0, 0)) -> np.ndarray:
    return np.tile(np.array(corners, float) + [*at, *at], (count, 1))


@deterministic_settings
@given_seeded_rng
def test_intersections_inside_a_window_have_the_exact_area(either_way, dice):
    pairs = [(random_shape(dice), random_shape(dice)) for _ in range(8)]
    window = make_windows(len(pairs), -5, -4, 3, 6, at=LARGE_OFFSET)
    sides = [rings_of(*side, at=LARGE_OFFSET).thin_to(window) for side in zip(*pairs)]
    expected = [exact_area([one], [other], [box(-5, -4, 3, 6)]) for one, other in pairs]
    assert intersect_layers(sides, window).areas == pytest.approx(expected, abs=1e-7)
    assert intersection_area(*sides, window) == pytest.approx(expected, abs=1e-7)


def test_the_size_of_a_step_changes_no_result(monkeypatch):
    dice = random.Random(1)
    window = make_windows(6, -5, -4, 3, 6)
    sides = [rings_of(*[random_shape(dice) for _ in window]) for _ in range(2)]
    whole = intersect_layers(sides, window)
    meeting = intersects(*sides, window)
    monkeypatch.setattr(pairing, "ITEMS_PER_STEP", 7)
    stepped = intersect_layers(sides, window)
    drawn = np.bincount(
        stepped.outlines.owner, stepped.outlines.ring_areas(), len(window)
    )
    for areas in (stepped.areas, drawn, intersection_area(*sides, window)):
        assert areas == pytest.approx(whole.areas)
    assert whole.areas.any() and (intersects(*sides, window) == meeting).all()


def test_a_shape_with_many_long_edges_takes_little_memory():
    spiky = rings_of(star(1500, 10, 1000))
    tracemalloc.start()
    region = intersect_layers([spiky], make_windows(1, -1000, -1000, 1000, 1000))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert region.areas == pytest.approx(spiky.ring_areas()) and peak < 60e6


@deterministic_settings
@given_seeded_rng
def test_outlines_cover_the_intersection_exactly_once(either_way, dice):
    one = random_shape(dice, spread=2)
    other = random_shape(dice, spread=2)
    region = intersect_layers(
        [rings_of(one), rings_of(other)], make_windows(1, -20, -20, 20, 20)
    )
    outline = from_geom(region.outlines.to_shapes()[0].as_py())
    area = pytest.approx(exact_area([one], [other]), abs=1e-9)
    assert summed_area(outline) == area
    assert exact_area([[polygon] for polygon in outline], [one], [other]) == area
    assert all(ring[0] == ring[-1] for rings in outline for ring in rings)


@deterministic_settings
@given_seeded_rng
def test_contact_is_exact(either_search, dice):
    pairs = [(random_shape(dice), random_shape(dice)) for _ in range(12)]
    sides = [rings_of(*side, at=LARGE_OFFSET) for side in zip(*pairs)]
    found = intersects(
        *sides, make_windows(len(pairs), -20, -20, 20, 20, at=LARGE_OFFSET)
    )
    assert found.tolist() == [exactly_intersects(*pair) for pair in pairs]


@pytest.mark.parametrize(
    ("other", "meets"),
    [
        (box(10, 10, 12, 12), True),
        (box(10, 2, 12, 5), True),
        (box(1, 1, 2, 2), True),
        (box(-5, -5, 15, 15), True),
        (box(3, 3, 7, 7), True),
        (box(1, 1, 1, 1), True),
        (box(4, 4, 6, 6), False),
        (box(10.000001, 0, 12, 5), False),
    ],
    ids=[
        "corner",
        "side",
        "inside",
        "around",
        "fills hole",
        "no area",
        "inside hole",
        "near miss",
    ],
)
def test_contact_with_a_holed_square(either_search, other, meets):
    holed = with_hole(box(0, 0, 10, 10), box(3, 3, 7, 7))
    assert intersects(
        rings_of(holed), rings_of(other), make_windows(1, -9, -9, 20, 20)
    ).tolist() == [meets]


@deterministic_settings
@given_seeded_rng
def test_points_on_a_border_are_inside(dice):
    shape = random_shape(dice, spread=1)
    points = [(x, y) for x in range(-6, 7) for y in range(-6, 7)]
    found = contains(
        rings_of(shape).take(np.zeros(len(points), int)),
        np.array([complex(*at) for at in points]),
    )
    assert found.tolist() == [exactly_contains(shape, at) for at in points]


@pytest.mark.parametrize("seed", range(3))
def test_unions_over_several_levels_have_the_exact_area(either_way, seed):
    dice = random.Random(seed)
    groups = [
        [random_shape(dice, spread=size) for _ in range(size)] for size in (1, 20, 3, 9)
    ]
    members = rings_of(*[shape for group in groups for shape in group], at=LARGE_OFFSET)
    owner = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    found = {}
    for done, union in union_by_group(
        members, owner, make_windows(len(groups), -30, -30, 30, 30, at=LARGE_OFFSET)
    ):
        found |= {
            group: summed_area(from_geom(shape))
            for group, shape in zip(done, union.to_shapes().to_pylist())
        }
    assert found == pytest.approx(
        {number: exact_area(group) for number, group in enumerate(groups)}, abs=1e-6
    )


@pytest.mark.parametrize("lean", [1e-9, 1e-7, 1e-4])
@deterministic_settings
@given_seeded_rng
def test_almost_vertical_edges_do_not_distort_a_union(either_way, dice, lean):
    shapes = [random_shape(dice, spread=3) for _ in range(4)]
    upright = rings_of(*shapes)
    sheared = replace(
        upright,
        points=upright.points + lean * upright.points.imag + complex(*LARGE_OFFSET),
    )
    ((_, union),) = union_by_group(
        sheared, np.zeros(4, int), make_windows(1, -30, -30, 30, 30, at=LARGE_OFFSET)
    )
    assert union.ring_areas().sum() == pytest.approx(exact_area(shapes), abs=1e-6)


@deterministic_settings
@given_seeded_rng
def test_thinned_tiles_add_up_to_the_shape(dice):
    shape = random_shape(dice)
    area = 0.0
    for _, tile, parts in bisect_into_tiles(
        rings_of(shape), np.full((1, 2), -7), np.full((1, 2), 7), np.array([2.0])
    ):
        area += intersect_layers([parts], np.hstack([tile, tile + 1]) * 2.0).areas.sum()
    assert area == pytest.approx(exact_area([shape]))


def test_a_tile_deep_inside_a_detailed_shape_keeps_few_vertices():
    turns = np.linspace(0, 2 * np.pi, 5000, endpoint=False)
    ring = list(zip(1000 * np.cos(turns), 1000 * np.sin(turns)))
    part = rings_of([[[*ring, ring[0]]]]).thin_to(make_windows(1, 0, 0, 10, 10))
    assert len(part.points) <= 8
    assert intersect_layers(
        [part], make_windows(1, 0, 0, 10, 10)
    ).areas == pytest.approx([100])


def test_packed_rings_survive_slicing():
    rings = rings_of(
        box(0, 0, 1, 1), with_hole(box(0, 0, 9, 9), box(1, 1, 2, 2)), box(5, 5, 7, 7)
    )
    assert Rings.unpack(rings.pack()[1:]).ring_areas().tolist() == [81, -1, 4]
    assert Rings.unpack(rings.pack()[:0]).count == 0


@pytest.mark.parametrize("at", [(0, 0), LARGE_OFFSET])
@deterministic_settings
@given_seeded_rng
def test_a_union_of_cells_has_the_parts_and_holes_of_a_flood_fill(either_way, at, dice):
    cells = random_cells(dice, 6)
    members = rings_of(*[[[[*cell, cell[0]]]] for cell in cells], at=at)
    ((_, union),) = union_by_group(
        members, np.zeros(len(cells), int), make_windows(1, -99, -99, 99, 99, at=at)
    )
    polygons = from_geom(union.to_shapes()[0].as_py())
    assert measure_outline_metrics(polygons) == expected_outline_metrics(cells)


def test_holes_go_to_the_nearest_shell_around_them(either_way):
    frames = [
        with_hole(box(-n, -n, n, n), box(1 - n, 1 - n, n - 1, n - 1)) for n in (9, 6, 3)
    ]
    ((_, union),) = union_by_group(
        rings_of(*frames), np.zeros(3, int), make_windows(1, -9, -9, 9, 9)
    )
    polygons = from_geom(union.to_shapes()[0].as_py())
    assert sorted((len(rings), summed_area([rings])) for rings in polygons) == [
        (2, 20),
        (2, 44),
        (2, 68),
    ]


@pytest.fixture
def work(monkeypatch) -> list[int]:
    """The numbers of pairs, and of edges in slabs, that have been laid out so far."""
    counts, expand = [], pairing.expand_ranges

    def counted(starts, lengths):
        counts.append(lengths.sum())
        return expand(starts, lengths)

    for module in (pairing, strips, sweep):
        monkeypatch.setattr(module, "expand_ranges", counted)
    return counts


@pytest.mark.parametrize("operation", ["intersection", "union"])
def test_twice_the_spikes_of_overlapping_stars_take_about_twice_the_work(
    work, operation
):
    window = make_windows(1, -1000, -1000, 1000, 1000)
    totals = []
    for spikes in (1000, 2000, 4000):
        work.clear()
        stars = star(spikes, 100, 1000), star(spikes, 1000, 100)
        if operation == "union":
            ((_, outline),) = union_by_group(rings_of(*stars), np.zeros(2, int), window)
        else:
            outline = intersect_layers(
                [rings_of(one) for one in stars], window
            ).outlines
        totals.append(sum(work))
        # The result is a star too, between the crossings and either all tips or all notches.
        corner = 1000 if operation == "union" else 100
        step = math.pi / spikes / 2
        crossing = 2 * 100 * 1000 / (100 + 1000) * math.cos(step)
        area = 2 * spikes * corner * crossing * math.sin(step)
        assert outline.ring_areas() == pytest.approx([area])
        corners = rings_of(*stars).points
        kept = corners[np.isclose(abs(corners), corner)]
        assert max(abs(outline.points - point).min() for point in kept) < 1e-9
        assert len(np.unique(outline.points.round(6))) == 4 * spikes
    assert totals[1] < 2.5 * totals[0] and totals[2] < 2.5 * totals[1]


def make_zigzag_shapes(
    bends: int, gap: float, touching_at: int | None = None
) -> tuple[list, list]:
    """Two shapes on either side of a river that zigzags northwards."""
    west = [(100 * (y % 2), y) for y in range(bends)]
    east = [(x + gap * (y != touching_at), y) for x, y in west]
    banks = (west, -500), (east, 500)
    return tuple(
        [[[*bank, (far, bends - 1), (far, 0), bank[0]]]] for bank, far in banks
    )


def star_in_its_mould(spikes: int) -> tuple[list, list]:
    mould = with_hole(box(-2000, -2000, 2000, 2000), star(spikes, 101, 1010))
    return star(spikes, 100, 1000), mould


@pytest.mark.parametrize(
    "shapes",
    [star_in_its_mould, lambda bends: make_zigzag_shapes(bends, 1)],
    ids=["star", "river"],
)
def test_twice_the_edges_of_a_near_miss_take_about_twice_the_work(work, shapes):
    totals = []
    for size in (1000, 2000, 4000):
        work.clear()
        assert not intersects(
            *map(rings_of, shapes(size)), make_windows(1, -5000, -5000, 5000, 5000)
        )
        totals.append(sum(work))
    assert totals[1] < 2.5 * totals[0] and totals[2] < 2.5 * totals[1]


@pytest.mark.parametrize("at", [(0, 0), LARGE_OFFSET])
def test_one_shared_vertex_is_found_anywhere_along_a_border(at):
    places = [None, 0, 1, 63, 64, 255, 256, 700, None, 999]
    sides = [
        rings_of(*side, at=at)
        for side in zip(*(make_zigzag_shapes(1000, 1, y) for y in places))
    ]
    found = intersects(*sides, make_windows(len(places), -500, 0, 500, 1000, at=at))
    assert found.tolist() == [place is not None for place in places]


def test_the_search_for_contact_ends_at_the_first_crossings(work):
    west, _ = make_zigzag_shapes(20_000, 1)
    comb = [(x, y / 200) for x, y in west[0][0]]
    crossed = rings_of([[comb]]), rings_of([[[(y, x) for x, y in comb]]])
    assert intersects(*crossed, make_windows(1, 0, 0, 100, 100))
    assert sum(work) < 20_000**2 / 100


def test_many_islands_off_a_detailed_coast_take_little_memory():
    coast, _ = make_zigzag_shapes(4000, 1)
    islands = [
        polygon for y in range(0, 4000, 2) for polygon in box(200, y, 201, y + 1)
    ]
    shapes = rings_of(coast), rings_of(islands)
    tracemalloc.start()
    meet = intersects(*shapes, make_windows(1, -500, 0, 500, 4000))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert not meet and peak < 50e6


def collect_box_pairs(group, boxes, side) -> list[tuple]:
    found = pairing.overlapping_boxes(
        np.array(group), np.array(boxes, float), np.array(side)
    )
    return sorted(pair for step in found for pair in zip(*step))


@deterministic_settings
@given_seeded_rng
def test_the_sweep_over_boxes_finds_every_pair_once(dice):
    corners = [(dice.randrange(12), dice.randrange(12)) for _ in range(80)]
    boxes = [
        (x, y, x + dice.randrange(4), y + dice.choice([0, 1, 2, 12]))
        for x, y in corners
    ]
    group, side = (
        [dice.choice(values) for _ in boxes] for values in ([0, 2, 3], [0, 1])
    )
    assert collect_box_pairs(group, boxes, side) == [
        (one, other)
        for one, a in enumerate(boxes)
        for other, b in enumerate(boxes)
        if group[one] == group[other] and side[one] < side[other]
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    ]


@pytest.mark.parametrize("columns", [1, 50, 2500])
def test_the_pairs_examined_follow_the_boxes_that_overlap(work, columns):
    corners = [(3 * (place % columns), 3 * (place // columns)) for place in range(2500)]
    boxes = [(x, y, x + 2, y + 2) for x, y in corners] * 2
    assert len(collect_box_pairs([0] * 5000, boxes, [0] * 2500 + [1] * 2500)) == 2500
    assert sum(work) < 8 * 2500
