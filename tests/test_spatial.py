"""Test spatial operators against exact arithmetic, including limits that force every tile split."""

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyward.functions.projections import LON_LAT, WEB_MERCATOR, AlbersEqualArea
from tallyward.functions.shapes import SHAPE_TYPE
from tallyward.operators import spatial
from tallyward.operators.spatial.tiling import TILE, TileLimits, partition_into_tiles
from tallyward.plans.broadband.lookup import locate_features
from tests.geometry import (
    as_geom,
    box,
    exact_area,
    exactly_contains,
    exactly_intersects,
    from_geom,
    random_shape,
    summed_area,
    with_hole,
)
from tests.support import assert_rows_equal, table

TILE_LIMITS = {
    "fitted": TileLimits(),
    "refined": TileLimits(tile_size=1024, vertices_per_tile=40, parts_per_lane=3),
    "in steps": TileLimits(tile_size=2, tiles_across=3),
}
parametrize_tile_limits = pytest.mark.parametrize(
    "limits", TILE_LIMITS.values(), ids=TILE_LIMITS
)

_rng = random.Random(5)
ZONES = [(f"z{i % 4}", random_shape(_rng, spread=9, scale=2)) for i in range(6)]
FEATURES = [random_shape(_rng, spread=14) for _ in range(20)]
FEATURES += [FEATURES[0], ZONES[0][1]]


def layer(spark, schema, rows, srid=3857):
    """Create a spatial DataFrame from rows whose last value is a geometry."""
    return table(
        spark,
        f"{schema}, srid int, geom {SHAPE_TYPE}",
        *[(*row[:-1], srid, as_geom(row[-1])) for row in rows],
    )


@pytest.fixture(scope="module")
def zones(spark):
    return layer(
        spark,
        "zone_no int, zone string",
        [(zone_no, *zone) for zone_no, zone in enumerate(ZONES)],
    )


@pytest.fixture(scope="module")
def features(spark):
    mercator_df = layer(
        spark, "feature_no int", [*enumerate(FEATURES), (90, None), (91, [])]
    )
    return mercator_df.union(
        layer(spark, "feature_no int", [(92, box(0, 0, 5, 5))], srid=27700)
    )


@pytest.fixture(scope="module")
def exact_overlaps():
    return [
        (feature_no, zone_no, exact_area([feature], [zone]))
        for feature_no, feature in enumerate(FEATURES)
        for zone_no, (_, zone) in enumerate(ZONES)
        if exactly_intersects(feature, zone)
    ]


def region(name):
    return [shape for zone, shape in ZONES if zone == name]


@parametrize_tile_limits
def test_spatial_join_finds_each_pair_once(features, zones, exact_overlaps, limits):
    pairs_df = spatial.spatial_join(features, zones, limits=limits)
    assert_rows_equal(
        pairs_df.select("feature_no", "zone_no"), [pair[:2] for pair in exact_overlaps]
    )


@parametrize_tile_limits
def test_overlay_returns_exact_areas_and_matching_geometries(
    features, zones, exact_overlaps, limits
):
    rows = spatial.overlay_layers(features, zones, limits=limits).collect()
    assert_rows_equal(
        [(row.feature_no, row.zone_no, row.area) for row in rows], exact_overlaps
    )
    assert_rows_equal(
        [
            (row.feature_no, row.zone_no, summed_area(from_geom(row.geom)))
            for row in rows
        ],
        exact_overlaps,
    )


@parametrize_tile_limits
def test_dissolve_counts_overlapping_area_once(features, limits):
    input_df = features.withColumn(
        "parity", F.when(F.col("feature_no") % 2 == 0, "even")
    )
    dissolved_df = spatial.with_area(
        spatial.dissolve_layer(input_df, ["parity"], limits=limits), "drawn"
    )
    expected = [
        (name, *[exact_area(FEATURES[start::2])] * 2)
        for start, name in enumerate(["even", None])
    ]
    assert_rows_equal(dissolved_df.groupBy("parity").sum("area", "drawn"), expected)


@parametrize_tile_limits
def test_covered_regions(zones, features, limits):
    regions_df, covered_df = spatial.covered_regions(
        zones, features, "zone", limits=limits
    )
    names = sorted({name for name, _ in ZONES})
    assert_rows_equal(regions_df, [(name, exact_area(region(name))) for name in names])
    covered_areas = dict(covered_df.groupBy("zone").sum("area").collect())
    assert covered_areas["z1"] == pytest.approx(exact_area(region("z1"), FEATURES))


@parametrize_tile_limits
def test_regions_touching_on_tile_boundary_are_adjacent(spark, limits):
    shapes = [
        ("a", box(-4, -4, 0, 0)),
        ("a", box(-4, -4, -1, 0)),
        ("b", box(0, 0, 4, 4)),
        ("c", box(0, -3, 2, -1)),
        ("d", box(-2, -2, -1, 1)),
        ("e", with_hole(box(10, 0, 20, 10), box(12, 2, 18, 8))),
        ("f", box(12, 2, 18, 8)),
        ("g", box(14, 4, 16, 6)),
    ]
    pairs_df = spatial.adjacent_regions(
        layer(spark, "name string", shapes), "name", limits=limits
    )
    assert_rows_equal(
        pairs_df,
        [
            ("a", "b", 0.0),
            ("a", "c", 0.0),
            ("a", "d", 2.0),
            ("e", "f", 0.0),
            ("f", "g", 4.0),
        ],
    )


def test_overlay_handles_geometries_from_point_to_global_scale(spark):
    sizes = {"point": 0, "millimetre": 0.001, "town": 3000, "world": 2e7}
    squares = [(name, box(-half, -half, half, half)) for name, half in sizes.items()]
    overlay_df = spatial.overlay_layers(
        layer(spark, "a string", squares), layer(spark, "b string", squares)
    )
    areas = {(a, b): 4.0 * min(sizes[a], sizes[b]) ** 2 for a in sizes for b in sizes}
    assert_rows_equal(
        overlay_df.select("a", "b", "area"),
        [(*pair, area * (area > 1)) for pair, area in areas.items()],
    )


def test_area_weighted_mean_divides_by_total_overlap_area(spark):
    zones = [(name, box(100 * i, 0, 100 * i + 10, 10)) for i, name in enumerate("abcd")]
    speeds = [
        (100.0, box(0, 0, 5, 10)),
        (10.0, box(4, 0, 6, 10)),
        (50.0, box(110, 0, 120, 10)),
        (50.0, box(200, 0, 205, 5)),
        (math.nan, box(210, 10, 220, 20)),
    ]
    means_df = spatial.area_weighted_mean(
        layer(spark, "speed double", speeds),
        layer(spark, "zone string", zones),
        "zone",
        ["speed"],
    )
    assert_rows_equal(
        means_df, [("a", 70.0, 5200 / 70), ("b", 0.0, None), ("c", 25.0, None)]
    )


def test_sampled_mean_of_many_small_features_is_close_and_deterministic(spark):
    cells = [
        (float(1000 * (x < 40)), box(x, y, x + 1, y + 1))
        for x in range(100)
        for y in range(100)
    ]
    source_df = layer(spark, "speed double", cells)
    zone_df = layer(spark, "zone string", [("z", box(0, 0, 200, 200))])
    mean, repartitioned_mean = (
        spatial.sampled_area_weighted_mean(df, zone_df, "zone", "speed").first().speed
        for df in (source_df, source_df.repartition(7))
    )
    assert mean == pytest.approx(400, abs=50) and mean != 400
    assert repartitioned_mean == pytest.approx(mean)


def test_one_huge_geometry_does_not_cause_tile_skew(spark):
    town = [
        (box(x, y, x + 10, y + 10),)
        for x in range(0, 400, 10)
        for y in range(0, 400, 10)
    ]
    world = [(box(-1e7, -1e7, 1e7, 1e7),)]
    shapes_df = layer(
        spark, "name string", [("", *row) for row in town + world]
    ).select("geom")
    vertex_counts = (
        partition_into_tiles(shapes_df, TileLimits(vertices_per_tile=500))
        .parts.groupBy(*TILE)
        .sum("vertices")
        .collect()
    )
    assert max(row[-1] for row in vertex_counts) <= 500
    assert sum(row[-1] for row in vertex_counts) < 20 * len(town)


def test_fixed_layer_prunes_rows_for_small_batch_without_losing_matches(spark):
    cells = [
        (x, y, box(16 * x, 16 * y, 16 * x + 16, 16 * y + 16))
        for x in range(-32, 32)
        for y in range(-32, 32)
    ]
    fixed_layer = spatial.FixedLayer(layer(spark, "x int, y int", cells))
    candidates_df = fixed_layer.near(
        layer(spark, "id int", [(1, box(0, 0, 16, 16)), (2, None)])
    )
    candidates = [(row.x, row.y) for row in candidates_df.collect()]
    assert set(candidates) >= {(x, y) for x in (-1, 0, 1) for y in (-1, 0, 1)}
    assert len(set(candidates)) == len(candidates) < len(cells) / 10


@pytest.mark.parametrize("features_per_chunk", [2, 1000])
def test_locate_features_is_independent_of_chunk_size(
    features, zones, features_per_chunk
):
    located_df = locate_features(
        features.withColumnRenamed("feature_no", "feature_id"),
        zones.withColumnRenamed("zone", "cd_code"),
        features_per_chunk,
    )
    expected = []
    for feature_id, shape in enumerate(FEATURES):
        xs, ys = zip(*[point for rings in shape for ring in rings for point in ring])
        centre = (min(xs) + max(xs)) / 2, (min(ys) + max(ys)) / 2
        matches = {name for name, zone in ZONES if exactly_contains(zone, centre)}
        expected.append((feature_id, *centre, len(matches), min(matches, default=None)))
    assert_rows_equal(located_df, expected)


def test_reprojects_known_point_to_web_mercator(spark):
    projected_df = spatial.reproject_layer(
        layer(spark, "id int", [(1, box(0, 0, 180, 45))], srid=4326), WEB_MERCATOR
    )
    bounds_df = spatial.with_bounds(projected_df).select("srid", "max_x", "max_y")
    assert_rows_equal(bounds_df, [(3857, 20037508.342789244, 5621521.486192066)])


def test_albers_matches_reference_example_and_round_trips(spark):
    albers = AlbersEqualArea(
        900_002, (29.5, 45.5), origin_lat=23, origin_lon=-96, radius=1.0
    )
    projected_df = spatial.reproject_layer(
        layer(spark, "id int", [(1, box(-75, 35, -74, 36))], srid=4326), albers
    )
    round_trip_df = spatial.reproject_layer(projected_df, LON_LAT, known=[albers])
    assert tuple(projected_df.first().geom[0][0][0]) == pytest.approx(
        (0.2952720, 0.2416774), abs=1e-7
    )
    assert tuple(round_trip_df.first().geom[0][0][0]) == pytest.approx((-75, 35))


def test_planar_operations_reject_geographic_coordinates(spark):
    lon_lat_df = layer(spark, "id int", [(1, box(0, 0, 1, 1))], srid=4326)
    with pytest.raises(SparkRuntimeException, match="reproject"):
        spatial.with_area(lon_lat_df).collect()
    with pytest.raises(ValueError, match="planar"):
        spatial.spatial_join(lon_lat_df, lon_lat_df, plane=LON_LAT)
