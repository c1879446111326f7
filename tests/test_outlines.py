"""Tests that exact outlines match a grid flood-fill reference regardless of tile boundaries."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tallyward.operators.spatial import dissolve_layer, outline_layer, overlay_layers
from tallyward.operators.spatial.tiling import TileLimits, partition_into_tiles
from tallyward.plans.broadband import maps
from tallyward.plans.broadband.queries import county_outlines
from tallyward.plans.outputs import Outputs
from tallyward.plans.statements import render_statement
from tests.geometry import (
    as_geom,
    box,
    expected_outline_metrics,
    from_geom,
    measure_outline_metrics,
    random_cells,
    star,
    with_hole,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_input_table

TILE_LIMITS = {
    "fitted": TileLimits(),
    "small tiles": TileLimits(tile_size=2),
    "tiles of several sizes": TileLimits(
        tile_size=32, vertices_per_tile=200, parts_per_lane=20
    ),
}


def create_districts(spark, *code_shape_pairs, srid=3857):
    rows = [
        {"cd_code": code, "geom": as_geom(shape)} for code, shape in code_shape_pairs
    ]
    return create_input_table(spark, "districts", *rows, srid=srid)


@pytest.mark.parametrize("limits", TILE_LIMITS.values(), ids=TILE_LIMITS)
def test_outline_metrics_match_flood_fill_reference(spark, limits):
    rng = random.Random(8)
    cells_by_code = {
        code: random_cells(rng, 7) for code in ("a", "b", "far", "far too", None)
    }

    def build_cell_shape(code, cell):
        dx, dy = (-16_000_000.1, 3_000_000.7) if "far" in str(code) else (0, 0)
        return [
            [[(x + dx, y + dy) for x, y in (*cell, cell[0])][:: rng.choice([1, -1])]]
        ]

    shapes = [
        (code, build_cell_shape(code, cell))
        for code, cells in cells_by_code.items()
        for cell in cells
    ]
    layer = create_districts(spark, *shapes, *shapes[::9])
    parts = outline_layer(layer, ["cd_code"], limits=limits).collect()
    for code, cells in cells_by_code.items():
        polygons = [from_geom(part.geom)[0] for part in parts if part.cd_code == code]
        assert measure_outline_metrics(polygons) == expected_outline_metrics(cells)


def test_outline_counts_handle_islands_touching_corners_and_slivers(spark):
    corner_touching_boxes = [
        box(1, 0, 2, 1),
        box(2, 1, 3, 2),
        box(1, 2, 2, 3),
        box(0, 1, 1, 2),
    ]
    layer = create_districts(
        spark,
        ("0100001", with_hole(box(100, 0, 110, 10), box(102, 2, 108, 8))),
        ("0100002", box(104, 4, 106, 6)),
        *[(f"020000{i}", shape) for i, shape in enumerate(corner_touching_boxes)],
        ("0300001", with_hole(box(200, 0, 210, 10), box(201, 1, 201.01, 1.01))),
        ("0300001", box(205, 0, 215, 10) + box(220, 0, 220.01, 0.01)),
        ("0400001", None),
        ("0400002", []),
    ).union(create_districts(spark, ("0500001", box(0, 0, 9, 9)), srid=27700))
    assert_rows_equal(
        maps.describe_outlines(layer, maps.area_outlines(layer)),
        [
            ("county", "01", 2, 2, 1, 68.0, 72.0),
            ("county", "02", 4, 4, 0, 4.0, 16.0),
            ("county", "03", 1, 1, 0, 150.0, 50.08),
            ("state", "00", 7, 7, 1, 222.0, 138.08),
        ],
    )


def test_county_outlines_match_sql_and_store_one_row_per_polygon(
    spark, rough_dir, tmp_path
):
    summary = county_outlines(spark, rough_dir, str(tmp_path))
    measures = summary.drop("polygon_count", "hole_count")
    assert_matches_sql(
        measures, render_statement("county_outline_measures"), rough_dir, tolerance=1e-7
    )
    stored = Outputs(spark, str(tmp_path)).table(maps.OUTLINES).read()
    polygon_counts = (
        stored.filter("srid = 3857 AND array_size(geom) = 1")
        .groupBy(*maps.AREA)
        .count()
    )
    assert_rows_equal(
        polygon_counts, summary.select(*maps.AREA, "polygon_count").collect()
    )


def test_tiling_limits_vertex_duplication_for_long_spikes(spark):
    for num_spikes in (4000, 16_000):
        star_layer = create_districts(spark, ("s", star(num_spikes, 500, 4000))).select(
            "geom"
        )
        (num_vertices,) = (
            partition_into_tiles(star_layer).parts.agg(F.sum("vertices")).first()
        )
        assert num_vertices < 2 * 2 * num_spikes


def test_overlapping_stars_preserve_area_and_vertices(spark):
    num_spikes, angle = 6000, math.pi / 6000 / 2
    stars = create_districts(
        spark, ("a", star(num_spikes, 500, 4000)), ("b", star(num_spikes, 4000, 500))
    )
    area_per_radius = (
        2 * num_spikes * 2 * 500 * 4000 / 4500 * math.cos(angle) * math.sin(angle)
    )
    left, right = (
        stars.filter(F.col("cd_code") == code).select("srid", "geom") for code in "ab"
    )
    assert_rows_equal(
        overlay_layers(left, right).select("area"), [(500 * area_per_radius,)]
    )
    assert_rows_equal(
        dissolve_layer(stars, []).agg(F.sum("area")), [(4000 * area_per_radius,)]
    )
    (part,) = outline_layer(stars, []).collect()
    ((shell,),) = from_geom(part.geom)
    assert len({(round(x, 6), round(y, 6)) for x, y in shell}) == 4 * num_spikes
