"""Spatial joins, overlays and area-weighted means between two layers.

Features without a usable shape are ignored. Shapes include their boundaries, so two shapes that
only touch still intersect, with an area of 0.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import nan_to_null, strict_sum, zero_below
from tallyward.functions.hashing import hash_to_uniform
from tallyward.functions.names import schema_ddl
from tallyward.functions.projections import WEB_MERCATOR, CoordinateSystem
from tallyward.functions.shapes import BOUNDS, SHAPE_TYPE, planar_area
from tallyward.operators.aggregates import weighted_mean
from tallyward.operators.joins import join_inner
from tallyward.operators.spatial.batches import VERTICES_PER_SLICE, get_bounding_boxes
from tallyward.operators.spatial.layers import (
    CELL,
    distinct_shapes,
    explode_to_grid_cells,
    attributes_with_shape_key,
    reproject_layer,
    filter_usable_features,
    with_bounds,
)
from tallyward.operators.spatial.pairing import overlapping_boxes, batch_slices
from tallyward.operators.spatial.rings import Rings
from tallyward.operators.spatial.sweep import (
    intersection_area,
    intersect_layers,
    intersects,
)
from tallyward.operators.spatial.tiling import (
    DEFAULT_LIMITS,
    MeasuredShapes,
    TileLimits,
    copartition_into_tiles,
    pair_parts,
)
from tallyward.runtime import broadcast_if_small, evaluate_once

# Overlaps below this many square metres are rounding slivers on a shared boundary and count as 0.
MIN_AREA = 0.001

# Intersect a complex shape with a simple one edge by edge, to avoid sorting the complex one's edges.
_SIMPLE_SHAPE_VERTICES = 32
_COMPLEX_SHAPE_VERTICES = 224

Measure = Literal["contact", "area", "shape"]
_MEASURE_COLUMNS = {
    "contact": {},
    "area": {"area": "double"},
    "shape": {"area": "double", "geom": SHAPE_TYPE},
}


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    plane: CoordinateSystem = WEB_MERCATOR,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row per pair of intersecting features, with the attributes of both."""
    shapes = distinct_shapes(left, plane, "_left"), distinct_shapes(
        right, plane, "_right"
    )
    pairs = intersect_parts(
        pair_parts(*copartition_into_tiles(*shapes, limits)), "contact"
    ).distinct()
    return _with_attributes(pairs, left, right)


def overlay_layers(
    left: DataFrame,
    right: DataFrame,
    with_shapes: bool = True,
    plane: CoordinateSystem = WEB_MERCATOR,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return a layer with the intersection of each feature pair from :func:`spatial_join`.

    ``area`` is the intersection area; ``left_area`` and ``right_area`` are the features' own areas.
    ``geom`` is a set of non-overlapping, possibly adjacent polygons, and is empty for a pair that
    only touches. It accounts for most of the cost and is only computed if ``with_shapes`` is true.
    """
    shapes = [
        distinct_shapes(layer, plane, f"_{side}").withColumn(
            f"{side}_area", planar_area("geom")
        )
        for side, layer in (("left", left), ("right", right))
    ]
    area = zero_below(F.least(F.sum("area"), "left_area", "right_area"), MIN_AREA)
    shape = F.when(area > 0, F.flatten(F.collect_list("geom"))).otherwise(F.array())
    geometry_cols = (
        [F.lit(plane.srid).alias("srid"), shape.alias("geom")] if with_shapes else []
    )
    candidates = pair_parts(*copartition_into_tiles(*shapes, limits))
    pairs = (
        intersect_parts(candidates, "shape" if with_shapes else "area")
        .groupBy("_left", "_right", "left_area", "right_area")
        .agg(area.alias("area"), *geometry_cols)
    )
    return _with_attributes(pairs, left, right)


def zone_overlaps(
    source: DataFrame,
    zones: DataFrame,
    zone_key: str,
    columns: Sequence[str],
    plane: CoordinateSystem = WEB_MERCATOR,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute source-zone overlaps, aggregating pairs with identical shapes into one row.

    ``pair_count`` is the number of pairs in a row and ``overlap_area`` is their total area. Each of
    ``columns`` is averaged over those pairs, and is null if any value is null or NaN.
    """
    means = [
        (strict_sum(nan_to_null(name)) / F.count("*")).alias(name) for name in columns
    ]
    shapes = (
        distinct_shapes(
            source, plane, "_source", [], [F.count("*").alias("_sources"), *means]
        ),
        distinct_shapes(
            zones, plane, "_zone", [zone_key], [F.count("*").alias("_zones")]
        ),
    )
    pair_count = F.col("_sources") * F.col("_zones")
    return (
        intersect_parts(pair_parts(*copartition_into_tiles(*shapes, limits)), "area")
        .groupBy("_source", "_zone", zone_key, pair_count.alias("pair_count"), *columns)
        .agg(zero_below(F.sum("area"), MIN_AREA).alias("area"))
        .select(
            zone_key,
            "pair_count",
            F.expr("area * pair_count AS overlap_area"),
            *columns,
        )
    )


def area_weighted_mean(
    source: DataFrame,
    zones: DataFrame,
    zone_key: str,
    columns: Sequence[str],
    plane: CoordinateSystem = WEB_MERCATOR,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return ``overlap_area`` and area-weighted means for each zone that intersects ``source``.

    Uncovered area does not lower a mean, and overlapping features each count in full. A mean is
    null if any feature that intersects the zone is missing the value.
    """
    overlaps = zone_overlaps(source, zones, zone_key, columns, plane, limits)
    total_area = F.sum("overlap_area").alias("overlap_area")
    return weighted_mean(
        overlaps, [zone_key], columns, "overlap_area", also=[total_area]
    )


def sampled_area_weighted_mean(
    source: DataFrame,
    zones: DataFrame,
    zone_key: str,
    column: str,
    standard_error: float = 0.02,
    plane: CoordinateSystem = WEB_MERCATOR,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Estimate :func:`area_weighted_mean` from a sample, ignoring null and NaN values.

    Features that could have a large weight in a nearby zone are always included. Smaller ones are
    sampled with probability proportional to their bounding box area and weighted by its inverse
    (Horvitz and Thompson 1952). Sampling runs first, so the rest are never shuffled or tiled. For a
    zone with at least 25% coverage, the standard error is at most ``standard_error`` times the
    range of the values in that zone. The sample depends only on row contents and is deterministic.
    """
    count_aggs = [F.count("*").alias("_zones")]
    zone_shapes = MeasuredShapes.of(
        distinct_shapes(zones, plane, "_zone", [zone_key], count_aggs)
    )
    cell_size = zone_shapes.tile_size
    # If a feature no larger than a cell intersects a zone, its lower left corner is in these cells.
    padded_zones = zone_shapes.rows.withColumns(
        {"_certain_from": planar_area("geom") * standard_error**2}
        | {name: F.col(name) - cell_size for name in BOUNDS[:2]}
    )
    cells = explode_to_grid_cells(padded_zones, cell_size, "_certain_from").groupBy(
        *CELL
    )
    thresholds = broadcast_if_small(
        cells.agg(F.min("_certain_from").alias("_certain_from"))
    )

    valid_features = filter_usable_features(
        source.filter(nan_to_null(column).isNotNull()), plane
    )
    valid_features = valid_features.select(
        column, "srid", "geom", hash_to_uniform("*").alias("_draw")
    )
    boxes = with_bounds(
        evaluate_once(reproject_layer(valid_features, plane), "geom", F.col("geom"))
    )
    width = F.expr("max_x - min_x")
    height = F.expr("max_y - min_y")
    area_ratio = F.try_divide(
        width * height, F.coalesce("_certain_from", F.lit(math.inf))
    )
    probability = F.when(F.greatest(width, height) > cell_size, 1.0).otherwise(
        F.least(area_ratio, F.lit(1.0))
    )
    sampled = (
        boxes.withColumns(
            {cell: F.floor(F.col(low) / cell_size) for cell, low in zip(CELL, BOUNDS)}
        )
        .join(thresholds, list(CELL), "left")
        .withColumn("_chance", probability)
        .filter("_draw <= _chance")
    )
    estimated_count = F.sum(1 / F.col("_chance"))
    mean = (F.sum(F.col(column) / F.col("_chance")) / estimated_count).alias(column)
    shapes = (
        distinct_shapes(
            sampled, plane, "_source", [], [estimated_count.alias("_sources"), mean]
        ),
        zone_shapes.rows.select(zone_key, "_zones", "geom"),
    )
    overlaps = intersect_parts(
        pair_parts(*copartition_into_tiles(*shapes, limits)), "area", False
    )
    weight = zero_below("area", MIN_AREA) * F.expr("_sources * _zones")
    return weighted_mean(
        overlaps.withColumn("_weight", weight), [zone_key], [column], "_weight"
    )


def intersect_parts(
    tiles: DataFrame,
    measure: Measure,
    keep_touching: bool = True,
    ascending: bool = False,
) -> DataFrame:
    """Return the attributes and overlap of each intersecting pair from :func:`~.tiling.pair_parts`.

    Each pair is measured within the intersection of its bounding boxes. These clip windows never
    overlap across tiles, so the results can be summed. With ``ascending``, a pair is only kept if
    the first attribute of its left part is less than that of its right part.
    """
    attributes = [
        tiles.selectExpr(f"inline({side}.attributes)") for side in ("left", "right")
    ]
    schema = (
        dict(attributes[0].dtypes)
        | dict(attributes[1].dtypes)
        | _MEASURE_COLUMNS[measure]
    )

    def intersect_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for left, right in _iter_candidate_pairs(batches, ascending):
            row_idx, measure_arrays = _intersect_pairs(
                left, right, measure, keep_touching
            )
            left_attrs, right_attrs = (
                parts["attributes"].take(row_idx).flatten() for parts in (left, right)
            )
            yield pa.record_batch(
                [*left_attrs, *right_attrs, *measure_arrays], list(schema)
            )

    return tiles.mapInArrow(intersect_batches, schema_ddl(schema))


def _iter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], ascending: bool
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield row-aligned pairs of same-tile parts whose bounds intersect, batched by vertex count."""
    for tiles in batches:
        left, right = (
            pa.RecordBatch.from_struct_array(side.flatten()) for side in tiles.columns
        )
        tile_ids = np.concatenate(
            [pc.list_parent_indices(side) for side in tiles.columns]
        )
        boxes = np.vstack([get_bounding_boxes(left), get_bounding_boxes(right)])
        vertices = np.concatenate([left["vertices"], right["vertices"]])
        for left_idx, right_idx in overlapping_boxes(
            tile_ids, boxes, np.arange(len(tile_ids)) >= len(left)
        ):
            if ascending:
                keys = pa.concat_arrays(
                    [parts["attributes"].field(0) for parts in (left, right)]
                )
                ordered = np.flatnonzero(
                    pc.less(keys.take(left_idx), keys.take(right_idx)).fill_null(False)
                )
                left_idx = left_idx[ordered]
                right_idx = right_idx[ordered]
            if len(left_idx):
                for chunk in batch_slices(
                    vertices[left_idx] + vertices[right_idx], VERTICES_PER_SLICE
                ):
                    yield left.take(left_idx[chunk]), right.take(
                        right_idx[chunk] - len(left)
                    )


def _intersect_pairs(
    left_parts: pa.RecordBatch,
    right_parts: pa.RecordBatch,
    measure: Measure,
    keep_touching: bool,
) -> tuple[np.ndarray, list]:
    boxes = np.stack([get_bounding_boxes(left_parts), get_bounding_boxes(right_parts)])
    windows = np.hstack([boxes[:, :, :2].max(axis=0), boxes[:, :, 2:].min(axis=0)])
    left, right = (
        Rings.unpack(parts["rings"]).thin_to(windows)
        for parts in (left_parts, right_parts)
    )
    row_idx = np.flatnonzero(
        (left.rings_per_shape() > 0) & (right.rings_per_shape() > 0)
    )
    left, right, windows = left.take(row_idx), right.take(row_idx), windows[row_idx]
    if measure == "contact":
        return row_idx[intersects(left, right, windows)], []
    if measure == "shape":
        intersection = intersect_layers([left, right], windows)
        areas = intersection.areas
    else:
        areas = _compute_intersection_areas(left, right, windows)
    is_match = areas > 0
    if keep_touching:
        zero_area = np.flatnonzero(~is_match)
        is_match[zero_area] = intersects(
            left.take(zero_area), right.take(zero_area), windows[zero_area]
        )
    measure_arrays = [areas[is_match]]
    if measure == "shape":
        measure_arrays.append(
            intersection.outlines.take(np.flatnonzero(is_match)).to_shapes()
        )
    return row_idx[is_match], measure_arrays


def _compute_intersection_areas(
    left: Rings, right: Rings, windows: np.ndarray
) -> np.ndarray:
    areas = np.zeros(len(windows))
    min_vertices, max_vertices = np.sort(
        [left.points_per_shape(), right.points_per_shape()], axis=0
    )
    is_skewed = (min_vertices <= _SIMPLE_SHAPE_VERTICES) & (
        max_vertices > _COMPLEX_SHAPE_VERTICES
    )
    balanced = np.flatnonzero(~is_skewed)
    skewed = np.flatnonzero(is_skewed)
    areas[balanced] = intersect_layers(
        [left.take(balanced), right.take(balanced)], windows[balanced], False
    ).areas
    areas[skewed] = intersection_area(
        left.take(skewed), right.take(skewed), windows[skewed]
    )
    return areas


def _with_attributes(
    shape_pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Join pairs of deduplicated shapes back to the attributes of their original features."""
    with_right = join_inner(
        attributes_with_shape_key(right, "_right"), shape_pairs, ["_right"]
    )
    with_both = join_inner(
        attributes_with_shape_key(left, "_left"), with_right, ["_left"]
    )
    return with_both.drop("_left", "_right")
