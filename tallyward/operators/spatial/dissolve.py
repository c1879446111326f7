"""Dissolve shapes into regions: the union of a group's shapes, with overlaps counted once.

A region is never collected into a single task. It is returned as one row per tile, with no overlap
between rows, so even a nationwide region is distributed across the cluster like any other table.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import sum_or_zero, zero_below
from tallyward.functions.projections import WEB_MERCATOR, CoordinateSystem
from tallyward.functions.shapes import BOUNDS, SHAPE_TYPE
from tallyward.operators.joins import join_left
from tallyward.operators.reshape import union_by_name
from tallyward.operators.spatial.batches import get_bounding_boxes, map_slices
from tallyward.operators.spatial.layers import distinct_shapes
from tallyward.operators.spatial.overlay import MIN_AREA, intersect_parts
from tallyward.operators.spatial.rings import Rings
from tallyward.operators.spatial.sweep import union_by_group
from tallyward.operators.spatial.tiling import (
    DEFAULT_LIMITS,
    PART_COLUMNS,
    TILE,
    TileLimits,
    Tiling,
    partition_into_tiles,
    copartition_into_tiles,
    part_salt,
    pair_parts,
)
from tallyward.runtime import checkpoint


def dissolve_layer(
    layer: DataFrame,
    by: Sequence[str],
    plane: CoordinateSystem = WEB_MERCATOR,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Dissolve each group into a layer of pieces whose ``area`` values sum to the region's area.

    For whole polygons without tile seams, see :func:`~.outlines.outline_layer`.
    """
    pieces = dissolve_by_tile(layer, by, plane, limits)
    return pieces.select(*by, "area", F.lit(plane.srid).alias("srid"), "geom")


def dissolve_by_tile(
    layer: DataFrame, by: Sequence[str], plane: CoordinateSystem, limits: TileLimits
) -> DataFrame:
    """Return the dissolved ``area`` and ``geom`` for each group and ``TILE``."""
    shapes = distinct_shapes(layer, plane, "_shape", by).drop("_shape")
    return _union_parts(
        partition_into_tiles(shapes, limits, separately_by=by), as_shapes=True
    )


def covered_regions(
    zones: DataFrame,
    cover: DataFrame,
    zone_key: str,
    cover_by: Sequence[str] = (),
    with_shapes: bool = True,
    plane: CoordinateSystem = WEB_MERCATOR,
    limits: TileLimits = DEFAULT_LIMITS,
) -> tuple[DataFrame, DataFrame]:
    """Return each zone's dissolved ``area`` and a layer of its intersections with ``cover``.

    ``cover_by`` splits the cover into a small number of groups, each intersected separately. If
    ``with_shapes`` is false, the intersections have an ``area`` but no geometry.
    """
    zone_tiles, cover_tiles = copartition_into_tiles(
        distinct_shapes(zones, plane, "_shape", [zone_key]).drop("_shape"),
        distinct_shapes(cover, plane, "_shape", cover_by).drop("_shape"),
        limits,
    )
    regions = checkpoint(_union_parts(zone_tiles))
    # The dissolved cover has one part per tile and group, so it no longer needs salting.
    pairs = pair_parts(
        replace(zone_tiles, parts=regions.drop("area")),
        replace(
            cover_tiles,
            parts=_union_parts(cover_tiles).drop("area"),
            most_parts_in_a_tile=1,
        ),
    )
    intersections = intersect_parts(
        pairs, "shape" if with_shapes else "area", keep_touching=False
    )
    return (
        regions.groupBy(zone_key).agg(F.sum("area").alias("area")),
        (
            intersections.withColumn("srid", F.lit(plane.srid))
            if with_shapes
            else intersections
        ),
    )


def adjacent_regions(
    layer: DataFrame,
    key: str,
    measure_overlap: bool = True,
    plane: CoordinateSystem = WEB_MERCATOR,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return intersecting region pairs, ``<key>_a`` < ``<key>_b``, with their ``shared_area``."""
    key_a, key_b = f"{key}_a", f"{key}_b"

    def self_join(tiling: Tiling) -> DataFrame:
        return pair_parts(
            *[tiling.select(F.col(key).alias(name)) for name in (key_a, key_b)]
        )

    tiles = partition_into_tiles(
        distinct_shapes(layer, plane, "_shape", [key]).drop("_shape"), limits
    )
    # Test for contact on the original edges, because the union introduces rounding in the vertices.
    contacts = intersect_parts(self_join(tiles), "contact", ascending=True)
    if not measure_overlap:
        return contacts.distinct()
    regions = replace(tiles, parts=checkpoint(_union_parts(tiles)))
    overlaps = intersect_parts(
        self_join(regions), "area", keep_touching=False, ascending=True
    )
    shared_area = zero_below(sum_or_zero("area"), MIN_AREA).alias("shared_area")
    return union_by_name(contacts, overlaps).groupBy(key_a, key_b).agg(shared_area)


def _union_parts(tiling: Tiling, as_shapes: bool = False) -> DataFrame:
    """Union parts by tile and attributes into one part, or one ``geom``, with its ``area``.

    The salt buckets (``lane``) of a skewed tile are unioned separately and then merged by tree
    reduction, so no group ever holds more than one bucket's worth of parts.
    """
    parts = tiling.parts
    bucket_size = tiling.limits.parts_per_lane
    keys = [*tiling.attributes(), *TILE]
    if (skewed_tiles := tiling.lanes_by_tile(tiling.attributes())) is not None:
        parts = join_left(parts, skewed_tiles, keys).withColumn("lane", part_salt())
        num_buckets = math.ceil(tiling.most_parts_in_a_tile / bucket_size)
        while num_buckets > 1:
            parts = _union_groups(parts, [*keys, "lane"], tiling.tasks, as_shapes=False)
            parts = parts.withColumn("lane", F.floor(F.col("lane") / bucket_size))
            num_buckets = math.ceil(num_buckets / bucket_size)
    return _union_groups(parts, keys, tiling.tasks, as_shapes)


def _union_groups(
    parts: DataFrame, keys: Sequence[str], num_partitions: int, as_shapes: bool
) -> DataFrame:
    # Sort the members so that neighbours are unioned first and the result is deterministic.
    members = F.sort_array(F.collect_list(F.struct("min_x", "min_y", "rings")))["rings"]
    groups = (
        parts.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(
            *[F.min(name).alias(name) for name in BOUNDS[:2]],
            *[F.max(name).alias(name) for name in BOUNDS[2:]],
            F.sum("vertices").alias("vertices"),
            members.alias("members"),
        )
    )
    part_schema = {name: PART_COLUMNS[name] for name in ("vertices", "rings")}
    geometry_schema = {"geom": SHAPE_TYPE} if as_shapes else part_schema
    union_func = partial(_union_slice, as_shapes=as_shapes)
    return map_slices(
        groups, union_func, [*keys, *BOUNDS], {"area": "double", **geometry_schema}
    )


def _union_slice(
    groups: pa.RecordBatch, as_shapes: bool
) -> Iterator[tuple[np.ndarray, list]]:
    group_ids = np.repeat(
        np.arange(len(groups)), groups["members"].value_lengths().to_numpy()
    )
    for row_idx, union in union_by_group(
        Rings.unpack(groups["members"].flatten()), group_ids, get_bounding_boxes(groups)
    ):
        areas = np.bincount(union.owner, union.ring_areas(), union.count).astype(float)
        if as_shapes:
            non_empty = np.flatnonzero(areas > 0)
            yield row_idx[non_empty], [
                areas[non_empty],
                union.take(non_empty).to_shapes(),
            ]
        else:
            yield row_idx, [areas, union.points_per_shape(), union.pack()]
