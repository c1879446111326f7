"""Steps that take one layer a feature at a time. All of them are built-in expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import case_when
from tallyward.functions.hashing import fingerprint
from tallyward.functions.projections import (
    KNOWN_SYSTEMS,
    LON_LAT,
    CoordinateSystem,
    reproject,
)
from tallyward.functions.shapes import bounds, has_shape, planar_area

CELL = ("_cell_x", "_cell_y")


def reproject_layer(
    layer: DataFrame,
    to: CoordinateSystem,
    known: Sequence[CoordinateSystem] = KNOWN_SYSTEMS,
) -> DataFrame:
    """The layer in another coordinate system, with all of its rows and attributes.

    Each feature is converted from its own ``srid``. A shape that is empty, or in a system that is
    not ``known``, becomes null.
    """
    moved = case_when(
        [
            (F.col("srid") == source.srid, reproject(F.col("geom"), source, to))
            for source in dict.fromkeys([to, *known])
        ]
    )
    return layer.withColumns(
        {"geom": F.when(has_shape("geom"), moved), "srid": F.lit(to.srid)}
    )


def with_bounds(layer: DataFrame) -> DataFrame:
    """Add each shape's ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    return layer.withColumns(bounds("geom"))


def explode_to_grid_cells(boxes: DataFrame, size: int, *keep: str) -> DataFrame:
    """One row per box and ``CELL`` of a square grid that it overlaps or touches."""
    for cell, axis in zip(CELL, "xy", strict=True):
        span = f"sequence(floor(min_{axis} / {size}), floor(max_{axis} / {size}))"
        boxes = boxes.withColumn(cell, F.explode(F.expr(span)))
    return boxes.select(*keep, *CELL)


def with_area(layer: DataFrame, name: str = "area") -> DataFrame:
    """Add each shape's planar area. A shape in degrees has none, and fails the job."""
    in_degrees = (F.col("srid") == LON_LAT.srid) & F.col("geom").isNotNull()
    refusal = F.raise_error(
        "reproject longitude and latitude to a plane before measuring areas"
    )
    return layer.withColumn(
        name, F.when(in_degrees, refusal).otherwise(planar_area("geom"))
    )


def filter_usable_features(layer: DataFrame, plane: CoordinateSystem) -> DataFrame:
    """The features that have a shape which can be brought into ``plane``."""
    if not plane.planar:
        raise ValueError("shapes can only be compared in a planar coordinate system")
    srids = sorted({system.srid for system in (plane, *KNOWN_SYSTEMS)})
    return layer.filter(F.col("srid").isin(srids) & has_shape("geom"))


def distinct_shapes(
    layer: DataFrame,
    plane: CoordinateSystem,
    key: str,
    by: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``by`` and usable shape: ``key``, ``aggregates`` and ``geom`` in ``plane``.

    Many features often share one shape, such as all offers in a census block. They are merged
    before the shuffle, so geometry is done once per shape however many copies there are.
    """
    merged = (
        filter_usable_features(layer, plane)
        .groupBy(*by, _shape_key().alias(key))
        .agg(*aggregates, F.first("srid").alias("srid"), F.first("geom").alias("geom"))
    )
    return reproject_layer(merged, plane).drop("srid")


def attributes_with_shape_key(layer: DataFrame, key: str) -> DataFrame:
    """Every feature's attributes, with the ``key`` of :func:`distinct_shapes` for its shape."""
    return layer.withColumn(key, _shape_key()).drop("srid", "geom")


def _shape_key() -> Column:
    # The hash of nested arrays sees their vertices, but not how they are split into rings.
    return fingerprint("srid", "array_size(geom)", "array_size(flatten(geom))", "geom")
