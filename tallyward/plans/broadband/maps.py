"""Build county and state base maps by dissolving school districts.

Outlines from another source would not align with the district boundaries, leaving slivers on a
map that shows both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.arithmetic import array_sum
from tallyward.functions.projections import WEB_MERCATOR
from tallyward.functions.shapes import planar_area, ring_area, ring_length
from tallyward.operators.joins import join_left
from tallyward.operators.spatial import outline_layer
from tallyward.operators.spatial.layers import filter_usable_features
from tallyward.operators.spatial.overlay import MIN_AREA

OUTLINES = "final/county_outlines"
AREA = ["area_level", "area_code"]


def _explode_area_levels(districts: DataFrame) -> DataFrame:
    """Emit two rows per usable district: one for its county (code prefix) and one for the state."""
    levels = (
        "stack(2, 'county', left(cd_code, 2), 'state', '00') AS (area_level, area_code)"
    )
    return filter_usable_features(districts, WEB_MERCATOR).selectExpr(
        levels, "cd_code", "srid", "geom"
    )


def area_outlines(districts: DataFrame) -> DataFrame:
    """Return a Web Mercator layer with one polygon per connected part of a county or the state."""
    return outline_layer(_explode_area_levels(districts), AREA)


def describe_outlines(districts: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return district, polygon and hole counts, planar area and boundary length for each area.

    Polygons and holes below ``MIN_AREA`` are artefacts: they affect area and length, but are
    excluded from the counts.
    """
    rings = F.col("geom")[0]
    area = planar_area("geom")
    holes = F.filter(
        rings, lambda ring, index: (index > 0) & (ring_area(ring) >= MIN_AREA)
    )
    metrics = outlines.groupBy(*AREA).agg(
        F.count_if(area >= MIN_AREA).alias("polygon_count"),
        F.sum(F.array_size(holes)).alias("hole_count"),
        F.sum(area).alias("area"),
        F.sum(array_sum(F.transform(rings, ring_length))).alias("boundary_length"),
    )
    district_count = F.countDistinct("cd_code").alias("district_count")
    return join_left(
        _explode_area_levels(districts).groupBy(*AREA).agg(district_count),
        metrics,
        AREA,
    ).fillna(0)
