"""Broadband availability, provider footprints and underserved regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import zero_below
from tallyward.functions.projections import WEB_MERCATOR
from tallyward.operators import spatial
from tallyward.operators.graph import connected_components
from tallyward.operators.joins import join_left
from tallyward.operators.shares import with_group_summary
from tallyward.operators.spatial.layers import filter_usable_features
from tallyward.operators.spatial.overlay import MIN_AREA
from tallyward.plans.broadband.speeds import rounded_download_speed
from tallyward.runtime import broadcast_if_small, checkpoint, spread

PROVIDER = ("layer_name", "provider")

# Minimum mean download speed, in Mbit/s, for a district to count as served.
ADEQUATE_SPEED = 100
BENCHMARK_SPEEDS = (25, ADEQUATE_SPEED, 1000)

# Sketches with 2^14 entries are exact up to that cardinality, with about 0.8% error above it.
SKETCH_SIZE_LOG2 = 14


def covered_shares(regions: DataFrame, covered_pieces: DataFrame) -> DataFrame:
    """Compute each district's covered area and share from the outputs of ``covered_regions``."""
    join_keys = regions.drop("area").columns
    covered_totals = covered_pieces.groupBy(*join_keys).agg(
        F.sum("area").alias("covered")
    )
    covered_area = zero_below(F.least(F.zeroifnull("covered"), "area"), MIN_AREA)
    return regions.join(covered_totals, join_keys, "left").select(
        *join_keys,
        F.col("area").alias("district_area"),
        covered_area.alias("covered_area"),
        F.try_divide(covered_area, "area").alias("covered_share"),
    )


def speed_access(
    districts: DataFrame,
    coverage: DataFrame,
    thresholds: Sequence[int] = BENCHMARK_SPEEDS,
) -> DataFrame:
    """Compute the area served at ``min_speed`` or faster, per district and threshold.

    This measures what a household could order. Unlike a mean over all offers, it does not drop
    when a slow offer is added alongside a fast one.
    """
    exploded_thresholds = F.explode(F.lit(list(thresholds)))
    qualifying_coverage = (
        coverage.filter(~F.isnan("max_ad_dn"))
        .withColumn("min_speed", exploded_thresholds)
        .filter("max_ad_dn >= min_speed")
    )
    regions, pieces = spatial.covered_regions(
        districts, qualifying_coverage, "cd_code", ["min_speed"], with_shapes=False
    )
    return covered_shares(regions.withColumn("min_speed", exploded_thresholds), pieces)


def footprint_areas(coverage: DataFrame, footprints: DataFrame) -> DataFrame:
    """Compute the sum of feature areas and the area of their union, per layer and provider."""
    feature_totals = (
        spread(
            filter_usable_features(coverage, WEB_MERCATOR).select(
                *PROVIDER, "srid", "geom"
            )
        )
        .transform(spatial.reproject_layer, WEB_MERCATOR)
        .transform(spatial.with_area)
        .groupBy(*PROVIDER)
        .agg(F.count("*").alias("feature_count"), F.sum("area").alias("summed_area"))
    )
    footprint_totals = footprints.groupBy(*PROVIDER).agg(
        F.sum("area").alias("footprint_area")
    )
    area = F.least(F.zeroifnull("footprint_area"), "summed_area")
    return join_left(feature_totals, footprint_totals, PROVIDER).withColumn(
        "footprint_area", area
    )


def blocks_served(coverage: DataFrame) -> DataFrame:
    """Count features and estimate distinct blocks per layer and technology, with layer subtotals.

    Blocks are counted with theta sketches. Each partition shuffles one sketch per group regardless
    of its size, and a layer's subtotal is the union of its per-technology sketches.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("block_code"), SKETCH_SIZE_LOG2)
    technology_sketches = (
        coverage.filter("block_code IS NOT NULL")
        .groupBy("layer_name", "technology")
        .agg(F.count("*").alias("features"), sketch.alias("blocks"))
    )
    grouping_sets = [["layer_name", "technology"], ["layer_name"]]
    block_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("blocks", SKETCH_SIZE_LOG2)
    )
    return (
        technology_sketches.groupingSets(grouping_sets, "layer_name", "technology")
        .agg(
            (F.grouping("technology") == 1).alias("is_total"),
            F.sum("features").alias("feature_count"),
            block_estimate.alias("block_estimate"),
        )
        .select(
            "layer_name", "is_total", "technology", "feature_count", "block_estimate"
        )
    )


def underserved_regions(
    districts: DataFrame, speeds: DataFrame, min_speed: float = ADEQUATE_SPEED
) -> DataFrame:
    """Group adjacent districts with slow or no service into regions, keyed by their lowest code.

    ``speeds`` is the result of :func:`~.speeds.mean_speeds`. A district that is covered at an
    unknown speed does not count as underserved.
    """
    is_slow = (rounded_download_speed() < min_speed).eqNullSafe(True)
    served_codes = speeds.filter((F.col("overlap_area") > 0) & ~is_slow).select(
        "cd_code"
    )
    shapes = districts.select("cd_code", "srid", "geom")
    underserved = checkpoint(
        shapes.join(broadcast_if_small(served_codes), "cd_code", "left_anti")
    )
    edges = spatial.adjacent_regions(underserved, "cd_code", measure_overlap=False)
    members = (
        underserved.select("cd_code")
        .distinct()
        .join(
            connected_components(edges).toDF("cd_code", "component"), "cd_code", "left"
        )
        .withColumn("component", F.coalesce("component", "cd_code"))
    )
    region_aggs = {"region_code": F.min("cd_code"), "region_size": F.count("*")}
    return with_group_summary(checkpoint(members), ["component"], region_aggs).drop(
        "component"
    )
