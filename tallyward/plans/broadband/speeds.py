"""Advertised speeds per school district.

A district code can appear in multiple rows of the district layer, as separate parts or duplicates.
Areas are planar, in Web Mercator square metres.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators import spatial
from tallyward.operators.distributions import weighted_median
from tallyward.runtime import broadcast_if_small
from tallyward.sources.polygons import filter_by_layer, shape_status
from tallyward.sources.tables import read_tables

CONSUMER_LAYER = "Fixed_Consumer_Deployment"

# Maps each advertised speed column (Mbit/s) to the output column for its mean.
MEAN_SPEEDS = {"max_ad_dn": "avg_dn", "max_ad_up": "avg_up"}
DISTRICT_SPEEDS = (
    "object_id",
    "cd_code",
    "district_name",
    "overlap_area",
    *MEAN_SPEEDS.values(),
)

# Tolerance, relative to the total area, for treating a cumulative area as exactly half.
MEDIAN_TOLERANCE = 1e-9


def read_layers(
    spark: SparkSession, data_dir: str, layer: str = CONSUMER_LAYER
) -> tuple[DataFrame, DataFrame]:
    """Read the districts and the given coverage layer."""
    districts, coverage = read_tables(
        spark, data_dir, "districts", "broadband_coverage"
    )
    return districts, filter_by_layer(coverage, layer)


def mean_speeds(districts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Compute ``overlap_area``, ``avg_dn`` and ``avg_up`` per ``cd_code`` intersecting coverage."""
    means = spatial.area_weighted_mean(
        coverage, districts, "cd_code", list(MEAN_SPEEDS)
    )
    return means.withColumnsRenamed(MEAN_SPEEDS)


def with_mean_speeds(districts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Join districts to their :func:`mean_speeds`, dropping those that intersect no feature."""
    return districts.join(
        broadcast_if_small(mean_speeds(districts, coverage)), "cd_code"
    )


def rounded_download_speed() -> Column:
    """Round ``avg_dn`` so floating-point error does not affect threshold comparisons."""
    return F.round("avg_dn", 3)


def unusable_features(layer: DataFrame) -> DataFrame:
    """Return the features excluded from spatial jobs, with a ``reason`` column."""
    return (
        layer.withColumn("reason", shape_status()).filter("reason != 'ok'").drop("geom")
    )


def preview_speeds(districts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Estimate each district's mean download speed by sampling its small overlaps."""
    means = spatial.sampled_area_weighted_mean(
        coverage, districts, "cd_code", "max_ad_dn"
    )
    # Round to hide floating-point differences caused by the order in which partitions are summed.
    estimates = means.select(
        "cd_code", F.round("max_ad_dn", 6).alias("avg_dn_estimate")
    )
    return districts.select("cd_code").distinct().join(estimates, "cd_code", "left")


def median_speeds(districts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Compute the area-weighted median download speed per district."""
    pieces = spatial.overlay_layers(coverage, districts, with_shapes=False)
    return weighted_median(
        pieces, ["cd_code"], "max_ad_dn", "area", MEDIAN_TOLERANCE
    ).toDF("cd_code", "piece_count", "total_area", "median_dn")


def coverage_pieces(districts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Intersect coverage with districts and return a layer with attributes from both."""
    pieces = spatial.overlay_layers(
        coverage.select("feature_id", *MEAN_SPEEDS, "srid", "geom"),
        districts.select("object_id", "cd_code", "srid", "geom"),
    )
    fraction = F.try_divide("area", "left_area").alias("feature_fraction")
    return pieces.select(
        "object_id",
        "feature_id",
        "cd_code",
        *MEAN_SPEEDS,
        "area",
        fraction,
        "srid",
        "geom"
    )
