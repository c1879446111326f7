"""Entry points for the broadband analyses. Queries that produce geometries write them as layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.projections import WEB_MERCATOR, AlbersEqualArea
from tallyward.functions.shapes import BOUNDS, vertex_count
from tallyward.operators import spatial
from tallyward.plans.broadband import lookup, maps, service, speeds
from tallyward.plans.outputs import Outputs
from tallyward.runtime import spread
from tallyward.sources.tables import read_table, read_tables

# The state's equal-area projection. It has no public code, so its SRID is in the private range.
STATE_EQUAL_AREA = AlbersEqualArea(
    srid=900_001, parallels=(29.5, 37.5), origin_lat=27.0, origin_lon=-146.0
)


def district_broadband(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str = speeds.CONSUMER_LAYER,
) -> DataFrame:
    """Compute area-weighted download and upload speeds for every district with coverage.

    Writes the district layer with both means added, and quarantines unusable features.
    """
    districts, coverage = speeds.read_layers(spark, data_dir, layer)
    outputs = Outputs(spark, output_dir)
    outputs.replace_all(
        {
            "final/district_broadband": speeds.with_mean_speeds(districts, coverage),
            "set_aside/coverage_features": speeds.unusable_features(coverage),
            "set_aside/districts": speeds.unusable_features(districts),
        }
    )
    return (
        outputs.table("final/district_broadband").read().select(*speeds.DISTRICT_SPEEDS)
    )


def approx_district_broadband(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's mean download speed to within about 2% of its maximum speed."""
    return speeds.preview_speeds(*speeds.read_layers(spark, data_dir))


def district_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area-weighted median download speed of each district."""
    return speeds.median_speeds(*speeds.read_layers(spark, data_dir))


def district_coverage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all intersecting pairs of districts and coverage features, across all layers."""
    pairs = spatial.spatial_join(
        *read_tables(spark, data_dir, "broadband_coverage", "districts")
    )
    return pairs.select("object_id", "feature_id", "cd_code", "layer_name")


def overlay_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overlay consumer coverage on districts and return the area of each intersection."""
    pieces = speeds.coverage_pieces(*speeds.read_layers(spark, data_dir))
    return (
        Outputs(spark, output_dir)
        .replace("final/overlay_pieces", pieces)
        .drop("srid", "geom")
    )


def district_covered_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the area and share of each district that has consumer service."""
    regions, covered = spatial.covered_regions(
        *speeds.read_layers(spark, data_dir), "cd_code"
    )
    stored_df = Outputs(spark, output_dir).replace(
        "final/district_covered_area", covered
    )
    return service.covered_shares(regions, stored_df)


def district_speed_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each district's area where 25, 100 and 1,000 Mbit/s are available."""
    return service.speed_access(*speeds.read_layers(spark, data_dir))


def provider_footprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each provider's service area, counting overlaps once."""
    coverage = read_table(spark, data_dir, "broadband_coverage")
    footprints = spatial.dissolve_layer(coverage, service.PROVIDER)
    stored_df = Outputs(spark, output_dir).replace(
        "final/provider_footprints", footprints
    )
    return service.footprint_areas(coverage, stored_df)


def county_outlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dissolve districts into county and state outlines for mapping county-level results."""
    districts = read_table(spark, data_dir, "districts")
    stored_df = Outputs(spark, output_dir).replace(
        maps.OUTLINES, maps.area_outlines(districts)
    )
    return maps.describe_outlines(districts, stored_df)


def district_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of districts that touch or overlap."""
    pairs = spatial.adjacent_regions(
        read_table(spark, data_dir, "districts"), "cd_code"
    )
    contact_type = (
        F.when(F.col("shared_area") > 0, "overlap").otherwise("touch").alias("contact")
    )
    return pairs.select("cd_code_a", "cd_code_b", contact_type, "shared_area")


def underserved_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contiguous districts with slow or no broadband, for planning shared build-outs."""
    districts, coverage = speeds.read_layers(spark, data_dir)
    return service.underserved_regions(
        districts, speeds.mean_speeds(districts, coverage)
    )


def chunked_district_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the districts that contain the centre of each coverage feature."""
    return lookup.locate_features(
        *read_tables(spark, data_dir, "broadband_coverage", "districts")
    )


def approx_blocks_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct census blocks served per layer and technology."""
    return service.blocks_served(read_table(spark, data_dir, "broadband_coverage"))


def reproject_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproject all coverage features to Web Mercator and add their projected bounds and area."""
    projected_df = (
        spread(read_table(spark, data_dir, "broadband_coverage"))
        .transform(spatial.reproject_layer, WEB_MERCATOR)
        .withColumn("vertex_count", vertex_count("geom"))
        .transform(spatial.with_bounds)
        .transform(spatial.with_area)
    )
    stored_df = Outputs(spark, output_dir).replace(
        "final/coverage_web_mercator", projected_df
    )
    return stored_df.select("feature_id", "vertex_count", *BOUNDS, "area")


def district_equal_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproject districts to the state's equal-area CRS and add true and Web Mercator areas."""
    projected_df = (
        spread(read_table(spark, data_dir, "districts"))
        .transform(spatial.reproject_layer, WEB_MERCATOR)
        .transform(spatial.with_area, "mercator_area")
        .transform(spatial.reproject_layer, STATE_EQUAL_AREA)
        .transform(spatial.with_area, "albers_area")
        .transform(spatial.with_bounds)
    )
    stored_df = Outputs(spark, output_dir).replace(
        "final/districts_equal_area", projected_df
    )
    return stored_df.select(
        "object_id", "cd_code", "mercator_area", "albers_area", *BOUNDS
    )
