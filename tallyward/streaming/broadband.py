"""Streaming jobs for broadband coverage filings."""

from pyspark.sql import DataFrame

from tallyward.functions import divide
from tallyward.operators.aggregates import group_sum
from tallyward.operators.spatial import FixedLayer, zone_overlaps
from tallyward.plans.broadband.speeds import CONSUMER_LAYER, MEAN_SPEEDS
from tallyward.plans.settings import COUNTY_DIGITS
from tallyward.sources.polygons import filter_by_layer
from tallyward.sources.store import DEFAULT_NUM_BUCKETS, StoredTable, bucket_expression
from tallyward.streaming.runner import LiveTable, add_to_sums, start_stream

# Maps each speed to the column that stores sum(area * speed), the numerator of its weighted mean.
WEIGHTED_SUMS = {speed: f"{mean}_sum" for speed, mean in MEAN_SPEEDS.items()}


def maintain_district_speeds(
    coverage: DataFrame,
    districts: DataFrame,
    folder: str,
    every: str | None = None,
    layer: str = CONSUMER_LAYER,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> LiveTable:
    """Maintain area-weighted mean speeds for static ``districts`` as coverage features arrive.

    Only new features are overlaid, and only with nearby districts. The table stores running sums
    alongside the means, so each batch is weighted by its area, and one null speed makes a
    district's mean permanently null. The table is bucketed by county into ``buckets`` partitions,
    and each batch rewrites only the affected ones.
    """
    county_bucket = bucket_expression(f"left(cd_code, {COUNTY_DIGITS})", buckets)
    table = StoredTable(coverage.sparkSession, f"{folder}/table", [county_bucket])
    district_layer = FixedLayer(districts.select("cd_code", "srid", "geom"))
    weighted_exprs = [
        f"overlap_area * {speed} AS {name}" for speed, name in WEIGHTED_SUMS.items()
    ]

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        overlaps = zone_overlaps(
            batch, district_layer.near(batch), "cd_code", list(MEAN_SPEEDS)
        )
        increments = overlaps.selectExpr(
            "cd_code", "pair_count", "overlap_area", *weighted_exprs
        )
        add_to_sums(table, increments, batch_id, _compute_weighted_means)

    features = filter_by_layer(coverage, layer).select(*MEAN_SPEEDS, "srid", "geom")
    return LiveTable(table, start_stream(features, apply_batch, folder, every))


def _compute_weighted_means(sums: DataFrame) -> DataFrame:
    district_sums = group_sum(
        sums, ["cd_code"], ["pair_count", "overlap_area", *WEIGHTED_SUMS.values()]
    )
    return district_sums.withColumns(
        {
            mean: divide(WEIGHTED_SUMS[speed], "overlap_area")
            for speed, mean in MEAN_SPEEDS.items()
        }
    )
