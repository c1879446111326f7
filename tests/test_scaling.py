"""Skew from hot keys and overlapping shapes must be spread across tasks without changing results."""

import math
import re
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyward.operators.aggregates import deduplicate_by_key
from tallyward.operators.joins import join_left
from tallyward.operators.skew import salted_join, salted_lookup
from tallyward.operators.spatial import dissolve_layer, zone_overlaps
from tallyward.operators.spatial.overlay import intersect_parts
from tallyward.operators.spatial.tiling import (
    TileLimits,
    copartition_into_tiles,
    pair_parts,
)
from tallyward.plans.broadband.speeds import with_mean_speeds
from tallyward.plans.housing import classification, estimates
from tallyward.plans.schools.absence import build_school_key_crosswalk
from tallyward.runtime import broadcast_if_small, checkpoint
from tallyward.sources import delimited
from tallyward.sources.tables import read_table
from tallyward.streaming import housing
from tallyward.streaming.runner import read_file_stream
from tests.geometry import as_geom, box, star
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_input_table,
    get_physical_plan,
    count_rows_per_partition,
)


def create_square_layer(df, min_x_expr: str, side: int = 100):
    """Create a layer with one square per row, its left edge at SQL expression ``min_x_expr``."""
    corners = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
    ring = ", ".join(
        f"(double({min_x_expr}) + {x} AS x, {y}D AS y)" for x, y in corners
    )
    return df.selectExpr("*", "3857 AS srid", f"array(array(array({ring}))) AS geom")


@pytest.fixture
def session(spark):
    """Return a session with low size thresholds, so small inputs get full-scale query plans."""
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    return session


def create_skewed_persons(session):
    persons = read_table(session, data_dir("sf0.01"), "persons")
    return persons.withColumn(
        "puma", F.expr("IF(serial % 3 = 0, 1, puma)")
    ).repartition(4)


def test_uses_skew_join_when_rents_are_too_large_to_broadcast(session):
    persons = create_skewed_persons(session)

    def compute_multipliers(max_broadcast_rows):
        rents = broadcast_if_small(
            classification.area_median_rent(persons), max_broadcast_rows
        )
        design = estimates.person_design(persons).transform(
            lambda df: classification.classify_doubled_up(df, rents=rents)
        )
        return estimates.student_multipliers(estimates.county_moments(design))

    shuffled = compute_multipliers(0)
    assert_rows_equal(shuffled, compute_multipliers(10**6).collect())
    assert "SortMergeJoin(skew=true)" in get_physical_plan(shuffled)


def test_rent_join_shuffles_only_categorized_persons(session):
    persons = read_table(session, data_dir("sf0.01"), "persons")

    def build_design(max_broadcast_rows):
        return estimates.person_design(persons).transform(
            partial(
                classification.classify_for_estimates,
                max_broadcast_rows=max_broadcast_rows,
            )
        )

    shuffled = build_design(0).rows
    assert len(rows := shuffled.collect()) == persons.count()
    assert_rows_equal(build_design(10**6).rows, rows)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(shuffled)
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < persons.count() / 4
    for estimator in (estimates.county_moments, estimates.replicate_totals):
        assert_rows_equal(
            estimator(build_design(0)), estimator(build_design(10**6)).collect()
        )


def test_streaming_uses_skew_join_for_hot_area(session, tmp_path, monkeypatch):
    persons = create_skewed_persons(session)
    plans = []

    def record_plan(table, moments, batch_id, combine):
        moments.collect()
        plans.append(get_physical_plan(moments))

    monkeypatch.setattr(housing, "add_to_sums", record_plan)
    persons.write.parquet(f"{tmp_path}/in")
    persons_stream = read_file_stream(session, f"{tmp_path}/in", "persons")
    rents = broadcast_if_small(classification.area_median_rent(persons), max_rows=0)
    housing.maintain_doubled_up_totals(
        persons_stream, rents, str(tmp_path)
    ).query.awaitTermination()
    assert "SortMergeJoin(skew=true)" in plans[0]


def test_join_to_own_aggregate_splits_hot_key(session):
    skewed_df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined = join_left(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 10_000 for row in joined.collect()) == 10_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined)


def test_salted_join_splits_hot_key_without_aqe(session):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined = checkpoint(
        salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", "id")
    )
    assert_rows_equal(
        joined.groupBy("count").agg(F.countDistinct("id")),
        [(1, 20_000), (10_000, 10_000)],
    )
    assert (
        max(partition_sizes := count_rows_per_partition(joined)) < 2000
        and sum(partition_sizes) == 30_000
    )


def test_salted_lookup_requires_only_hot_key_counts(session):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup = session.range(0, 15_000, 1, 2).selectExpr("id AS key", "id = 0 AS is_hot")
    hot_key_counts = skewed_df.groupBy("key").count().filter("count > 1")
    joined = checkpoint(
        salted_lookup(skewed_df, lookup, ["key"], hot_key_counts, "count", "id")
    )
    assert_rows_equal(
        joined.groupBy("is_hot").count(), [(False, 10_000), (True, 10_000)]
    )
    assert max(count_rows_per_partition(joined)) < 2000


def test_null_school_keys_are_spread_across_partitions(session):
    absenteeism = session.range(9000).selectExpr(
        "'S' AS aggregate_level",
        "'TA' AS reporting_category",
        "IF(id % 3 = 0, NULL, 1) AS county_code",
        "2 AS district_code",
        "int(id) AS school_code",
        "'Elm' AS school_name",
    )
    enrollment = session.range(9000).selectExpr(
        "format_string('0100002%07d', id) AS cds_code"
    )
    crosswalk = checkpoint(build_school_key_crosswalk(absenteeism, enrollment))
    assert_rows_equal(
        crosswalk.groupBy("padded_matches").count(), [(True, 6000), (False, 3000)]
    )
    assert max(count_rows_per_partition(crosswalk)) < 1500


def test_hot_district_is_spread_across_partitions(session):
    codes = session.range(0, 900, 1, 8).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS cd_code"
    )
    offers = session.range(900).selectExpr("id", "10D AS max_ad_dn", "1D AS max_ad_up")
    layer = with_mean_speeds(
        create_square_layer(codes, "int(cd_code) * 200"),
        create_square_layer(offers, "id * 200"),
    )
    partition_sizes = count_rows_per_partition(checkpoint(layer))
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 150


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    deduplicated = deduplicate_by_key(
        spark.range(9000).selectExpr("id < 3000 AS hot", "id"), ["hot"], ["id"]
    )
    assert_rows_equal(deduplicated, [(True, 2999), (False, 8999)])
    assert "partial_max_by" in get_physical_plan(
        deduplicated
    ) and "Window" not in get_physical_plan(deduplicated)


def test_duplicate_shapes_are_measured_once_and_all_counted(spark):
    offers = create_square_layer(
        spark.range(50_000).selectExpr("double(id % 2) AS speed"), "50"
    )
    zones = create_square_layer(spark.range(1), "0")
    assert_rows_equal(
        zone_overlaps(offers, zones, "id", ["speed"]),
        [(0, 50_000, 50_000 * 5000.0, 0.5)],
    )


def test_spatial_join_and_dissolve_shuffle_each_input_once(spark):
    def count_shuffles(df):
        return len(
            re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE)
        )

    layer = create_square_layer(spark.range(10), "id * 70")
    join_inputs = copartition_into_tiles(
        layer.drop("srid"), layer.selectExpr("id AS zone", "geom"), TileLimits()
    )
    assert count_shuffles(pair_parts(*join_inputs)) == 2
    assert count_shuffles(dissolve_layer(layer, ["id"])) == 1


@pytest.mark.parametrize(
    "left", ["id / 1000", "0"], ids=["different shapes", "one shape"]
)
def test_overlapping_shapes_are_spread_across_partitions(spark, left):
    squares = create_square_layer(spark.range(3000), left).drop("srid")
    zone = create_square_layer(spark.range(1).toDF("zone"), "0").drop("srid")
    limits = TileLimits(parts_per_lane=50, vertices_per_task=1500)
    pairs = intersect_parts(
        pair_parts(*copartition_into_tiles(squares, zone, limits)), "contact"
    )
    partition_sizes = count_rows_per_partition(pairs)
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 3000 / 4


def test_distinct_overlapping_shapes_are_dissolved_hierarchically(spark):
    squares = create_square_layer(spark.range(2000), "id / 100")
    dissolved = dissolve_layer(squares, [], limits=TileLimits(parts_per_lane=12))
    assert dissolved.groupBy().sum("area").first()[0] == pytest.approx(119.99 * 100)


def test_grid_overlay_preserves_area_of_9000_point_star(spark):
    star_shape = star(9000, 500, 4000)
    zone = create_input_table(
        spark, "districts", {"cd_code": "s", "srid": 3857, "geom": as_geom(star_shape)}
    )
    corners = product(range(-4100, 4000, 410), repeat=2)
    cells = [{"geom": as_geom(box(x, y, x + 410, y + 410))} for x, y in corners]
    grid = create_input_table(spark, "broadband_coverage", *cells, srid=3857)
    (area,) = (
        zone_overlaps(grid, zone, "cd_code", []).agg(F.sum("overlap_area")).first()
    )
    assert area == pytest.approx(9000 * 500 * 4000 * math.sin(math.pi / 9000))


def test_large_file_among_small_files_is_spread_across_partitions(spark):
    body_expr = "'a,b' || repeat('\\n1,2', IF(id = 0, 200000, 3)) AS body"
    files = spark.range(0, 64, 1, 16).selectExpr("id", body_expr)
    lines = delimited.check_lines(delimited.with_layout(files))
    large_file = checkpoint(lines).filter("id = 0")
    assert max(count_rows_per_partition(large_file)) < 200_000 / 2
    assert_rows_equal(
        large_file.agg(F.countDistinct("line_no"), F.max("line_no")),
        [(200_000, 200_000)],
    )
