"""Tests for column, reshape, join, aggregate, share and distribution operators."""

import math
import random
import re
import statistics

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyward.operators import (
    aggregates,
    columns,
    distributions,
    joins,
    reshape,
    shares,
)
from tallyward.operators.chunks import apply_partitions
from tests.support import assert_rows_equal, table

parametrize_small_groups = pytest.mark.parametrize("small_groups", [False, True])


@pytest.fixture(scope="module")
def wide(spark):
    return table(
        spark,
        "Area name string, a.1 int, b int, b_se int, 2021 rate int",
        ("x", 1, 2, 3, 4),
    )


def test_column_selectors(wide):
    assert columns.select_columns(wide, 5, ("a.1", 3), "b").columns == [
        "2021 rate",
        "a.1",
        "b",
    ]
    assert_rows_equal(
        columns.select_columns(wide, re.compile("^b"), area=1), [(2, 3, "x")]
    )
    assert columns.drop_columns(wide, (1, 2), suffix="_se").columns == [
        "b",
        "2021 rate",
    ]


@pytest.mark.parametrize("selector", ["absent", 0, 6, ("b", "a.1")])
def test_unmatched_selector_raises(wide, selector):
    with pytest.raises(ValueError):
        columns.select_columns(wide, selector)


def test_rename_columns_allows_swaps_and_rejects_collisions(wide):
    assert columns.rename_columns(wide, {"b": "b_se", 4: "b"}).columns[2:4] == [
        "b_se",
        "b",
    ]
    with pytest.raises(ValueError, match="collide"):
        columns.rename_columns(wide, {1: "B"})


def test_normalize_headers_styles(wide):
    assert columns.normalize_headers(wide, "compact").columns[::4] == [
        "Areaname",
        "2021rate",
    ]
    assert columns.normalize_headers(wide, "dotted").columns[::4] == [
        "Area.name",
        "X2021.rate",
    ]


def test_relocate_columns(wide):
    assert_rows_equal(columns.relocate_columns(wide, "b"), [(2, "x", 1, 3, 4)])
    assert_rows_equal(
        columns.relocate_columns(wide, 1, 2, after="b_se"), [(2, 3, "x", 1, 4)]
    )


def test_derived_columns_can_reference_earlier_steps(wide):
    derived_df = columns.derive_columns(
        wide, {"c": F.col("b") * 10}, {"b": F.col("c") + 1}, consume=[(1, 2), "c"]
    )
    assert_rows_equal(
        columns.map_columns(derived_df, ("b", "b_se"), lambda value: -value),
        [(-21, -3, 4)],
    )


def test_filter_drops_nulls_and_sort_orders_nulls_last(spark):
    df = table(
        spark,
        "name string, n int",
        (None, 1),
        ("é", 1),
        ("a", None),
        ("Z", 1),
        ("b", 2),
    )
    assert [row.name for row in columns.sort_rows(df, "name").collect()] == [
        "Z",
        "a",
        "b",
        "é",
        None,
    ]
    assert_rows_equal(columns.filter_rows(df, "name != 'Z'", n=1), [("é", 1)])


def test_pivot_round_trip_preserves_nulls(spark):
    rows = [("x", 1, None), (None, 3, 4)]
    long_df = reshape.pivot_longer(
        table(spark, "id string, a int, b int", *rows),
        (2, 3),
        names_to="k",
        values_to="v",
    )
    assert long_df.count() == 4
    assert_rows_equal(reshape.pivot_wider(long_df, ["id"], "k", ["v"]), rows)
    with pytest.raises(SparkRuntimeException, match="several rows"):
        reshape.pivot_wider(long_df.union(long_df), ["id"], "k", ["v"], ["a"]).collect()


def test_pivot_wider_supports_multiple_value_columns(spark):
    pivoted_df = reshape.pivot_wider(
        table(spark, "id int, k string, v int, w int", (1, "a", 2, 3)),
        ["id"],
        "k",
        "vw",
        "ab",
    )
    assert pivoted_df.first().asDict() == {
        "id": 1,
        "v_a": 2,
        "v_b": None,
        "w_a": 3,
        "w_b": None,
    }


def test_union_tagged_fills_missing_columns_with_null(spark):
    dfs_by_year = {
        2017: table(spark, "a int", (1,), (1,)),
        2018: table(spark, "b int, a int", (2, 3)),
    }
    assert_rows_equal(
        reshape.union_tagged(dfs_by_year, "year"),
        [(2017, 1, None), (2017, 1, None), (2018, 3, 2)],
    )


def test_joins_are_null_safe(spark):
    left = table(spark, "k string, a int", ("x", 1), (None, 2))
    right = table(spark, "key string, b int", (None, 3), ("y", 4))
    assert_rows_equal(joins.join_inner(left, right, ["k"], ["key"]), [(None, 2, 3)])
    assert_rows_equal(
        joins.join_left(left, right, ["k"], ["key"]), [(None, 2, 3), ("x", 1, None)]
    )
    assert_rows_equal(
        joins.join_full(left, right, ["k"], ["key"]),
        [(None, 2, 3), ("x", 1, None), ("y", None, 4)],
    )
    with pytest.raises(ValueError, match="both sides"):
        joins.join_inner(left, left, ["k"])


def test_require_unique_raises_on_duplicate_keys_even_for_count(spark):
    df = table(spark, "a int, k string", (1, "x"), (2, None))
    assert_rows_equal(joins.require_unique(df, ["k"], "rows"), df.collect())
    with pytest.raises(SparkRuntimeException, match="rows has a key twice"):
        joins.require_unique(df.union(df), ["k"], "rows").count()


@pytest.fixture(scope="module")
def gappy(spark):
    rows = [
        ("a", 1, 10),
        ("a", 3, 10),
        ("a", None, 20),
        ("b", 2, 1),
        ("b", 6, 3),
        (None, None, 0),
    ]
    return table(spark, "g string, v int, w int", *rows)


def test_aggregates_propagate_or_skip_nulls(gappy):
    assert_rows_equal(
        aggregates.group_sum(gappy, ["g"], ["v"]), [("a", None), ("b", 8), (None, None)]
    )
    assert_rows_equal(
        aggregates.group_sum(gappy, ["g"], ["v"], skip_nulls=True),
        [("a", 4), ("b", 8), (None, 0)],
    )
    assert_rows_equal(
        aggregates.group_max(gappy, ["g"], "v"), [("a", None), ("b", 6), (None, None)]
    )
    assert_rows_equal(
        aggregates.group_concat(gappy, ["g"], "v", "+"),
        [("a", "1+3"), ("b", "2+6"), (None, "")],
    )
    assert_rows_equal(
        aggregates.weighted_mean(gappy, ["g"], ["v"], "w"),
        [("a", None), ("b", 5.0), (None, None)],
    )


def test_ratio_of_sums_skips_nulls_in_each_column_independently(gappy):
    rates_df = aggregates.ratio_of_sums(gappy, ["g"], "v", "w", scale=100)
    assert_rows_equal(
        rates_df, [("a", 4, 40, 10.0), ("b", 8, 4, 200.0), (None, 0, 0, None)]
    )


def test_frequency_table_without_grouping(gappy):
    assert_rows_equal(
        aggregates.frequency_table(gappy, "g"),
        [("a", 3, 1 / 2), ("b", 2, 1 / 3), (None, 1, 1 / 6)],
    )


def test_null_group_is_distinct_from_total_row(gappy):
    totals_df = aggregates.with_total_rows(gappy, [], {"g": "All"}, [F.sum("w")])
    assert_rows_equal(totals_df, [("a", 40), ("b", 4), (None, 0), ("All", 44)])


def test_deduplicate_by_key_keeps_selected_row_intact(gappy):
    assert_rows_equal(
        aggregates.deduplicate_by_key(gappy, ["g"], ["w"]),
        [("a", None, 20), ("b", 6, 3), (None, None, 0)],
    )
    lowest_df = aggregates.deduplicate_by_key(gappy, ["g"], ["v"], lowest=True)
    assert_rows_equal(lowest_df, [("a", None, 20), ("b", 2, 1), (None, None, 0)])


@parametrize_small_groups
def test_share_of_group_propagates_or_skips_nulls(gappy, small_groups):
    def get_group_a_shares(skip_nulls):
        shares_df = shares.share_of_group(
            gappy, ["g"], "v", "share", skip_nulls, small_groups
        )
        return shares_df.where("g = 'a'").select("v", "share")

    assert_rows_equal(get_group_a_shares(False), [(1, None), (3, None), (None, None)])
    assert_rows_equal(get_group_a_shares(True), [(1, 0.25), (3, 0.75), (None, None)])


@parametrize_small_groups
def test_index_to_first_does_not_skip_null_or_zero_base(spark, small_groups):
    rows = [
        (None, 2, 30),
        (None, 1, 20),
        ("m", 1, None),
        ("m", 2, 5),
        ("z", 1, 0),
        ("z", 2, 5),
    ]
    indexed_df = shares.index_to_first(
        table(spark, "g string, t int, v int", *rows),
        ["g"],
        "t",
        "v",
        "i",
        small_groups,
    )
    assert_rows_equal(
        indexed_df.where("t = 2").select("g", "i"),
        [(None, 1.5), ("m", None), ("z", math.inf)],
    )


def test_histogram_uses_right_closed_bins_and_includes_empty_bins(spark):
    df = table(spark, "x double", *[(x,) for x in (0.0, 0.5, 0.6, 3.0, None, math.inf)])
    assert_rows_equal(
        distributions.histogram(df, "x", bins=4),
        [(0, 0.0, 2), (1, 1.0, 1), (2, 2.0, 0), (3, 3.0, 1)],
    )


def test_facets_share_bins_and_constant_group_has_single_bin(spark):
    df = table(
        spark, "year int, f string, x int", (1, "a", 0), (1, None, 4), (2, "a", 7)
    )
    assert_rows_equal(
        distributions.faceted_histogram(df, "x", ["f"], bins=2, by=["year"]),
        [
            (1, "a", 0, 0.0, 1),
            (1, "a", 1, 4.0, 0),
            (1, None, 0, 0.0, 0),
            (1, None, 1, 4.0, 1),
            (2, "a", 0, 7.0, 1),
        ],
    )


@pytest.mark.parametrize("many_values", [False, True])
def test_weighted_median_matches_median_of_repeated_rows(spark, many_values):
    rng = random.Random(1)
    rows = [
        (
            rng.randrange(60),
            rng.choice([-900, 0, 900]) + rng.randrange(6),
            rng.randint(-1, 3),
        )
        for _ in range(400)
    ]
    rows += [(None, 10, 1), (None, 20, 1), (None, 40, 2), (None, None, 9)]
    values_by_group = {}
    for group, value, weight in rows:
        if value is not None and weight > 0:
            values_by_group.setdefault(group, []).extend([value] * weight)
    medians_df = distributions.weighted_median(
        table(spark, "g int, v int, w int", *rows), ["g"], "v", "w", 0, many_values
    )
    assert_rows_equal(
        medians_df.select("g", "median"),
        [(g, float(statistics.median(v))) for g, v in values_by_group.items()],
    )


def test_weighted_median_applies_tolerance_to_fractional_weights(spark):
    df = table(
        spark,
        "v double, w double",
        (1.0, 0.1),
        (2.0, 0.2),
        (4.0, 0.3 - 1e-12),
        (math.nan, 5.0),
    )
    assert distributions.weighted_median(df, [], "v", "w").first().median == 2
    assert (
        distributions.weighted_median(df, [], "v", "w", tolerance=1e-9).first().median
        == 3
    )


def make_chunk_aggregator():
    """Return a chunk function, defined locally so it is pickled by value for the workers."""

    def add_row_counts(chunk: pd.DataFrame, side: pd.DataFrame) -> pd.DataFrame:
        return chunk[["id"]].assign(chunk_rows=len(chunk), side_rows=len(side))

    return add_row_counts


@pytest.mark.parametrize("on", [[], ["k"]])
def test_apply_partitions_assigns_each_row_to_one_bounded_chunk(spark, on):
    df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 500 THEN 'hot' WHEN id < 550 THEN 'lone' END AS k"
    )
    side_df = table(spark, "k string", ("hot",), ("hot",), (None,), ("unused",))
    schema = "id bigint, chunk_rows int, side_rows int"
    results = apply_partitions(
        df,
        make_chunk_aggregator(),
        schema,
        side_df,
        on,
        partitions=9,
        rows_per_chunk=50,
    ).collect()
    assert sorted(row.id for row in results) == list(range(600))
    assert max(row.chunk_rows for row in results) < 100
    side_counts = {row.id: row.side_rows for row in results}
    assert [side_counts[row_id] for row_id in (0, 500, 550)] == (
        [2, 0, 1] if on else [4, 4, 4]
    )


def test_apply_partitions_rejects_side_data_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too large"):
        apply_partitions(
            spark.range(3),
            make_chunk_aggregator(),
            "id bigint",
            spark.range(100),
            max_side_bytes=50,
        )
