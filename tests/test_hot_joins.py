"""Tests that hot-key splitting matches plain join results and avoids partition skew."""

import random

import pytest
from pyspark.sql import functions as F

from tallyward.operators.joins import join_full, join_inner, join_left
from tallyward.runtime import checkpoint
from tests.support import assert_rows_equal, count_rows_per_partition, table


@pytest.fixture
def session(spark):
    """Return a session with AQE disabled, so only the join operator can split skewed keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    return session


def test_left_join_splits_right_hot_key_across_partitions(session):
    left = session.range(0, 2000, 1, 2).selectExpr("id AS key")
    right = session.range(0, 20_000, 1, 4).selectExpr(
        "IF(id % 2 = 0, 0, id % 1000) AS key", "id"
    )
    joined = checkpoint(join_left(left, right, ["key"], split_hot_keys=True))
    assert_rows_equal(joined, join_left(left, right, ["key"]).collect())
    assert joined.filter("id IS NULL").count() == 1499
    assert max(count_rows_per_partition(joined)) < 20_000 / 6


@pytest.mark.parametrize("right_nulls", [0, 2])
def test_full_join_splits_hot_null_key_across_partitions(session, right_nulls):
    left = session.range(0, 20_000, 1, 4).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key", "id"
    )
    right = session.range(0, 500, 1, 2).selectExpr(
        f"IF(id < {right_nulls}, NULL, id) AS k", "id r"
    )
    joined = checkpoint(join_full(left, right, ["key"], ["k"], split_hot_keys=True))
    assert_rows_equal(joined, join_full(left, right, ["key"], ["k"]).collect())
    assert (
        max(partition_sizes := count_rows_per_partition(joined))
        < sum(partition_sizes) / 6
    )


@pytest.mark.parametrize("join", [join_inner, join_left, join_full])
def test_matches_nested_loop_join_with_skew_on_either_or_both_sides(spark, join):
    rng = random.Random(3)

    def make_skewed_rows(*hot_keys: tuple) -> list[tuple]:
        keys = [*hot_keys * 140, *[(rng.randrange(40), "rare") for _ in range(30)]]
        return [(*key, rng.randrange(3)) for key in keys]

    left_rows = make_skewed_rows((None, "both"), (1, None))
    right_rows = make_skewed_rows((None, "both"), (2, "right"))
    expected = [
        (*lhs, rhs[2]) for lhs in left_rows for rhs in right_rows if lhs[:2] == rhs[:2]
    ]
    matched_keys = {row[:2] for row in expected}
    if join is not join_inner:
        expected += [(*row, None) for row in left_rows if row[:2] not in matched_keys]
    if join is join_full:
        expected += [
            (*row[:2], None, row[2])
            for row in right_rows
            if row[:2] not in matched_keys
        ]
    left = table(spark, "a int, b string, x int", *left_rows)
    right = table(spark, "a int, b string, y int", *right_rows)
    assert_rows_equal(join(left, right, ["a", "b"], split_hot_keys=True), expected)
    assert (
        join(left.limit(0), right.limit(0), ["a", "b"], split_hot_keys=True).count()
        == 0
    )


def test_supports_self_join_with_aggregate(session):
    df = session.range(0, 9000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    joined = join_left(df.groupBy("key").count(), df, ["key"], split_hot_keys=True)
    assert_rows_equal(
        joined.groupBy("count").agg(F.countDistinct("id")), [(1, 6000), (3000, 3000)]
    )
