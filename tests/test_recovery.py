"""Jobs must produce the same rows after executor loss."""

import pytest

from tallyward.operators.joins import join_full
from tallyward.plans.broadband.queries import county_outlines, district_broadband
from tallyward.plans.downloads.statewide import load_statewide_files
from tallyward.plans.outputs import Outputs
from tests.losses import assert_recovers_from_shuffle_loss, drop_shuffle_outputs
from tests.support import data_dir, write_files
from tests.test_large_files import build_enrollment_file, local_mirror_options


def test_dropping_shuffle_outputs_forces_recomputation(spark):
    uuid_df = (
        spark.range(9)
        .selectExpr("reflect('java.util.UUID', 'randomUUID')")
        .repartition(2)
    )
    initial_rows = set(uuid_df.collect())
    assert set(uuid_df.collect()) == initial_rows
    drop_shuffle_outputs(spark)
    assert set(uuid_df.collect()).isdisjoint(initial_rows)


@pytest.mark.parametrize("analysis", [district_broadband, county_outlines])
def test_analyses_recover_from_executor_loss(spark, analysis):
    assert_recovers_from_shuffle_loss(
        spark, lambda: analysis(spark, data_dir("sf0.001"))
    )


def test_skew_join_recovers_from_executor_loss(spark):
    left = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key", "id % 7 AS a"
    )
    right = spark.range(900).selectExpr("IF(id < 3, NULL, 9 * id) AS key", "id AS b")
    join_inputs = left.repartition(5), right.repartition(4)
    assert_recovers_from_shuffle_loss(
        spark, lambda: join_full(*join_inputs, ["key"], split_hot_keys=True)
    )


def test_statewide_load_recovers_from_executor_loss(spark, tmp_path):
    site_dir = write_files(tmp_path, big=build_enrollment_file(500))
    sources = {f"{site_dir}/big.txt": 2019, "https://x.example/big.txt": 2020}
    options = {"segment_bytes": 3000, **local_mirror_options(site_dir)}
    assert_recovers_from_shuffle_loss(
        spark, lambda: load_statewide_files(sources, Outputs(spark), **options)
    )
