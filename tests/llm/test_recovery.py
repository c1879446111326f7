"""Verify that corpus jobs return the same rows after executor loss."""

import pytest

import corpus_pipeline
from tallyward.llm.host_graph import propagate_trust
from tallyward.llm.queries import embedding_codes, spelling_groups
from tests.losses import assert_recovers_from_shuffle_loss
from tests.support import data_dir, table


@pytest.mark.parametrize("job", [embedding_codes, spelling_groups, corpus_pipeline.run])
def test_corpus_jobs_recover_from_executor_loss(spark, job):
    assert_recovers_from_shuffle_loss(spark, lambda: job(spark, data_dir("sf0.001")))


def test_trust_propagation_recovers_from_executor_loss(spark):
    links = spark.range(2000).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 211)) AS source",
        "string(id * id % 499) AS target",
    )
    schema = "host string, trust double, distrust double"
    seeds = table(spark, schema, ("0", 1.0, 0.0), ("4", 0.0, 1.0))
    assert_recovers_from_shuffle_loss(
        spark, lambda: propagate_trust(links, seeds, tolerance=0.5)
    )
