"""Corpus pipeline tests. The insults in these documents are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.brute_force import assert_valid_packing
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, table

STAGES = dict(corpus_pipeline.STAGES)
_RNG = random.Random(0)
ORIGINAL, OTHER, PASSAGE = (
    generate_text(_RNG, num_words).strip() for num_words in (400, 100, 60)
)
TEXTS = {
    1: f"{ORIGINAL}\n{PASSAGE}",
    2: f"{ORIGINAL}\n{PASSAGE}",
    3: f"{apply_random_edits(_RNG, ORIGINAL, 3)}\n{PASSAGE}",
    4: f"{OTHER} {PASSAGE}",
    5: PASSAGE,
    6: f"You stupid moron. {generate_text(_RNG, 50)}",
    7: "You are not stupid.",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = make_documents(spark, TEXTS).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
    docs.write.parquet(f"{path}/documents.parquet")
    labels = table(spark, "doc_id bigint, toxic int", (1, 0), (6, 1))
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_filters_previous_stage_output(spark, folder, tmp_path):
    docs, doc_ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.dtypes == docs.dtypes
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [[1, 2, 3, 4, 5, 7], [1, 4, 5, 7], [1, 4, 7]]
    expected_texts = {1: TEXTS[1], 4: f"{OTHER} ", 7: TEXTS[7]}
    assert_rows_equal(
        docs, [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    )


def test_end_to_end_run_packs_remaining_documents(spark, folder):
    placements = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in placements) == [1, 4, 7]
    assert assert_valid_packing(placements, 4096) == 1


@pytest.mark.parametrize("name", STAGES)
def test_edge_case_rows(spark, folder, name):
    docs = make_edge_case_documents(spark)
    result = STAGES[name](spark, docs, folder)
    duplicate_ids = [] if name in ("toxicity", "packing") else [5, 2**62 + 1]
    expected = {
        doc_id: text
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id not in (None, *duplicate_ids)
    }
    if name == "repeated_passages":
        expected[2**62 + 1] = "end"
    if name == "packing":
        assert {row.doc_id for row in result.collect()} == set(expected)
    else:
        extra_values = ["extra"] * (len(docs.columns) - 2)
        assert result.columns == docs.columns
        assert_rows_equal(result, [(*row, *extra_values) for row in expected.items()])


@pytest.mark.parametrize("name", STAGES)
def test_empty_input(spark, folder, name):
    assert STAGES[name](spark, make_documents(spark, {}), folder).count() == 0
