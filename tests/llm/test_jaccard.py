import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import queries, skip_index
from tallyward.llm.jaccard import cluster_by_jaccard
from tallyward.llm.linking import LinkForest, GroupVerifier
from tallyward.llm.statements import JACCARD_COMPONENTS_SQL, JACCARD_LINKS_SQL
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS_BY_ID,
    make_documents,
    apply_random_edits,
    generate_near_duplicates,
    make_edge_case_documents,
    generate_text,
    run_sample_sql,
)
from tests.support import assert_rows_equal, data_dir


def count_links_in_single_tile(
    token_sets: list[set[int]], threshold: Fraction
) -> dict[int, int]:
    zeros = np.zeros(len(token_sets), np.int64)
    slices = dict.fromkeys(["slice", "slice_a", "slice_b"], zeros)
    forest = LinkForest(
        pa.record_batch(
            {"doc_id": range(len(token_sets)), "copies": zeros + 1, **slices}
        )
    )
    ranks = np.array(
        [token for token_set in token_sets for token in sorted(token_set)], np.uint64
    )
    sizes = np.array([len(token_set) for token_set in token_sets])
    owned_mask = np.ones(len(ranks), bool)
    skip_index.join_sets(
        ranks, sizes, owned_mask, skip_index.JaccardBounds(threshold), forest
    )
    return {row["doc_id"]: row["links"] for row in forest.rows().to_pylist()}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from(["0.3", "0.5", "0.75", "0.9", "1"]).map(Fraction),
)
def test_skip_index_counts_each_link_exactly_once(token_sets, threshold):
    token_sets.sort(key=len)
    link_counts = [
        sum(brute_force.jaccard(a, b) >= threshold for b in token_sets) - 1
        for a in token_sets
    ]
    assert count_links_in_single_tile(token_sets, threshold) == {
        i: n for i, n in enumerate(link_counts) if n
    }


def test_near_duplicates_reuse_pivot_overlap_counts(monkeypatch):
    probe_sizes = []
    original_overlaps = skip_index.Postings.overlaps

    def overlaps_spy(postings, tokens):
        probe_sizes.append(len(tokens))
        return original_overlaps(postings, tokens)

    monkeypatch.setattr(skip_index.Postings, "overlaps", overlaps_spy)
    token_sets = [{unique_token, *range(100, 200)} for unique_token in range(50)]
    assert count_links_in_single_tile(token_sets, Fraction("0.9")) == dict.fromkeys(
        range(50), 49
    )
    assert probe_sizes[0] == 101 and set(probe_sizes[1:]) == {1}


@pytest.mark.parametrize(("words", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_clusters_and_links_match_brute_force(spark, words, threshold):
    texts = generate_near_duplicates(words)
    actual = cluster_by_jaccard(
        make_documents(spark, texts), words, float(threshold), sketch_bits=12
    )
    assert_rows_equal(actual, brute_force.jaccard_classes(texts, words, threshold))


@pytest.mark.parametrize("count_links", [True, False])
def test_tiled_verification_of_large_group_preserves_links(spark, count_links):
    rng = random.Random(4)
    original = generate_text(rng, 80)
    texts = {
        n: apply_random_edits(rng, original, n % 4 if n < 200 else 0)
        for n in range(400)
    }
    texts |= {400 + n: apply_random_edits(rng, texts[n], 1) for n in range(200)}
    actual = cluster_by_jaccard(
        make_documents(spark, texts),
        3,
        0.9,
        count_links=count_links,
        sketch_bits=4,
        slice_shingles=6000,
    )
    expected = brute_force.jaccard_classes(texts, 3, "0.9")
    assert_rows_equal(actual, [row[: 3 + count_links] for row in expected])


def test_clustering_large_clique_takes_linear_work(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def link_all(tile, forest):
        rows_processed.add(len(tile))
        forest.link(0, np.arange(1, len(tile)))

    members = spark.range(20_000).selectExpr(
        "0L AS leader", "id AS doc_id", "100L AS size"
    )
    verifier = GroupVerifier(
        members.selectExpr("doc_id", "1L AS copies"), link_all, 60_000
    )
    assert (
        verifier.connecting_links(members).select("doc_id").distinct().count() == 20_000
    )
    assert rows_processed.value <= 3 * 20_000


def test_pair_exactly_at_threshold_is_linked(spark):
    texts = {1: "a b c d e f g h i j", 2: "A b c d e f g h i", 3: "c d e f g h i j"}
    actual = cluster_by_jaccard(make_documents(spark, texts), 1, 0.9, sketch_bits=4)
    assert_rows_equal(actual, [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)])


def test_edge_case_rows(spark):
    expected = brute_force.jaccard_classes(EDGE_CASE_TEXTS_BY_ID, 5, "0.8")
    assert_rows_equal(cluster_by_jaccard(make_edge_case_documents(spark)), expected)


def test_empty_input(spark):
    assert cluster_by_jaccard(make_documents(spark, {})).count() == 0


def test_sample_corpus_components_match_reference_sql(spark):
    actual = queries.jaccard_components(spark, data_dir("sf0.01"))
    assert_rows_equal(actual, run_sample_sql(JACCARD_COMPONENTS_SQL))


def test_sample_corpus_links_match_reference_sql(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert_rows_equal(
        cluster_by_jaccard(docs, words=3, threshold=0.9),
        run_sample_sql(JACCARD_LINKS_SQL),
    )
