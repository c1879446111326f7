import random

import numpy as np
import pytest

from tallyward.llm import linking
from tallyward.llm.arrays import GOLDEN_GAMMA, mix64
from tallyward.llm.minhash import MinHash, estimate_jaccard, cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS_BY_ID,
    make_documents,
    apply_random_edits,
    generate_near_duplicates,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, table


def reference_clusters(texts: dict[int, str]) -> list[tuple]:
    return [row[:3] for row in brute_force.jaccard_classes(texts, 5, "0.8")]


def test_signature_is_independent_of_other_rows_in_batch():
    counts = np.array([0, 5, 70_000, 0, 1, 32_762, 9, 0])
    shingles = (
        np.random.default_rng(0).integers(0, 2**63, counts.sum()).astype(np.uint64)
    )
    batch_signatures = MinHash().signatures(shingles, counts)
    for signature, doc_shingles in zip(
        batch_signatures, np.split(shingles, np.cumsum(counts))
    ):
        assert (
            MinHash().signatures(doc_shingles[::-1], np.array([len(doc_shingles)]))[0]
            == signature
        ).all()


def test_signature_is_minimum_hash_per_permutation():
    shingles = np.random.default_rng(1).integers(0, 2**63, 50).astype(np.uint64)
    seeds = mix64(np.arange(16, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(1)).tolist()
    minima = [
        min(((seed >> 32 | 1) * x + seed) % 2**32 for x in shingles.tolist())
        for seed in seeds
    ]
    assert MinHash(permutations=16).signatures(shingles, np.array([50])).tolist() == [
        minima
    ]


def test_jaccard_estimate_is_unbiased(spark):
    rng, minhash = random.Random(0), MinHash()
    pairs = [
        (text := generate_text(rng, 300), apply_random_edits(rng, text, n))
        for n in range(100)
    ]
    estimate_col = estimate_jaccard(minhash.fingerprint("a"), minhash.fingerprint("b"))
    estimates = table(spark, "a string, b string", *pairs).select("*", estimate_col)
    errors = [
        estimate
        - brute_force.jaccard(*(brute_force.build_shingles(text, 5) for text in (a, b)))
        for a, b, estimate in estimates.collect()
    ]
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.055


def test_fingerprint_handles_edge_case_rows(spark):
    rows = (
        make_edge_case_documents(spark)
        .select("text", MinHash().fingerprint("text"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    distinct_pairs = {
        (tuple((text or "").split()), fingerprint) for text, fingerprint in rows
    }
    assert len(distinct_pairs) == len({words for words, _ in distinct_pairs})
    assert make_documents(spark, {}).select(MinHash().fingerprint("text")).count() == 0


@pytest.mark.parametrize(
    "limits", [{}, {"slice_shingles": 1500}, {"pairwise_sets": 3}], ids=str
)
def test_verified_clusters_match_brute_force(spark, limits):
    texts = generate_near_duplicates(7)
    assert_rows_equal(
        cluster_near_duplicates(make_documents(spark, texts), **limits),
        reference_clusters(texts),
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    template = " ".join(f"shared{n}" for n in range(200))
    num_pages = 4000
    bodies = [
        " ".join(f"w{pair_id}x{k}" for k in range(40))
        for pair_id in range(num_pages // 2)
    ]
    texts = {n: f"{template} {bodies[n // 2]} {n}" for n in range(num_pages)}
    pair_count = spark.sparkContext.accumulator(0)
    original_verify_tiles = linking._judge_tiles

    def verify_tiles_spy(verify, batches):
        def count_and_verify(tile, forest):
            pair_count.add(len(tile) ** 2)
            verify(tile, forest)

        return original_verify_tiles(count_and_verify, batches)

    monkeypatch.setattr(linking, "_judge_tiles", verify_tiles_spy)
    actual = cluster_near_duplicates(make_documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(actual, [(n, n - n % 2) for n in range(num_pages)])
    assert 0 < pair_count.value < 20 * num_pages


def test_clustering_handles_edge_case_rows(spark):
    assert_rows_equal(
        cluster_near_duplicates(make_edge_case_documents(spark)),
        reference_clusters(EDGE_CASE_TEXTS_BY_ID),
    )


def test_clustering_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, {})).count() == 0
