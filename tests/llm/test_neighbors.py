import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyward.llm import queries
from tallyward.llm.neighbors import build_index, nearest_neighbors, compute_recall
from tallyward.llm.statements import EXACT_NEIGHBORS_SQL
from tallyward.llm.vantage_tree import VantageTree, normalize_vectors
from tests.llm.samples import run_sample_sql, with_clashing_columns
from tests.support import assert_rows_equal, data_dir, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbors(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scored = sorted(
            (
                -float(np.cumsum(np.multiply(vectors[query_id], vector))[-1]),
                candidate_id,
            )
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        )
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scored[:k], start=1)
        ]
    return rows


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 4))
    if kind == "of any length":
        return points * rng.lognormal(sigma=2, size=(900, 1))
    if kind == "full of ties":
        return np.where(np.arange(900)[:, None] % 3, np.round(points) + 0.5, 2.0)
    return normalize_vectors(points)[0]


@pytest.mark.parametrize("kind", ["of unit length", "of any length", "full of ties"])
def test_search_is_exact_with_pruning_factor_of_one(spark, kind):
    vectors = dict(enumerate(generate_vectors(kind).tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, *vectors.items())
    index = build_index(vectors_df, shard_rows=100, leaf_size=4)
    assert max(len(shard.ids) for shard in index.shards.collect()) < 130
    actual = nearest_neighbors(
        index, vectors_df.where("vec_id % 20 = 0"), 7, block_queries=20
    )
    assert_rows_equal(
        actual, brute_force_neighbors(vectors, list(range(0, 900, 20)), 7), tolerance=0
    )


def test_larger_pruning_factor_visits_fewer_leaves():
    points = generate_vectors("of unit length")
    tree, _ = VantageTree.fit(points, depth=7)
    min_scores = np.full(50, 0.95)
    max_norms = np.ones(tree.leaves)
    exact_visits, approx_visits = (
        sum(
            len(query_indices)
            for _, query_indices in tree.visits(
                points[:50], min_scores, max_norms, factor
            )
        )
        for factor in (1, 2)
    )
    assert (
        50 <= approx_visits < exact_visits / 1.5 and exact_visits < 50 * tree.leaves / 3
    )


def test_edge_case_rows(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-1.0, 0.0],
        3: [2.0, 5.0],
        2**62 + 1: [1.0, 0.0],
    }
    valid_vectors |= {20: [1.0] * 3, 21: [4.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    duplicate_or_null_id_rows = [(1, [1.0, 0.0]), (3, [1.0, 9.0]), (None, [1.0, 1.0])]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=10),
        *duplicate_or_null_id_rows,
    )
    vectors_df = with_clashing_columns(vectors_df)
    padded = {
        vec_id: [*vector, 0.0, 0.0][:3] for vec_id, vector in valid_vectors.items()
    }
    assert_rows_equal(
        nearest_neighbors(build_index(vectors_df), vectors_df, 20),
        brute_force_neighbors(padded, list(padded), 20),
    )


def test_empty_input(spark):
    empty_df = table(spark, VECTORS_SCHEMA)
    single_row_df = table(spark, VECTORS_SCHEMA, (1, [1.0]))
    assert nearest_neighbors(build_index(empty_df), single_row_df, 3).count() == 0
    assert nearest_neighbors(build_index(single_row_df), empty_df, 3).count() == 0


def test_recall_on_sample_embeddings(spark):
    schema = "query_id bigint, rank bigint, vec_id bigint, score double"
    exact = table(spark, schema, *run_sample_sql(EXACT_NEIGHBORS_SQL, "sf0.1"))
    actual = queries.embedding_neighbors(spark, data_dir("sf0.1"))
    assert actual.count() == exact.count() and compute_recall(actual, exact) >= 0.95


@pytest.mark.parametrize(
    ("rank", "norm_spread"), [(8, 0), (16, 0), (16, 0.5), (64, 0.5)]
)
def test_recall_meets_target_across_intrinsic_dimensions(
    spark, tmp_path, rank, norm_spread
):
    rng = np.random.default_rng(rank)
    num_vectors = 20_000
    points = rng.normal(size=(num_vectors, rank)) @ rng.normal(size=(rank, 64))
    points = normalize_vectors(points)[0] * rng.lognormal(
        sigma=norm_spread, size=(num_vectors, 1)
    )
    embeddings = pa.table({"vec_id": np.arange(num_vectors), "embedding": list(points)})
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    actual = queries.embedding_neighbors(spark, str(tmp_path)).toPandas()
    scores = points[::20] @ points.T
    scores[np.arange(num_vectors // 20), np.arange(0, num_vectors, 20)] = -np.inf
    top_k_thresholds = np.partition(scores, -20, axis=1)[:, -20]
    hits = (actual["score"] >= top_k_thresholds[actual["query_id"] // 20] - 1e-12).sum()
    assert len(actual) == num_vectors and hits / num_vectors >= 0.95
    assert hits / num_vectors == pytest.approx(actual["sample_recall"][0], abs=0.02)
