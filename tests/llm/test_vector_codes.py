"""Test product quantization against a brute-force reference that uses integer arithmetic."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyward.llm.grid_cells import CellCache
from tallyward.llm.queries import embedding_codes
from tallyward.llm.vector_codes import train_codebooks
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows_equal, data_dir, table

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def reference_report(rows):
    """Return the expected ``embedding_codes`` output for (vec_id, vector, label) rows."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    ids, vectors, labels = zip(
        *sorted(valid_rows, key=lambda row: (row[0] is None, row[:2]))
    )
    subvectors = np.array(vectors).reshape(len(ids), 16, -1)
    codebooks = subvectors[:64].transpose(1, 0, 2).copy()

    def compute_distances():
        return ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)

    for _ in range(2):
        nearest = compute_distances().argmin(axis=2)
        for subspace, centroid_id in np.ndindex(codebooks.shape[:2]):
            if len(
                members := subvectors[nearest[:, subspace] == centroid_id, subspace]
            ):
                codebooks[subspace, centroid_id] = members.sum(axis=0) // len(members)
    codes = compute_distances().argmin(axis=2).tolist()
    errors = compute_distances().min(axis=2).sum(1).tolist()
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(ids, codes, errors, labels)
    ]


@pytest.mark.parametrize("side", [None, 1, 7, 1000])
@pytest.mark.parametrize(
    ("spread", "max_bytes"), [(3, 1 << 20), (90, 1 << 20), (90, 2000)]
)
def test_cell_cache_matches_brute_force_search(side, spread, max_bytes):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-spread, spread, (61, 3))
    cache = CellCache(centroids, side, max_bytes)
    for _ in range(3):
        points = rng.integers(-2 * spread, 2 * spread, (800, 3))
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest, min_distances = cache.nearest(points)
        assert (nearest == distances.argmin(axis=1)).all()
        assert (min_distances == distances.min(axis=1)).all()


def test_cell_cache_reuses_cells_and_prunes_distance_computations():
    points = np.random.default_rng(1).normal(0, 32, (100_000, 4)).astype(np.int64)
    cache = CellCache(points[:64])
    for batch in np.split(points, 20):
        cache.nearest(batch)
    assert cache.cells_examined < len(points) / 5
    assert cache.distances_measured < 64 * len(points) / 5


def test_sample_embeddings_match_reference(spark):
    rows = pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet").to_pylist()
    expected = reference_report(
        [(row["vec_id"], row["embedding"], row["label"]) for row in rows]
    )
    assert_rows_equal(embedding_codes(spark, data_dir("sf0.1")), expected)


@pytest.mark.parametrize(
    "count", [5, 300], ids=["fewer rows than entries", "many rows"]
)
def test_ties_duplicates_nulls_and_large_values(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    grid = (rng.integers(-3, 3, (count, 32)) / 512).tolist()
    rows = [(3 * i - 40, vector, i % 3 or None) for i, vector in enumerate(grid)]
    rows += [
        rows[0],
        (None, grid[1], 1),
        (-99, [0.0] * 32, 7),
        (2**62, [-1e6] + [0.0] * 31, 8),
    ]
    rows += [
        (-101, [invalid_value] + [0.5] * 31, 1)
        for invalid_value in (None, math.nan, -math.inf)
    ]
    rows += [(-100, None, 1)]
    vectors_df = with_clashing_columns(table(spark, SCHEMA, *rows)).repartition(4)
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows_equal(embedding_codes(spark, str(tmp_path)), reference_report(rows))


def test_output_is_empty_without_valid_rows(spark, tmp_path):
    table(spark, SCHEMA, (1, None, 1)).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_codes(spark, str(tmp_path)).count() == 0
    empty_df = table(spark, SCHEMA)
    assert train_codebooks(empty_df).encode(empty_df).count() == 0


def test_preserves_rows_with_mismatched_dimensions_or_out_of_range_values(spark):
    vectors = [
        [1.0, 2.0, 3.0],
        [5.0, 0.0, 0.0],
        [5.0],
        [],
        [1.0, 2.0, 3.0, 0.0, 4.0],
        [3e38] * 99,
    ]
    schema = "vec_id int, embedding array<float>, code int"
    vectors_df = table(spark, schema, *zip(range(6), vectors, range(6)))
    codebooks = train_codebooks(vectors_df, parts=2, size=2, rounds=0, scale=1)
    codes = [b"\0\0", b"\1\1", b"\1\1", b"\0\1", b"\0\0", b"\1\0"]
    assert_rows_equal(
        codebooks.encode(vectors_df), zip(range(6), codes, [0, 0, 0, 5, 16, None])
    )
    with pytest.raises(ValueError, match="at most 256"):
        train_codebooks(vectors_df, size=257)


def test_decoding_reconstructs_clustered_vectors_within_tolerance(spark):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(0, 1, (8, 12)), (30, 1)) + rng.normal(
        0, 0.01, (240, 12)
    )
    vectors_df = table(
        spark, "vec_id int, embedding array<double>", *enumerate(vectors.tolist())
    )
    codebooks = train_codebooks(vectors_df, parts=3, size=8)
    encoded_df = codebooks.encode(vectors_df).union(
        table(spark, "i int, c binary, e bigint", (240, None, None))
    )
    *decoded_rows, null_row = sorted(codebooks.decode(encoded_df.coalesce(1)).collect())
    assert (
        np.abs(np.array([row.embedding for row in decoded_rows]) - vectors).max() < 0.05
    )
    assert null_row.embedding is None
