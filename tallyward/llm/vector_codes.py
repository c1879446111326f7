"""Product quantisation (Jegou et al. 2011): compress vectors to one byte per subvector.

Components are first scaled and floored to integers. Integer sums are order-independent, so
codebooks and codes are deterministic on any cluster and under any partitioning.

**Edge cases.** Null vectors and vectors with a null or non-finite component are dropped. All other
rows are used and encoded, including duplicates and rows with a null id. The codebook dimension is
the most common vector length, rounded up to a multiple of ``parts``. Shorter vectors are
zero-padded; the extra components of longer ones are reconstructed as zeros and count towards the
error. Scaled components are clipped so that a subvector's distance cannot overflow 64 bits, which
for four components per subvector is at about 380 million. Existing columns with an output's name
are overwritten, and empty input produces empty output.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.names import as_column
from tallyward.llm.arrays import (
    bounded_slices,
    flatten_lists,
    lists_from,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    strings_to_bytes,
    strings_from_bytes,
)
from tallyward.llm.batches import Batches, append_columns, broadcast_value
from tallyward.llm.grid_cells import CellCache

MAX_ENTRIES = 256

# Maximum elements per working array, and the total cell cache budget per task in bytes.
_NUMBERS_PER_STEP = 1 << 21
_CACHE_BYTES_PER_TASK = 32 << 20
_LONG_MAX = 2**63 - 1
_PARTIAL_SUMS_SCHEMA = "place long, total long, count long"


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) by subspace, code and component, multiplied by ``scale``."""

    entries: np.ndarray
    scale: int

    def encode(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Replace each valid vector with its ``code`` and quantisation ``error``.

        The code has one byte per subvector: the index of the nearest centroid, the lowest on ties.
        The error is the squared distance to those centroids in scaled units, or null if it
        overflows 64 bits.
        """
        broadcast_codebooks = broadcast_value(df.sparkSession, self)
        return append_columns(
            filter_valid_vectors(df, vector_col),
            vector_col,
            {"code": "binary", "error": "long"},
            lambda: broadcast_codebooks.value._encoder(),
            lambda column: broadcast_codebooks.value._steps(column),
            keep_source=False,
        )

    def decode(self, encoded_df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add the vector reconstructed from each ``code``, or null for a null code."""
        broadcast_codebooks = broadcast_value(encoded_df.sparkSession, self)
        return append_columns(
            encoded_df,
            "code",
            {vector_col: "array<float>"},
            lambda: broadcast_codebooks.value._decoded,
            lambda codes: broadcast_codebooks.value._slices(np.zeros(len(codes), int)),
        )

    def _slices(self, lengths: np.ndarray) -> list[slice]:
        parts, size, width = self.entries.shape
        return bounded_slices(
            np.maximum(lengths, max(parts, size) * width), _NUMBERS_PER_STEP
        )

    def _steps(self, vectors: pa.Array) -> list[slice]:
        return self._slices(vectors.value_lengths().to_numpy())

    def _cut(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scale vectors to integers and split them into subvectors.

        Returns the subvectors indexed by subspace, row and component, the components beyond the
        codebook dimension, and the number of those extra components per row.
        """
        parts, _, width = self.entries.shape
        values, lengths = flatten_lists(vectors)
        limit = math.isqrt(_LONG_MAX // width) // 4 / self.scale
        scaled = np.floor(values.astype(float).clip(-limit, limit) * self.scale).astype(
            np.int64
        )
        row = lengths_to_row_indices(lengths)
        pos = concat_ranges(0, lengths)
        in_range = pos < parts * width
        subvectors = np.zeros((parts, len(lengths), width), np.int64)
        subvectors[pos[in_range] // width, row[in_range], pos[in_range] % width] = (
            scaled[in_range]
        )
        return subvectors, scaled[~in_range], np.maximum(lengths - parts * width, 0)

    def _caches(self) -> list[CellCache]:
        bytes_per_cache = _CACHE_BYTES_PER_TASK // len(self.entries)
        return [
            CellCache(codebook, max_bytes=bytes_per_cache) for codebook in self.entries
        ]

    def _encoder(self) -> Callable[[pa.Array], list]:
        caches = self._caches()

        def encode(vectors: pa.Array) -> list:
            subvectors, extra, extra_lengths = self._cut(vectors)
            nearest = [
                cache.nearest(points) for cache, points in zip(caches, subvectors)
            ]
            codes, distances = (np.stack(column, axis=1) for column in zip(*nearest))
            approx_error, exact_error = (
                distances.sum(axis=1, dtype=dtype)
                + row_sums(dtype(extra) ** 2, extra_lengths)
                for dtype in (np.float64, np.int64)
            )
            sizes = np.full(len(vectors), len(caches))
            packed = strings_from_bytes(
                codes.astype(np.uint8).ravel(), sizes, pa.binary()
            )
            return [packed, pa.array(exact_error, mask=approx_error >= _LONG_MAX)]

        return encode

    def _decoded(self, codes: pa.Array) -> list:
        parts, _, width = self.entries.shape
        indices = strings_to_bytes(codes.drop_null())[0].reshape(-1, parts)
        # Add 1 to correct the flooring bias: scaling and averaging each lose 0.5 on average.
        values = np.float32((self.entries[np.arange(parts), indices] + 1) / self.scale)
        vectors = lists_from(values.ravel(), np.full(len(indices), parts * width))
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        return [vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))]

    def _tally(self, batches: Batches) -> Batches:
        """Yield partial sums for each component of every centroid with assigned subvectors.

        ``place`` is the component's flat index; ``total`` and ``count`` aggregate the subvectors.
        """
        caches = self._caches()
        totals = np.zeros_like(self.entries)
        counts = np.zeros(totals.shape[:2], np.int64)
        for batch in batches:
            for row_slice in self._steps(batch["vector"]):
                for subspace, points in enumerate(
                    self._cut(batch["vector"][row_slice])[0]
                ):
                    nearest, _ = caches[subspace].nearest(points)
                    np.add.at(totals[subspace], nearest, points)
                    np.add.at(counts[subspace], nearest, 1)
        counts = np.repeat(counts, totals.shape[2])
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            {"place": used, "total": totals.ravel()[used], "count": counts[used]}
        )


def filter_valid_vectors(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Keep rows whose vector is not null and has only finite components."""
    # With no match, array_contains returns null if any component is null, which also drops the row.
    for value in map(F.lit, (math.nan, math.inf, -math.inf)):
        df = df.filter(~F.array_contains(as_column(vector_col), value.cast("float")))
    return df


def train_codebooks(
    df: DataFrame,
    parts: int = 16,
    size: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Split vectors into ``parts`` equal subspaces and fit ``size`` centroids to each.

    Centroids are initialised from the vectors with the smallest ids, with ties broken by vector and
    null ids last. Fewer than ``size`` vectors give fewer centroids, and no vectors give a single
    zero centroid. Each of the ``rounds`` assigns every subvector to its nearest centroid, then
    updates each used centroid to the floored mean of its subvectors. Tasks shuffle only partial
    sums, never vectors.
    """
    if not (0 < size <= MAX_ENTRIES and parts > 0 and scale > 0):
        raise ValueError(
            f"parts, scale and size must be positive, and size at most {MAX_ENTRIES}"
        )
    valid_df = filter_valid_vectors(df, vector_col)
    vectors = valid_df.select(
        as_column(id_col).alias("id"), as_column(vector_col).alias("vector")
    )
    length_counts = vectors.groupBy(F.array_size("vector").alias("length")).count()
    (length,) = length_counts.agg(
        F.max_by("length", F.struct("count", "length"))
    ).first()
    codebooks = Codebooks(
        np.zeros((parts, 1, -(-(length or 1) // parts)), np.int64), scale
    )
    if length is None:
        return codebooks
    seeds = (
        vectors.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(size)
        .toArrow()["vector"]
    )
    codebooks = Codebooks(codebooks._cut(seeds.combine_chunks())[0], scale)
    for _ in range(rounds):
        codebooks = _update_centroids(codebooks, vectors.select("vector"))
    return codebooks


def _update_centroids(codebooks: Codebooks, df: DataFrame) -> Codebooks:
    broadcast_codebooks = broadcast_value(df.sparkSession, codebooks)
    centroids = codebooks.entries.copy()
    sums = (
        df.mapInArrow(
            lambda batches: broadcast_codebooks.value._tally(batches),
            _PARTIAL_SUMS_SCHEMA,
        )
        .groupBy("place")
        .agg(F.sum(F.col("total").cast("decimal(28,0)")), F.sum("count"))
    )
    for flat_index, total, count in sums.collect():
        centroids.flat[flat_index] = int(total) // count
    return Codebooks(centroids, codebooks.scale)
