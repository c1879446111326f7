"""Cluster near duplicates from candidate groups, regardless of how the candidates were generated.

Documents with identical shingle sets are first deduplicated to one set, identified by the smallest
``doc_id``. Groups of candidate sets are verified within tasks, which emit a spanning forest of the
links instead of every pair. A large group is split into slices, and each pair of slices forms a
tile verified by one task, which bounds task memory without missing any pair. When only the clusters
are needed, tiles of already connected sets are skipped, so the cost of a very large group of near
duplicates is at most linear in its size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import mix64, row_sums
from tallyward.llm.batches import (
    Batches,
    compress_column,
    coalesce_batches,
    iter_sorted_groups,
)
from tallyward.llm.corpus import (
    checkpoint_step,
    checkpoint_with_metrics,
    checkpoint_lookup,
    checkpoint_narrow,
)
from tallyward.operators.graph import connected_components
from tallyward.operators.reshape import union_by_name
from tallyward.operators.skew import salted_join
from tallyward.runtime import coalesce_by_row_count, apply_join_hint

SET_KEY = ["key_high", "key_low"]
SET_SCHEMA = "doc_id long, size long, key_high long, key_low long"
SLICE_SHINGLES = 400_000
# Fixed cost of a set in a tile, on top of its shingles. Bounds the number of sets per slice.
_PER_SET_OVERHEAD = 200
# Slices with fewer sets do not justify a separate task.
_MIN_SETS = 48
_TILE_KEY = ["leader", "slice_a", "slice_b"]


def threshold_to_fraction(value: float) -> Fraction:
    """Convert a threshold to the exact fraction its decimal digits represent."""
    if not 0 < value <= 1:
        raise ValueError(f"a similarity threshold lies in (0, 1], not at {value}")
    return Fraction(value).limit_denominator(10**6)


def meets_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check Jaccard similarity against ``threshold``, given each pair's overlap and summed size."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def describe_sets(doc_ids: pa.Array, shingles: np.ndarray, sizes: np.ndarray) -> dict:
    """Build the ``SET_SCHEMA`` columns. Identical sets get the same 128-bit key."""
    return {
        "doc_id": doc_ids,
        "size": sizes,
        "key_high": row_sums(mix64(shingles), sizes).view(np.int64),
        "key_low": row_sums(mix64(~shingles), sizes).view(np.int64),
    }


def deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one row per non-empty set, with its smallest ``doc_id`` and number of ``copies``."""
    attribute_cols = [
        name for name in doc_sets.columns if name not in ("doc_id", *SET_KEY)
    ]
    return (
        doc_sets.filter("size > 0")
        .groupBy(*SET_KEY, *attribute_cols)
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )


def checkpoint_with_texts(texts: DataFrame, selected: DataFrame) -> DataFrame:
    """Checkpoint the narrow ``selected`` rows with their compressed document text as ``frame``."""
    joined = texts.join(checkpoint_lookup(selected), "doc_id")
    return checkpoint_step(
        joined.withColumn("frame", compress_column("text")).drop("text")
    )


class LinkForest:
    """Tracks connected components within one tile and each set's count of linked documents."""

    def __init__(self, tile: pa.RecordBatch):
        self._doc_ids = tile["doc_id"].to_numpy()
        self._copies = tile["copies"].to_numpy()
        self._slices = tile["slice"].to_numpy()
        self._one_slice = tile["slice_a"][0] == tile["slice_b"][0]
        self._links = np.zeros(len(tile), np.int64)
        self.roots = np.arange(len(tile))

    def due(self, one: int, others: np.ndarray) -> np.ndarray:
        """Return the ``others`` that precede ``one`` and are paired with it only in this tile."""
        belongs_to_tile = self._one_slice or self._slices[others] != self._slices[one]
        return others[(others < one) & belongs_to_tile]

    def link(self, one: int, others: np.ndarray) -> None:
        self._links[one] += self._copies[others].sum()
        self._links[others] += self._copies[one]
        is_merged_root = np.zeros(len(self.roots), bool)
        is_merged_root[self.roots[others]] = True
        self.roots[is_merged_root[self.roots]] = self.roots[one]

    def rows(self) -> pa.RecordBatch:
        linked_indices = np.flatnonzero(self._links)
        ids = self._doc_ids[linked_indices]
        roots = self._doc_ids[self.roots[linked_indices]]
        return pa.record_batch(
            {"doc_id": ids, "root": roots, "links": self._links[linked_indices]}
        )


@dataclass(frozen=True)
class GroupVerifier:
    """Verifies tiles with the ``judge`` callback and checkpoints the resulting forests.

    A checkpointed *members* table assigns each set (``doc_id``, ``size``) to a group keyed by
    ``leader``. ``sets`` supplies ``copies`` and ``frame``. A tile has the columns of both tables
    and is sorted by set size, then by id.
    """

    sets: DataFrame
    judge: Callable[[pa.RecordBatch, LinkForest], None]
    slice_shingles: int

    def all_links(self, members: DataFrame) -> DataFrame:
        """Verify every pair within each group exactly once and return the forests."""
        sliced, _ = self._sliced(members)
        return self._forests(sliced, "sequence(0, slices - 1)")

    def connecting_links(self, members: DataFrame) -> DataFrame:
        """Return forests with the same components as :meth:`all_links`, but inexact link counts.

        Each slice is first compared only with itself and adjacent slices. In groups with more than
        two slices, sets outside the largest component are then compared with the entire group.
        """
        sliced, max_slices = self._sliced(members)
        adjacent_slices_sql = (
            "sequence(greatest(slice - 1, 0), least(slice + 1, slices - 1))"
        )
        first_pass = self._forests(sliced, adjacent_slices_sql)
        if max_slices <= 2:
            return first_pass

        large_groups = sliced.filter("slices > 2").select(*members.columns)
        large_groups = large_groups.join(
            _find_components(first_pass).toDF("doc_id", "component"), "doc_id", "left"
        )
        large_groups = checkpoint_narrow(
            large_groups.withColumn("component", F.coalesce("component", "doc_id"))
        )
        components = large_groups.groupBy("leader", "component").agg(
            *_group_size_aggregates()
        )
        largest_component = F.max(F.struct("sets", "weight", "component"))
        remaining_totals = [
            F.sum(name) - largest_component[name] for name in ("sets", "weight")
        ]
        slice_counts = components.groupBy("leader").agg(
            largest_component["component"].alias("core"),
            self._slices(largest_component["sets"], largest_component["weight"]).alias(
                "core_slices"
            ),
            self._slices(*remaining_totals).alias("stray_slices"),
        )
        in_core = F.col("component") == F.col("core")
        core_slice = F.when(
            in_core, F.col("stray_slices") + _assign_slice("core_slices")
        )
        resliced = large_groups.join(
            checkpoint_lookup(slice_counts.filter("stray_slices > 0")), "leader"
        )
        resliced = resliced.withColumn(
            "slice", core_slice.otherwise(_assign_slice("stray_slices"))
        )
        paired_slices_sql = (
            "sequence(0, stray_slices + IF(component = core, 0, core_slices) - 1)"
        )
        return first_pass.union(self._forests(resliced, paired_slices_sql))

    @property
    def _partitions(self) -> int:
        return int(self.sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def _sliced(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return members with their ``slice`` index and ``slices`` count, and the maximum count."""
        groups = members.groupBy("leader").agg(*_group_size_aggregates())
        num_slices = self._slices(F.col("sets"), F.col("weight")).alias("slices")
        split_groups, metrics = checkpoint_with_metrics(
            groups.select("leader", num_slices).filter("slices > 1"),
            rows=F.count("*"),
            most=F.max("slices"),
        )
        split_groups = apply_join_hint(
            coalesce_by_row_count(split_groups, metrics["rows"]), metrics["rows"]
        )
        sliced = members.join(split_groups, "leader", "left").fillna(1, "slices")
        return sliced.withColumn("slice", _assign_slice("slices")), metrics["most"] or 1

    def _slices(self, num_sets: Column, weight: Column) -> Column:
        """Return a slice count that fits memory and gives large groups about a tile per partition."""
        slices_for_parallelism = F.least(
            num_sets / _MIN_SETS, F.lit(math.isqrt(2 * self._partitions))
        )
        return F.least(
            F.ceil(F.greatest(weight / self.slice_shingles, slices_for_parallelism)),
            num_sets,
        )

    def _forests(self, sliced: DataFrame, others: str) -> DataFrame:
        """Verify the tiles that pair each member's slice with those in the SQL array ``others``.

        Tiles are far more expensive per byte than Spark assumes, so they are distributed
        round-robin across all partitions.
        """
        tile_index_sql = "hash(leader) + slice_b * (slice_b + 1) DIV 2 + slice_a"
        tiles = (
            sliced.join(self.sets, "doc_id")
            .withColumn("other", F.explode(F.expr(others)))
            .selectExpr(
                "*",
                "least(slice, other) AS slice_a",
                "greatest(slice, other) AS slice_b",
            )
            .repartitionById(
                self._partitions,
                F.expr(f"int(pmod({tile_index_sql}, {self._partitions}))"),
            )
            .sortWithinPartitions(*_TILE_KEY, "size", "doc_id")
        )
        schema = "doc_id long, root long, links long"
        return checkpoint_narrow(
            tiles.mapInArrow(partial(_judge_tiles, self.judge), schema)
        )


def _group_size_aggregates() -> list[Column]:
    return [
        F.count("*").alias("sets"),
        F.sum(F.col("size") + _PER_SET_OVERHEAD).alias("weight"),
    ]


def _assign_slice(num_slices_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "leader"), num_slices_col)


def _judge_tiles(
    judge: Callable[[pa.RecordBatch, LinkForest], None], batches: Batches
) -> Batches:
    def build_forest(tile: pa.RecordBatch) -> pa.RecordBatch:
        judge(tile, forest := LinkForest(tile))
        return forest.rows()

    return coalesce_batches(
        build_forest(tile)
        for tile in iter_sorted_groups(batches, _TILE_KEY)
        if len(tile) > 1
    )


def _find_components(forests: DataFrame) -> DataFrame:
    return connected_components(
        forests.filter("doc_id != root").select("doc_id", "root")
    )


def label_documents(
    doc_sets: DataFrame, sets: DataFrame, forests: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document."""
    labels = checkpoint_narrow(_find_components(forests))
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("component_id"), F.count("*").alias("nodes")
    )
    components = salted_join(labels, component_stats, ["component"], "nodes", "node")
    set_attributes = union_by_name(
        sets.select("doc_id", *SET_KEY, "copies"),
        components.selectExpr("node AS doc_id", "component_id"),
        forests.select("doc_id", "links"),
    )
    set_labels = (
        set_attributes.groupBy("doc_id")
        .agg(
            *[F.max(name).alias(name) for name in (*SET_KEY, "copies")],
            F.expr("coalesce(max(component_id), doc_id) AS component_id"),
            F.expr("coalesce(sum(links), 0) + max(copies) - 1 AS n_links"),
        )
        .drop("doc_id")
    )
    documents = doc_sets.select("doc_id", F.col("size").alias("n_shingles"), *SET_KEY)
    non_empty_docs = salted_join(
        documents.filter("n_shingles > 0"), set_labels, SET_KEY, "copies", "doc_id"
    )
    empty_docs = documents.filter("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id", "0L"
    )
    return non_empty_docs.select(
        "doc_id", "n_shingles", "component_id", "n_links"
    ).union(empty_docs)
