"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

1. A frequency sketch defines a global shingle order, rarest first.
2. Similar sets share several prefix shingles. A set with too many shingles that appear in no other
   set's prefix cannot have a match, which prunes most of a corpus early.
3. The remaining sets are added to posting lists, which are split into blocks by set size. A probe
   skips any block ruled out by its size range or earliest position.
4. The sets in a block are grouped under its smallest id and joined by ``skip_index``. A pair may
   appear in several groups, but is counted only in the one that owns its first shared shingle.

Every filter is exact. Shingles are compared by hashes of 56 bits or more.
"""

from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tallyward.llm.batches import (
    Batches,
    decompress_texts,
    sum_over_partitions,
    iter_text_chunks,
)
from tallyward.llm.corpus import select_keyed_texts, checkpoint_step, checkpoint_narrow
from tallyward.llm.linking import (
    SET_SCHEMA,
    SLICE_SHINGLES,
    LinkForest,
    GroupVerifier,
    describe_sets,
    deduplicate_sets,
    label_documents,
    threshold_to_fraction,
    checkpoint_with_texts,
)
from tallyward.llm.skip_index import JaccardBounds, join_sets
from tallyward.llm.words import shingle_hashes, sorted_unique_per_row
from tallyward.operators.skew import salted_join


def cluster_by_jaccard(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    sketch_bits: int = 22,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Cluster documents whose sets of ``words``-word shingles meet the Jaccard ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and ``n_links`` (the number of other documents it matches). Counting
    links is quadratic in the number of distinct texts in a near-duplicate group. With
    ``count_links=False`` that column is omitted, and the same clusters take linear time per group.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``words`` forms a
    single shingle. Null or blank texts have no shingles and never match. The threshold is
    inclusive. Rows with a null id are dropped, duplicate ids keep the maximum text, other columns
    are ignored, and empty input produces empty output.

    ``sketch_bits`` (log2 of the number of sketch counters) and ``slice_shingles`` (half the shingles
    held by one task) affect performance only, never the result.
    """
    if words < 1:
        raise ValueError("a shingle has at least one word")
    texts = select_keyed_texts(docs, id_col, text_col)
    join_result = jaccard_self_join(
        texts, words, threshold, count_links, sketch_bits, slice_shingles
    )
    clusters = label_documents(*join_result)
    return clusters if count_links else clusters.drop("n_links")


def jaccard_self_join(
    texts: DataFrame,
    words: int,
    threshold: float,
    count_links: bool = False,
    sketch_bits: int = 22,
    slice_shingles: int = SLICE_SHINGLES,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Self-join keyed ``texts`` and return their set metadata, distinct sets and link forests."""
    join = _Join(
        words, JaccardBounds(threshold_to_fraction(threshold)), 1 << sketch_bits
    )
    set_metadata = checkpoint_step(
        texts.mapInArrow(join.describe, f"{SET_SCHEMA}, spare long")
    )
    counts = sum_over_partitions(
        texts, join.tally, join.counters, set_metadata.rdd.getNumPartitions()
    )
    join = replace(
        join, rarity=texts.sparkSession.sparkContext.broadcast(_quantize_counts(counts))
    )

    sets = checkpoint_narrow(deduplicate_sets(set_metadata))
    candidates = checkpoint_with_texts(texts, _filter_candidate_sets(texts, sets, join))
    members = checkpoint_narrow(_assign_candidate_groups(candidates, join))
    verifier = GroupVerifier(candidates, join.judge, slice_shingles)
    return (
        set_metadata,
        sets,
        (verifier.all_links if count_links else verifier.connecting_links)(members),
    )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Subtract the sketch's collision noise floor and log-quantize each counter to one byte."""
    excess = np.maximum(counts - np.quantile(counts[:65536], 0.05), 0, dtype=np.float32)
    return (4 * np.log2(1 + excess)).astype(np.uint8)


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, join: "_Join"
) -> DataFrame:
    """Drop sets with too many unshared prefix shingles, using two skew-tolerant aggregations."""
    unshared_counts = (
        texts.mapInArrow(join.witnesses, "token long, key_high long")
        .groupBy("token")
        .agg(F.min("key_high").alias("key_high"), F.max("key_high").alias("last"))
        .filter("key_high = last")
        .groupBy("key_high")
        .agg(F.count("*").alias("private"))
    )
    # Sets that collide on key_high have their counts combined, so they cannot be pruned safely.
    return (
        sets.join(unshared_counts, "key_high", "left")
        .withColumn("namesakes", F.expr("count(*) OVER (PARTITION BY key_high)"))
        .filter("coalesce(private, 0) <= spare OR namesakes > 1")
        .select("doc_id", "copies")
    )


def _assign_candidate_groups(candidates: DataFrame, join: "_Join") -> DataFrame:
    """Assign sets to groups keyed by ``leader``, with their indexed ``positions`` in each group."""
    postings = candidates.mapInArrow(
        join.entries,
        "block long, doc_id long, size long, position long, indexed boolean",
    )
    block_stats = postings.groupBy("block").agg(
        F.count("*").alias("entries"),
        F.expr("min(doc_id) FILTER (WHERE indexed) AS leader"),
        F.expr("min(size) FILTER (WHERE indexed) AS smallest"),
        F.expr("max(size) FILTER (WHERE indexed) AS largest"),
        F.expr("max(size - position) FILTER (WHERE indexed) AS most_left"),
    )
    shared_blocks = block_stats.filter("entries > 1 AND leader IS NOT NULL")
    numerator, denominator = join.bounds.threshold.as_integer_ratio()
    probe_filter = (
        f"size >= smallest AND size * {numerator} <= largest * {denominator} AND "
        f"least(size - position, most_left) * {numerator + denominator} >= (size + smallest) * {numerator}"
    )
    return (
        salted_join(postings, shared_blocks, ["block"], "entries", "doc_id")
        .filter(f"indexed OR ({probe_filter})")
        .groupBy("leader", "doc_id", "size")
        .agg(F.expr("collect_list(position) FILTER (WHERE indexed) AS positions"))
    )


@dataclass(frozen=True)
class _Join:
    """Executor-side steps of the Jaccard join."""

    words: int
    bounds: JaccardBounds
    counters: int
    rarity: Broadcast | None = None

    def describe(self, batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = sorted_unique_per_row(
                *shingle_hashes(chunk["text"], self.words)
            )
            min_match_sizes = self.bounds.smallest_partner(sizes)
            max_unshared = self._witness_prefix(sizes) - np.minimum(
                self._witnessed(min_match_sizes), min_match_sizes
            )
            set_metadata = describe_sets(chunk["doc_id"], shingles, sizes)
            yield pa.record_batch({**set_metadata, "spare": max_unshared})

    def tally(self, batches: Batches) -> np.ndarray:
        counts = np.zeros(self.counters, np.float32)
        for chunk in iter_text_chunks(batches):
            shingles, _ = shingle_hashes(chunk["text"], self.words)
            np.add.at(counts, self._counter(shingles), np.float32(1))
        return counts

    def witnesses(self, batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = sorted_unique_per_row(
                *shingle_hashes(chunk["text"], self.words)
            )
            keys = describe_sets(chunk["doc_id"], shingles, sizes)["key_high"]
            ranks, sizes = self._ranked(shingles, sizes)
            prefix_lengths = self._witness_prefix(sizes)
            tokens = ranks[
                concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_lengths)
            ].view(np.int64)
            yield pa.record_batch(
                {"token": tokens, "key_high": np.repeat(keys, prefix_lengths)}
            )

    def entries(self, batches: Batches) -> Batches:
        boundaries = _size_band_boundaries(self.bounds.threshold)
        decompressed = (
            batch.append_column("text", decompress_texts(batch["frame"]))
            for batch in batches
        )
        for chunk in iter_text_chunks(decompressed):
            ranks, sizes = self._ranked(*shingle_hashes(chunk["text"], self.words))
            prefix_lengths = self.bounds.probe_prefix(sizes)
            set_indices = lengths_to_row_indices(prefix_lengths)
            positions = concat_ranges(0, prefix_lengths)
            tokens = ranks[lengths_to_offsets(sizes)[set_indices] + positions]
            sizes = sizes[set_indices]
            set_bands = boundaries.searchsorted(sizes, "right")
            min_bands = boundaries.searchsorted(
                self.bounds.smallest_partner(sizes), "right"
            )
            rows = lengths_to_row_indices(set_bands - min_bands + 1)
            bands = concat_ranges(min_bands, set_bands - min_bands + 1)
            is_indexed = positions < self.bounds.index_prefix(sizes)
            yield pa.record_batch(
                {
                    "block": mix64(
                        tokens[rows] + bands.astype(np.uint64) * GOLDEN_GAMMA
                    ).view(np.int64),
                    "doc_id": chunk["doc_id"].take(set_indices[rows]),
                    "size": sizes[rows],
                    "position": positions[rows],
                    "indexed": is_indexed[rows] & (bands == set_bands[rows]),
                }
            )

    def judge(self, tile: pa.RecordBatch, forest: LinkForest) -> None:
        ranks, sizes = self._ranked(
            *shingle_hashes(decompress_texts(tile["frame"]), self.words)
        )
        positions, counts = flatten_lists(tile["positions"])
        is_indexed = np.zeros(len(ranks), bool)
        is_indexed[np.repeat(lengths_to_offsets(sizes)[:-1], counts) + positions] = True
        join_sets(ranks, sizes, is_indexed, self.bounds, forest)

    def _counter(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (self.counters - 1)

    def _ranked(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        frequency_levels = self.rarity.value[self._counter(shingles)].astype(np.uint64)
        return sorted_unique_per_row(
            frequency_levels << np.uint64(56) | shingles >> np.uint64(8), counts
        )

    def _witnessed(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of the first shingles shared with a match fall in the extended prefix."""
        return 2 + self.bounds.probe_prefix(sizes) // 3

    def _witness_prefix(self, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(
            sizes, self.bounds.probe_prefix(sizes) - 1 + self._witnessed(sizes)
        )


def _size_band_boundaries(threshold: Fraction) -> np.ndarray:
    """Return the lower bounds of the size bands, spaced so that a probe spans at most two."""
    growth_factor = max(float(threshold) ** -2, 1.2)
    boundaries = [1]
    while boundaries[-1] < 2**31:
        boundaries.append(min(int(boundaries[-1] * growth_factor) + 1, 2**31))
    return np.array(boundaries)
