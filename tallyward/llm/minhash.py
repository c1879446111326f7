"""MinHash document fingerprints and near-duplicate detection with LSH banding.

Based on Broder, "On the Resemblance and Containment of Documents" (1997).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.names import ColumnOrName, as_column
from tallyward.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_lists,
    lists_from,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tallyward.llm.batches import (
    Batches,
    decompress_texts,
    iter_text_chunks,
    text_slices,
)
from tallyward.llm.corpus import (
    select_keyed_texts,
    checkpoint_step,
    checkpoint_with_metrics,
    checkpoint_narrow,
    text_or_empty,
)
from tallyward.llm.jaccard import jaccard_self_join
from tallyward.llm.linking import (
    SET_SCHEMA,
    SLICE_SHINGLES,
    LinkForest,
    GroupVerifier,
    describe_sets,
    deduplicate_sets,
    label_documents,
    meets_threshold,
    threshold_to_fraction,
    checkpoint_with_texts,
)
from tallyward.llm.words import shingle_hashes, sorted_unique_per_row
from tallyward.operators.skew import salted_join
from tallyward.runtime import coalesce_by_row_count, releasing_shuffles, apply_join_hint

# Sized so that a block stays in the CPU cache while all permutations are applied to it.
_SHINGLES_PER_BLOCK = 1 << 15
_SHINGLES_PER_TASK = 1 << 23


@dataclass(frozen=True)
class MinHash:
    """A MinHash family. A signature holds a text's minimum shingle hash under each permutation.

    The permutations are ``a * x + b`` modulo 2**32 with odd ``a``, the multiply-shift family of
    universal hash functions. Only signatures of the same family can be compared.
    """

    words: int = 5
    permutations: int = 128
    seed: int = 1

    def __post_init__(self):
        if min(self.words, self.permutations) < 1:
            raise ValueError("a signature needs at least one word and one permutation")

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one signature row per text, filled with the maximum uint32 if it has no shingles."""
        random_bits = mix64(
            np.arange(self.permutations, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed)
        )
        multipliers = (random_bits >> np.uint64(32)).astype(np.uint32) | 1
        increments = random_bits.astype(np.uint32)
        nonempty_rows = np.flatnonzero(counts)
        starts = lengths_to_offsets(counts)[nonempty_rows]
        minima = np.full((self.permutations, len(counts)), 0xFFFFFFFF, np.uint32)
        for block_start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
            block = shingles[block_start : block_start + _SHINGLES_PER_BLOCK].astype(
                np.uint32
            )
            first, stop = starts.searchsorted(
                [block_start + 1, block_start + len(block)]
            ) - [1, 0]
            offsets, rows = (
                np.maximum(starts[first:stop] - block_start, 0),
                nonempty_rows[first:stop],
            )
            block_minima = [
                np.minimum.reduceat(block * a + b, offsets)
                for a, b in zip(multipliers, increments)
            ]
            minima[:, rows] = np.minimum(minima[:, rows], block_minima)
        return minima.T

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the signature of each full text as dash-separated hexadecimal values.

        Equal texts have equal fingerprints. Null, empty and blank texts share one fingerprint.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            hex_signatures = [
                signature.astype(">u4").tobytes().hex("-", 4)
                for rows in text_slices(texts)
                for signature in self.signatures(
                    *shingle_hashes(texts[rows], self.words)
                )
            ]
            return pa.array(hex_signatures, pa.string())

        return F.arrow_udf(compute_fingerprints, "string")(text_or_empty(text))


def estimate_jaccard(left_col: ColumnOrName, right_col: ColumnOrName) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two fingerprints match."""
    left, right = (F.split(as_column(column), "-") for column in (left_col, right_col))
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return F.array_size(matches) / F.array_size(left)


def cluster_near_duplicates(
    docs: DataFrame,
    family: MinHash = MinHash(),
    threshold: float = 0.8,
    *,
    band_rows: int = 6,
    pairwise_sets: int = 48,
    id_col: str = "doc_id",
    text_col: str = "text",
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Assign each document a ``component_id``, the smallest id in its near-duplicate cluster.

    Signatures are split into bands of ``band_rows`` values, and documents that match in any band
    are candidates. A candidate pair is linked only if the Jaccard similarity of its shingle sets is
    at least ``threshold``, so there are no false positives. With the defaults, the false negative
    rate is 1 in 600 at similarity 0.8, and 1 in eight million at 0.9.

    Bucket sizes are not capped. Buckets with up to ``pairwise_sets`` distinct sets are verified
    pairwise. Pages that share a template can form much larger buckets without being similar. Their
    sets are verified together by the exact join in ``jaccard``, which avoids enumerating pairs.

    Null and blank texts are never linked. Rows with a null id are dropped, duplicate ids keep the
    maximum text, and other columns are ignored. Empty input produces empty output.
    """
    if not 1 <= band_rows <= family.permutations:
        raise ValueError("a band has between one and all values of a signature")
    verify = partial(_verify_candidates, family.words, threshold_to_fraction(threshold))
    texts = select_keyed_texts(docs, id_col, text_col)
    compute_signatures = partial(_compute_signatures, family, band_rows)
    signatures = checkpoint_narrow(
        texts.mapInArrow(compute_signatures, f"{SET_SCHEMA}, bands array<long>")
    )
    sets = deduplicate_sets(signatures)

    entries = sets.select("doc_id", "size", "copies", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("entries")
    )
    with releasing_shuffles(docs.sparkSession):
        collisions = salted_join(
            entries, buckets.filter("entries > 1"), ["band"], "entries", "doc_id"
        )
    is_oversized = (F.col("entries") > pairwise_sets).alias("is_crowded")
    members, metrics = checkpoint_with_metrics(
        collisions.groupBy("leader", "doc_id", "size", "copies", is_oversized).agg(
            F.collect_list("band").alias("bands")
        ),
        rows=F.count("*"),
        crowded=F.count_if("is_crowded"),
    )
    members = coalesce_by_row_count(members, metrics["rows"])
    pairwise_members = members.filter("NOT is_crowded").drop("is_crowded")
    candidates = checkpoint_with_texts(
        texts, pairwise_members.select("doc_id", "copies").distinct()
    )
    links = GroupVerifier(candidates, verify, slice_shingles).all_links(
        pairwise_members.drop("copies")
    )
    if metrics["crowded"]:
        oversized_bucket_texts = _fetch_member_texts(
            texts, members.filter("is_crowded")
        )
        *_, extra_links = jaccard_self_join(
            oversized_bucket_texts,
            family.words,
            threshold,
            slice_shingles=slice_shingles,
        )
        links = links.union(extra_links)
    doc_sets = signatures.drop("bands")
    return label_documents(doc_sets, deduplicate_sets(doc_sets), links).drop("n_links")


def _fetch_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Checkpoint the texts of ``members``, scaling the partition count with their total shingles."""
    ids, metrics = checkpoint_with_metrics(
        members.select("doc_id", "size").distinct(),
        rows=F.count("*"),
        shingles=F.sum("size"),
    )
    cores = texts.sparkSession.sparkContext.defaultParallelism
    member_texts = texts.join(apply_join_hint(ids, metrics["rows"]), "doc_id", "semi")
    return checkpoint_step(
        member_texts.repartition(max(cores, metrics["shingles"] // _SHINGLES_PER_TASK))
    )


def _compute_signatures(family: MinHash, band_rows: int, batches: Batches) -> Batches:
    num_bands = family.permutations // band_rows
    position_salts = np.arange(num_bands * band_rows, dtype=np.uint64) << np.uint64(32)
    for chunk in iter_text_chunks(batches):
        shingles, sizes = sorted_unique_per_row(
            *shingle_hashes(chunk["text"], family.words)
        )
        hashes = mix64(
            family.signatures(shingles, sizes)[:, : len(position_salts)]
            | position_salts
        )
        band_keys = hashes.reshape(-1, band_rows).sum(axis=1).view(np.int64)
        set_columns = describe_sets(chunk["doc_id"], shingles, sizes)
        yield pa.record_batch(
            {
                **set_columns,
                "bands": lists_from(band_keys, np.full(len(chunk), num_bands)),
            }
        )


def _verify_candidates(
    words: int, threshold: Fraction, tile: pa.RecordBatch, forest: LinkForest
) -> None:
    """Link sets that share a band and meet the threshold, skipping already connected pairs."""
    shingles, sizes = sorted_unique_per_row(
        *shingle_hashes(decompress_texts(tile["frame"]), words)
    )
    offsets = lengths_to_offsets(sizes)
    bands, band_counts = flatten_lists(tile["bands"])
    buckets = np.unique(bands, return_inverse=True)[1]
    for row, row_buckets in enumerate(
        np.split(buckets, lengths_to_offsets(band_counts)[1:-1])
    ):
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_bucket = np.zeros(len(buckets), bool)
        in_bucket[row_buckets] = True
        pending = forest.due(
            row, np.flatnonzero(row_sums(in_bucket[buckets], band_counts))
        )
        batch_size = 1
        while len(pending := pending[forest.roots[pending] != forest.roots[row]]):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            candidate_shingles = shingles[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            is_shared = (
                row_shingles.take(
                    row_shingles.searchsorted(candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            overlaps = row_sums(is_shared, sizes[candidates])
            forest.link(
                row,
                candidates[
                    meets_threshold(
                        overlaps, len(row_shingles) + sizes[candidates], threshold
                    )
                ],
            )
