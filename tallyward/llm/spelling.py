"""Group the spelling variants in a corpus under their most frequent forms.

Two words are *neighbors* if their edit distance is one: a single code point inserted, deleted or
substituted. Each word's full neighborhood is generated over a reduced alphabet (see
``reduced_words``) and joined to the reduced vocabulary. Every candidate match is then verified on
the original words, so the result is exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import mix64, run_starts
from tallyward.llm.batches import Batches, coalesce_batches
from tallyward.llm.corpus import (
    ascii_lower,
    checkpoint_step,
    checkpoint_with_metrics,
    checkpoint_narrow,
    text_or_empty,
)
from tallyward.llm.reduced_words import edited_blocks, reduce_words
from tallyward.runtime import coalesce_by_row_count

# Regex character class covering the ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-z\u00C0-\u00FF"

# Log2 of the number of 64-bit Bloom filter slots: 16 MB regardless of corpus size.
_BLOOM_SLOT_BITS = 21


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of ``letters``, with A-Z lowercased.

    Words shorter than ``min_length`` are dropped. Every row is processed in full, regardless of its
    id. Null or empty text produces no words, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty("text"), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    symbols: int = 4,
) -> DataFrame:
    """Group spelling variants under a canonical root word.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` counts its occurrences and ``n_near`` its neighbors. ``form`` is its most
    frequent neighbor, with ties going to the first in code point order, provided that its count
    ``form_n`` is at least ``dominance`` times ``n``. Otherwise both are null. Following ``form``
    transitively gives the ``root``, which identifies the group. ``symbols``, the size of the
    reduced alphabet, affects only performance.

    ``occurrences`` has one row per occurrence of a ``word``. Null and empty words are ignored, as
    are all other columns. There is no maximum word length. Empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance has to exceed 1, or two words could be each other's form"
        )
    vocabulary = checkpoint_narrow(
        occurrences.groupBy(F.make_valid_utf8(text_or_empty("word")).alias("word"))
        .agg(F.count("*").alias("n"))
        .filter(
            F.when(F.col("n") >= min_count, F.char_length("word")) >= max(min_length, 1)
        )
    )
    has_dominant_form = -F.col("best.rarity") >= dominance * F.col("n")
    words = checkpoint_step(
        _with_near_words(vocabulary, symbols)
        .groupBy("seeker", "word", "n")
        .agg(
            F.expr("count_if(is_near) AS n_near"),
            F.expr("min(IF(is_near, (-other_n AS rarity, other), NULL)) AS best"),
        )
        .select(
            "word",
            "n",
            "n_near",
            F.when(has_dominant_form, F.col("best.other")).alias("form"),
            F.when(has_dominant_form, -F.col("best.rarity")).alias("form_n"),
        )
    )
    roots = words.filter("form IS NULL").withColumn("root", F.col("word"))
    grouped = roots.unionByName(_propagate_roots(words.filter("form IS NOT NULL")))
    return grouped.select("word", "form", "root", "n", "n_near", "form_n")


def _with_near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """Left-join each word to its candidates (``other``). ``is_near`` flags each neighbor once."""
    query_words = vocabulary.withColumn("seeker", F.xxhash64("word"))
    index_entries = vocabulary.mapInArrow(
        lambda batches: coalesce_batches(_generate_index_entries(batches, symbols)),
        "reduced long, lane int, block int, other string, other_n long, slot int, bits long",
    )
    generate_probes = partial(
        _generate_neighbors, symbols=symbols, sieve=_build_bloom_filter(index_entries)
    )
    probes = query_words.select("seeker", "word").mapInArrow(
        lambda batches: coalesce_batches(generate_probes(batches)),
        "reduced long, lane int, seeker long",
    )
    candidates = (
        probes.join(index_entries.hint("merge"), ["reduced", "lane"])
        .filter("seeker != xxhash64(other)")
        .select("seeker", "block", "other", "other_n")
    )
    # An edit in a run of identical letters matches in every block of that run; count it only once.
    first_edited_block = F.arrow_udf(edited_blocks, "int")(
        "word", text_or_empty("other")
    )
    pairs = query_words.join(candidates.hint("merge"), "seeker", "left")
    return pairs.withColumn("is_near", first_edited_block == F.col("block"))


def _generate_index_entries(batches: Batches, symbols: int) -> Batches:
    for batch in batches:
        for rows, words in reduce_words(batch["word"], symbols):
            reduced, lanes = words.listings()
            row, block = (index.ravel() for index in np.indices(lanes.shape, np.int32))
            slots, bits = _bloom_positions(reduced.ravel(), lanes.ravel())
            yield pa.record_batch(
                {
                    "reduced": reduced.ravel().view(np.int64),
                    "lane": lanes.ravel(),
                    "block": block,
                    "other": batch["word"].take(rows[row]),
                    "other_n": batch["n"].take(rows[row]),
                    "slot": slots,
                    "bits": bits.view(np.int64),
                }
            )


def _generate_neighbors(batches: Batches, symbols: int, sieve: Broadcast) -> Batches:
    """Yield each word's distinct reduced neighbors that pass the Bloom filter ``sieve``."""
    for batch in batches:
        for rows, words in reduce_words(batch["word"], symbols):
            reduced, lanes = words.neighbourhoods()
            slots, bits = _bloom_positions(reduced, lanes)
            hits = np.nonzero(sieve.value[slots] & bits == bits)
            columns = reduced[hits].view(np.int64), lanes[hits], rows[hits[0]]
            order = np.lexsort(columns)
            unique_indices = order[run_starts(*(column[order] for column in columns))]
            reduced, lanes, row = (column[unique_indices] for column in columns)
            query_ids = batch["seeker"].take(row)
            yield pa.record_batch(
                {"reduced": reduced, "lane": lanes, "seeker": query_ids}
            )


def _build_bloom_filter(index_entries: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the index entries to prune most unmatched probes before the join.

    There are no false negatives. A very large vocabulary only raises the false positive rate.
    """
    slot_masks = (
        index_entries.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(1 << _BLOOM_SLOT_BITS, np.uint64)
    bloom_filter[slot_masks["slot"].to_numpy()] = (
        slot_masks["bits"].to_numpy().view(np.uint64)
    )
    return index_entries.sparkSession.sparkContext.broadcast(bloom_filter)


def _bloom_positions(
    reduced: np.ndarray, lanes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter slot and three-hash bit mask for each (reduced word, lane) key."""
    hashes = mix64(reduced + lanes.astype(np.uint64))
    first, second, third = (
        np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12)
    )
    return (hashes >> 64 - _BLOOM_SLOT_BITS).astype(np.int32), first | second | third


def _propagate_roots(variants: DataFrame) -> DataFrame:
    """Propagate roots from forms to their variants, one level per iteration.

    Counts grow geometrically with each level, so few iterations are needed. To avoid skew, the join
    key is the direct form, which only its neighbors can share, rather than the root, which very
    many words can share.
    """
    variants = variants.withColumn("root", F.col("form"))
    while True:
        parents = variants.selectExpr("word AS form", "root AS higher").hint("merge")
        joined, metrics = checkpoint_with_metrics(
            variants.join(parents, "form", "left"),
            rows=F.count("*"),
            moved=F.expr("count_if(higher != root)"),
        )
        joined = coalesce_by_row_count(joined, metrics["rows"])
        variants = joined.withColumn("root", F.coalesce("higher", "root")).drop(
            "higher"
        )
        if not metrics["moved"]:
            return variants
