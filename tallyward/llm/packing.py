"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are hash
partitioned, and each partition is packed with best-fit decreasing and checked against a lower bound
on its sequence count. Underfilled sequences from partitions that exceed their bound are reshuffled
and repacked. A new packing replaces the previous one only if it uses fewer sequences.
"""

from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.batches import Batches, iter_sorted_groups
from tallyward.llm.bins import best_fit_decreasing, lower_bound
from tallyward.llm.bpe import build_codec
from tallyward.llm.corpus import (
    select_keyed_texts,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

_INTERNAL_COLUMNS = (
    "sequence_id",
    "offset",
    "_part",
    "_filled",
    "_sequences",
    "_bound",
    "_saved",
)


@dataclass(frozen=True)
class PackingResult:
    """Packing output. ``placements`` holds the pieces with their ``sequence_id`` and ``offset``.

    ``certificates`` has one row per ``exchange`` round (0 is the initial packing) and ``part``, with
    the number of ``sequences``, its ``lower_bound``, and the number ``saved`` in that round.
    """

    placements: DataFrame
    certificates: DataFrame


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str | Path,
    capacity: int,
    eos_token_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    32-bit integers. A null or empty text yields one piece containing only the EOS token. Rows with
    a null id are dropped, duplicate ids keep the maximum text, and other columns are ignored. Empty
    input produces empty output.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    encoded = build_codec(texts, tokenizer).encode(texts, as_bytes=True)
    ids_with_eos = F.concat("ids", F.lit(eos_token_id.to_bytes(4, "little")))
    last_piece = F.floor(F.octet_length("ids") / (4 * capacity)).cast("int")
    return (
        encoded.select("doc_id", ids_with_eos.alias("ids"), last_piece.alias("last"))
        .selectExpr("*", "explode(sequence(0, last)) AS piece")
        .withColumn(
            "ids", F.expr(f"substring(ids, piece * {4 * capacity} + 1, {4 * capacity})")
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            "octet_length(ids) DIV 4 AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    part_pieces: int = 50_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Pack pieces (``doc_id``, ``piece``, ``length``) into sequences of at most ``capacity`` tokens.

    Pieces within a sequence are contiguous from offset 0. Each task packs about ``part_pieces``
    pieces. Repacking runs for at most ``max_exchanges`` rounds and stops once no sequences are saved.

    Ties in length are broken by id. Duplicate rows and rows with a null id are packed normally,
    while rows with a null or zero length are dropped. A piece longer than ``capacity`` raises an
    error. Other columns are passed through unless their names collide with an output column. Empty
    input produces empty output.
    """
    length_error = F.raise_error(F.lit(f"a piece is longer than {capacity}"))
    validated_length = (
        F.when(F.col("length") > capacity, length_error)
        .otherwise(F.col("length"))
        .cast("long")
    )
    pieces = (
        pieces.drop("sequence_id", "offset")
        .withColumn("length", validated_length)
        .filter("length > 0")
    )
    pending, pending_count = checkpoint_with_count(
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("given"))
    )
    pending = pending.withColumns(
        dict.fromkeys(_INTERNAL_COLUMNS, F.lit(-1).cast("long"))
    )
    partition_keys = [F.col("doc_id"), F.col("piece"), F.col("length")]
    needs_repack = (F.col("_sequences") > F.col("_bound")) & (
        F.col("_filled") < capacity
    )
    total_count, round_results = pending_count, []
    for exchange in range(max_exchanges + 1):
        num_partitions = max(1, -(-pending_count // part_pieces))
        packed, metrics = checkpoint_with_metrics(
            _pack_partitions(
                pending,
                partition_keys,
                capacity,
                num_partitions,
                exchange,
                max_exchanges + 1,
            ),
            released=F.count_if(needs_repack),
            saved=F.max("_saved"),
        )
        round_results.append(packed)
        pending_count = metrics["released"]
        if (
            not pending_count
            or total_count <= part_pieces
            or (exchange and not metrics["saved"])
        ):
            break
        pending = packed.filter(needs_repack)
        partition_keys = [F.col("sequence_id")]

    finalized = reduce(
        DataFrame.union,
        [df.filter(~needs_repack) for df in round_results[:-1]],
        round_results[-1],
    )
    stats_exprs = [
        "_part AS part",
        "_sequences AS sequences",
        "_bound AS lower_bound",
        "_saved AS saved",
    ]
    certificates = [
        df.selectExpr(f"{n} AS exchange", *stats_exprs)
        for n, df in enumerate(round_results)
    ]
    placements = finalized.select("given.*", "sequence_id", "offset")
    return PackingResult(placements, reduce(DataFrame.union, certificates).distinct())


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Build training sequences with ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets`` columns.

    ``pieces`` comes from :func:`tokenize_into_pieces` and should be materialized first. Compute
    ``placements`` by packing the pieces without ``ids``, so that token ids are only shuffled here.
    """
    join_keys = ["doc_id", "piece"]
    joined = pieces.select(*join_keys, "ids").join(
        placements.select(*join_keys, "sequence_id", "offset"), join_keys
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        joined.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pack_partitions(
    pieces: DataFrame,
    partition_keys: list[Column],
    capacity: int,
    parts: int,
    exchange: int,
    rounds: int,
) -> DataFrame:
    """Hash partition the pieces by ``partition_keys`` and pack each partition."""
    partition_id = F.pmod(F.xxhash64(F.lit(exchange), *partition_keys), F.lit(parts))
    partitioned = pieces.withColumn("_part", partition_id).repartitionById(
        parts, F.col("_part").cast("int")
    )
    ordered = partitioned.sortWithinPartitions("_part", "doc_id", "piece")
    return ordered.mapInArrow(
        partial(_pack_batches, capacity, parts, exchange, rounds), pieces.schema
    )


def _pack_batches(
    capacity: int, parts: int, exchange: int, rounds: int, batches: Batches
) -> Batches:
    for partition in iter_sorted_groups(batches, ["_part"]):
        columns = dict(zip(partition.column_names, partition.columns))
        lengths = partition["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        previous_bins = np.unique(
            partition["sequence_id"].to_numpy(), return_inverse=True
        )[1]
        bins_saved = max(previous_bins.max() - bins.max(), 0)
        if bins_saved or not exchange:
            columns["sequence_id"] = (
                bins * parts + partition["_part"].to_numpy()
            ) * rounds + exchange
            columns["offset"] = offsets
        else:
            bins = previous_bins
        columns["_filled"] = np.bincount(bins, lengths).astype(np.int64)[bins]
        stats = {"_sequences": bins.max() + 1, "_bound": lower_bound(lengths, capacity)}
        for name, value in {**stats, "_saved": bins_saved}.items():
            columns[name] = np.full(len(partition), value, np.int64)
        yield pa.record_batch(columns)
