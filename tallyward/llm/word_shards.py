"""A sharded vocabulary of any size with one vector per word, read and updated by blocks of texts.

Words are hash-partitioned into *shards*, each stored as one row. A block sends each shard a single
*message*: a row with the packed values of all its distinct words in that shard. A word is therefore
shuffled once per block regardless of its frequency, and a task holds only one shard or one block in
memory at a time.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    hash_spans,
    lists_from,
    run_starts,
    strings_to_bytes,
    strings_from_bytes,
)
from tallyward.llm.batches import Batches
from tallyward.llm.words import distinct_words
from tallyward.operators.reshape import union_by_name

# Delimiter between packed words; words must not contain it.
_WORD_SEPARATOR = b" "
_VOCABULARY_SCHEMA = "shard long, words binary, times binary"

WordCountBatches = Iterator[tuple[pa.Array, np.ndarray]]


def pack(values: np.ndarray | pa.Array, sizes: np.ndarray | None = None) -> pa.Array:
    """Pack consecutive numeric rows or words into one binary value per group in ``sizes``."""
    sizes = np.array([len(values)]) if sizes is None else sizes
    if isinstance(values, pa.Array):
        return pc.binary_join(
            lists_from(values.cast(pa.binary()), sizes), _WORD_SEPARATOR
        )
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    return strings_from_bytes(data, sizes * values[:1].nbytes, pa.binary())


def unpack(packed: pa.Array, dtype: type) -> np.ndarray:
    """Unpack binary values into one flat array of ``dtype``."""
    return strings_to_bytes(packed)[0].view(dtype)


def unpack_words(packed: pa.Array) -> pa.Array:
    return pc.split_pattern(packed, _WORD_SEPARATOR).flatten()


def word_hashes(words: pa.Array) -> np.ndarray:
    data, lengths = strings_to_bytes(words)
    return hash_spans(data, np.cumsum(lengths) - lengths, lengths)


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Compute :func:`~.words.distinct_words` using hashes, which is faster on large inputs."""
    codes, _ = pd.factorize(word_hashes(words), size_hint=len(words) // 3)
    distinct = words.take(np.flatnonzero(run_starts(np.maximum.accumulate(codes))))
    return (
        (distinct, codes)
        if distinct.take(codes).equals(words)
        else distinct_words(words)
    )


def pack_by_shard(
    shard: np.ndarray, **columns: np.ndarray | pa.Array
) -> tuple[dict, np.ndarray]:
    """Return the columns packed into one message per distinct ``shard``, and the sort indices."""
    order = np.argsort(shard, kind="stable")
    starts = np.flatnonzero(run_starts(shard[order]))
    sizes = np.diff(starts, append=len(order))
    packed = {
        name: pack(
            values.take(order) if isinstance(values, pa.Array) else values[order], sizes
        )
        for name, values in columns.items()
    }
    return {"shard": shard[order[starts]].astype(np.int64), **packed}, order


def aggregate_word_counts(
    rows: DataFrame, num_partitions: int, count: Callable[[Batches], WordCountBatches]
) -> DataFrame:
    """Sum the output of ``count`` into ``times`` per ``word``, shuffling it as packed messages."""

    def merge_to_rows(_: int, batches: Batches) -> Batches:
        words, word_counts = _merge_counts(batches)
        yield pa.record_batch({"word": words.view(pa.string()), "times": word_counts})

    messages = rows.mapInArrow(
        lambda batches: _partition_counts(count(batches), num_partitions),
        _VOCABULARY_SCHEMA,
    )
    return apply_per_key(
        messages, ["shard"], num_partitions, merge_to_rows, "word string, times long"
    )


def shard_vocabulary(counts: DataFrame, shards: int) -> DataFrame:
    """Pack :func:`aggregate_word_counts` output into ``words`` and ``times`` per ``shard``."""

    def partition_words(batches: Batches) -> Batches:
        return _partition_counts(
            ((batch["word"], batch["times"].to_numpy()) for batch in batches), shards
        )

    def pack_shard(shard: int, batches: Batches) -> Batches:
        words, word_counts = _merge_counts(batches)
        yield pa.record_batch(
            {"shard": [shard], "words": pack(words), "times": pack(word_counts)}
        )

    return apply_per_key(
        counts.mapInArrow(partition_words, _VOCABULARY_SCHEMA),
        ["shard"],
        shards,
        pack_shard,
        _VOCABULARY_SCHEMA,
    )


def _partition_counts(count_batches: WordCountBatches, shards: int) -> Batches:
    for words, counts in count_batches:
        yield pa.record_batch(
            pack_by_shard(word_hashes(words) % shards, words=words, times=counts)[0]
        )


def _merge_counts(batches: Batches) -> tuple[pa.Array, np.ndarray]:
    messages = pa.concat_batches(list(batches))
    words, codes = dictionary_encode_words(unpack_words(messages["words"]))
    np.add.at(
        counts := np.zeros(len(words), np.int64),
        codes,
        unpack(messages["times"], np.int64),
    )
    return words, counts


def lookup_words(vocabulary: DataFrame, requests: DataFrame, shards: int) -> DataFrame:
    """Look up the indices within the shard (``places``) and counts (``times``) of packed ``words``.

    Out-of-vocabulary words get index -1 and count 0.
    """

    def lookup_in_shard(shard_row: pa.RecordBatch, batch: pa.RecordBatch) -> dict:
        word_lists = pc.split_pattern(batch["words"], _WORD_SEPARATOR)
        matches = pc.index_in(word_lists.flatten(), unpack_words(shard_row["words"]))
        indices = matches.fill_null(-1).to_numpy()
        sizes = word_lists.value_lengths().to_numpy()
        counts = np.append(unpack(shard_row["times"], np.int64), 0)[indices]
        return {"places": pack(indices, sizes), "times": pack(counts, sizes)}

    return _serve_shard_requests(
        vocabulary, requests, shards, lookup_in_shard, ["places", "times"]
    )


def fetch(
    table: DataFrame, requests: DataFrame, shards: int, dimension: int
) -> DataFrame:
    """Add the ``vectors`` from ``table`` at each request's ``places``. Unknown words get zeros."""

    def gather_vectors(shard_row: pa.RecordBatch, batch: pa.RecordBatch) -> dict:
        indices = unpack(batch["places"], np.int32)
        sizes = strings_to_bytes(batch["places"])[1] // 4
        vectors = (
            unpack(shard_row["vectors"], np.float32)
            .reshape(-1, dimension)
            .take(indices, axis=0)
        )
        vectors[indices < 0] = 0
        return {"vectors": pack(vectors, sizes)}

    columns = [*requests.drop("shard", "block").columns, "vectors"]
    return _serve_shard_requests(table, requests, shards, gather_vectors, columns)


def sum_vectors_by_shard(
    messages: DataFrame, num_partitions: int, dimension: int
) -> DataFrame:
    """Sum the messages' ``vectors`` by word index (``places``) into one row per ``shard``."""

    def sum_shard(shard: int, batches: Batches) -> Batches:
        totals = np.zeros((dimension, 0))
        for batch in batches:
            indices = unpack(batch["places"], np.int32).astype(np.intp)
            totals = np.pad(
                totals, ((0, 0), (0, max(indices.max() + 1 - totals.shape[1], 0)))
            )
            vectors = unpack(batch["vectors"], np.float32).reshape(-1, dimension)
            for total, values in zip(totals, vectors.T, strict=True):
                total += np.bincount(indices, values, len(total))
        yield pa.record_batch({"shard": [shard], "vectors": pack(np.float32(totals.T))})

    return apply_per_key(
        messages, ["shard"], num_partitions, sum_shard, "shard long, vectors binary"
    )


def apply_per_key(
    rows: DataFrame,
    sort_cols: list[str],
    num_partitions: int,
    fn: Callable[[int, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Group rows by the first of ``sort_cols`` and stream each sorted group through ``fn``."""

    def process_partition(batches: Batches) -> Batches:
        for key, slices in groupby(
            _iter_key_slices(batches, sort_cols[0]), itemgetter(0)
        ):
            yield from fn(key, map(itemgetter(1), slices))

    return repartition_and_sort(rows, sort_cols, num_partitions).mapInArrow(
        process_partition, schema
    )


def repartition_and_sort(
    rows: DataFrame, sort_cols: list[str], num_partitions: int
) -> DataFrame:
    """Partition by the first of ``sort_cols`` modulo ``num_partitions``, and sort each partition."""
    partition_id = F.pmod(sort_cols[0], F.lit(num_partitions)).cast("int")
    return rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        *sort_cols
    )


def _iter_key_slices(
    batches: Batches, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(keys)).tolist(), len(keys)]
        ):
            yield int(keys[start]), batch[start:stop]


def _serve_shard_requests(
    table: DataFrame,
    requests: DataFrame,
    shards: int,
    answer: Callable,
    columns: list[str],
) -> DataFrame:
    """Serve requests from each shard's row, which sorts first because its ``block`` is null."""
    schema = ", ".join(
        ["shard long, block long", *[f"{name} binary" for name in columns]]
    )
    serve = partial(_process_shard_requests, answer, ["shard", "block", *columns])
    return apply_per_key(
        union_by_name(requests, table), ["shard", "block"], shards, serve, schema
    )


def _process_shard_requests(
    answer: Callable, names: list[str], _: int, batches: Batches
) -> Batches:
    shard_row = None
    for batch in batches:
        if batch["block"].null_count:
            shard_row, batch = batch[:1], batch[1:]
        if shard_row is not None and len(batch):
            columns = dict(zip(batch.column_names, batch.columns)) | answer(
                shard_row, batch
            )
            yield pa.record_batch({name: columns[name] for name in names})
