"""Helpers for tasks that process Arrow batches in bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tallyward.llm.arrays import bounded_slices, run_starts, strings_to_bytes

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20
_VECTOR_SLICE_SIZE = 1 << 18
_REDUCE_FAN_IN = 256


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size model with cloudpickle, so executors need not import its classes."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a text array into slices of at most ``max_bytes``. A longer text gets its own slice."""
    return bounded_slices(strings_to_bytes(texts)[1], max_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks bounded by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def append_columns(
    df: DataFrame,
    source_col: str,
    output_types: Mapping[str, str],
    make_transform: Callable[[], Callable[[pa.Array], list]],
    get_slices: Callable[[pa.Array], list[slice]] = text_slices,
    keep_source: bool = True,
) -> DataFrame:
    """Append columns computed by applying a transform to bounded slices of ``source_col``.

    ``output_types`` maps each new column to its DDL type. ``make_transform`` is called once per
    task to build the transform. Existing columns with the same names are replaced.
    """
    dropped_names = {
        name.lower() for name in [*output_types, *([] if keep_source else [source_col])]
    }
    input_names = [name.lower() for name in df.columns]
    source_idx = input_names.index(source_col.lower())
    passthrough_indices = [
        i for i, name in enumerate(input_names) if name not in dropped_names
    ]
    # Use positional names because Spark's Arrow operators mishandle column names containing dots.
    positional_df = df.toDF(*[f"_{i}" for i in range(len(input_names))])
    fields = [positional_df.schema[i] for i in passthrough_indices] + [
        StructField(f"added_{i}", DataType.fromDDL(dtype))
        for i, dtype in enumerate(output_types.values())
    ]

    def transform_batches(batches: Batches) -> Batches:
        transform = make_transform()
        for batch in batches:
            for row_slice in get_slices(batch.column(source_idx)):
                columns = [
                    *batch[row_slice].select(passthrough_indices).columns,
                    *transform(batch.column(source_idx)[row_slice]),
                ]
                yield pa.record_batch(columns, names=[field.name for field in fields])

    final_names = [*(df.columns[i] for i in passthrough_indices), *output_types]
    return positional_df.mapInArrow(transform_batches, StructType(fields)).toDF(
        *final_names
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Batches:
    """Yield one batch per key. Rows with the same key must be contiguous in the input."""
    pending, pending_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(run_starts(*key_columns)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            key = [column[start] for column in key_columns]
            if pending and key != pending_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            pending_key = key
    if pending:
        yield pa.concat_batches(pending)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int = 8192
) -> Batches:
    """Concatenate small batches to reduce round trips to the JVM."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch) or 1
        if num_rows >= min_rows:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def compress_texts(texts: pa.Array) -> pa.Array:
    """Compress each text into a Zstandard frame, a third smaller than with Spark's own codec."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        map(compress, texts.cast(pa.large_binary()).to_pylist()), pa.binary()
    )


def decompress_texts(frames: pa.Array) -> pa.Array:
    """Inverse of :func:`compress_texts`."""
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(map(decompress, frames.to_pylist()), pa.binary()).view(pa.string())


def compress_column(text_col: Column | str) -> Column:
    """Apply :func:`compress_texts` to a column, which must not contain nulls."""
    return F.arrow_udf(compress_texts, "binary")(text_col)


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    size: int,
    num_partitions: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``aggregate_partition`` returns for each partition.

    The vectors are sliced and summed with a tree reduction, so no task reads more than a few
    hundred slices and only the total is collected. Slices are serialized in single precision.
    """
    num_slices = -(-size // _VECTOR_SLICE_SIZE)

    def serialize_slice(slot: int, values: np.ndarray) -> pa.RecordBatch:
        frame = zstandard.compress(values.astype(np.float32).tobytes(), 1)
        return pa.record_batch({"slot": pa.array([slot], pa.int32()), "frame": [frame]})

    def deserialize_slice(frame: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(frame), np.float32).astype(np.float64)

    def compute_partial_sums(batches: Batches) -> Batches:
        vector = aggregate_partition(batches)
        group_id = TaskContext.get().partitionId() // _REDUCE_FAN_IN
        for slice_idx in range(num_slices):
            start = slice_idx * _VECTOR_SLICE_SIZE
            yield serialize_slice(
                group_id * num_slices + slice_idx,
                vector[start : start + _VECTOR_SLICE_SIZE],
            )

    def merge_partial_sums(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, frame in zip(
                batch["slot"].to_pylist(), batch["frame"].to_pylist()
            ):
                totals[slot] = totals.get(slot, 0) + deserialize_slice(frame)
        for slot, total in totals.items():
            group_id, slice_idx = divmod(slot, num_slices)
            yield serialize_slice(
                group_id // _REDUCE_FAN_IN * num_slices + slice_idx, total
            )

    partials_df = df.mapInArrow(compute_partial_sums, "slot int, frame binary")
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _REDUCE_FAN_IN)
        repartitioned_df = partials_df.repartitionById(
            num_partitions * num_slices, "slot"
        )
        partials_df = repartitioned_df.mapInArrow(
            merge_partial_sums, partials_df.schema
        )
    total = np.zeros(size)
    for slot, frame in partials_df.collect():
        start = slot % num_slices * _VECTOR_SLICE_SIZE
        total[start : start + _VECTOR_SLICE_SIZE] += deserialize_slice(frame)
    return total
