"""Apply a user-defined pandas function to a DataFrame, one chunk of rows at a time."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.operators.joins import join_left
from tallyward.runtime import broadcast_if_small, checkpoint, checkpoint_measured

MAX_SIDE_BYTES = 64 * 2**20
ROWS_PER_CHUNK = 10_000


def apply_partitions(
    df: DataFrame,
    fn: Callable[..., pd.DataFrame],
    schema: StructType | str,
    side: DataFrame | None = None,
    on: Sequence[str] = (),
    partitions: int | None = None,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    max_side_bytes: int = MAX_SIDE_BYTES,
) -> DataFrame:
    """Call ``fn(chunk)`` or ``fn(chunk, side)`` on chunks of ``df`` and concatenate the results.

    Every row is in exactly one chunk, and ``fn`` never receives an empty chunk. Tasks can be
    retried, so ``fn`` should have no side effects.

    With ``on``, the rows of a chunk share those key columns and get only the side rows with the
    same key; a hot key is salted across several chunks. This works for side data of any size.
    Without ``on``, the side data is broadcast to every chunk and must fit in ``max_side_bytes``.
    """
    if side is not None and on:
        return _apply_by_key(df, fn, schema, side, on, partitions, rows_per_chunk)
    side_broadcast = None if side is None else _broadcast_side(side, max_side_bytes)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        side_args = [] if side_broadcast is None else [side_broadcast.value.to_pandas()]
        for batch in batches:
            for start in range(0, len(batch), rows_per_chunk):
                yield fn(
                    batch.iloc[start : start + rows_per_chunk].reset_index(drop=True),
                    *side_args,
                )

    return (df.repartition(partitions) if partitions else df).mapInPandas(
        process_partition, schema
    )


def _broadcast_side(side: DataFrame, max_bytes: int) -> Broadcast:
    side, size = checkpoint_measured(
        side, bytes=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    if (size["bytes"] or 0) > max_bytes:
        raise ValueError(
            f"side data of {size['bytes']} bytes is too large to send to every task;"
            " name the keys that relate it to the rows with on=..."
        )
    return side.sparkSession.sparkContext.broadcast(side.toArrow())


def _apply_by_key(
    df: DataFrame,
    fn: Callable[..., pd.DataFrame],
    schema: StructType | str,
    side: DataFrame,
    on: Sequence[str],
    partitions: int | None,
    rows_per_chunk: int,
) -> DataFrame:
    # Checkpoint the row ids so that a retried task assigns each row to the same chunk.
    indexed_df = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
    counts = indexed_df.groupBy(*on).agg(
        F.ceil(F.count("*") / rows_per_chunk).alias("_chunks")
    )
    hot_keys = broadcast_if_small(counts.where("_chunks > 1"))
    num_chunks = F.coalesce("_chunks", F.lit(1))
    keys = [*on, "_chunk"]

    def group_by_salted_key(table: DataFrame, salt: Column) -> GroupedData:
        salted = (
            join_left(table, hot_keys, on)
            .withColumn("_chunk", salt)
            .drop("_chunks", "_row")
        )
        return (
            salted.repartition(partitions, *keys) if partitions else salted
        ).groupBy(*keys)

    def process_chunk(chunk: pd.DataFrame, side_rows: pd.DataFrame) -> pd.DataFrame:
        if chunk.empty:
            return pd.DataFrame()
        return fn(chunk.drop(columns="_chunk"), side_rows.drop(columns="_chunk"))

    salted_input = group_by_salted_key(
        indexed_df, F.pmod(F.xxhash64("_row"), num_chunks)
    )
    replicated_side = group_by_salted_key(
        side, F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    return salted_input.cogroup(replicated_side).applyInPandas(process_chunk, schema)
