"""Salted joins for skewed data, where a few hot keys may account for most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.runtime import (
    checkpoint_measured,
    coalesce_by_row_count,
    create_small_dataframe,
)

MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT_BUCKET = 128


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_by: str,
) -> DataFrame:
    """Inner-join a per-key ``summary_df`` back to ``df``, salting hot keys.

    The summary's ``count_col`` holds the row count per key. A key that exceeds the bucket size is
    split into salt buckets by hashing the ``salt_by`` column, and its summary is replicated to each
    bucket. The bucket size is at least 1/``MAX_HOT_KEYS`` of all rows, which bounds the broadcast
    table of hot key hashes. ``summary_df`` is evaluated eagerly.
    """
    summary_df, hot_keys_df = _with_hot_keys(summary_df, keys, count_col)
    return _join_with_salt(df, summary_df, keys, hot_keys_df, salt_by)


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counts_df: DataFrame,
    count_col: str,
    salt_by: str,
) -> DataFrame:
    """Perform a :func:`salted_join` with a ``lookup`` table that has no row counts for ``df``.

    The per-key ``count_col`` comes from ``counts_df``, which is evaluated eagerly. It may omit keys
    known to be rare, since it affects only the partitioning and never the result.
    """
    return _join_with_salt(
        df, lookup, keys, _with_hot_keys(counts_df, keys, count_col)[1], salt_by
    )


def _with_hot_keys(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the checkpointed per-key counts and a table of hot keys (``None`` if there are none).

    The table holds each hot key's hash (``_mark``) and salt bucket count (``_lanes``).
    """
    df, metrics = checkpoint_measured(
        df, keys=F.count("*"), total=F.sum(count_col), most=F.max(count_col)
    )
    df = coalesce_by_row_count(df, metrics["keys"])
    bucket_size = max(
        MIN_ROWS_PER_SALT_BUCKET, (metrics["total"] or 0) // MAX_HOT_KEYS + 1
    )
    if (metrics["most"] or 0) <= bucket_size:
        return df, None
    num_buckets = F.ceil(F.col(count_col) / bucket_size)
    bucket_counts = dict(
        df.filter(num_buckets > 1).select(F.xxhash64(*keys), num_buckets).collect()
    )
    schema = {"_mark": "bigint", "_lanes": "bigint"}
    return df, F.broadcast(
        create_small_dataframe(df.sparkSession, bucket_counts.items(), schema)
    )


def _join_with_salt(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    salt_by: str,
) -> DataFrame:
    if hot_keys is None:
        return df.join(lookup, list(keys))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            hot_keys, F.xxhash64(*keys) == F.col("_mark"), "left"
        ).fillna(1, "_lanes")
        return joined.withColumn("_lane", salt).drop("_mark", "_lanes")

    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), "_lanes"))
    replicated_df = add_salt(lookup, F.expr("explode(sequence(0, _lanes - 1))"))
    return salted_df.join(replicated_df, [*keys, "_lane"]).drop("_lane")
