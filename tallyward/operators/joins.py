"""Null-safe equi-joins, in which null keys match each other.

Grouping treats a null key as its own group, so joining a summary back without losing that group
requires null-safe equality. Every join returns one set of key columns, using the left side's names.

**Hot keys.** Adaptive query execution can split a hot key on either side of an inner join and on
the left of a left join. It never splits the right of a left join or either side of a full join, and
here all nulls also count as a single key. ``split_hot_keys`` handles those cases by salting. It
counts the keys on both sides first, so it is meant for two large tables read from files or
checkpoints.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.names import as_column, quoted
from tallyward.operators.skew import MAX_HOT_KEYS, MIN_ROWS_PER_SALT_BUCKET
from tallyward.runtime import checkpoint_measured

# Salt buckets are hash-partitioned, so each partition needs several to balance the load.
SALT_BUCKETS_PER_PARTITION = 8

_SALT_COLUMNS = ("_left_lane", "_right_lane")


def join_left(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str] | None = None,
    split_hot_keys: bool = False,
) -> DataFrame:
    """Perform a null-safe left outer join."""
    join_fn = _join_with_salt if split_hot_keys else _join
    return join_fn(left, right, on, right_on or on, "left")


def join_inner(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str] | None = None,
    split_hot_keys: bool = False,
) -> DataFrame:
    """Perform a null-safe inner join."""
    join_fn = _join_with_salt if split_hot_keys else _join
    return join_fn(left, right, on, right_on or on, "inner")


def join_full(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str] | None = None,
    split_hot_keys: bool = False,
) -> DataFrame:
    """Perform a null-safe full outer join."""
    join_fn = _join_with_salt if split_hot_keys else _join
    return join_fn(left, right, on, right_on or on, "full")


def _join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str,
) -> DataFrame:
    right_value_cols = [name for name in right.columns if name not in right_on]
    conflicting_cols = sorted(set(right_value_cols) & set(left.columns))
    if conflicting_cols:
        raise ValueError(f"both sides of the join have the columns {conflicting_cols}")
    key_aliases = {key: f"_right_key_{i}" for i, key in enumerate(left_on)}
    right = right.withColumnsRenamed(
        dict(zip(right_on, key_aliases.values(), strict=True))
    )
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(right, F.expr(condition), how)
    if how == "full":
        merged_keys = {
            key: F.coalesce(as_column(key), alias) for key, alias in key_aliases.items()
        }
        joined_df = joined_df.withColumns(merged_keys)
    return joined_df.drop(*key_aliases.values())


def _join_with_salt(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str,
) -> DataFrame:
    """Return the same rows as :func:`_join`, salting hot keys on both sides.

    Each side hashes a hot key's rows into its own salt buckets and replicates them across the other
    side's buckets, so two rows match on exactly one salt pair. A key found on only one side is
    salted but never replicated. A key found on both sides has no unmatched rows, so replicas with
    no match for their salt pair are dropped.
    """
    hot_keys_df = _find_hot_keys(left, right, left_on, right_on)
    if hot_keys_df is None:
        return _join(left, right, left_on, right_on, how)

    def add_salt(df: DataFrame, on: Sequence[str], side: str, other: str) -> DataFrame:
        salt_exprs = {
            f"_{side}_lane": F.pmod(
                _salt_hash(df), F.expr(f"greatest(_{side}_lanes, 1)")
            ),
            f"_{other}_lane": F.expr(
                f"explode(sequence(0, greatest(_{other}_lanes, 1) - 1))"
            ),
            f"_{side}_has_partner": F.expr(f"(_{other}_lanes > 0) IS TRUE"),
        }
        with_buckets_df = _join(
            df, hot_keys_df, on, hot_keys_df.columns[: len(on)], "left"
        )
        return with_buckets_df.withColumns(salt_exprs).drop(
            "_left_lanes", "_right_lanes"
        )

    salted = add_salt(left, left_on, "left", "right"), add_salt(
        right, right_on, "right", "left"
    )
    return (
        _join(*salted, [*left_on, *_SALT_COLUMNS], [*right_on, *_SALT_COLUMNS], how)
        .filter("(_left_has_partner IS TRUE) = (_right_has_partner IS TRUE)")
        .drop(*_SALT_COLUMNS, "_left_has_partner", "_right_has_partner")
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str]
) -> DataFrame | None:
    """Return the keys that exceed one salt bucket, with each side's bucket count, or ``None``.

    The bucket size is at least 1/``MAX_HOT_KEYS`` of all rows, which bounds this broadcast table.
    """
    keys = [f"_hot_key_{i}" for i in range(len(left_on))]
    counts_df = (
        left.select(*map(as_column, left_on), F.lit(True))
        .union(right.select(*map(as_column, right_on), F.lit(False)))
        .toDF(*keys, "is_left")
        .groupBy(*keys)
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = counts_df.agg(F.expr("sum(lefts + rights)")).scalar()
    target_size = total_rows / min(
        SALT_BUCKETS_PER_PARTITION * num_partitions, MAX_HOT_KEYS
    )
    bucket_size = F.greatest(target_size, F.lit(MIN_ROWS_PER_SALT_BUCKET))
    bucket_counts = [
        F.ceil(F.col(f"{side}s") / bucket_size) for side in ("left", "right")
    ]
    buckets_df = counts_df.select(*keys, *bucket_counts).toDF(
        *keys, "_left_lanes", "_right_lanes"
    )
    hot_keys_df, metrics = checkpoint_measured(
        buckets_df.filter("_left_lanes > 1 OR _right_lanes > 1"), keys=F.count("*")
    )
    return F.broadcast(hot_keys_df) if metrics["keys"] else None


def _salt_hash(df: DataFrame) -> Column:
    """Return a retry-stable row hash that includes the partition ID to spread duplicate rows."""
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    return F.xxhash64(F.spark_partition_id(), *map(as_column, hashable_cols))


def join_summary(df: DataFrame, summary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join a summary back to ``df``. It has one row per ``by`` key, or a single row if no keys."""
    if by:
        return join_left(df, summary_df, by)
    summary_struct = summary_df.select(F.struct("*")).scalar()
    return (
        df.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def require_unique(df: DataFrame, keys: Sequence[str], description: str) -> DataFrame:
    """Return the same rows with a lazy uniqueness check that fails the job on a duplicate key.

    This guards join inputs against row fan-out without a separate pass over the data.
    """
    value_aggs = [
        F.first(as_column(name)).alias(name) for name in df.columns if name not in keys
    ]
    counts_df = df.groupBy(*keys).agg(F.expr("count(*) AS _rows"), *value_aggs)
    message = F.concat(
        F.lit(f"{description} has a key twice: "), F.to_json(F.struct(*keys))
    )
    validated_df = counts_df.filter(
        F.isnull(F.assert_true(F.expr("_rows = 1"), message))
    )
    return validated_df.selectExpr(*map(quoted, df.columns))
