"""Grouped aggregations. All use map-side partial aggregation, so skewed keys add no extra cost."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import divide, nan_to_null, strict_sum, sum_or_zero
from tallyward.functions.names import ColumnOrName, as_column, quoted
from tallyward.operators.shares import share_of_group


def group_sum(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    columns: Sequence[str] | Mapping[str, ColumnOrName],
    skip_nulls: bool = False,
) -> DataFrame:
    """Sum ``columns`` per group, given as column names or as ``{alias: expression}``.

    Any null makes the sum null. With ``skip_nulls``, nulls are ignored and an empty sum is 0.
    """
    exprs = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    sum_fn = sum_or_zero if skip_nulls else strict_sum
    return df.groupBy(*by).agg(
        *[sum_fn(expr).alias(name) for name, expr in exprs.items()]
    )


def group_max(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the maximum per group, or null if the group contains a null."""
    value = as_column(column)
    return df.groupBy(*by).agg(
        F.when(F.every(value.isNotNull()), F.max(value)).alias(column)
    )


def group_concat(
    df: DataFrame, by: Sequence[str], column: str, sep: str = "", distinct: bool = False
) -> DataFrame:
    """Concatenate each group's sorted non-null values, giving an empty string if there are none."""
    collect_fn = F.collect_set if distinct else F.collect_list
    values = F.sort_array(collect_fn(as_column(column))).cast("array<string>")
    return df.groupBy(*by).agg(F.array_join(values, sep).alias(column))


def ratio_of_sums(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    numerator: str,
    denominator: str,
    output_col: str = "rate",
    scale: int = 1,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the aggregates in ``also``, the two sums and their scaled ratio for each group.

    Each sum skips nulls independently of the other column.
    """
    sums = [sum_or_zero(column).alias(column) for column in (numerator, denominator)]
    rate = divide(as_column(numerator).cast("double") * scale, denominator)
    return df.groupBy(*by).agg(*also, *sums).withColumn(output_col, rate)


def weighted_mean(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    weight_col: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute weighted means per group. Any null or NaN value or weight makes the mean missing."""
    weight = as_column(weight_col)
    means = [
        divide(strict_sum(weight * nan_to_null(name)), strict_sum(weight)).alias(name)
        for name in columns
    ]
    return df.groupBy(*by).agg(*also, *means)


def frequency_table(
    df: DataFrame, column: str, by: Sequence[str] = (), small_groups: bool = False
) -> DataFrame:
    """Return the row ``count`` per value, including null, and its ``share`` of each ``by`` group."""
    counts = df.groupBy(*by, column).count()
    return share_of_group(counts, by, "count", "share", small_groups=small_groups)


def with_total_rows(
    df: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, Any],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``by`` and ``levels``, adding totals over every subset of ``levels``.

    ``levels`` maps each column to the label used in its total rows. Nulls in the data form their
    own group and are never mistaken for totals.
    """
    subsets = [
        subset
        for size in range(len(levels) + 1)
        for subset in combinations(levels, size)
    ]
    grouping_flags = {level: f"_over_{level}" for level in levels}
    grouped = df.groupingSets([[*by, *subset] for subset in subsets], *by, *levels).agg(
        *aggregates,
        *[F.grouping(level).alias(flag) for level, flag in grouping_flags.items()],
    )
    labelled_cols = {
        level: F.when(F.col(flag) == 1, levels[level]).otherwise(F.col(level))
        for level, flag in grouping_flags.items()
    }
    return grouped.withColumns(labelled_cols).drop(*grouping_flags.values())


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lowest: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Keep one row per key: the last by ``order_by``, or the first if ``lowest`` is set.

    Nulls sort before all other values. Unlike a ranking window, this deduplicates within each
    partition before the shuffle, so no single task receives all the rows of a hot key.
    """
    value_cols, order_cols = (
        ", ".join(map(quoted, names)) for names in (df.drop(*keys).columns, order_by)
    )
    row_expr = F.expr(
        f"{'min_by' if lowest else 'max_by'}(struct({value_cols}), struct({order_cols})) AS _row"
    )
    deduplicated = df.groupBy(*keys).agg(row_expr, *also)
    unpacked = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return deduplicated.selectExpr(
        *unpacked, *map(quoted, deduplicated.columns[len(keys) + 1 :])
    )
