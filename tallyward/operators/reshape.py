"""Pivot between wide and long formats, and union DataFrames with different schemas."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.names import as_column
from tallyward.operators.columns import Selector, resolve_columns
from tallyward.runtime import collect_bounded

MAX_PIVOT_NAMES = 1000


def pivot_longer(
    df: DataFrame, *selectors: Selector, names_to: str, values_to: str
) -> DataFrame:
    """Unpivot the selected columns into (name, value) rows, keeping rows with null values."""
    value_cols = resolve_columns(df, *selectors)
    id_cols = [as_column(name) for name in df.columns if name not in value_cols]
    return df.unpivot(
        id_cols, [as_column(name) for name in value_cols], names_to, values_to
    )


def pivot_wider(
    df: DataFrame,
    id_cols: Sequence[str],
    names_from: str,
    values_from: Sequence[str],
    names: Sequence[Any] | None = None,
) -> DataFrame:
    """Pivot to one row per ``id_cols`` key and one column per name.

    With multiple value columns, the output columns are named ``<value>_<name>``. If ``names`` is
    omitted, the distinct names are collected from the data first. Multiple rows for one cell raise
    an error, because picking one would silently drop the others.
    """
    pivot_col = as_column(names_from)
    if names is None:
        name_rows = collect_bounded(
            df.select(pivot_col).distinct(), MAX_PIVOT_NAMES, "pivot names"
        )
        names = sorted(
            (row[0] for row in name_rows), key=lambda name: (name is None, name)
        )
    aggregates = []
    for value in values_from:
        for name in names:
            is_match = pivot_col.eqNullSafe(name)
            duplicate_error = F.raise_error(
                f"several rows for one cell of {names_from} = {name}"
            )
            first_value = F.first(F.when(is_match, as_column(value)), ignorenulls=True)
            cell = F.when(F.count_if(is_match) > 1, duplicate_error).otherwise(
                first_value
            )
            aggregates.append(
                cell.alias(f"{value}_{name}" if len(values_from) > 1 else str(name))
            )
    return df.groupBy(*map(as_column, id_cols)).agg(*aggregates)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs_by_tag: Mapping[Any, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, adding a leading column identifying each row's source."""
    tagged_dfs = [
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    ]
    return union_by_name(*tagged_dfs)
