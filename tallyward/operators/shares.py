"""Group-relative values: shares of the group total and indices relative to its first value.

By default each group is aggregated and the summary is joined back, which scales to any group size.
Pass ``small_groups=True`` when the keys bound the group size, such as races per county or years
per school; a window function then does the same work with a single shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import divide
from tallyward.functions.names import as_column
from tallyward.operators.joins import join_summary
from tallyward.runtime import broadcast_if_small


def with_group_summary(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    small_groups: bool = False,
) -> DataFrame:
    """Evaluate plain aggregate functions per group and add the results to each row."""
    if small_groups:
        window = Window.partitionBy(*by)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    summary_df = df.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_summary(df, broadcast_if_small(summary_df) if by else summary_df, by)


def share_of_group(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    skip_nulls: bool = False,
    small_groups: bool = False,
) -> DataFrame:
    """Add each value's share of its group total.

    A null value makes every share in its group null, or only its own share with ``skip_nulls``.
    """
    value = as_column(value_col)
    aggregates = {"_sum": F.sum(value), "_complete": F.every(value.isNotNull())}
    group_total = (
        F.col("_sum") if skip_nulls else F.when(F.col("_complete"), F.col("_sum"))
    )
    with_totals_df = with_group_summary(df, by, aggregates, small_groups)
    return with_totals_df.withColumn(output_col, divide(value, group_total)).drop(
        *aggregates
    )


def index_to_first(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
    small_groups: bool = False,
) -> DataFrame:
    """Add the ratio of each value to its group's earliest value. A null base is not skipped."""
    aggregates = {"_base": F.min_by(as_column(value_col), as_column(order_by))}
    with_base_df = with_group_summary(df, by, aggregates, small_groups)
    return with_base_df.withColumn(output_col, divide(value_col, "_base")).drop("_base")
