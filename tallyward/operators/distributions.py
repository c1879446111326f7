"""Histograms and exact weighted quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions import finite_or_null
from tallyward.functions.names import as_column
from tallyward.operators.joins import join_inner
from tallyward.operators.shares import with_group_summary
from tallyward.runtime import checkpoint

# Bands are equal-width buckets of asinh(value), about 0.4% wide. 400,000 cover every double.
BANDS_PER_UNIT = 256


def histogram(
    df: DataFrame, column: str, bins: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Count a column's finite values in equal-width bins for each ``by`` group.

    Bins are right-closed, with the first centred on the minimum and the last on the maximum.
    Empty bins are included, and a constant column produces a single bin.
    """
    return faceted_histogram(df, column, [], bins, by)


def faceted_histogram(
    df: DataFrame,
    column: str,
    facets: Sequence[str],
    bins: int = 30,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one :func:`histogram` per facet, sharing bin edges within each ``by`` group."""
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    last_bin = bins - 1
    values_df = df.select(
        *by, *facets, finite_or_null(column).cast("double").alias("_value")
    )
    with_bounds_df = with_group_summary(
        values_df.filter(value.isNotNull()),
        by,
        {"_low": F.min(value), "_high": F.max(value)},
    )
    bin_index = F.ceil(F.try_divide(last_bin * (value - low), high - low) - 0.5)
    keys = [*by, *facets, "_low", "_high"]
    bin_counts_df = (
        with_bounds_df.groupBy(
            *keys, F.coalesce(bin_index, F.lit(0)).cast("int").alias("bin_no")
        )
        .count()
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "_counts"
            )
        )
    )
    all_bins = F.sequence(F.lit(0), F.when(high > low, last_bin).otherwise(0))
    return bin_counts_df.withColumn("bin_no", F.explode(all_bins)).select(
        *by,
        *facets,
        "bin_no",
        (low + F.col("bin_no") * (high - low) / last_bin).alias("bin_center"),
        F.coalesce(F.try_element_at("_counts", "bin_no"), F.lit(0)).alias("count"),
    )


def weighted_median(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str,
    tolerance: float = 0.0,
    many_values: bool = True,
) -> DataFrame:
    """Compute the exact weighted ``median``, ``row_count`` and ``total_weight`` per group.

    The median is the lowest value whose cumulative weight reaches half the total. If that weight
    equals half, within ``tolerance`` times the total, the value is averaged with the next one. See
    :func:`cumulative_weights` for which rows are included and for ``many_values``.
    """
    excess = 2 * F.col("cumulative") - F.col("total_weight")
    abs_tolerance = 2 * tolerance * F.col("total_weight")
    lower = _min_value_where(excess >= -abs_tolerance).cast("double")
    upper = _min_value_where(excess > abs_tolerance).cast("double")
    cumulative_df = cumulative_weights(df, by, value_col, weight_col, many_values)
    return cumulative_df.groupBy(*by).agg(
        *_group_sizes(), ((lower + upper) / 2).alias("median")
    )


def weighted_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, float],
    many_values: bool = True,
) -> DataFrame:
    """Compute exact weighted quantiles per group, with one column per named probability.

    Each quantile is the lowest value whose cumulative share of the weight reaches its probability.
    """
    quantiles = [
        _min_value_where(
            F.col("cumulative") >= probability * F.col("total_weight")
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    cumulative_df = cumulative_weights(df, by, value_col, weight_col, many_values)
    return cumulative_df.groupBy(*by).agg(*_group_sizes(), *quantiles)


def cumulative_weights(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str,
    many_values: bool = True,
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its ``cumulative`` weight.

    Rows with a missing value or without a positive weight are excluded. Equal values are
    aggregated before the shuffle. The running total is then computed within narrow value bands and
    across the band totals, so no task holds all of a group's values. ``many_values=False`` skips
    the banding, which suits low-cardinality values such as rents in whole dollars.
    """
    value = as_column(value_col)
    weight = as_column(weight_col)
    weights_df = (
        df.filter(value.isNotNull() & ~F.isnan(value) & (weight > 0) & ~F.isnan(weight))
        .groupBy(*by, value.alias("value"))
        .agg(F.count("*").alias("row_count"), F.sum(weight).alias("weight"))
    )
    if not many_values:
        return weights_df.withColumns(
            {
                "cumulative": F.sum("weight").over(
                    Window.partitionBy(*by).orderBy("value")
                ),
                "total_weight": F.sum("weight").over(_full_group_window(by, "value")),
            }
        )
    band_cumsum = F.sum("weight").over(Window.partitionBy(*by, "band").orderBy("value"))
    banded_df = weights_df.withColumn("band", F.rint(F.asinh("value") * BANDS_PER_UNIT))
    weights_df = checkpoint(banded_df.withColumn("in_band", band_cumsum))
    lower_bands = (
        Window.partitionBy(*by)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_offsets_df = (
        weights_df.groupBy(*by, "band")
        .agg(F.max("in_band").alias("weight"))
        .select(
            *by,
            "band",
            F.coalesce(F.sum("weight").over(lower_bands), F.lit(0)).alias("below"),
            F.sum("weight").over(_full_group_window(by, "band")).alias("total_weight"),
        )
    )
    return (
        join_inner(weights_df, band_offsets_df, [*by, "band"])
        .withColumn("cumulative", F.col("below") + F.col("in_band"))
        .drop("band", "below", "in_band")
    )


def _full_group_window(by: Sequence[str], order_by: str) -> WindowSpec:
    """Return an ordered window over the whole group.

    Summing in the same order as the running total gives the same final floating-point value.
    """
    window = Window.partitionBy(*by).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))


def _group_sizes() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.max("total_weight").alias("total_weight"),
    ]
