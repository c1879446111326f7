"""Weighted totals and ratios from a person-level sample, with standard errors.

Standard errors come from Taylor linearisation for a design without strata or clusters (Lumley
2004, *Analysis of Complex Survey Samples*), or from replicate weights. With z = weight * y,
v = weight * x and n the size of the *full* sample, regardless of grouping:

    total  T = sum(z)           variance (n * sum(z^2) - T^2) / (n - 1)
    ratio  R = sum(z) / sum(v)  variance n / (n - 1) * sum((z - R * v)^2) / sum(v)^2

Both are derived from a few sums, the *moments*. Moments are additive across partitions, groups and
micro-batches, so estimation shuffles only partial sums. Computing the sample sizes takes one extra
scan, which reads only the columns that identify each sample.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import array_sum, divide, finite_or_null
from tallyward.functions.names import ColumnOrName, as_column, quoted
from tallyward.operators.joins import join_summary

MOMENTS = (
    "sample_size",
    "unknown_count",
    "sum_z",
    "sum_zz",
    "sum_v",
    "sum_vv",
    "sum_zv",
)

# The variance factor of the successive-difference method with 80 replicate weights.
REPLICATE_SCALE = 4 / 80


@dataclass(frozen=True)
class SurveyDesign:
    """Sampled rows with their weights. Each ``sample_by`` key identifies a separate sample."""

    rows: DataFrame
    weight: str
    sample_by: tuple[str, ...]
    replicates: tuple[str, ...]
    sizes: DataFrame

    def transform(self, fn: Callable[[DataFrame], DataFrame]) -> "SurveyDesign":
        """Apply ``fn`` to derive columns or filter rows, preserving the original sample sizes."""
        return replace(self, rows=fn(self.rows))

    def with_sizes(self, groups_df: DataFrame) -> DataFrame:
        """Add ``n``, the size of the sample that each group belongs to."""
        return join_summary(groups_df, self.sizes, self.sample_by)


def survey_design(
    df: DataFrame,
    weight_col: str,
    sample_by: Sequence[str] = (),
    replicates: Sequence[str] = (),
) -> SurveyDesign:
    """Create a survey design from one or more complete samples, weighted by ``weight_col``."""
    sizes_df = df.groupBy(*sample_by).agg(F.count("*").alias("n"))
    if replicates:
        # Pack the weights into one array to keep the schema narrow enough for whole-stage codegen.
        # Column pruning skips them unless a replicate estimate needs them.
        cols = ", ".join(map(quoted, replicates))
        df = df.selectExpr(
            f"* EXCEPT ({cols})", f"array({quoted(weight_col)}, {cols}) AS _weights"
        )
    return SurveyDesign(df, weight_col, tuple(sample_by), tuple(replicates), sizes_df)


def survey_domain(design: SurveyDesign, predicate: Column | str) -> SurveyDesign:
    """Restrict the design to a subpopulation.

    Filtering before creating the design would understate the standard errors.
    """
    return design.transform(lambda df: df.filter(predicate))


def survey_total(
    design: SurveyDesign,
    by: Sequence[str],
    y: ColumnOrName,
    output_col: str = "total",
    skip_nulls: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Estimate the weighted total of ``y`` and its standard error per sample and group.

    The result includes ``sample_size``, ``unknown_count`` and the extra aggregates in ``also``.
    A null ``y`` makes its group's estimate null, or counts as 0 with ``skip_nulls``.
    """
    moments_df = survey_moments(
        design.rows, [*design.sample_by, *by], design.weight, y, also=also
    )
    estimates_df = design.with_sizes(moments_df).withColumns(
        total_estimate(output_col, skip_nulls)
    )
    return estimates_df.drop("n", "sum_z", "sum_zz")


def survey_ratio(
    design: SurveyDesign,
    by: Sequence[str],
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    output_col: str = "ratio",
) -> DataFrame:
    """Estimate the ratio of two weighted totals and its standard error per sample and group.

    The result includes ``sample_size``.
    """
    keys = [*design.sample_by, *by]
    moments_df = survey_moments(
        design.rows, keys, design.weight, numerator, denominator
    )
    estimate_exprs = ratio_estimate(output_col)
    with_sizes_df = design.with_sizes(moments_df)
    return with_sizes_df.withColumns(estimate_exprs).select(
        *keys, "sample_size", *estimate_exprs
    )


def survey_moments(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    weight_col: str,
    y: ColumnOrName,
    x: ColumnOrName | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the per-group moments for a total of ``y``, and for a ratio if ``x`` is given."""
    # Widen to 64 bits so integer totals stay exact. Products use doubles to avoid overflow.
    widened_weight = F.expr(f"1L * {quoted(weight_col)}")
    weighted_cols = {"_z": widened_weight * as_column(y)}
    sum_terms = {"sum_z": "_z", "sum_zz": "double(_z) * _z"}
    if x is not None:
        weighted_cols["_v"] = widened_weight * as_column(x)
        sum_terms |= {
            "sum_v": "_v",
            "sum_vv": "double(_v) * _v",
            "sum_zv": "double(_z) * _v",
        }
    aggregates = [
        "count(*) AS sample_size",
        f"count(*) - count({', '.join(weighted_cols)}) AS unknown_count",
        *[f"coalesce(sum({term}), 0) AS {name}" for name, term in sum_terms.items()],
    ]
    return (
        df.withColumns(weighted_cols).groupBy(*by).agg(*map(F.expr, aggregates), *also)
    )


def moment_rollup_aggregates(moments_df: DataFrame) -> list[Column]:
    """Return the aggregate expressions that roll moments up to coarser groups."""
    return [
        F.expr(f"sum({name}) AS {name}")
        for name in MOMENTS
        if name in moments_df.columns
    ]


def total_estimate(output_col: str, skip_nulls: bool = False) -> dict[str, Column]:
    """Build the total and ``<output_col>_se`` columns from the moments and sample size ``n``."""
    total = "sum_z" if skip_nulls else "IF(unknown_count = 0, sum_z, NULL)"
    variance = f"try_divide(n * sum_zz - double({total}) * sum_z, n - 1)"
    return {output_col: F.expr(total), f"{output_col}_se": _root(variance)}


def ratio_estimate(output_col: str) -> dict[str, Column]:
    """Build the ratio and ``<output_col>_se`` columns from the moments and sample size ``n``.

    A zero denominator gives an infinite or null ratio and a null standard error.
    """
    safe_ratio = "try_divide(IF(unknown_count = 0, sum_z, NULL), sum_v)"
    residual_ss = f"sum_zz - {safe_ratio} * (2 * sum_zv - {safe_ratio} * sum_vv)"
    std_error = _root(
        f"try_divide(n * ({residual_ss}), (n - 1) * double(sum_v) * sum_v)"
    )
    return {
        output_col: F.when(F.expr("unknown_count = 0"), divide("sum_z", "sum_v")),
        f"{output_col}_se": std_error,
    }


def replicate_estimate(
    design: SurveyDesign,
    by: Sequence[str],
    numerator: ColumnOrName,
    denominator: ColumnOrName | None = None,
    scale: float = REPLICATE_SCALE,
    rscales: Sequence[float] | None = None,
    mse: bool = True,
) -> DataFrame:
    """Compute a total or ratio as ``estimate``, with its ``replicate_se`` and ``linear_se``.

    The replicate variance is ``scale`` times the ``rscales``-weighted sum of squared deviations of
    the replicate estimates from the full-sample estimate, or from their mean if ``mse`` is false.
    For a ratio it is null if any replicate's denominator is 0; ``empty_replicates`` counts those.
    """
    num_replicates = len(design.replicates)
    factors = (
        [1.0] * num_replicates
        if rscales is None
        else [float(factor) for factor in rscales]
    )
    if num_replicates == 0 or len(factors) != num_replicates:
        raise ValueError(
            "a replicate estimate needs replicate weights, and one rscale for each"
        )

    def point_estimate(sums: Column) -> Column:
        total = F.coalesce(sums["sum_z"], F.lit(0)).cast("double")
        return total if denominator is None else F.try_divide(total, sums["sum_v"])

    full_exprs = (
        total_estimate("estimate")
        if denominator is None
        else ratio_estimate("estimate")
    )
    groups_df = design.with_sizes(
        _moments_by_replicate(design, by, numerator, denominator)
    )
    thetas = F.transform(
        F.sequence(F.lit(1), F.lit(num_replicates)),
        lambda k: point_estimate(F.get("_by_weight", k)),
    )
    groups_df = groups_df.withColumns({**full_exprs, "_thetas": thetas})
    centre = (
        finite_or_null("estimate") if mse else array_sum("_thetas") / num_replicates
    )
    squared_deviations = F.zip_with(
        "_thetas",
        F.lit(factors),
        lambda theta, factor: factor * (theta - F.col("_centre")) ** 2,
    )
    empty_count = num_replicates - F.size(F.array_compact("_thetas"))
    return groups_df.withColumn(
        "_centre", F.when(F.col("unknown_count") == 0, centre)
    ).select(
        *design.sample_by,
        *by,
        "estimate",
        F.sqrt(scale * array_sum(squared_deviations)).alias("replicate_se"),
        F.col("estimate_se").alias("linear_se"),
        F.when(F.col("unknown_count") == 0, empty_count).alias("empty_replicates"),
    )


def _moments_by_replicate(
    design: SurveyDesign, by: Sequence[str], y: ColumnOrName, x: ColumnOrName | None
) -> DataFrame:
    """Compute per-group moments and ``_by_weight``, the sums for the main and replicate weights.

    The weights are exploded into rows in the scan stage, which keeps the aggregate narrow enough
    for whole-stage codegen. Rows that contribute nothing to the sums emit only the main weight.
    """
    keys = [*design.sample_by, *by]
    value_cols = (
        {"_y": as_column(y)} if x is None else {"_y": as_column(y), "_x": as_column(x)}
    )
    has_nonzero = F.greatest(
        F.lit(False), *[value != 0 for value in value_cols.values()]
    )
    weights = F.when(has_nonzero, F.col("_weights")).otherwise(
        F.slice("_weights", 1, 1)
    )
    exploded_df = design.rows.select(
        *keys,
        *[value.alias(name) for name, value in value_cols.items()],
        F.posexplode(weights).alias("_weight_no", "_weight"),
    )
    moments_df = survey_moments(
        exploded_df, [*keys, "_weight_no"], "_weight", *value_cols
    )
    sum_cols = [name for name in moments_df.columns if name.startswith("sum_")]
    return (
        moments_df.groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("_weight_no", *sum_cols))).alias(
                "_by_weight"
            ),
            F.max("unknown_count").alias("unknown_count"),
        )
        .withColumns({name: F.col("_by_weight")[0][name] for name in sum_cols})
    )


def _root(variance: str) -> Column:
    """Return the square root of a variance, clamping negative values caused by rounding to 0."""
    return F.expr(f"IF({variance} < 0, 0D, sqrt({variance}))")
