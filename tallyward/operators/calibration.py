"""Calibration of sample weights to known totals (raking), and shrinkage of noisy estimates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import finite_or_null
from tallyward.operators.joins import join_inner, join_left
from tallyward.runtime import checkpoint, collect_bounded, create_small_dataframe

MAX_RAKING_CELLS = 1_000_000


@dataclass(frozen=True)
class RakingResult:
    """Rows with their ``raked_weight``, plus convergence diagnostics."""

    rows: DataFrame
    iterations: int
    largest_gap: float


def rake_weights(
    df: DataFrame,
    weight_col: str,
    margins: Mapping[str, DataFrame],
    tolerance: float = 1e-10,
    max_iterations: int = 1_000_000,
) -> RakingResult:
    """Scale positive weights to match the marginal totals of several columns at once.

    ``margins`` maps each column to a table of its values and their ``target``. This is iterative
    proportional fitting (Deming and Stephan 1940). Rows with the same values in all margin columns
    get the same factor, so Spark first aggregates them to one weight per cell. The iterations then
    run on the driver over that table, whose size is checked and does not grow with the sample. The
    input is scanned twice.
    """
    cells = df.groupBy(*margins).agg(F.sum(weight_col).alias("weight"))
    for column, targets in margins.items():
        aliased_targets = targets.select(
            column, F.col("target").alias(f"{column}_target")
        )
        cells = join_left(cells, aliased_targets, [column])
    cell_rows = collect_bounded(cells, MAX_RAKING_CELLS, "raking cells")
    cells_pdf = pd.DataFrame(cell_rows, columns=cells.columns, dtype=object)
    factors, iterations, max_error = _fit_factors(
        cells_pdf, list(margins), tolerance, max_iterations
    )

    schema = {**dict(df.select(*margins).dtypes), "_factor": "double"}
    lookup = create_small_dataframe(
        df.sparkSession, cells_pdf[list(margins)].assign(f=factors).values, schema
    )
    raked_df = (
        join_inner(df, F.broadcast(lookup), list(margins))
        .withColumn("raked_weight", F.col(weight_col) * F.col("_factor"))
        .drop("_factor")
    )
    return RakingResult(raked_df, iterations, max_error)


def _fit_factors(
    cells: pd.DataFrame, margins: Sequence[str], tolerance: float, max_iterations: int
) -> tuple[np.ndarray, int, float]:
    """Return each cell's raking factor, the iteration count and the final maximum relative error."""
    weights = cells["weight"].to_numpy(float)
    levels = {
        name: pd.factorize(cells[name], use_na_sentinel=False)[0] for name in margins
    }
    targets = {
        name: cells[f"{name}_target"].to_numpy(float, na_value=np.nan)
        for name in margins
    }
    if not all((values > 0).all() for values in (weights, *targets.values())):
        raise ValueError(
            "raking needs a positive weight and positive targets for every cell"
        )

    def ratio_to_target(margin: str, factors: np.ndarray) -> np.ndarray:
        return (
            np.bincount(levels[margin], weights * factors)[levels[margin]]
            / targets[margin]
        )

    factors = np.ones(len(cells))
    for iteration in range(max_iterations):
        max_error = max(
            np.abs(ratio_to_target(name, factors) - 1).max(initial=0)
            for name in margins
        )
        if max_error <= tolerance:
            return factors, iteration, float(max_error)
        for name in margins:
            factors /= ratio_to_target(name, factors)
    raise ValueError(f"the targets cannot all be met in {max_iterations} iterations")


def shrink_estimates(
    estimates: DataFrame,
    by: Sequence[str],
    value_col: str,
    error_col: str,
    min_error: float = 1e-6,
) -> DataFrame:
    """Shrink each area's estimate towards its group's pooled mean; noisier estimates shrink more.

    Adds ``informative``, ``pooled`` and ``smoothed``. An estimate is informative if it is finite
    and its standard error (``error_col``) exceeds ``min_error``; the others get the pooled mean.
    The between-area variance is estimated as in Paule and Mandel (1982).

    The input has one estimate per area, so group size is bounded by the number of areas.
    """
    is_informative = finite_or_null(value_col).isNotNull() & (
        finite_or_null(error_col) > min_error
    )
    flagged_df = checkpoint(
        estimates.withColumn("informative", is_informative.eqNullSafe(True))
    )
    fit_udf = F.pandas_udf(_fit_random_effects, "array<double>")
    group_fits = (
        flagged_df.where("informative")
        .groupBy(*by)
        .agg(fit_udf(value_col, error_col).alias("_level"))
    )
    pooled = F.col("_level")[0]
    between_variance = F.col("_level")[1]
    reliability = between_variance / (
        between_variance + F.col(error_col) * F.col(error_col)
    )
    area_effect = F.when(
        F.col("informative"), reliability * (F.col(value_col) - pooled)
    ).otherwise(0.0)
    return (
        join_left(flagged_df, group_fits, by)
        .withColumns({"pooled": pooled, "smoothed": pooled + area_effect})
        .drop("_level")
    )


def _fit_random_effects(values: pd.Series, errors: pd.Series) -> list[float]:
    """Return one group's pooled mean and Paule-Mandel between-area variance, found by bisection."""
    values, variances = values.to_numpy(), errors.to_numpy() ** 2

    def evaluate_fit(between_variance: float) -> tuple[float, bool]:
        weights = 1 / (variances + between_variance)
        mean = np.average(values, weights=weights)
        return float(mean), weights @ (values - mean) ** 2 > len(values) - 1

    low = high = 0.0
    if len(values) > 1 and evaluate_fit(0.0)[1]:
        high = float(values.var(ddof=1))
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if evaluate_fit(middle)[1] else (low, middle)
    return [evaluate_fit(high)[0], high]
