"""L2-regularised regressions with few features, fitted from sums aggregated in one Spark pass."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import row_sum
from tallyward.functions.names import as_column, quoted
from tallyward.runtime import collect_bounded

MAX_FEATURE_COMBINATIONS = 100_000


def linear_predictor(coefficients: Column, features: Sequence[str]) -> Column:
    """Return the intercept, ``coefficients[0]``, plus the weighted sum of the features."""
    terms = [
        coefficients[i] * as_column(name) for i, name in enumerate(features, start=1)
    ]
    return row_sum([coefficients[0], *terms])


def fit_ridge(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    weight: str,
    penalty: float,
) -> DataFrame:
    """Fit one ridge regression per group and return its ``coefficients``, intercept first.

    Minimises the weighted mean squared error plus ``penalty`` times the sum of the squared
    coefficients, excluding the intercept. Map-side aggregation reduces each group to its normal
    equations, so groups can be any size. The equations are solved on the executor that sums them.
    """
    terms = ["1", *map(quoted, features), quoted(label)]
    dim = len(terms) - 1
    upper_indices = np.triu_indices(dim, m=dim + 1)
    sum_exprs = [
        f"sum(double({quoted(weight)}) * {terms[i]} * {terms[j]})"
        for i, j in zip(*upper_indices, strict=True)
    ]

    @F.pandas_udf("array<double>")
    def solve(group_sums: pd.Series) -> pd.Series:
        moments = np.zeros((len(group_sums), dim, dim + 1))
        moments[:, *upper_indices] = np.stack(group_sums)
        moments /= moments[:, :1, :1]
        gram = moments[:, :, :dim] + np.triu(moments[:, :, :dim], 1).transpose(0, 2, 1)
        ridge = np.diag([0.0] + [penalty] * (dim - 1))
        return pd.Series(
            list(np.linalg.solve(gram + ridge, moments[:, :, dim:])[:, :, 0])
        )

    moments_df = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(sum_exprs)}) AS moments")
    )
    return moments_df.select(*by, solve("moments").alias("coefficients"))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, weight: str, penalty: float
) -> list[float]:
    """Fit a logistic regression on categorical features and return coefficients, intercept first.

    Minimises the weighted mean log loss plus ``penalty`` times the sum of the squared
    coefficients, excluding the intercept. Rows are aggregated first, so Newton's method runs on one
    row per feature combination instead of the full dataset; the number of combinations is checked
    against a limit. The intercept is infinite when all labels are equal.
    """
    sums_df = df.groupBy(*features).agg(
        F.sum(weight), F.sum(as_column(weight) * as_column(label))
    )
    rows = sorted(
        collect_bounded(sums_df, MAX_FEATURE_COMBINATIONS, "feature combinations")
    )
    data = np.array(rows, float).reshape(-1, len(features) + 2)
    inputs = np.insert(data[:, :-2], 0, 1.0, axis=1)
    weights, positives = data[:, -2], data[:, -1]
    if not 0 < positives.sum() < weights.sum():
        return [math.inf if positives.sum() else -math.inf, *[0.0] * len(features)]
    weights, positives = weights / weights.sum(), positives / weights.sum()
    ridge = np.array([0.0, *[penalty] * len(features)])

    def loss(coefficients: np.ndarray) -> float:
        logits = inputs @ coefficients
        return (
            weights @ np.logaddexp(0, logits)
            - positives @ logits
            + ridge @ coefficients**2
        )

    coefficients, step = np.zeros(len(ridge)), np.ones(len(ridge))
    while np.abs(step).max() > 1e-9:
        probs = np.exp(-np.logaddexp(0, -inputs @ coefficients))
        gradient = inputs.T @ (weights * probs - positives) + 2 * ridge * coefficients
        hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs + np.diag(
            2 * ridge
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients) + 1e-15:
            step /= 2
        coefficients -= step
    return coefficients.tolist()


def logistic_probability(
    coefficients: Sequence[float], features: Sequence[str]
) -> Column:
    """Return each row's predicted probability under a model from :func:`fit_logistic`."""
    return 1 / (1 + F.exp(-linear_predictor(F.lit(list(coefficients)), features)))
