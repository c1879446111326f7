"""Tests for survey totals and ratios against textbook variance formulas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.operators.estimation import (
    replicate_estimate,
    survey_design,
    survey_domain,
    survey_ratio,
    survey_total,
)
from tests.support import assert_rows_equal, table

_rng = np.random.default_rng(3)
SAMPLE_SIZE = 200
GROUP, Y, X = _rng.integers(0, 3, (3, SAMPLE_SIZE))
WEIGHTS = _rng.integers(1, 90, (5, SAMPLE_SIZE))


@pytest.fixture(scope="module")
def design(spark):
    rows = np.column_stack([GROUP, Y, X, *WEIGHTS]).tolist()
    sample = table(
        spark, "g int, y int, x int, w int, r1 int, r2 int, r3 int, r4 int", *rows
    )
    return survey_design(sample, "w", replicates=["r1", "r2", "r3", "r4"])


def standard_error_of_sum(scores: np.ndarray) -> float:
    """Return the standard error of a sum under sampling with replacement."""
    return math.sqrt(len(scores) * scores.var(ddof=1))


def test_totals_match_reference_formula(design):
    scores = [WEIGHTS[0] * Y * (GROUP == group) for group in range(3)]
    expected = [
        (group, int(z.sum()), standard_error_of_sum(z))
        for group, z in enumerate(scores)
    ]
    assert_rows_equal(
        survey_total(design, ["g"], "y").select("g", "total", "total_se"), expected
    )


def test_ratios_match_reference_formula(design):
    expected = []
    for group in range(3):
        z, v = (WEIGHTS[0] * values * (GROUP == group) for values in (Y, X))
        ratio = float(z.sum() / v.sum())
        expected.append(
            (group, ratio, standard_error_of_sum((z - ratio * v) / v.sum()))
        )
    assert_rows_equal(
        survey_ratio(design, ["g"], "y", "x").drop("sample_size"), expected
    )


def test_domain_estimate_uses_full_sample_size(design):
    domain_total = survey_total(survey_domain(design, "g = 1"), [], "y").first()
    assert domain_total.total_se == pytest.approx(
        standard_error_of_sum(WEIGHTS[0] * Y * (GROUP == 1))
    )


def test_scaling_weights_scales_totals_but_not_ratios(design):
    scaled = design.transform(lambda df: df.withColumn("w", F.col("w") * 20_000_000))
    totals = [survey_total(sample, [], "y").first() for sample in (design, scaled)]
    assert totals[1].total == 20_000_000 * totals[0].total
    assert totals[1].total_se == pytest.approx(20_000_000 * totals[0].total_se)
    assert_rows_equal(
        survey_ratio(scaled, ["g"], "y", "x"),
        survey_ratio(design, ["g"], "y", "x").collect(),
    )


@pytest.mark.parametrize("mse", [True, False])
@pytest.mark.parametrize("denominator", [None, "x"])
def test_replicate_standard_errors_match_reference_formula(design, denominator, mse):
    estimates = WEIGHTS @ Y / (WEIGHTS @ X if denominator else 1)
    center = estimates[0] if mse else estimates[1:].mean()
    expected = math.sqrt(0.3 * np.dot([1, 2, 3, 4], (estimates[1:] - center) ** 2))
    actual = replicate_estimate(
        design, [], "y", denominator, scale=0.3, rscales=[1, 2, 3, 4], mse=mse
    ).first()
    assert (actual.estimate, actual.replicate_se) == pytest.approx(
        (estimates[0], expected)
    )


@pytest.fixture(scope="module")
def edge_cases(spark):
    rows = [
        (1, "alone", 1, 1, 20, 0),
        (1, "nobody", 0, 0, 5, 5),
        (1, "no base", 1, 0, 5, 7),
        (1, "unknown", None, None, 5, 5),
        (1, "unknown", 1, 1, 7, 7),
        (2, "sample of one", 1, 1, 9, 9),
    ]
    return survey_design(
        table(spark, "year int, g string, y int, x int, w int, r int", *rows),
        "w",
        ["year"],
        ["r"],
    )


def test_total_edge_cases(edge_cases):
    assert_rows_equal(
        survey_total(edge_cases, ["g"], "y").select("g", "total", "total_se"),
        [
            ("alone", 20, 20.0),
            ("nobody", 0, 0.0),
            ("no base", 5, 5.0),
            ("unknown", None, None),
            ("sample of one", 9, None),
        ],
    )
    skip_nulls_df = survey_total(edge_cases, ["g"], "y", skip_nulls=True).filter(
        "g = 'unknown'"
    )
    assert_rows_equal(
        skip_nulls_df.select("unknown_count", "total", "total_se"), [(1, 7, 7.0)]
    )


def test_ratio_edge_cases(edge_cases):
    assert_rows_equal(
        replicate_estimate(edge_cases, ["g"], "y", "x").drop("year"),
        [
            ("alone", 1.0, None, 0.0, 1),
            ("nobody", None, None, None, 1),
            ("no base", math.inf, None, None, 1),
            ("unknown", None, None, None, None),
            ("sample of one", 1.0, 0.0, None, 0),
        ],
    )
