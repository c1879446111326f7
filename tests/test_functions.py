"""Tests for column expressions, focusing on null and undefined values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyward import functions as T
from tallyward.functions.hashing import fingerprint, hash_to_uniform
from tests.support import table


def evaluate_expression(spark, schema, expression, *rows):
    """Evaluate the expression for each row. Single-column rows may be passed as scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in table(spark, schema, *rows).select(expression).collect()]


def test_if_else_returns_null_for_null_condition(spark):
    assert evaluate_expression(
        spark, "a int", T.if_else(F.col("a") > 0, 1, 0), 5, 0, None
    ) == [1, 0, None]


def test_case_when_skips_null_conditions(spark):
    label = T.case_when([(F.col("a") > 5, "large"), (F.col("a") > 0, "small")], "other")
    assert evaluate_expression(spark, "a int", label, 9, 1, None) == [
        "large",
        "small",
        "other",
    ]


def test_in_set_treats_null_as_non_member(spark):
    assert evaluate_expression(spark, "a int", T.in_set("a", [1, 2]), 1, 3, None) == [
        True,
        False,
        False,
    ]
    assert evaluate_expression(
        spark, "a int", T.in_set("a", [1, 2], negate=True), 1, 3, None
    ) == [False, True, True]


def test_default_applies_only_when_checked_column_is_null(spark):
    product = T.default_if_missing("a", F.col("a") * F.col("b"), 0)
    assert evaluate_expression(
        spark, "a int, b int", product, (2, 3), (None, 3), (2, None)
    ) == [6, 0, None]


def test_divide_preserves_infinity_and_never_returns_nan(spark):
    rows = [
        (1.0, 4.0),
        (3.0, 0.0),
        (-3.0, 0.0),
        (0.0, 0.0),
        (math.inf, math.inf),
        (None, 0.0),
        (1.0, None),
    ]
    actual = evaluate_expression(spark, "a double, b double", T.divide("a", "b"), *rows)
    assert actual == [0.25, math.inf, -math.inf, None, None, None, None]


def test_finite_or_null_replaces_infinity_and_nan(spark):
    assert evaluate_expression(
        spark, "a double", T.finite_or_null("a"), 2.0, -math.inf, math.nan
    ) == [2.0, None, None]


def test_rounds_half_to_even(spark):
    assert evaluate_expression(
        spark, "a double", T.round_half_even("a"), 124.5, 125.5, -0.5
    ) == [124, 126, 0]
    assert evaluate_expression(
        spark, "a double", T.round_half_even("a", 2), 0.125, 0.375
    ) == [0.12, 0.38]


def test_row_sum_propagates_or_skips_nulls(spark):
    rows = [(1, 2), (1, None), (None, None)]
    assert evaluate_expression(spark, "a int, b int", T.row_sum("ab"), *rows) == [
        3,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, "a int, b int", T.row_sum("ab", skip_nulls=True), *rows
    ) == [3, 1, 0]


def test_parse_count_accepts_only_unsigned_integers(spark):
    valid_cases = {"1,234": 1234, "007": 7, "9" * 15: 10**15 - 1}
    invalid_inputs = ["9" * 16, "*", "", " 1", "-1", "1.0", "1\n", "١٢", None]
    assert evaluate_expression(
        spark, "a string", T.parse_count("a"), *valid_cases
    ) == list(valid_cases.values())
    assert set(
        evaluate_expression(spark, "a string", T.parse_count("a"), *invalid_inputs)
    ) == {None}


def test_parse_percent_accepts_only_well_formed_percentages(spark):
    actual = evaluate_expression(
        spark, "a string", T.parse_percent("a"), "83.4%", "100%", ".5%", "5", "N/A"
    )
    assert actual == [83.4, 100.0, None, None, None]


def test_strip_pattern_removes_all_matches(spark):
    assert evaluate_expression(
        spark, "a string", T.strip_pattern("a", " County"), "Old County County"
    ) == ["Old"]


def test_padded_key_matches_printf_without_truncating(spark):
    rows = [(1, 1101), (11, 101), (123, 1234567), (-1, -12), (0, 0)]
    key = T.padded_key({"a": 2, "b": 5})
    assert evaluate_expression(spark, "a int, b int", key, *rows, (1, None)) == [
        *(f"{a:02d}{b:05d}" for a, b in rows),
        None,
    ]


def test_concat_key_returns_null_if_any_part_is_null(spark):
    assert evaluate_expression(
        spark, "a int, b int", T.concat_key("a", "b", sep="-"), (1, 2), (1, None)
    ) == ["1-2", None]


def test_convert_returns_null_for_invalid_cast(spark):
    assert evaluate_expression(
        spark, "a.b string", T.convert("a.b", "int"), "12", "x"
    ) == [12, None]


def test_unmapped_codes_decode_to_null(spark):
    codes = (0, 1, 2, -1, None)
    assert evaluate_expression(
        spark, "a int", T.decode_position("a", "xy"), *codes
    ) == ["x", "y", None, None, None]
    assert evaluate_expression(
        spark, "a int", T.decode_levels("a", {2: "x", 0: "y"}), *codes
    ) == ["y", None, "x", None, None]
    assert evaluate_expression(spark, "a int", T.level_order("a", [2, 0]), *codes) == [
        2,
        None,
        1,
        None,
        None,
    ]


def test_replace_values_preserves_unmapped_values(spark):
    assert evaluate_expression(
        spark, "a int", T.replace_values("a", {0: None, None: 9}), 0, 4, None
    ) == [None, 4, 9]


def test_academic_year_start_returns_january_first(spark):
    actual = evaluate_expression(
        spark, "a string", T.academic_year_start("a"), "2020-21", "0999-00", "+202", ""
    )
    assert actual == [date(2020, 1, 1), None, None, None]


def test_fingerprint_distinguishes_rows_that_collide_under_plain_hash(spark):
    noon = datetime(2020, 1, 1, 12)
    rows = [
        ("x", None, noon),
        (None, "x", noon),
        ("", "x", noon),
        ("x", None, noon.replace(microsecond=1)),
    ]
    digests = evaluate_expression(
        spark,
        "a string, b string, c timestamp_ntz",
        fingerprint("a", "b", "c"),
        *rows,
        rows[0],
    )
    assert len(set(map(bytes, digests))) == len(rows)


def test_hash_to_uniform_has_expected_range_and_mean(spark):
    low, mean, high = (
        spark.range(20_000)
        .select(hash_to_uniform("id").alias("u"))
        .selectExpr("min(u)", "avg(u)", "max(u)")
        .first()
    )
    assert 0 < low < high <= 1 and mean == pytest.approx(0.5, abs=0.01)
