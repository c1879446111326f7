"""Column expressions that use only Spark built-in functions and are safe in ANSI mode."""

from tallyward.functions.arithmetic import (
    array_sum,
    divide,
    finite_or_null,
    nan_to_null,
    round_half_even,
    row_sum,
    strict_sum,
    sum_or_zero,
    zero_below,
)
from tallyward.functions.codes import (
    decode_levels,
    decode_position,
    level_order,
    replace_values,
)
from tallyward.functions.logic import case_when, default_if_missing, if_else, in_set
from tallyward.functions.text import (
    academic_year_start,
    concat_key,
    convert,
    padded_key,
    parse_count,
    parse_percent,
    strip_pattern,
)

__all__ = [
    "academic_year_start",
    "array_sum",
    "case_when",
    "concat_key",
    "convert",
    "decode_levels",
    "decode_position",
    "default_if_missing",
    "divide",
    "finite_or_null",
    "if_else",
    "in_set",
    "level_order",
    "nan_to_null",
    "padded_key",
    "parse_count",
    "parse_percent",
    "replace_values",
    "round_half_even",
    "row_sum",
    "strict_sum",
    "strip_pattern",
    "sum_or_zero",
    "zero_below",
]
