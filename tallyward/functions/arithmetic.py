"""Sums, division and rounding with explicit handling of null and undefined values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.names import ColumnOrName, as_column


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.nanvl(as_column(column), F.lit(None).cast("double"))


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(column)
    return F.when(F.abs(value) < math.inf, value)


def zero_below(column: ColumnOrName, tolerance: float) -> Column:
    """Set values with magnitude below ``tolerance`` to 0 to remove floating-point noise."""
    value = as_column(column)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without masking zero denominators: x/0 is signed infinity and 0/0 is null."""
    num = as_column(numerator).cast("double")
    denom = as_column(denominator)
    return nan_to_null(
        F.when(denom == 0, num * math.inf).otherwise(F.try_divide(num, denom))
    )


def round_half_even(column: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even (banker's rounding), so 124.5 becomes 124 and 125.5 becomes 126."""
    value = as_column(column)
    # rint is a single machine instruction, whereas bround requires a decimal conversion.
    return F.rint(value) if digits == 0 else F.bround(value, digits)


def row_sum(columns: Iterable[ColumnOrName], skip_nulls: bool = False) -> Column:
    """Sum across columns. Nulls propagate, or count as 0 if ``skip_nulls`` is set."""
    terms = [as_column(column) for column in columns]
    if skip_nulls:
        terms = [F.coalesce(term, F.lit(0)) for term in terms]
    return reduce(operator.add, terms)


def array_sum(column: ColumnOrName) -> Column:
    """Sum an array as a double, returning null if any element is null."""
    return F.aggregate(as_column(column), F.lit(0.0), lambda acc, x: acc + x)


def strict_sum(column: ColumnOrName) -> Column:
    """Return the aggregate sum, or null if any input is null."""
    value = as_column(column)
    return F.when(F.every(value.isNotNull()), F.sum(value))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Return the aggregate sum of non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(as_column(column)), F.lit(0))
