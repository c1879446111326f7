"""Conditionals for three-valued logic, where null must not be mistaken for false."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.names import ColumnOrName, as_column


def if_else(condition: Column, if_true: Any, if_false: Any) -> Column:
    """Choose a value by condition. A null condition gives null, unlike ``when(...).otherwise``."""
    return F.when(condition, if_true).when(~condition, if_false)


def case_when(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first true (condition, value) branch, skipping null conditions."""
    if not branches:
        return F.lit(default)
    expr = F.when(*branches[0])
    for condition, value in branches[1:]:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def in_set(column: ColumnOrName, values: Iterable[Any], negate: bool = False) -> Column:
    """Test set membership, treating null as a non-member. Never returns null."""
    is_member = as_column(column).isin(list(values)).eqNullSafe(True)
    return ~is_member if negate else is_member


def default_if_missing(column: ColumnOrName, value: Column, default: Any) -> Column:
    """Return ``default`` if ``column`` is null, otherwise ``value``, which may itself be null."""
    return F.when(as_column(column).isNull(), default).otherwise(value)
