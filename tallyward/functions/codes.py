"""Column expressions for mapping categorical codes to labels."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when
from tallyward.functions.names import ColumnOrName, as_column


def decode_position(code: ColumnOrName, labels: Iterable[str]) -> Column:
    """Return the label at zero-based index ``code``, or null if it is out of range."""
    return F.get(F.lit(list(labels)), as_column(code))


def decode_levels(code: ColumnOrName, labels: Mapping[Any, Any]) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    value = as_column(code)
    return case_when([(value == level, label) for level, label in labels.items()])


def level_order(code: ColumnOrName, levels: Iterable[Any]) -> Column:
    """Return a code's one-based index in ``levels`` as its label's sort key, or null if absent."""
    return decode_levels(
        code, {level: index for index, level in enumerate(levels, start=1)}
    )


def replace_values(column: ColumnOrName, replacements: Mapping[Any, Any]) -> Column:
    """Replace mapped values and keep the rest. ``None`` means null as either a key or a value."""
    value = as_column(column)
    return case_when(
        [(value.eqNullSafe(old), new) for old, new in replacements.items()], value
    )
