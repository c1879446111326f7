"""Select, rename and reorder the columns of a published table, and filter and sort its rows.

Published tables often have unwieldy or changing headers but a stable layout, so columns are
identified by a *selector*: a name, a 1-based position, an inclusive ``(first, last)`` range of
names or positions, or a compiled regular expression.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame

from tallyward.functions.names import as_column, quoted

Selector = str | int | tuple[str | int, str | int] | re.Pattern

# The (pattern, replacement) steps for each header style. The regexes behave the same in Python
# and in Spark, which applies them to headers that are still stored as row values.
HEADER_STYLES = {
    "compact": ((" ", ""),),
    "dotted": (("[^A-Za-z0-9_]", "."), ("^(?=[0-9])", "X")),
}
HeaderStyle = Literal["compact", "dotted"]


def resolve_columns(df: DataFrame, *selectors: Selector) -> list[str]:
    """Resolve selectors to a deduplicated list of column names, preserving order."""
    names = df.columns
    selected: list[str] = []
    for selector in selectors:
        if isinstance(selector, re.Pattern):
            selected += filter(selector.search, names)
        elif isinstance(selector, tuple):
            first, last = (_index_of(names, bound) for bound in selector)
            if first > last:
                raise ValueError(f"column range {selector} runs backwards")
            selected += names[first : last + 1]
        else:
            selected.append(names[_index_of(names, selector)])
    return list(dict.fromkeys(selected))


def _index_of(names: Sequence[str], column: str | int) -> int:
    if column in names:
        return names.index(column)
    if isinstance(column, int) and 1 <= column <= len(names):
        return column - 1
    raise ValueError(f"no column {column!r} among {list(names)}")


def select_columns(
    df: DataFrame, *selectors: Selector, **aliases: str | int
) -> DataFrame:
    """Select the matching columns, followed by those aliased as ``new_name=name_or_position``."""
    select_cols = [as_column(name) for name in resolve_columns(df, *selectors)]
    for new_name, column in aliases.items():
        select_cols.append(
            as_column(df.columns[_index_of(df.columns, column)]).alias(new_name)
        )
    return df.select(*select_cols)


def drop_columns(
    df: DataFrame, *selectors: Selector, suffix: str | None = None
) -> DataFrame:
    """Drop the selected columns and those whose name ends in ``suffix``."""
    suffix_cols = [name for name in df.columns if suffix and name.endswith(suffix)]
    return df.drop(*resolve_columns(df, *selectors), *suffix_cols)


def rename_columns(df: DataFrame, new_names: Mapping[str | int, str]) -> DataFrame:
    """Rename columns by name or position in a single step, raising on duplicate names."""
    names = list(df.columns)
    for column, new_name in new_names.items():
        names[_index_of(df.columns, column)] = new_name
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"column names collide: {duplicates}")
    return df.toDF(*names)


def normalize_headers(df: DataFrame, style: HeaderStyle) -> DataFrame:
    """Remove spaces (``compact``) or replace punctuation with dots (``dotted``) in column names."""
    new_names = {}
    for position, name in enumerate(df.columns, start=1):
        for pattern, replacement in HEADER_STYLES[style]:
            name = re.sub(pattern, replacement, name)
        new_names[position] = name
    return rename_columns(df, new_names)


def relocate_columns(
    df: DataFrame, *selectors: Selector, after: str | None = None
) -> DataFrame:
    """Move the selected columns to the front, or directly after the column ``after``."""
    moved_cols = resolve_columns(df, *selectors)
    other_cols = [name for name in df.columns if name not in moved_cols]
    insert_at = 0 if after is None else _index_of(other_cols, after) + 1
    return select_columns(
        df, *other_cols[:insert_at], *moved_cols, *other_cols[insert_at:]
    )


def derive_columns(
    df: DataFrame, *steps: Mapping[str, Column], consume: Iterable[Selector] = ()
) -> DataFrame:
    """Add or replace columns step by step, then drop the columns in ``consume``.

    Each step's expressions can reference columns from all earlier steps.
    """
    for step in steps:
        df = df.withColumns(dict(step))
    return drop_columns(df, *consume)


def map_columns(
    df: DataFrame, selector: Selector, fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace each selected column with the result of applying ``fn`` to it."""
    return df.withColumns(
        {name: fn(as_column(name)) for name in resolve_columns(df, selector)}
    )


def unpack_array(
    df: DataFrame, array: Column, names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns, followed by the array's elements aliased as ``names``.

    A single loop over an array keeps the generated code small. Repeating the expression for dozens
    of columns generates a method too large for the JVM to compile, so it runs interpreted.
    """
    element_exprs = [f"_array[{i}] AS {quoted(name)}" for i, name in enumerate(names)]
    return df.withColumn("_array", array).selectExpr(*map(quoted, keep), *element_exprs)


def filter_rows(
    df: DataFrame, *predicates: Column | str, **equal_to: object
) -> DataFrame:
    """Keep the rows that satisfy every predicate and every ``column=value`` condition."""
    conditions = [
        *predicates,
        *(as_column(name) == value for name, value in equal_to.items()),
    ]
    return reduce(lambda acc, condition: acc.filter(condition), conditions, df)


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending with nulls last, comparing strings by their UTF-8 bytes."""
    return df.orderBy(*[as_column(key).asc_nulls_last() for key in keys])
