"""Quoting helpers for source column names, which may contain dots or spaces."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Resolve a string as a literal column name, or return a Column unchanged."""
    return F.expr(quoted(column)) if isinstance(column, str) else column


def schema_ddl(schema: Mapping[str, str]) -> str:
    """Convert a ``{column: type}`` mapping to a Spark DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
