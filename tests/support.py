"""Helpers for building small DataFrames and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.plans.reports.pages import TABLE_IDS
from tallyward.runtime import create_small_dataframe
from tallyward.sources.tables import SCHEMAS


def data_dir(size: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{size}"


def run_sql(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    result: DataFrame, sql: str, input_dir: str, tolerance: float = 1e-9
) -> None:
    columns, expected = run_sql(sql, input_dir)
    assert result.columns == columns
    assert_rows_equal(result, expected, tolerance)


def compute_sql_column_totals(sql: str, input_dir: str) -> list[tuple]:
    """Return each query column's name, position, row/null/infinity counts and finite sum."""
    names, rows = run_sql(sql, input_dir)
    totals = []
    for position, (name, values) in enumerate(
        zip(names, zip(*rows), strict=True), start=1
    ):
        numbers = [value for value in values if isinstance(value, int | float)]
        numeric_stats = sum(map(math.isinf, numbers)), math.fsum(
            filter(math.isfinite, numbers)
        )
        counts = len(rows), values.count(None)
        totals.append(
            (name, position, *counts, *(numeric_stats if numbers else [None] * 2))
        )
    return totals


def assert_rows_equal(
    result: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order, with a relative or absolute ``tolerance`` for doubles."""
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if len(left) != len(right)
        or not all(_values_match(*pair, tolerance) for pair in zip(left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from rows and a schema string such as ``"a int, b string"``."""
    return create_small_dataframe(
        spark, rows, dict(field.rsplit(" ", 1) for field in schema.split(", "))
    )


def create_input_table(
    spark: SparkSession, name: str, *rows: Mapping[str, Any], **defaults: Any
) -> DataFrame:
    """Create the named input table. Columns set by neither a row nor ``defaults`` are null."""
    records = [
        [{**defaults, **row}.get(column) for column in SCHEMAS[name]] for row in rows
    ]
    return create_small_dataframe(spark, records, SCHEMAS[name])


def march_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2023, 3, day, hour)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def watching_stored_steps(
    spark: SparkSession, seen: Callable[[str], None]
) -> Iterator[None]:
    """Call ``seen`` with the plan of each checkpoint or write, which the final plan omits."""
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    write = dataframe_cls.write.fget

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            seen(get_physical_plan(df))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "checkpoint", with_plan_capture(checkpoint))
        patch.setattr(dataframe_cls, "write", property(with_plan_capture(write)))
        yield


def build_report_page(area: str, rows: Sequence[Sequence[str]]) -> str:
    """Build a synthetic HTML report page for an area, with the given rows in its main table."""

    def render_table(kind: str, body: Sequence[Sequence[str]]) -> str:
        markup = "".join(
            f"<tr><td>{'</td><td>'.join(cells)}</td></tr>" for cells in body
        )
        return f'<table id="{TABLE_IDS[kind]}"><tr><th>Group</th></tr>{markup}</table>'

    return render_table("totals", [[area]]) + render_table("main", rows)


def write_files(output_dir: Path, **contents: str) -> str:
    """Write each keyword argument to ``<name>.txt`` in ``output_dir`` and return the directory."""
    output_dir.mkdir(exist_ok=True)
    for name, text in contents.items():
        (output_dir / f"{name}.txt").write_bytes(text.encode())
    return str(output_dir)
