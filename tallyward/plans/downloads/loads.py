"""Load downloads into tables, quarantining rejected files and malformed lines."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import parse_count
from tallyward.operators.columns import HeaderStyle, unpack_array
from tallyward.plans.outputs import Outputs
from tallyward.runtime import (
    checkpoint,
    collect_bounded,
    evaluate_once,
    run_concurrently,
)
from tallyward.sources import delimited
from tallyward.sources.lines import Paths, read_line_blocks
from tallyward.sources.tables import GRADE_COLUMNS, conform_to_schema

log = logging.getLogger(__name__)

DASHBOARD_DATASETS = ("graduation", "career", "census_rates")
DETECTED_COLUMNS = "checks/detected_columns"
# Row lineage columns, named to make collisions with source headers unlikely.
LINEAGE_COLUMNS = {"file_id": "file#", "line_no": "line#"}

# Maximum digits in a code or count; longer values are treated as non-numeric.
MAX_DIGITS = 9


@dataclass(frozen=True)
class FileLayout:
    """Columns to load from a dataset's files, matched by header name rather than position."""

    dataset: str
    # Maps each source header to its target column name and type.
    columns: Mapping[str, tuple[str, str]]
    # Files missing any of these headers are rejected. Other missing columns become null.
    required: Sequence[str]
    partition_by: str
    # Columns taken from the file's metadata rather than its contents.
    from_file: Sequence[str] = ()
    header_style: HeaderStyle | None = None
    header_aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def table_path(self) -> str:
        return f"intermediate/{self.dataset}_files"

    @property
    def rejected_path(self) -> str:
        return f"set_aside/{self.dataset}_files"

    @property
    def bad_lines_path(self) -> str:
        return f"set_aside/{self.dataset}_lines"


ENROLLMENT_FILES = FileLayout(
    dataset="enrollment",
    columns={
        "CDS_CODE": ("cds_code", "string"),
        "COUNTY": ("county", "string"),
        "DISTRICT": ("district", "string"),
        "SCHOOL": ("school", "string"),
        "ETHNIC": ("ethnic", "int"),
        "GENDER": ("gender", "string"),
        **{
            name.upper(): (name, "bigint")
            for name in (*GRADE_COLUMNS, "enr_total", "adult")
        },
    },
    required=("CDS_CODE", "ETHNIC", "ENR_TOTAL"),
    partition_by="file_year",
    from_file=("file_year",),
)

_ABSENCE_COLUMNS = {
    "AcademicYear": ("academic_year", "string"),
    "AggregateLevel": ("aggregate_level", "string"),
    "CountyCode": ("county_code", "int"),
    "DistrictCode": ("district_code", "int"),
    "SchoolCode": ("school_code", "int"),
    "CountyName": ("county_name", "string"),
    "ReportingCategory": ("reporting_category", "string"),
    "ChronicAbsenteeismEligibleCumula": ("eligible_count", "bigint"),
    "ChronicAbsenteeismCount": ("absent_count", "bigint"),
}
ABSENTEEISM_FILES = FileLayout(
    dataset="absenteeism",
    columns=_ABSENCE_COLUMNS,
    required=tuple(_ABSENCE_COLUMNS),
    partition_by="academic_year",
    # Since 2020, headers contain spaces and spell out the name that earlier files truncated.
    header_style="compact",
    header_aliases={
        "ChronicAbsenteeismEligibleCumulativeEnrollment": "ChronicAbsenteeismEligibleCumula"
    },
)


def describe_files(downloads: DataFrame) -> DataFrame:
    """Return each download's delimiter, column count, and valid and malformed line counts."""
    files = delimited.with_layout(downloads)
    column_count = F.coalesce(F.array_size("header"), F.lit(0)).alias("column_count")
    return (
        delimited.check_lines(files, keep_empty_files=True)
        .groupBy("file_id", "separator", column_count)
        .agg(
            (F.count("line") - F.count("problem")).alias("good_lines"),
            F.count("problem").alias("bad_lines"),
        )
    )


def load_files(downloads: DataFrame, layout: FileLayout, outputs: Outputs) -> DataFrame:
    """Upsert the valid lines of a dataset's files into its table and return the full table.

    Rejected files and malformed lines are quarantined with a reason. A download replaces only the
    rows with its own ``file_id``, so files can arrive in any batch and be reloaded safely.
    """
    batch_ids = file_ids(downloads.filter(F.col("dataset") == layout.dataset))
    files = get_dataset_blocks(downloads, layout.dataset)
    if layout.header_style:
        files = delimited.normalize_header(
            files, layout.header_style, layout.header_aliases
        )
    missing_headers = F.array_except(
        F.lit(list(layout.required)), F.coalesce("header", F.array())
    )
    files = evaluate_once(files, "lacking", F.array_join(missing_headers, ", "))
    table = outputs.table(layout.table_path, partition_by=[layout.partition_by])
    stored_df, _ = run_concurrently(
        outputs.spark,
        lambda: table.replace_keys(
            _parse_records(files.filter("lacking = ''"), layout), batch_ids
        ),
        lambda: _quarantine_invalid_data(files, batch_ids, layout, outputs),
    )
    return stored_df


def _quarantine_invalid_data(
    files: DataFrame, batch_ids: DataFrame, layout: FileLayout, outputs: Outputs
) -> None:
    """Quarantine files missing required columns and other files' malformed lines in one scan."""
    is_accepted = F.col("lacking") == ""
    is_first_row = F.expr("line_no IS NULL OR line_no = 1")
    invalid_df = checkpoint(
        delimited.check_lines(files, keep_empty_files=True)
        .filter(
            F.when(is_accepted, F.col("problem").isNotNull()).otherwise(is_first_row)
        )
        .select("file_id", "file_name", "lacking", "line_no", "problem", "line")
    )
    rejected_files = invalid_df.filter(~is_accepted).selectExpr(
        "file_id", "file_name", "'lacks the columns ' || lacking AS reason"
    )
    bad_lines = _malformed_lines(invalid_df.filter(is_accepted))
    run_concurrently(
        outputs.spark,
        partial(
            outputs.table(layout.rejected_path).replace_keys, rejected_files, batch_ids
        ),
        partial(
            outputs.table(layout.bad_lines_path).replace_keys, bad_lines, batch_ids
        ),
    )


def _parse_records(files: DataFrame, layout: FileLayout) -> DataFrame:
    headers = {name: header for header, (name, _) in layout.columns.items()}
    raw_df = delimited.select_fields(
        files, headers, ["file_id", "line_no", *layout.from_file]
    )
    numeric = {
        name: dtype for name, dtype in layout.columns.values() if dtype != "string"
    }
    values = F.transform(F.array(*numeric), lambda text: parse_count(text, MAX_DIGITS))
    parsed_df = unpack_array(
        raw_df, values, list(numeric), keep=raw_df.drop(*numeric).columns
    )
    return conform_to_schema(parsed_df, dict(raw_df.dtypes) | numeric, layout.dataset)


def load_files_with_inferred_schema(
    downloads: DataFrame,
    outputs: Outputs,
    datasets: Sequence[str] = DASHBOARD_DATASETS,
    max_columns: int = delimited.MAX_COLUMNS,
) -> DataFrame:
    """Write one table per dataset using an inferred schema, and return the column names and types.

    Type inference depends on all files, so the tables are fully overwritten. ``file#`` and
    ``line#`` record row lineage. A dataset with more than ``max_columns`` columns, usually caused
    by missing headers, raises an error after the others and ``DETECTED_COLUMNS`` are written.
    """
    files = delimited.normalize_header(
        get_dataset_blocks(downloads, *datasets), "dotted"
    )
    schemas = outputs.replace(
        DETECTED_COLUMNS, delimited.detect_column_types(files, ["dataset"])
    )

    def write_dataset(dataset: str) -> None:
        in_dataset = F.col("dataset") == dataset
        columns = collect_bounded(
            schemas.filter(in_dataset), max_columns, f"columns in {dataset}"
        )
        for column in columns:
            if (column.column_type, column.stored_as) == ("integer", "string"):
                log.warning(
                    "%s of %s is too long for a number type",
                    column.column_name,
                    dataset,
                )
        records = delimited.cast_records(
            files.filter(in_dataset), columns, keep=LINEAGE_COLUMNS
        )
        outputs.replace(f"intermediate/{dataset}_files", records)

    bad_lines = _malformed_lines(delimited.check_lines(files))
    run_concurrently(
        outputs.spark,
        partial(outputs.replace, "set_aside/dashboard_lines", bad_lines),
        *[partial(write_dataset, dataset) for dataset in datasets],
    )
    return schemas.drop("stored_as", "usual_place")


def load_files_with_declared_schema(
    paths: Paths,
    dataset: str,
    outputs: Outputs,
    sep: str | None = None,
    schema: delimited.DeclaredTypes | None = None,
    types: Mapping[str, str] | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Load files from disk into the ``dataset`` table using the given delimiter and types.

    The options match those of :func:`~.delimited.read_delimited` and can be set independently.
    ``unfit_fields`` counts the values in each line that failed to cast and became null.
    ``file#`` and ``line#`` record row lineage, and malformed lines are quarantined.
    """
    blocks = read_line_blocks(outputs.spark, paths, encoding=encoding)
    blocks = blocks.withColumn("file_id", F.xxhash64("file_name"))
    files = delimited.name_columns(
        delimited.with_layout(blocks, sep=sep), list(schema or ())
    )
    records = delimited.build_typed_table(
        files, {**(schema or {}), **(types or {})}, LINEAGE_COLUMNS, "unfit_fields"
    )
    bad_lines = _malformed_lines(delimited.check_lines(files))
    table_path = f"intermediate/{dataset}_files"
    outputs.replace_all({table_path: records, f"set_aside/{dataset}_lines": bad_lines})
    return outputs.table(table_path).read()


def file_ids(downloads: DataFrame) -> DataFrame:
    """Return the distinct ``file_id`` values from whole files or line blocks."""
    return downloads.select("file_id").distinct()


def get_dataset_blocks(downloads: DataFrame, *datasets: str) -> DataFrame:
    """Return the downloads for the given datasets as line blocks with layout metadata."""
    return delimited.with_layout(downloads.filter(F.col("dataset").isin(*datasets)))


def _malformed_lines(lines: DataFrame) -> DataFrame:
    bad_lines = lines.filter("problem IS NOT NULL")
    return bad_lines.selectExpr(
        "file_id", "file_name", "line_no", "problem AS reason", "line"
    )
