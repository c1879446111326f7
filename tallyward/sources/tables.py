"""Input table schemas, readers and load-time validation."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tallyward.functions.names import quoted
from tallyward.functions.shapes import SHAPE_TYPE
from tallyward.runtime import run_concurrently

REPLICATE_WEIGHTS = tuple(f"repwtp{number}" for number in range(1, 81))

# Per-grade count columns of the enrollment files, in file order. Two are for ungraded students.
GRADE_COLUMNS = (
    "kdgn",
    *(f"gr_{grade}" for grade in range(1, 9)),
    "ungr_elm",
    *(f"gr_{grade}" for grade in range(9, 13)),
    "ungr_sec",
)


def _columns_of_type(dtype: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), dtype)


SCHEMAS: dict[str, dict[str, str]] = {
    # Household survey microdata: one row per person, with household head and parent attributes.
    "persons": {
        **_columns_of_type("bigint", "person_id serial"),
        **_columns_of_type("int", "pernum survey_year statefip puma"),
        "countyfip": "bigint",
        **_columns_of_type(
            "int",
            "hhwt perwt ownershp mortgage bedrooms kitchen plumbing rentgrs numprec",
        ),
        **_columns_of_type(
            "int",
            "poverty age hispan race relate related momloc poploc sploc nchild sftype",
        ),
        **_columns_of_type(
            "int", "poverty_head momloc_head poploc_head sploc_head nchild_head"
        ),
        **_columns_of_type(
            "int", "gcrespon_head age_mom age_pop related_mom related_pop"
        ),
        **dict.fromkeys(REPLICATE_WEIGHTS, "int"),
    },
    # Lookup table for the county codes in the microdata.
    "counties": {
        "countyfip": "bigint",
        "statefip": "int",
        **_columns_of_type("string", "state_name county_name"),
    },
    # Formatted census export: population by race, one row per county and one for the state.
    "county_population": {
        **_columns_of_type(
            "string", "area_label total_population white black aian asian"
        ),
        **_columns_of_type("string", "pacific_islander other_race two_or_more latino"),
    },
    # Web reports on homeless students, one row per fetch.
    "report_pages": {
        "page_id": "bigint",
        **_columns_of_type("string", "cds agg_level school_year url"),
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "html": "string",
    },
    # Union of yearly enrollment files: student counts by school, ethnic group and gender.
    "enrollment": {
        "cds_code": "string",
        "file_year": "int",
        **_columns_of_type("string", "county district school"),
        "ethnic": "int",
        "gender": "string",
        **dict.fromkeys(GRADE_COLUMNS, "bigint"),
        **_columns_of_type("bigint", "enr_total adult"),
        "loaded_at": "timestamp_ntz",
    },
    # Union of yearly chronic absence files: counts by school or wider area and student category.
    "absenteeism": {
        **_columns_of_type("string", "academic_year aggregate_level"),
        **_columns_of_type("int", "county_code district_code school_code"),
        **_columns_of_type(
            "string", "county_name district_name school_name reporting_category"
        ),
        **_columns_of_type("bigint", "eligible_count absent_count"),
        "loaded_at": "timestamp_ntz",
    },
    # Downloaded delimited text files, one row per download.
    "raw_files": {
        "file_id": "bigint",
        "dataset": "string",
        "file_year": "int",
        "file_name": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    # School district boundaries.
    "districts": {
        "object_id": "bigint",
        **_columns_of_type("string", "cd_code district_name district_type county_name"),
        "srid": "int",
        "geom": SHAPE_TYPE,
    },
    # Advertised broadband service, one row per offer and area.
    "broadband_coverage": {
        "feature_id": "bigint",
        **_columns_of_type("string", "layer_name provider block_code technology"),
        **_columns_of_type("double", "max_ad_dn max_ad_up"),
        "srid": "int",
        "geom": SHAPE_TYPE,
    },
}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` and apply its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return conform_to_schema(df, get_schema(name, df.columns), name)


def get_schema(name: str, columns: Iterable[str]) -> dict[str, str]:
    """Return a table's declared schema, omitting replicate weights if ``columns`` has none."""
    excluded = REPLICATE_WEIGHTS if set(columns).isdisjoint(REPLICATE_WEIGHTS) else ()
    return {
        column: dtype
        for column, dtype in SCHEMAS[name].items()
        if column not in excluded
    }


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with :func:`read_table`, listing their files concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> int:
    """Hash a table's file listing. The hash changes when a file is added, removed or rewritten."""
    files_df = spark.read.load(
        f"{data_dir}/{name}.parquet", "binaryFile", recursiveFileLookup=True
    )
    hash_df = files_df.select(
        F.xxhash64("path", "length", "modificationTime").alias("mark")
    )
    return (
        hash_df.coalesce(spark.sparkContext.defaultParallelism)
        .agg(F.bit_xor("mark"))
        .first()[0]
    )


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Fail fast with a ValueError that lists every required column missing from ``df``."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise ValueError(f"{source_name} lacks the required columns {missing}")


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source_name: str
) -> DataFrame:
    """Select exactly the columns in ``schema``, in order, and cast them to the declared types."""
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, schema, source_name)
    return df.selectExpr(
        *[
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        ]
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and integer min/max, to validate a load.

    Columns are unpivoted within the scan stage, so one narrow aggregation handles a table of any
    width. Hundreds of separate aggregate expressions would disable whole-stage code generation.
    """
    value_exprs = [
        (
            f"CAST({quoted(name)} AS bigint)"
            if dtype in _INTEGER_TYPES
            else f"IF({quoted(name)} IS NULL, NULL, 0L)"
        )
        for name, dtype in df.dtypes
    ]
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (place, value)", "1 AS rows"
    )
    # Add a zero-count placeholder row per column so that an empty table still lists its columns.
    placeholder_df = df.sparkSession.range(0, len(value_exprs), 1, 1).selectExpr(
        "int(id)", "NULL", "0"
    )
    is_integer = F.get(
        F.lit([dtype in _INTEGER_TYPES for _, dtype in df.dtypes]), "place"
    )
    return (
        unpivoted_df.union(placeholder_df)
        .groupBy("place")
        .agg(
            F.get(F.lit(df.columns), "place").alias("column_name"),
            (F.col("place") + 1).alias("column_no"),
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.count("value")).alias("null_count"),
            F.when(is_integer, F.min("value")).alias("min_value"),
            F.when(is_integer, F.max("value")).alias("max_value"),
        )
        .drop("place")
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute row and null counts per column, plus the infinity count and finite sum if numeric."""

    def build_totals_sql(position: int, field: StructField) -> str:
        name = quoted(field.name)
        infinite_count = "bigint(NULL)"
        finite_sum = "double(NULL)"
        if isinstance(field.dataType, NumericType):
            is_infinite = f"abs(double({name})) = double('inf')"
            infinite_count = f"count_if({is_infinite})"
            finite_sum = (
                f"coalesce(sum(double({name})) FILTER (WHERE NOT {is_infinite}), 0D)"
            )
        return (
            f"({position} AS column_no, count(*) AS row_count, count(*) - count({name}) AS null_count,"
            f" {infinite_count} AS infinite_count, {finite_sum} AS finite_sum)"
        )

    totals_sql = ", ".join(
        build_totals_sql(i, field) for i, field in enumerate(df.schema, start=1)
    )
    totals_df = df.agg(F.expr(f"array({totals_sql}) AS columns")).select(
        F.inline("columns")
    )
    return totals_df.select(
        F.get(F.lit(df.columns), F.col("column_no") - 1).alias("column_name"), "*"
    )
