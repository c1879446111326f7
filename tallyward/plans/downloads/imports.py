"""Convert source files from their published formats into the input tables."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.projections import LON_LAT
from tallyward.operators.columns import rename_columns
from tallyward.plans.downloads.loads import (
    ABSENTEEISM_FILES,
    ENROLLMENT_FILES,
    FileLayout,
    load_files,
)
from tallyward.plans.outputs import Outputs
from tallyward.sources.csv import read_csv_table
from tallyward.sources.lines import Paths, read_line_blocks, read_text_files
from tallyward.sources.polygons import LAYER_COLUMN, read_polygon_layer
from tallyward.sources.tables import SCHEMAS, conform_to_schema, get_schema

log = logging.getLogger(__name__)

# In an extract, household numbers restart at 1 each year, and person numbers in each household.
_HOUSEHOLDS_PER_YEAR = 10**12
_PERSONS_PER_HOUSEHOLD = 10**3

# Map source feature properties to target columns. Missing properties become null.
DISTRICT_PROPERTIES = {
    "CDCode": "cd_code",
    "DistrictName": "district_name",
    "DistrictType": "district_type",
    "CountyName": "county_name",
}
COVERAGE_PROPERTIES = {
    "Provider": "provider",
    "BlockCode": "block_code",
    "Technology": "technology",
    "MaxAdDn": "max_ad_dn",
    "MaxAdUp": "max_ad_up",
}


def import_person_extract(spark: SparkSession, paths: Paths) -> DataFrame:
    """Import ``persons`` from a CSV microdata extract, with IDs that are unique across years."""
    schema = get_schema("persons", map(str.lower, read_csv_table(spark, paths).columns))
    csv_schema = {name: dtype for name, dtype in schema.items() if name != "person_id"}
    csv_schema["year"] = csv_schema.pop("survey_year")
    household_id = F.col("year").cast("bigint") * _HOUSEHOLDS_PER_YEAR + F.col("serial")
    persons = read_csv_table(spark, paths, csv_schema).withColumns(
        {
            "survey_year": F.col("year"),
            "serial": household_id,
            "person_id": household_id * _PERSONS_PER_HOUSEHOLD + F.col("pernum"),
        }
    )
    return conform_to_schema(persons, schema, "the extract")


def import_census_export(spark: SparkSession, paths: Paths) -> DataFrame:
    """Import ``county_population`` from a census CSV export, mapping columns by position."""
    schema = SCHEMAS["county_population"]
    census_df = rename_columns(
        read_csv_table(spark, paths), dict(enumerate(schema, start=1))
    )
    return conform_to_schema(census_df, schema, "the census export")


def import_gazetteer(spark: SparkSession, paths: Paths) -> DataFrame:
    """Import ``counties`` from CSV files whose column names match the table schema."""
    return read_csv_table(spark, paths, SCHEMAS["counties"])


def import_downloads(spark: SparkSession, paths: Paths) -> DataFrame:
    """Import ``raw_files`` from files named ``<dataset>_<year>...``, e.g. ``career_2021.txt``."""
    downloads = _with_file_metadata(read_text_files(spark, paths))
    return conform_to_schema(downloads, SCHEMAS["raw_files"], "the downloads")


def _with_file_metadata(files: DataFrame) -> DataFrame:
    name_pattern = r"(?:\A|/)([a-z_]+)_([0-9]{4})[^/]*\z"
    name_error = F.raise_error(
        F.concat(F.lit("not named <dataset>_<year>: "), "file_name")
    )
    # Zero-byte files have no timestamp. If misnamed, they are marker files and get a null dataset.
    error_if_nonempty = F.when(F.isnotnull("fetched_at"), name_error)
    dataset = F.nullif(F.regexp_extract("file_name", name_pattern, 1), F.lit(""))
    return files.withColumns(
        {
            "file_id": F.xxhash64("file_name", "fetched_at"),
            "dataset": F.coalesce(dataset, error_if_nonempty),
            "file_year": F.regexp_extract("file_name", name_pattern, 2).try_cast("int"),
        }
    )


def import_enrollment(spark: SparkSession, paths: Paths) -> DataFrame:
    """Import ``enrollment`` from yearly files, named as in :func:`import_downloads`."""
    layout = replace(ENROLLMENT_FILES, from_file=("file_year", "fetched_at"))
    return _import_school_files(spark, paths, layout)


def import_absenteeism(spark: SparkSession, paths: Paths) -> DataFrame:
    """Import ``absenteeism`` from yearly files, named as in :func:`import_downloads`."""
    names = {
        "DistrictName": ("district_name", "string"),
        "SchoolName": ("school_name", "string"),
    }
    columns = {**ABSENTEEISM_FILES.columns, **names}
    layout = replace(ABSENTEEISM_FILES, columns=columns, from_file=("fetched_at",))
    return _import_school_files(spark, paths, layout)


def _import_school_files(
    spark: SparkSession, paths: Paths, layout: FileLayout
) -> DataFrame:
    outputs = Outputs(spark)
    blocks = _with_file_metadata(read_line_blocks(spark, paths))
    records = load_files(blocks, layout, outputs).withColumnRenamed(
        "fetched_at", "loaded_at"
    )
    for unit, path in (
        ("files", layout.rejected_path),
        ("lines", layout.bad_lines_path),
    ):
        quarantine_table = outputs.table(path)
        if count := quarantine_table.read().count():
            log.warning(
                "%d %s were set aside in %s", count, unit, *quarantine_table.folders()
            )
    return conform_to_schema(records, SCHEMAS[layout.dataset], "the downloads")


def import_districts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Import ``districts`` from line-delimited GeoJSON using ``DISTRICT_PROPERTIES``."""
    return _import_layer(spark, paths, "districts", DISTRICT_PROPERTIES)


def import_coverage(spark: SparkSession, paths: Paths) -> DataFrame:
    """Import ``broadband_coverage`` from line-delimited GeoJSON files named after their layer."""
    return _import_layer(spark, paths, "broadband_coverage", COVERAGE_PROPERTIES)


def _import_layer(
    spark: SparkSession, paths: Paths, table: str, properties: Mapping[str, str]
) -> DataFrame:
    schema = SCHEMAS[table]
    id_column, *_ = schema
    property_types = {name: schema[column] for name, column in properties.items()}
    features = (
        read_polygon_layer(spark, paths, "geojson", property_types, srid=LON_LAT.srid)
        .withColumnsRenamed(dict(properties))
        .withColumn(id_column, F.monotonically_increasing_id())
        .withColumn(
            LAYER_COLUMN, F.regexp_extract(F.input_file_name(), r"([^/.]+)[^/]*\z", 1)
        )
    )
    return conform_to_schema(features, schema, table)


IMPORTERS = {
    "persons": import_person_extract,
    "counties": import_gazetteer,
    "county_population": import_census_export,
    "raw_files": import_downloads,
    "enrollment": import_enrollment,
    "absenteeism": import_absenteeism,
    "districts": import_districts,
    "broadband_coverage": import_coverage,
}

# Tables whose IDs remain unique when files for additional years are appended.
YEARLY_TABLES = ("persons", "raw_files", "enrollment", "absenteeism")
