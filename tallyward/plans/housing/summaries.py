"""Homeless estimates from four summary CSVs, for analysts without the microdata or report pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators.columns import rename_columns
from tallyward.plans.downloads.imports import import_census_export
from tallyward.plans.housing import homelessness
from tallyward.plans.reports.counts import RACE_LABELS
from tallyward.plans.settings import DEFAULTS, STATE_CODE, Settings
from tallyward.sources.csv import read_csv_table


def estimate_from_summaries(
    spark: SparkSession,
    students_csv: str,
    census_csv: str,
    multipliers_csv: str,
    doubled_up_csv: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the homeless population from a single year's summary CSV files.

    The files must contain these columns (case-insensitive, in any order):

    * students: ``county``, ``cds`` and a count column for each of the reports' nine race labels
    * census: see :func:`~tallyward.plans.downloads.imports.import_census_export`
    * multipliers: ``race_comb``, ``mult`` and ``mult_se``
    * doubled up: ``county``, ``race_comb``, ``count`` and ``count_se``
    """
    # Counts are read as doubles, because statistical tools write 100000 as 1e+05.
    students_schema = {
        "county": "string",
        "cds": "string",
        **dict.fromkeys(RACE_LABELS.values(), "double"),
    }
    doubled_up_schema = {
        "county": "string",
        "race_comb": "string",
        "count": "double",
        "count_se": "double",
    }
    students = (
        read_csv_table(spark, students_csv, students_schema)
        .transform(rename_columns, {label: name for name, label in RACE_LABELS.items()})
        .withColumn(
            "agg_level", F.when(F.col("cds") == STATE_CODE, "state").otherwise("county")
        )
    )
    doubled_up = read_csv_table(spark, doubled_up_csv, doubled_up_schema)
    return homelessness.estimate_homeless(
        homelessness.tidy_student_counts(students),
        homelessness.tidy_population(import_census_export(spark, census_csv), settings),
        read_csv_table(
            spark, multipliers_csv, homelessness.ESTIMATE_INPUTS["multipliers"]
        ),
        rename_columns(doubled_up, {"count": "total", "count_se": "total_se"}),
        settings,
    )
