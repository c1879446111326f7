"""Entry points for the cross-dataset analyses."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.columns import filter_rows
from tallyward.plans.broadband.speeds import mean_speeds, read_layers
from tallyward.plans.equity import profiles, release, rosters
from tallyward.plans.outputs import Outputs
from tallyward.plans.reports.counts import counts_panel
from tallyward.plans.reports.pages import parse_pages
from tallyward.sources.tables import read_table, read_tables


def district_equity_profile(
    spark: SparkSession, data_dir: str, school_year: str = profiles.PROFILE_YEAR
) -> DataFrame:
    """Return enrollment, chronic absence, homeless students and broadband speed per district."""
    districts, coverage = read_layers(spark, data_dir)
    enrollment, absenteeism, fetches = read_tables(
        spark, data_dir, "enrollment", "absenteeism", "report_pages"
    )
    pages = parse_pages(
        filter_rows(fetches, agg_level="district", school_year=school_year)
    )
    speeds = mean_speeds(districts, coverage)
    return profiles.district_equity_profile(
        districts, enrollment, absenteeism, counts_panel(pages), speeds, school_year
    )


def homeless_student_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homeless students per 1,000 enrolled by race for each county, district and school."""
    fetches, enrollment = read_tables(spark, data_dir, "report_pages", "enrollment")
    return profiles.homeless_student_rate(
        counts_panel(parse_pages(fetches)), enrollment
    )


def absenteeism_by_speed_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chronic absence by year and district broadband speed tier."""
    speeds = mean_speeds(*read_layers(spark, data_dir))
    return profiles.absenteeism_by_speed_tier(
        read_table(spark, data_dir, "absenteeism"), speeds
    )


def district_school_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each mapped district's schools by year, including districts with no schools."""
    return rosters.district_school_roster(
        *read_tables(spark, data_dir, "districts", "enrollment")
    )


def absence_enrollment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join school absence rows to enrollment, keeping unmatched rows from both sources."""
    absenteeism, enrollment = read_tables(spark, data_dir, "absenteeism", "enrollment")
    return rosters.absence_enrollment_match(absenteeism, enrollment)


def education_release_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the education release in two runs and return control totals for each output column.

    The first run stops after the three panels, and the second resumes from there.
    """
    release_dir = Outputs(spark, output_dir).folder
    release.run_release(spark, data_dir, release_dir, panels_only=True)
    release.run_release(spark, data_dir, release_dir)
    return release.summarize_release(spark, release_dir)
