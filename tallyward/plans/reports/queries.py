"""Entry points for the analyses of homeless student web reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans.outputs import Outputs
from tallyward.plans.reports import counts, pages
from tallyward.plans.settings import DEFAULTS, Settings
from tallyward.runtime import checkpoint
from tallyward.sources.tables import read_table, read_tables


def report_request_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a report request for each area and year, flagging those still to be fetched."""
    enrollment, raw_pages = read_tables(spark, data_dir, "enrollment", "report_pages")
    return pages.build_report_requests(enrollment, raw_pages, settings=settings)


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the report table cells and their headers from all stored pages."""
    return pages.extract_report_cells(read_table(spark, data_dir, "report_pages"))


def current_report_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest valid page per area and year and quarantine invalid pages with a reason."""
    parsed_pages = checkpoint(_load_pages(spark, data_dir).drop("rows"))
    Outputs(spark, output_dir).replace(
        "set_aside/report_pages", pages.filter_invalid_pages(parsed_pages)
    )
    return pages.get_current_report_pages(parsed_pages)


def homeless_counts_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return homeless student counts by race for every report.

    Only the partitions for school years present in the input are overwritten.
    """
    outputs = Outputs(spark, output_dir)
    panel_table = outputs.table(
        "intermediate/homeless_counts_panel", partition_by=["school_year"]
    )
    return panel_table.replace_partitions(_load_panel(spark, data_dir))


def homeless_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Latino share of homeless students per area and school year."""
    return counts.homeless_group_share(_load_panel(spark, data_dir))


def homeless_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Latino percentage of homeless students per school year and aggregation level."""
    return counts.homeless_share_by_year(_load_panel(spark, data_dir))


def dwelling_mix_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the published dwelling percentages by race, year and level, weighted by students."""
    return counts.compute_dwelling_mix_by_race(_load_pages(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each report's counts and the sum of its child reports."""
    return counts.reconcile_reports(_load_panel(spark, data_dir))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published counts that have changed since their report was first fetched."""
    return counts.find_report_revisions(_load_pages(spark, data_dir))


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(read_table(spark, data_dir, "report_pages"))


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.counts_panel(_load_pages(spark, data_dir))
