"""Homeless student counts by race and dwelling type, from :func:`~.pages.parse_pages` output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import (
    decode_levels,
    parse_count,
    parse_percent,
    row_sum,
    sum_or_zero,
)
from tallyward.operators.aggregates import ratio_of_sums, weighted_mean
from tallyward.operators.columns import filter_rows, unpack_array
from tallyward.operators.reshape import pivot_longer
from tallyward.plans.reports.pages import (
    VERSION_ORDER_COLUMNS,
    REPORT_KEY_COLUMNS,
    get_latest_valid_pages,
    parse_pages,
    filter_valid_pages,
)
from tallyward.plans.settings import COUNTY_DIGITS, DEFAULTS, DISTRICT_DIGITS, Settings
from tallyward.runtime import checkpoint

# Maps each count column name to its row label in the main table.
RACE_LABELS = {
    "african_american": "African American",
    "aian": "American Indian or Alaska Native",
    "asian": "Asian",
    "filipino": "Filipino",
    "latino": "Hispanic or Latino",
    "pacific_islander": "Pacific Islander",
    "white": "White",
    "two_or_more": "Two or More Races",
    "not_reported": "Not Reported",
}

# Zero-based cell indexes in a row of the main table. The dwelling types are: doubled up, shelter,
# hotel or motel, unsheltered and unknown.
LABEL_CELL = 0
HOMELESS_CELL = 2
DWELLING_CELLS = range(3, 8)

PARENT_LEVELS = {"county": "state", "district": "county", "school": "district"}
CODE_PREFIX_DIGITS = {"state": 0, "county": COUNTY_DIGITS, "district": DISTRICT_DIGITS}


def read_county_pages(raw_pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse only the state and county pages for the configured school year."""
    is_state_or_county = F.col("agg_level").isin("state", "county")
    return parse_pages(
        filter_rows(raw_pages, is_state_or_county, school_year=settings.school_year)
    )


def with_race_counts(pages: DataFrame) -> DataFrame:
    """Replace each page's ``rows`` array with one count column per race, without a shuffle.

    Suppressed or missing counts are null. If a label is duplicated, its first row is used.
    """

    def extract_count(label: Column) -> Column:
        matching_rows = F.filter("rows", lambda row: F.get(row, LABEL_CELL) == label)
        return parse_count(F.get(F.get(matching_rows, 0), HOMELESS_CELL))

    counts = F.transform(F.lit(list(RACE_LABELS.values())), extract_count)
    return unpack_array(
        pages, counts, list(RACE_LABELS), keep=pages.drop("rows").columns
    )


def counts_panel(pages: DataFrame) -> DataFrame:
    """Return the race counts from each report's latest valid page, across all levels and years."""
    return get_latest_valid_pages(with_race_counts(pages)).drop("fetched_at")


def compute_homeless_counts(
    county_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return homeless student counts for each county and the state.

    State counts come from the state's own page, because they are not the sum of the counties.
    """
    panel = counts_panel(county_pages)
    return panel.select("agg_level", "cds", _county_name_column(settings), *RACE_LABELS)


def extract_dwelling_shares(
    county_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the dwelling percentages, as published, from every county and state report row."""
    dwelling_cols = [
        F.get("cells", index).alias(f"dwelling_{dwelling_no}")
        for dwelling_no, index in enumerate(DWELLING_CELLS, start=1)
    ]
    report_rows = get_latest_valid_pages(county_pages).select(
        "*", F.posexplode("rows").alias("place", "cells")
    )
    return report_rows.select(
        "agg_level",
        "cds",
        (F.col("place") + 1).alias("row_no"),
        _county_name_column(settings),
        F.get("cells", LABEL_CELL).alias("race_label"),
        *dwelling_cols,
    )


def _county_name_column(settings: Settings) -> Column:
    is_state = F.col("agg_level") == "state"
    return (
        F.when(is_state, settings.state_name)
        .otherwise(F.col("area_name"))
        .alias("county")
    )


def compute_dwelling_mix_by_race(pages: DataFrame) -> DataFrame:
    """Average each dwelling percentage by level, year and race, weighted by homeless students."""
    percentages = F.array(
        *[parse_percent(F.get("cells", index)) for index in DWELLING_CELLS]
    )
    cells = (
        get_latest_valid_pages(pages)
        .select("agg_level", "school_year", F.explode("rows").alias("cells"))
        .withColumn("race_label", F.get("cells", LABEL_CELL))
        .withColumn("students", parse_count(F.get("cells", HOMELESS_CELL)))
        .select("*", F.posexplode(percentages).alias("place", "mean_percent"))
        .filter("students > 0 AND mean_percent IS NOT NULL")
        .withColumn("dwelling_no", F.col("place") + 1)
    )
    count_aggs = [F.count("*").alias("cell_count"), F.sum("students").alias("students")]
    group_cols = ["agg_level", "school_year", "race_label", "dwelling_no"]
    return weighted_mean(
        cells, group_cols, ["mean_percent"], "students", also=count_aggs
    )


def total_count_across_races() -> Column:
    """Return the row-wise sum of the race count columns, skipping suppressed (null) counts."""
    return row_sum(RACE_LABELS, skip_nulls=True)


def homeless_group_share(panel: DataFrame, group: str = "latino") -> DataFrame:
    """Compute a group's share of each report's homeless students, as a fraction and percentage."""
    with_totals = panel.select(
        *REPORT_KEY_COLUMNS,
        "area_name",
        group,
        total_count_across_races().alias("total"),
    )
    return with_totals.withColumns(
        {
            f"{group}_share": F.try_divide(group, "total"),
            f"{group}_percent": F.try_divide(F.col(group) * 100, "total"),
        }
    )


def homeless_share_by_year(panel: DataFrame, group: str = "latino") -> DataFrame:
    """Compute a group's pooled percentage of homeless students per year and aggregation level."""
    with_totals = panel.withColumn("total", total_count_across_races())
    area_count = F.count("*").alias("areas")
    return ratio_of_sums(
        with_totals,
        ["school_year", "agg_level"],
        group,
        "total",
        "percentage",
        100,
        [area_count],
    )


def reconcile_reports(panel: DataFrame) -> DataFrame:
    """Compare each report's counts with the sum of its child reports, if it has any."""
    counts = checkpoint(panel.select(*REPORT_KEY_COLUMNS, *RACE_LABELS))
    by_race = pivot_longer(counts, *RACE_LABELS, names_to="race", values_to="published")
    # Join children to their parent on the parent's level and their shared CDS code prefix.
    join_keys = ["agg_level", "stem", "school_year", "race"]
    child_totals = (
        by_race.withColumn("agg_level", decode_levels("agg_level", PARENT_LEVELS))
        .withColumn(
            "stem", F.left("cds", decode_levels("agg_level", CODE_PREFIX_DIGITS))
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("child_count"),
            F.count_if(F.col("published").isNull()).alias("hidden_count"),
            sum_or_zero("published").alias("child_sum"),
        )
    )
    return (
        by_race.filter(F.col("agg_level").isin(*PARENT_LEVELS.values()))
        .withColumn("stem", F.expr("IF(agg_level = 'state', '', cds)"))
        .join(child_totals, join_keys)
        .select(
            *REPORT_KEY_COLUMNS,
            "race",
            "published",
            "child_count",
            "hidden_count",
            "child_sum",
        )
        .withColumn("gap", F.col("child_sum") - F.col("published"))
    )


def find_report_revisions(pages: DataFrame) -> DataFrame:
    """Return the counts that differ between each report's earliest and latest valid page.

    If a count is suppressed or missing in one version, that count and ``change`` are both null.
    """
    version = F.struct(*VERSION_ORDER_COLUMNS, F.array(*RACE_LABELS).alias("counts"))
    return (
        with_race_counts(filter_valid_pages(pages))
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(F.min(version).alias("first"), F.max(version).alias("newest"))
        .select("*", F.posexplode(F.lit(list(RACE_LABELS))).alias("place", "race"))
        .selectExpr(
            *REPORT_KEY_COLUMNS,
            "race",
            "first.counts[place] AS first_count",
            "newest.counts[place] AS newest_count",
            "newest.counts[place] - first.counts[place] AS change",
            "newest.fetched_at AS fetched_at",
        )
        .filter("NOT first_count <=> newest_count")
    )
