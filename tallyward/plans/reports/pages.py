"""Build report requests, and parse, validate and deduplicate the fetched pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions import case_when, padded_key
from tallyward.operators.aggregates import deduplicate_by_key
from tallyward.operators.reshape import pivot_longer
from tallyward.plans.settings import (
    COUNTY_DIGITS,
    DEFAULTS,
    DISTRICT_DIGITS,
    STATE_CODE,
    Settings,
)
from tallyward.runtime import spread
from tallyward.sources.html import (
    data_rows,
    extract_html_tables,
    first_data_cell,
    explode_table_cells,
)
from tallyward.sources.web import build_request_grid

REPORT_KEY_COLUMNS = ("agg_level", "cds", "school_year")
VERSION_ORDER_COLUMNS = ("fetched_at", "page_id")

# HTML element IDs of the main table (counts by race) and the totals table (holds the area name).
TABLE_IDS = {
    "main": "ContentPlaceHolder1_grdHmlsEnrByDT",
    "totals": "ContentPlaceHolder1_grdHmlsEnrByDTTotals",
}
URL_TEMPLATE = (
    "https://reports.example/homeless?cds={cds}&agglevel={agg_level}&year={school_year}"
)
PUBLISHED_YEARS = ("2016-17", "2017-18", "2018-19", "2020-21", "2022-23")
HTTP_OK = 200
NO_DATA_MARKER = "no data in the"


def extract_report_cells(raw_pages: DataFrame) -> DataFrame:
    """Extract every data cell and its header from both report tables, regardless of HTTP status."""
    tables = extract_html_tables(
        spread(raw_pages.select("page_id", "html")), "html", TABLE_IDS
    )
    unpivoted = pivot_longer(
        tables, *TABLE_IDS, names_to="table_kind", values_to="table"
    )
    return explode_table_cells(unpivoted, "table")


def parse_pages(raw_pages: DataFrame) -> DataFrame:
    """Parse each fetch into one row with its ``area_name``, main table ``rows`` and ``problem``.

    A page is valid (``problem`` is null) if its HTTP status is 200 and both tables contain data.
    """
    status = F.col("http_status")
    id_cols = [*REPORT_KEY_COLUMNS, "page_id", "fetched_at"]
    fetch_error = case_when(
        [
            (status.isNull(), "no response"),
            (status != HTTP_OK, F.concat(F.lit("HTTP status "), status.cast("string"))),
            (F.col("html").isNull(), "no body"),
        ]
    )
    responses = raw_pages.select(
        *id_cols,
        fetch_error.alias("failure"),
        F.when(status == HTTP_OK, F.col("html")).alias("html"),
    )
    no_data_error = case_when(
        [
            (first_data_cell(kind).isNull(), f"{NO_DATA_MARKER} {kind} table")
            for kind in TABLE_IDS
        ]
    )
    return extract_html_tables(spread(responses), "html", TABLE_IDS).select(
        *id_cols,
        first_data_cell("totals").alias("area_name"),
        data_rows("main").alias("rows"),
        F.coalesce("failure", no_data_error).alias("problem"),
    )


def filter_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that failed validation, with the reason."""
    invalid_pages = pages.filter(F.col("problem").isNotNull())
    return invalid_pages.select(
        *REPORT_KEY_COLUMNS, "page_id", "fetched_at", F.col("problem").alias("reason")
    )


def filter_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that passed validation."""
    return pages.filter(F.col("problem").isNull()).drop("problem")


def get_latest_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the latest valid page per report. Missing values are never filled from older pages."""
    return deduplicate_by_key(
        filter_valid_pages(pages), REPORT_KEY_COLUMNS, VERSION_ORDER_COLUMNS
    )


def get_current_report_pages(pages: DataFrame) -> DataFrame:
    """Return the latest valid page per report, with the report's total and valid fetch counts."""
    flagged = pages.withColumn("usable", F.col("problem").isNull()).drop(
        "problem", "rows"
    )
    count_aggs = [
        F.count("*").alias("fetches"),
        F.count_if("usable").alias("usable_fetches"),
    ]
    deduplicated = deduplicate_by_key(
        flagged, REPORT_KEY_COLUMNS, ["usable", *VERSION_ORDER_COLUMNS], also=count_aggs
    )
    return deduplicated.filter("usable").drop("usable")


def build_state_and_county_areas(
    spark: SparkSession, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate the ``agg_level`` and ``cds`` for the state and every county."""
    is_state = F.col("id") == 0
    return spark.range(0, settings.county_count + 1, 1, 1).select(
        F.when(is_state, "state").otherwise("county").alias("agg_level"),
        F.when(is_state, STATE_CODE)
        .otherwise(padded_key({"id": COUNTY_DIGITS}))
        .alias("cds"),
    )


def build_report_areas(
    enrollment: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the state, all counties, and the distinct districts and schools in ``enrollment``."""
    cds_code = F.col("cds_code")
    codes_by_level = F.create_map(
        F.lit("district"),
        cds_code.substr(1, DISTRICT_DIGITS),
        F.lit("school"),
        cds_code,
    )
    districts_and_schools = enrollment.select(
        F.explode(codes_by_level).alias("agg_level", "cds")
    ).distinct()
    return build_state_and_county_areas(enrollment.sparkSession, settings).unionByName(
        districts_and_schools
    )


def build_report_requests(
    enrollment: DataFrame,
    raw_pages: DataFrame,
    school_years: Sequence[str] = PUBLISHED_YEARS,
    url_template: str = URL_TEMPLATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one request per report, with its current ``fetch_state``: done, failed or pending."""
    fetch_history = raw_pages.groupBy(*REPORT_KEY_COLUMNS).agg(
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("http_status") == HTTP_OK, F.col("html"))).alias(
            "answers"
        ),
    )
    fetch_state = case_when(
        [(F.col("answers") > 0, "done"), (F.col("attempts") > 0, "failed")], "pending"
    )
    return (
        build_request_grid(
            build_report_areas(enrollment, settings),
            url_template,
            school_year=school_years,
        )
        .join(fetch_history, list(REPORT_KEY_COLUMNS), "left")
        .select(
            *REPORT_KEY_COLUMNS,
            "url",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            fetch_state.alias("fetch_state"),
        )
    )
