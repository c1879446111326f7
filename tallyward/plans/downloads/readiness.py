"""Graduation and career readiness by student group, computed from the raw dashboard downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import parse_count, sum_or_zero
from tallyward.operators.aggregates import deduplicate_by_key
from tallyward.operators.joins import join_left
from tallyward.operators.reshape import union_by_name
from tallyward.plans.downloads.loads import MAX_DIGITS, get_dataset_blocks
from tallyward.plans.settings import COUNTY_DIGITS
from tallyward.runtime import checkpoint
from tallyward.sources import delimited

# Maps each dataset to the source column counting the students who achieved the outcome.
ACHIEVED_HEADERS = {"graduation": "graduates", "career": "prepared"}
ALL_STUDENTS = "ALL"

_COUNTY_KEY = ("dataset", "file_year", "county_cds")
_COUNT_COLUMNS = ("cohort", "achieved")


def college_readiness_gaps(downloads: DataFrame) -> DataFrame:
    """Compute ``rate`` and its ratio to the all-student rate per dataset, year, county and group.

    Lines are deduplicated per school and student group, keeping the first line of the latest
    download. A school with either count suppressed is counted in ``hidden_schools`` and excluded
    from both sums.
    """
    lines = union_by_name(
        *[_parse_school_lines(downloads, dataset) for dataset in ACHIEVED_HEADERS]
    )
    dedup_keys = ["dataset", "file_year", "cds", "pupil_group"]
    has_counts = F.col("cohort").isNotNull() & F.col("achieved").isNotNull()
    rates = checkpoint(
        deduplicate_by_key(lines, dedup_keys, ["fetched_at", "file_id", "earliness"])
        .withColumn("county_cds", F.col("cds").substr(1, COUNTY_DIGITS))
        .groupBy(*_COUNTY_KEY, "pupil_group")
        .agg(
            F.count("*").alias("schools"),
            F.count_if(~has_counts).alias("hidden_schools"),
            *[
                sum_or_zero(F.when(has_counts, F.col(name))).alias(name)
                for name in _COUNT_COLUMNS
            ],
        )
        .withColumn("rate", F.try_divide("achieved", "cohort"))
    )
    baseline = rates.filter(F.col("pupil_group") == ALL_STUDENTS)
    joined_df = join_left(
        rates, baseline.selectExpr(*_COUNTY_KEY, "rate AS overall"), _COUNTY_KEY
    )
    return joined_df.withColumn("relative_rate", F.try_divide("rate", "overall")).drop(
        "overall"
    )


def _parse_school_lines(downloads: DataFrame, dataset: str) -> DataFrame:
    headers = {name: name for name in ("cds", "pupil_group", "cohort")}
    headers["achieved"] = ACHIEVED_HEADERS[dataset]
    has_all_headers = (
        F.array_size(F.array_except(F.lit(list(headers.values())), "header")) == 0
    )
    metadata_columns = ["dataset", "file_year", "fetched_at", "file_id", "line_no"]
    files = get_dataset_blocks(downloads, dataset).filter(has_all_headers)
    raw_df = delimited.select_fields(files, headers, metadata_columns, missing=())
    counts = {name: parse_count(name, MAX_DIGITS) for name in _COUNT_COLUMNS}
    return raw_df.withColumns({**counts, "earliness": -F.col("line_no")}).drop(
        "line_no"
    )
