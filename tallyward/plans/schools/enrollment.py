"""Enrollment trends by grade, ethnic group and area.

Rows are aggregated as published, including duplicates and corrections; see ``upkeep`` for
validation and deduplication. In the trend tables, any null count makes the sum null, so that
missing data is not mistaken for a decline.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import (
    decode_levels,
    divide,
    level_order,
    strict_sum,
    sum_or_zero,
    zero_below,
)
from tallyward.operators.aggregates import group_sum
from tallyward.operators.reshape import pivot_longer, union_tagged
from tallyward.operators.shares import index_to_first, share_of_group
from tallyward.plans.schools.codes import (
    CURRENT_ETHNIC_LABELS,
    GRADES,
    LATINO,
    extract_county_code,
    extract_district_code,
)
from tallyward.plans.settings import STATE_CODE
from tallyward.sources.tables import GRADE_COLUMNS

AREA_KEY_COLUMNS = ("file_year", "area_level", "area_code")
LARGE_COUNTY_STUDENTS = 10_000
FORECAST_TOLERANCE = 1e-6


def union_snapshots(snapshots: Mapping[int, DataFrame]) -> DataFrame:
    """Union yearly enrollment snapshots, keyed by the starting year of each school year."""
    return union_tagged(snapshots, "file_year")


def enrollment_panel(enrollment: DataFrame) -> DataFrame:
    """Return every row with a string year tag, an ethnic label and the label's sort order."""
    return enrollment.select(
        F.col("file_year").cast("string").alias("year_tag"),
        "cds_code",
        "county",
        "school",
        decode_levels("ethnic", CURRENT_ETHNIC_LABELS).alias("ethnic_label"),
        level_order("ethnic", CURRENT_ETHNIC_LABELS).alias("ethnic_order"),
        "gender",
        *GRADE_COLUMNS,
        "enr_total",
    )


def from_panel(panel_df: DataFrame) -> DataFrame:
    """Restore ``file_year`` and ``ethnic`` on a stored panel. Unlabelled codes become null."""
    label_to_code = {label: code for code, label in CURRENT_ETHNIC_LABELS.items()}
    return panel_df.withColumns(
        {
            "file_year": F.col("year_tag").cast("int"),
            "ethnic": decode_levels("ethnic_label", label_to_code),
        }
    )


def enrollment_by_grade(enrollment: DataFrame) -> DataFrame:
    """Sum enrollment by year and grade, excluding ungraded students."""
    grade_columns = {column.upper(): column for column in GRADES}
    totals_df = group_sum(enrollment, ["file_year"], grade_columns)
    return pivot_longer(
        totals_df, *grade_columns, names_to="grade", values_to="enrolled"
    )


def enrollment_by_race(enrollment: DataFrame) -> DataFrame:
    """Sum enrollment by year and ethnic group. Retired and unknown codes share a null label."""
    label = decode_levels("ethnic", CURRENT_ETHNIC_LABELS).alias("ethnic_label")
    return group_sum(enrollment, ["file_year", label], {"enrolled": "enr_total"})


def county_enrollment_index(
    enrollment: DataFrame, min_count: int = LARGE_COUNTY_STUDENTS
) -> DataFrame:
    """Index each county's enrollment to its first year, keeping years above ``min_count``.

    The filter is applied after indexing, so a first year below the threshold is still the baseline.
    """
    counties_df = group_sum(
        enrollment, ["file_year", "county"], {"enrolled": "enr_total"}
    )
    return _with_enrollment_index(counties_df).filter(F.col("enrolled") > min_count)


def compute_county_group_share(enrollment: DataFrame) -> DataFrame:
    """Compute each ethnic group's enrollment and ``share`` by year and county."""
    label = decode_levels("ethnic", CURRENT_ETHNIC_LABELS).alias("ethnic_label")
    groups_df = group_sum(
        enrollment, ["file_year", "county", label], {"enrolled": "enr_total"}
    )
    return share_of_group(
        groups_df, ["file_year", "county"], "enrolled", "share", small_groups=True
    )


def county_share_trend(
    enrollment: DataFrame, ethnic: int = LATINO, name: str = "latino_share"
) -> DataFrame:
    """Return one group's share with the county total and index, for years where it has rows."""
    in_group = F.col("ethnic") == ethnic
    counties_df = enrollment.groupBy("file_year", "county").agg(
        strict_sum("enr_total").alias("enrolled"),
        F.sum(F.when(in_group, F.col("enr_total"))).alias("in_group"),
        F.count_if(in_group).alias("group_rows"),
    )
    return (
        _with_enrollment_index(counties_df)
        .filter("group_rows > 0")
        .withColumn(name, divide("in_group", "enrolled"))
        .drop("in_group", "group_rows")
    )


def _with_enrollment_index(counties_df: DataFrame) -> DataFrame:
    return index_to_first(
        counties_df,
        ["county"],
        "file_year",
        "enrolled",
        "enrollment_index",
        small_groups=True,
    )


def aggregate_enrollment_by_area(enrollment: DataFrame) -> DataFrame:
    """Sum enrollment by year and ethnic code at the school, district, county and state levels."""
    area_codes = {
        "school": F.col("cds_code"),
        "district": extract_district_code(),
        "county": extract_county_code(),
        "state": F.lit(STATE_CODE),
    }
    wide_df = enrollment.withColumns(area_codes)
    long_df = pivot_longer(
        wide_df, *area_codes, names_to="area_level", values_to="area_code"
    )
    return group_sum(
        long_df,
        [*AREA_KEY_COLUMNS, "ethnic"],
        {"enrolled": "enr_total"},
        skip_nulls=True,
    )


def compute_enrollment_with_totals(enrollment: DataFrame) -> DataFrame:
    """Extend :func:`aggregate_enrollment_by_area` with each ethnic code's ``share`` of its area."""
    area_total = F.sum("enrolled").over(Window.partitionBy(*AREA_KEY_COLUMNS))
    return aggregate_enrollment_by_area(enrollment).withColumn(
        "share", F.try_divide("enrolled", area_total)
    )


def compute_grade_cohort_change(enrollment: DataFrame) -> DataFrame:
    """Compare each grade's enrollment with the next grade's exactly one year later, by district."""
    grade_counts = F.array(*[sum_or_zero(grade) for grade in GRADES]).alias("counts")
    districts_df = enrollment.groupBy(extract_district_code(), "file_year").agg(
        grade_counts
    )
    next_year_window = (
        Window.partitionBy("cd_code").orderBy("file_year").rangeBetween(1, 1)
    )
    return (
        districts_df.withColumn("next_counts", F.first("counts").over(next_year_window))
        .filter("next_counts IS NOT NULL")
        .select("*", F.posexplode("counts").alias("grade_no", "enrolled"))
        .filter(F.col("grade_no") < len(GRADES) - 1)
        .withColumn("next_enrolled", F.get("next_counts", F.col("grade_no") + 1))
        .withColumn("retention", F.try_divide("next_enrolled", "enrolled"))
        .drop("counts", "next_counts")
    )


def compute_school_turnover(enrollment: DataFrame) -> DataFrame:
    """Split each county's year-over-year enrollment change by new, closed and continuing schools.

    A school is open in a year if it has students. Two years are only compared when the county has
    an open school in both, so a missing file is not mistaken for every school closing.
    """
    schools_df = group_sum(
        enrollment, ["cds_code", "file_year"], ["enr_total"], skip_nulls=True
    )
    year_over_year_df = (
        schools_df.filter("enr_total > 0")
        .selectExpr(
            "cds_code",
            "stack(2, file_year, enr_total, 0L, file_year + 1, 0L, enr_total)"
            " AS (file_year, now, before)",
        )
        .transform(group_sum, ["cds_code", "file_year"], ["now", "before"])
    )
    return (
        year_over_year_df.groupBy("file_year", extract_county_code())
        .agg(
            F.expr("sum(before) AS enrolled_before"),
            F.expr("sum(now) AS enrolled"),
            F.expr("count_if(before = 0) AS schools_opened"),
            F.expr("count_if(now = 0) AS schools_closed"),
            F.expr("sum(IF(before = 0, now, 0)) AS change_by_opening"),
            F.expr("sum(IF(now = 0, -before, 0)) AS change_by_closing"),
            F.expr(
                "sum(IF(now > 0 AND before > 0, now - before, 0)) AS change_within_schools"
            ),
        )
        .filter("enrolled_before > 0 AND enrolled > 0")
    )


def forecast_enrollment(enrollment: DataFrame) -> DataFrame:
    """Fit a least-squares trend per school and ethnic code and forecast one year past the data.

    Years with a null count are excluded from a series, and negative forecasts are clipped to zero.
    """
    series_keys = ["cds_code", "ethnic"]
    yearly_df = group_sum(
        enrollment, [*series_keys, "file_year"], {"enrolled": "enr_total"}
    )
    trends_df = (
        yearly_df.filter("enrolled IS NOT NULL")
        .groupBy(*series_keys)
        .agg(
            F.count("*").cast("int").alias("years_used"),
            F.coalesce(F.regr_slope("enrolled", "file_year"), F.lit(0.0)).alias(
                "slope"
            ),
            F.avg("file_year").alias("mean_year"),
            F.avg("enrolled").alias("mean_count"),
        )
        .withColumn("forecast_year", enrollment.agg(F.max("file_year") + 1).scalar())
    )
    forecast = F.expr("greatest(mean_count + slope * (forecast_year - mean_year), 0D)")
    return trends_df.select(
        *series_keys,
        "years_used",
        "forecast_year",
        zero_below("slope", FORECAST_TOLERANCE).alias("slope"),
        zero_below(forecast, FORECAST_TOLERANCE).alias("forecast"),
    )
