"""Cross-dataset joins. Each source is aggregated to one row per join key before joining."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import case_when, decode_levels, sum_or_zero
from tallyward.operators.columns import filter_rows
from tallyward.operators.reshape import pivot_longer
from tallyward.plans.broadband.speeds import rounded_download_speed
from tallyward.plans.reports.counts import total_count_across_races
from tallyward.plans.reports.pages import REPORT_KEY_COLUMNS
from tallyward.plans.schools.absence import (
    aggregate_all_student_counts,
    compute_pooled_rates,
)
from tallyward.plans.schools.codes import (
    LATINO,
    extract_district_code,
    extract_start_year,
)
from tallyward.plans.schools.enrollment import aggregate_enrollment_by_area

# The only school year common to the enrollment, absence, homelessness and broadband datasets.
PROFILE_YEAR = "2020-21"

# Minimum mean download speed (Mbit/s) for each tier, ordered fastest first.
SPEED_TIERS = {"100_and_up": 100, "25_to_100": 25, "under_25": -math.inf}

# Maps each count column in the homeless student reports to its ethnic code in the enrollment files.
ETHNIC_CODES = {
    "not_reported": 0,
    "aian": 1,
    "asian": 2,
    "pacific_islander": 3,
    "filipino": 4,
    "latino": 5,
    "african_american": 6,
    "white": 7,
    "two_or_more": 9,
}


def district_equity_profile(
    districts: DataFrame,
    enrollment: DataFrame,
    absenteeism: DataFrame,
    homeless_panel: DataFrame,
    speeds: DataFrame,
    school_year: str = PROFILE_YEAR,
) -> DataFrame:
    """Return one row per district code. A metric is null if its source lacks the district."""
    enrolled = sum_or_zero("enr_total")
    latino = sum_or_zero(F.when(F.col("ethnic") == LATINO, F.col("enr_total")))
    district_enrollment = (
        enrollment.filter(F.col("file_year") == int(school_year[:4]))
        .groupBy(extract_district_code())
        .agg(
            enrolled.alias("enrolled"),
            F.try_divide(latino, enrolled).alias("latino_share"),
        )
    )
    absence_counts = aggregate_all_student_counts(
        absenteeism.filter(F.col("academic_year") == school_year),
        extract_district_code(),
    )
    homeless = filter_rows(
        homeless_panel, agg_level="district", school_year=school_year
    ).select(
        F.col("cds").alias("cd_code"),
        total_count_across_races().alias("homeless_students"),
    )
    profile = districts.select("cd_code").distinct()
    for source in (district_enrollment, absence_counts, homeless, speeds):
        profile = profile.join(source, "cd_code", "left")
    return profile.select(
        "cd_code",
        "enrolled",
        "latino_share",
        F.try_divide("absent_count", "eligible_count").alias("absence_rate"),
        "homeless_students",
        F.try_divide("homeless_students", "enrolled").alias("homeless_rate"),
        "avg_dn",
        "avg_up",
    )


def homeless_student_rate(
    homeless_panel: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Compute homeless students per thousand enrolled by ethnic code, where both counts exist."""
    area_enrollment = (
        aggregate_enrollment_by_area(enrollment)
        .filter("area_level != 'state'")
        .withColumnsRenamed({"area_level": "agg_level", "area_code": "cds"})
        .select("*", extract_start_year("file_year"))
    )
    return (
        pivot_longer(
            homeless_panel, *ETHNIC_CODES, names_to="race", values_to="students"
        )
        .select(
            "*",
            extract_start_year("school_year"),
            decode_levels("race", ETHNIC_CODES).alias("ethnic"),
        )
        .join(area_enrollment, ["agg_level", "cds", "start_year", "ethnic"])
        .select(*REPORT_KEY_COLUMNS, "ethnic", "students", "enrolled")
        .withColumn("per_thousand", F.try_divide(1000 * F.col("students"), "enrolled"))
    )


def absenteeism_by_speed_tier(absenteeism: DataFrame, speeds: DataFrame) -> DataFrame:
    """Compute chronic absence by year and district speed tier ("unknown" if the speed is null)."""
    speed = rounded_download_speed()
    tier = case_when(
        [(speed >= minimum, name) for name, minimum in SPEED_TIERS.items()], "unknown"
    )
    absence_counts = aggregate_all_student_counts(absenteeism, extract_district_code())
    tiered = absence_counts.join(speeds, "cd_code", "left").withColumn(
        "speed_tier", tier
    )
    district_count = F.count("cd_code").alias("district_count")
    return compute_pooled_rates(
        tiered, ["academic_year", "speed_tier"], also=[district_count]
    )
