"""Row-level reconciliation checks that help analysts find unmatched records across sources.

Unlike the profiles, these joins keep individual rows. A large district or a missing or placeholder
code can heavily skew the join keys, so both joins split their hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import case_when, sum_or_zero
from tallyward.operators.joins import join_full, join_left
from tallyward.plans.schools.absence import absenteeism_panel
from tallyward.plans.schools.codes import (
    ALL_STUDENTS,
    extract_district_code,
    extract_start_year,
)
from tallyward.runtime import checkpoint


def _enrollment_by_school(enrollment: DataFrame) -> DataFrame:
    """Aggregate enrollment by year and school, checkpointed because a skew join reads it twice."""
    return checkpoint(
        enrollment.groupBy("file_year", "cds_code").agg(
            F.max("school").alias("school"), sum_or_zero("enr_total").alias("enrolled")
        )
    )


def district_school_roster(districts: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Left join mapped districts to their schools, returning one row per school and year.

    A district with no schools appears once with null school columns. It would be blank on any map
    of the school results.
    """
    district_names = districts.groupBy("cd_code").agg(
        F.max("district_name").alias("district_name")
    )
    schools = _enrollment_by_school(enrollment).select(extract_district_code(), "*")
    return join_left(district_names, schools, ["cd_code"], split_hot_keys=True)


def absence_enrollment_match(
    absenteeism: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Full outer join all-student absence rows to enrollment on school and ``start_year``.

    ``found_in`` is "both", "absence" or "enrollment". Analyses that need both sources silently
    drop the unmatched rows, including all rows whose code is missing or incorrectly split.
    """
    absence = absenteeism_panel(absenteeism, [ALL_STUDENTS]).select(
        extract_start_year("academic_year"),
        "cds_code",
        "academic_year",
        "eligible_count",
    )
    schools = _enrollment_by_school(enrollment).select(
        extract_start_year("file_year"), "cds_code", "enrolled"
    )
    unmatched_cases = [
        (F.isnull("enrolled"), "absence"),
        (F.isnull("academic_year"), "enrollment"),
    ]
    return (
        join_full(absence, schools, ["start_year", "cds_code"], split_hot_keys=True)
        .withColumn("found_in", case_when(unmatched_cases, "both"))
        .drop("academic_year")
    )
