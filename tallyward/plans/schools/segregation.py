"""School ethnic composition and segregation metrics.

Rows are pre-aggregated by school and ethnic code, so downstream window partitions stay small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import decode_position, finite_or_null, strict_sum, sum_or_zero
from tallyward.operators.aggregates import frequency_table, group_max, group_sum
from tallyward.operators.clustering import assign_clusters, fit_centers
from tallyward.operators.distributions import faceted_histogram, histogram
from tallyward.operators.shares import share_of_group, with_group_summary
from tallyward.plans.schools.codes import (
    ETHNIC_LABELS,
    LATINO,
    WHITE,
    extract_district_code,
)
from tallyward.runtime import checkpoint, create_small_dataframe

# A school code can appear under several names. By default, each is treated as a separate school.
NAMED_SCHOOL_KEY_COLUMNS = ("file_year", "cds_code", "school")
SCHOOL_KEY_COLUMNS = ("file_year", "cds_code")
SHARE_COLUMNS = tuple(f"share_{code}" for code in range(len(ETHNIC_LABELS)))
NUM_SCHOOL_CLUSTERS = 6


def compute_group_shares(
    enrollment: DataFrame, school: Sequence[str] = NAMED_SCHOOL_KEY_COLUMNS
) -> DataFrame:
    """Compute each ethnic code's school ``share``; null if any count is null or the total is 0."""
    groups_df = group_sum(enrollment, [*school, "ethnic"], {"enrolled": "enr_total"})
    shares_df = share_of_group(
        groups_df, school, "enrolled", "share", small_groups=True
    )
    return shares_df.withColumn("share", finite_or_null("share"))


def school_majority(
    enrollment: DataFrame,
    threshold: float = 0.5,
    school: Sequence[str] = NAMED_SCHOOL_KEY_COLUMNS,
) -> DataFrame:
    """Label each school with the group whose share exceeds ``threshold``, or "Mixed" if none."""
    majority_code = F.min(F.when(F.col("share") > threshold, F.col("ethnic")))
    label = F.when(majority_code.isNull(), "Mixed").otherwise(
        decode_position(majority_code, ETHNIC_LABELS)
    )
    return (
        compute_group_shares(enrollment, school)
        .groupBy(*school)
        .agg(strict_sum("enrolled").alias("enrolled"), label.alias("majority"))
    )


def majority_distribution(enrollment: DataFrame) -> DataFrame:
    """Return each majority label's school count and share of all schools, by year."""
    frequencies_df = frequency_table(
        school_majority(enrollment), "majority", ["file_year"], small_groups=True
    )
    return frequencies_df.filter("majority IS NOT NULL").withColumnRenamed(
        "count", "schools"
    )


def school_concentration(enrollment: DataFrame, bins: int = 30) -> DataFrame:
    """Build a yearly histogram of the largest group's share in each school."""
    max_shares_df = group_max(
        compute_group_shares(enrollment), NAMED_SCHOOL_KEY_COLUMNS, "share"
    )
    shares_df = checkpoint(max_shares_df.select("file_year", "share"))
    return histogram(shares_df, "share", bins, by=["file_year"]).withColumnRenamed(
        "count", "schools"
    )


def group_share_distribution(enrollment: DataFrame, bins: int = 30) -> DataFrame:
    """Build a yearly histogram of each group's shares across the schools that report it."""
    label = decode_position("ethnic", ETHNIC_LABELS).alias("ethnic_label")
    shares_df = checkpoint(
        compute_group_shares(enrollment).select("file_year", label, "share")
    )
    histogram_df = faceted_histogram(
        shares_df, "share", ["ethnic_label"], bins, by=["file_year"]
    )
    return histogram_df.withColumnRenamed("count", "share_count")


def compute_segregation_indices(enrollment: DataFrame) -> DataFrame:
    """Compute the dissimilarity and isolation indices (0 to 1) by district and year.

    ``dissimilarity`` is the share of Latino or of White students who would have to change schools
    for both groups to have the same distribution. ``latino_isolation`` is the Latino share in the
    school of the average Latino student.
    """
    district_keys = ["file_year", "cd_code"]
    schools_df = checkpoint(
        _count_students_by_school(enrollment, {"l": LATINO, "w": WHITE})
    )
    district_totals = {"latino": F.sum("l"), "white": F.sum("w")}
    numerator_sql = "sum(abs(double(l) * white - double(w) * latino))"
    return (
        with_group_summary(
            schools_df.select("*", extract_district_code()),
            district_keys,
            district_totals,
        )
        .groupBy(*district_keys)
        .agg(
            F.expr("count(*) AS schools"),
            F.expr("sum(l) AS latino"),
            F.expr("sum(w) AS white"),
            F.expr(
                f"try_divide({numerator_sql}, 2D * sum(l) * sum(w)) AS dissimilarity"
            ),
            F.expr(
                "try_divide(sum(double(l) * l / enrolled), sum(l)) AS latino_isolation"
            ),
        )
    )


def compute_school_composition(enrollment: DataFrame) -> DataFrame:
    """Compute yearly total enrollment and ``SHARE_COLUMNS`` for each school with students."""
    schools_df = _count_students_by_school(
        enrollment, {name: code for code, name in enumerate(SHARE_COLUMNS)}
    )
    return schools_df.withColumns(
        {name: F.col(name) / F.col("enrolled") for name in SHARE_COLUMNS}
    )


def _count_students_by_school(
    enrollment: DataFrame, ethnic_codes: Mapping[str, int]
) -> DataFrame:
    group_counts = [
        sum_or_zero(F.when(F.col("ethnic") == code, F.col("enr_total"))).alias(name)
        for name, code in ethnic_codes.items()
    ]
    enrolled_df = enrollment.filter("enr_total > 0")
    return enrolled_df.groupBy(*SCHOOL_KEY_COLUMNS).agg(
        F.sum("enr_total").alias("enrolled"), *group_counts
    )


def cluster_by_composition(
    enrollment: DataFrame, num_clusters: int = NUM_SCHOOL_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Cluster schools across all years by ethnic shares and return the assignments and centers."""
    is_known_code = F.col("ethnic").between(0, len(ETHNIC_LABELS) - 1)
    schools_df = checkpoint(
        compute_school_composition(enrollment.filter(is_known_code))
    )
    centers = fit_centers(schools_df, SHARE_COLUMNS, num_clusters)
    center_rows = [
        (cluster_id, *center) for cluster_id, center in enumerate(centers.tolist())
    ]
    schema = {"cluster_no": "int", **dict.fromkeys(SHARE_COLUMNS, "double")}
    assignments_df = assign_clusters(schools_df, SHARE_COLUMNS, centers).drop(
        *SHARE_COLUMNS
    )
    return assignments_df, create_small_dataframe(
        schools_df.sparkSession, center_rows, schema
    )
