"""Chronic absence rates, pooled across schools.

Only school-level rows are used, because they do not sum to the published district and county rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import (
    academic_year_start,
    concat_key,
    padded_key,
    replace_values,
)
from tallyward.functions.names import ColumnOrName
from tallyward.operators.aggregates import group_concat, group_sum, ratio_of_sums
from tallyward.operators.columns import relocate_columns
from tallyward.operators.regression import fit_ridge, linear_predictor
from tallyward.plans.schools.codes import (
    ALL_STUDENTS,
    CODE_PART_WIDTHS,
    GRADE_CATEGORIES,
    HOMELESS_STUDENTS,
    RACE_CATEGORIES,
    RENAMED_CATEGORIES,
    extract_county_code,
    extract_start_year,
)
from tallyward.plans.schools.segregation import (
    SCHOOL_KEY_COLUMNS,
    SHARE_COLUMNS,
    compute_school_composition,
    school_majority,
)
from tallyward.runtime import checkpoint
from tallyward.sources.tables import require_columns

COUNT_COLUMNS = ("eligible_count", "absent_count")
EXPORT_SORT_COLUMNS = (
    "county_name",
    "school_name",
    "cds_code",
    "academic_year",
    "reporting_category",
)
REGRESSION_PENALTY = 0.001

# When a school record has multiple versions, the one that sorts last by these columns is current.
VERSION_ORDER_COLUMNS = ("loaded_at", "absent_count", "eligible_count")


def select_school_rows(absenteeism: DataFrame) -> DataFrame:
    """Filter to school-level rows and normalise category codes across years."""
    category = replace_values("reporting_category", RENAMED_CATEGORIES)
    return absenteeism.filter("aggregate_level = 'S'").withColumn(
        "reporting_category", category
    )


def absenteeism_panel(
    absenteeism: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Return school-level rows with 14-digit CDS codes, optionally filtered to ``categories``."""
    data_cols = ["county_name", "school_name", "reporting_category", *COUNT_COLUMNS]
    require_columns(
        absenteeism,
        ["academic_year", "aggregate_level", *CODE_PART_WIDTHS, *data_cols],
        "absenteeism",
    )
    if categories is not None:
        # Filter on the raw codes, including legacy ones, to allow predicate pushdown.
        legacy_codes = [
            old for old, new in RENAMED_CATEGORIES.items() if new in categories
        ]
        absenteeism = absenteeism.filter(
            F.col("reporting_category").isin(*categories, *legacy_codes)
        )
    return select_school_rows(absenteeism).select(
        "academic_year", padded_key(CODE_PART_WIDTHS).alias("cds_code"), *data_cols
    )


def compute_pooled_rates(
    df: DataFrame, group_cols: Sequence[ColumnOrName], also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``absent_total``, ``eligible_total`` and ``rate`` per group.

    The rate is a ratio of sums, not a mean of school rates.
    """
    renames = {"absent_count": "absent_total", "eligible_count": "eligible_total"}
    return ratio_of_sums(
        df.withColumnsRenamed(renames), group_cols, *renames.values(), also=also
    )


def aggregate_all_student_counts(
    absenteeism: DataFrame, join_key: ColumnOrName
) -> DataFrame:
    """Pre-aggregate the all-student eligible and absent counts by year and ``join_key``."""
    panel = absenteeism_panel(absenteeism, [ALL_STUDENTS])
    return group_sum(panel, ["academic_year", join_key], COUNT_COLUMNS, skip_nulls=True)


def _filter_by_categories(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return the panel rows for ``categories``, from either raw absence data or a stored panel."""
    if "cds_code" in df.columns:
        return df.filter(F.col("reporting_category").isin(*categories))
    return absenteeism_panel(df, categories)


def absenteeism_by_race(absenteeism: DataFrame) -> DataFrame:
    """Compute absence rates per year and race category."""
    race_panel = _filter_by_categories(absenteeism, RACE_CATEGORIES)
    return compute_pooled_rates(race_panel, ["academic_year", "reporting_category"])


def absenteeism_by_grade(absenteeism: DataFrame) -> DataFrame:
    """Compute absence rates per year and grade band, excluding the band that overlaps others."""
    grade_panel = _filter_by_categories(absenteeism, GRADE_CATEGORIES)
    rates = compute_pooled_rates(grade_panel, ["academic_year", "reporting_category"])
    with_year_start = rates.withColumn(
        "year_start", academic_year_start("academic_year")
    )
    return relocate_columns(with_year_start, "year_start", after="reporting_category")


def absenteeism_by_county(absenteeism: DataFrame) -> DataFrame:
    """Compute the all-student absence rate per year and county name. Names are not normalised."""
    all_student_panel = _filter_by_categories(absenteeism, [ALL_STUDENTS])
    return compute_pooled_rates(all_student_panel, ["academic_year", "county_name"])


def compute_homeless_absence_gap(absenteeism: DataFrame) -> DataFrame:
    """Compare the absence rates of homeless and housed students per year and county.

    Housed counts are all-student counts minus homeless counts, so records are first deduplicated to
    their latest version. Only schools with complete counts for both groups are included, which
    keeps the rates comparable.
    """
    categories = {"everyone": ALL_STUDENTS, "homeless": HOMELESS_STUDENTS}
    latest_version_aggs = [
        F.max(
            F.when(
                F.col("reporting_category") == category,
                F.struct(*VERSION_ORDER_COLUMNS),
            )
        ).alias(name)
        for name, category in categories.items()
    ]
    schools = (
        select_school_rows(
            absenteeism.filter(F.col("reporting_category").isin(*categories.values()))
        )
        .dropna(subset=list(CODE_PART_WIDTHS))
        .groupBy("academic_year", padded_key(CODE_PART_WIDTHS).alias("cds_code"))
        .agg(*latest_version_aggs)
    )
    counts_by_status = schools.selectExpr(
        "academic_year",
        "cds_code",
        "homeless.eligible_count AS homeless_eligible",
        "homeless.absent_count AS homeless_absent",
        "everyone.eligible_count - homeless.eligible_count AS housed_eligible",
        "everyone.absent_count - homeless.absent_count AS housed_absent",
    )
    rate_aggs = [
        F.expr(
            f"try_divide(sum({status}_absent), sum({status}_eligible)) AS {status}_rate"
        )
        for status in ("homeless", "housed")
    ]
    count_aggs = [
        F.count("*").alias("schools"),
        F.sum("homeless_eligible").alias("homeless_eligible"),
    ]
    return (
        counts_by_status.filter("housed_eligible >= 0 AND housed_absent >= 0")
        .groupBy("academic_year", extract_county_code())
        .agg(*count_aggs, *rate_aggs)
        .withColumn("gap", F.col("homeless_rate") - F.col("housed_rate"))
    )


def compute_school_rates(absenteeism: DataFrame) -> DataFrame:
    """Compute the absence ``rate`` per school, year and category."""
    return compute_pooled_rates(
        absenteeism_panel(absenteeism), EXPORT_SORT_COLUMNS
    ).select(*EXPORT_SORT_COLUMNS, "rate")


def compute_absenteeism_by_majority(
    absenteeism: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Compute rates per year and school ethnic majority. Unlabelled schools are "Unmatched"."""
    labels = school_majority(enrollment, school=SCHOOL_KEY_COLUMNS).select(
        "*", extract_start_year("file_year")
    )
    labelled = (
        aggregate_all_student_counts(absenteeism, "cds_code")
        .select("*", extract_start_year("academic_year"))
        .join(labels, ["start_year", "cds_code"], "left")
        .fillna({"majority": "Unmatched"})
    )
    school_count = F.count("cds_code").alias("schools")
    return compute_pooled_rates(
        labelled, ["academic_year", "majority"], also=[school_count]
    )


def join_rates_with_composition(
    absenteeism: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Join absence rates to ethnic shares by year and school, excluding rows with a null count."""
    complete_rows = absenteeism.dropna(subset=list(COUNT_COLUMNS))
    rates = (
        aggregate_all_student_counts(complete_rows, "cds_code")
        .filter("eligible_count > 0")
        .select(
            "academic_year",
            extract_start_year("academic_year"),
            "cds_code",
            F.col("eligible_count").alias("eligible_total"),
            F.try_divide("absent_count", "eligible_count").alias("observed_rate"),
        )
    )
    shares = compute_school_composition(enrollment).select(
        "*", extract_start_year("file_year")
    )
    joined = rates.join(shares, ["start_year", "cds_code"])
    return joined.drop("start_year", "file_year", "enrolled")


def fit_absence_models(
    schools: DataFrame, penalty: float = REGRESSION_PENALTY
) -> DataFrame:
    """Fit a student-weighted ridge regression of absence rate on ethnic shares for each year.

    The result holds each year's fitted ``coefficients``.
    """
    return fit_ridge(
        schools,
        ["academic_year"],
        SHARE_COLUMNS,
        "observed_rate",
        "eligible_total",
        penalty,
    )


def predict_expected_rates(schools: DataFrame, models: DataFrame) -> DataFrame:
    """Return each school's observed rate and the rate predicted from its composition, per year."""
    expected_rate = linear_predictor(F.col("coefficients"), SHARE_COLUMNS).alias(
        "expected_rate"
    )
    return schools.join(models, "academic_year").select(
        "academic_year", "cds_code", "eligible_total", "observed_rate", expected_rate
    )


def build_school_key_crosswalk(
    absenteeism: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Map unpadded to zero-padded school keys, reporting key collisions and enrollment matches.

    Without padding, 1 + 1101 and 11 + 101 produce the same key, so all other jobs use padded keys.
    """
    code_cols = list(CODE_PART_WIDTHS)
    match_cols = ["plain_matches", "padded_matches"]
    schools = checkpoint(
        group_concat(
            select_school_rows(absenteeism),
            code_cols,
            "school_name",
            " | ",
            distinct=True,
        )
        .withColumnRenamed("school_name", "school_names")
        .withColumns(
            {
                "plain_key": concat_key(*code_cols),
                "cds_code": padded_key(CODE_PART_WIDTHS),
            }
        )
    )
    # Keep null keys out of the joins to avoid skew: they never match and would all go to one task.
    keyed_schools = schools.filter("cds_code IS NOT NULL")
    null_key_schools = schools.filter("cds_code IS NULL")
    key_counts = keyed_schools.groupBy("plain_key").agg(
        F.count("*").alias("plain_key_schools")
    )
    enrollment_keys = enrollment.select("cds_code", F.lit(True)).distinct()
    return (
        keyed_schools.join(key_counts, "plain_key")
        .join(enrollment_keys.toDF("plain_key", "plain_matches"), "plain_key", "left")
        .join(enrollment_keys.toDF("cds_code", "padded_matches"), "cds_code", "left")
        .unionByName(null_key_schools, allowMissingColumns=True)
        .fillna(False, match_cols)
        .select(
            *code_cols,
            "plain_key",
            "cds_code",
            "plain_key_schools",
            *match_cols,
            "school_names",
        )
    )
