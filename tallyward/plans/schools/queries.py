"""Entry points for the enrollment, segregation and absence analyses."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.columns import sort_rows
from tallyward.plans.outputs import Outputs
from tallyward.plans.schools import absence, enrollment, segregation, upkeep
from tallyward.plans.settings import COUNTY_DIGITS
from tallyward.runtime import checkpoint
from tallyward.sources.csv import with_file_position
from tallyward.sources.store import DEFAULT_NUM_BUCKETS, bucket_expression
from tallyward.sources.tables import read_table, read_tables


def enrollment_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled enrollment panel, overwriting the partition for each input year."""
    outputs = Outputs(spark, output_dir)
    table = outputs.table("intermediate/enrollment_panel", partition_by=["year_tag"])
    return table.replace_partitions(
        enrollment.enrollment_panel(_load_enrollment(spark, data_dir))
    )


def enrollment_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count validation failures by year and rule, and write invalid rows to a quarantine table."""
    enrollment_df = _load_enrollment(spark, data_dir)
    quarantine_table = Outputs(spark, output_dir).table("set_aside/enrollment_rows")
    return upkeep.summarize_validation(
        enrollment_df, quarantine_table.replace(upkeep.find_invalid_rows(enrollment_df))
    )


def enrollment_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Upsert enrollment into a stored table, one batch per load year, and return its records.

    Each year is split by county into ``buckets`` buckets. A batch rewrites only those it affects.
    """
    outputs = Outputs(spark, output_dir)
    partition_by = [
        "file_year",
        bucket_expression(f"left(cds_code, {COUNTY_DIGITS})", buckets),
    ]
    table = outputs.table("intermediate/current_enrollment", partition_by=partition_by)
    current_df = upkeep.upsert_batches(
        table, upkeep.split_by_load_year(_load_enrollment(spark, data_dir))
    )
    return current_df.select(*upkeep.RECORD_KEY_COLUMNS, "enr_total", "loaded_at")


def publish_named_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one school size table per year, then a cleaned second edition of the latest."""
    dataset_path = f"{Outputs(spark, output_dir).folder}/final/school_sizes"
    return upkeep.publish_school_sizes(_load_enrollment(spark, data_dir), dataset_path)


def enrollment_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statewide enrollment by year and grade."""
    return enrollment.enrollment_by_grade(_load_enrollment(spark, data_dir))


def enrollment_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statewide enrollment by year and ethnic group."""
    return enrollment.enrollment_by_race(_load_enrollment(spark, data_dir))


def enrollment_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment by ethnic code at the school, district, county and state levels."""
    return enrollment.compute_enrollment_with_totals(_load_enrollment(spark, data_dir))


def county_enrollment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each large county's enrollment relative to its first year."""
    return enrollment.county_enrollment_index(_load_enrollment(spark, data_dir))


def county_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ethnic group's share of enrollment by year and county."""
    return enrollment.compute_county_group_share(_load_enrollment(spark, data_dir))


def county_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's Latino share, total enrollment and enrollment index."""
    return enrollment.county_share_trend(_load_enrollment(spark, data_dir))


def grade_cohort_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year retention for each district's grade cohorts."""
    return enrollment.compute_grade_cohort_change(_load_enrollment(spark, data_dir))


def school_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution of school openings and closures to county enrollment change."""
    return enrollment.compute_school_turnover(_load_enrollment(spark, data_dir))


def enrollment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's enrollment per school and ethnic group from its linear trend."""
    return enrollment.forecast_enrollment(_load_enrollment(spark, data_dir))


def school_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ethnic group with more than half of each school's enrollment, by year."""
    return segregation.school_majority(_load_enrollment(spark, data_dir))


def majority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of schools with each majority label, by year."""
    return segregation.majority_distribution(_load_enrollment(spark, data_dir))


def school_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a yearly histogram of the largest ethnic share in each school."""
    return segregation.school_concentration(_load_enrollment(spark, data_dir))


def group_share_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly histograms of each ethnic group's school-level shares, using common bins."""
    return segregation.group_share_distribution(_load_enrollment(spark, data_dir))


def segregation_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Latino-White dissimilarity and Latino isolation indices by district and year."""
    return segregation.compute_segregation_indices(_load_enrollment(spark, data_dir))


def school_composition_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign schools to six clusters by ethnic composition and save the cluster centers."""
    assignments_df, centers_df = segregation.cluster_by_composition(
        _load_enrollment(spark, data_dir)
    )
    Outputs(spark, output_dir).replace("models/school_types", centers_df)
    return assignments_df


def absenteeism_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the panel of school absence counts, overwriting the partition for each input year."""
    outputs = Outputs(spark, output_dir)
    table = outputs.table(
        "intermediate/absenteeism_panel", partition_by=["academic_year"]
    )
    return table.replace_partitions(
        absence.absenteeism_panel(_load_absenteeism(spark, data_dir))
    )


def absenteeism_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronic absence rate by race and year."""
    return absence.absenteeism_by_race(_load_absenteeism(spark, data_dir))


def absenteeism_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronic absence rate by grade band and year, with a date column for plotting."""
    return absence.absenteeism_by_grade(_load_absenteeism(spark, data_dir))


def absenteeism_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronic absence rate of all students by county and year."""
    return absence.absenteeism_by_county(_load_absenteeism(spark, data_dir))


def homeless_absence_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronic absence rate gap for homeless students by county and year."""
    return absence.compute_homeless_absence_gap(_load_absenteeism(spark, data_dir))


def absenteeism_by_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronic absence rate by year and the school's majority ethnic group."""
    tables = read_tables(spark, data_dir, "absenteeism", "enrollment")
    return absence.compute_absenteeism_by_majority(*tables)


def absenteeism_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress school absence on composition, save the models and return actual and fitted rates."""
    tables = read_tables(spark, data_dir, "absenteeism", "enrollment")
    schools_df = checkpoint(absence.join_rates_with_composition(*tables))
    model_table = Outputs(spark, output_dir).table("models/absenteeism_regression")
    return absence.predict_expected_rates(
        schools_df, model_table.replace(absence.fit_absence_models(schools_df))
    )


def school_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return padded and unpadded school keys, flagging collisions and keys not in enrollment."""
    return absence.build_school_key_crosswalk(
        *read_tables(spark, data_dir, "absenteeism", "enrollment")
    )


def school_rates_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export every school's absence rates as sorted CSV and return the rows read back from it."""
    rates_df = sort_rows(
        absence.compute_school_rates(_load_absenteeism(spark, data_dir)),
        *absence.EXPORT_SORT_COLUMNS,
    )
    outputs = Outputs(spark, output_dir)
    export_table = outputs.table(
        "final/school_rates", file_format="csv", single_file=single_file
    )
    return with_file_position(export_table.replace(rates_df), "row_no")


def _load_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrollment")


def _load_absenteeism(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "absenteeism")
