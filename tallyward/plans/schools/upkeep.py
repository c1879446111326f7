"""Validate, upsert and publish the combined enrollment data."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import in_set, row_sum, sum_or_zero
from tallyward.operators.aggregates import group_sum
from tallyward.operators.joins import join_left
from tallyward.operators.reshape import union_by_name, union_tagged
from tallyward.plans.schools.codes import CURRENT_ETHNIC_LABELS
from tallyward.runtime import checkpoint, collect_bounded, run_concurrently
from tallyward.session import new_work_folder
from tallyward.sources.store import StoredTable, get_named_table, publish_table
from tallyward.sources.tables import GRADE_COLUMNS

RECORD_KEY_COLUMNS = ("file_year", "cds_code", "ethnic", "gender")
VERSION_ORDER_COLUMNS = ("loaded_at", "enr_total")
MAX_YEARS = 1000


def _row_validation_rules() -> dict[str, Column]:
    """Return the failure condition for each row-level rule. Conditions never evaluate to null."""
    total_diff = row_sum(GRADE_COLUMNS) - F.col("enr_total")
    return {
        "bad_code": ~F.col("cds_code").rlike(r"\A[0-9]{14}\z").eqNullSafe(True),
        "bad_ethnic": in_set("ethnic", CURRENT_ETHNIC_LABELS, negate=True),
        "missing_count": total_diff.isNull(),
        "wrong_total": (total_diff != 0).eqNullSafe(True),
    }


def find_invalid_rows(enrollment: DataFrame) -> DataFrame:
    """Return each distinct row that fails validation, with its ``copies`` and ``broken_rules``.

    In addition to the row-level rules, ``exact_repeat`` flags duplicates and
    ``conflicting_versions`` flags differing rows with the same record key. ``versions`` is the
    number of distinct rows for that key.
    """
    distinct_df = checkpoint(
        enrollment.groupBy(*enrollment.columns).agg(F.count("*").alias("copies"))
    )
    conflicts_df = (
        distinct_df.groupBy(*RECORD_KEY_COLUMNS)
        .agg(F.count("*").alias("versions"))
        .filter("versions > 1")
    )
    rules = {
        **_row_validation_rules(),
        "exact_repeat": F.col("copies") > 1,
        "conflicting_versions": F.col("versions") > 1,
    }
    failed_rules = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
    return (
        join_left(distinct_df, conflicts_df, RECORD_KEY_COLUMNS)
        .withColumn("versions", F.coalesce("versions", F.lit(1)))
        .filter(F.greatest(*rules.values()))
        .withColumn("broken_rules", failed_rules)
    )


def summarize_validation(enrollment: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count total rows, failures per rule, and excess duplicates and versions, by year."""
    failure_counts = [
        sum_or_zero(
            F.when(F.array_contains("broken_rules", rule), F.col("copies"))
        ).alias(rule)
        for rule in _row_validation_rules()
    ]
    failures_df = invalid_df.groupBy(*RECORD_KEY_COLUMNS).agg(
        *failure_counts,
        F.expr("sum(copies - 1) AS exact_repeats"),
        F.expr("max(versions) - 1 AS conflicting_versions"),
    )
    row_counts_df = enrollment.groupBy("file_year").agg(F.count("*").alias("row_count"))
    count_columns = ["row_count", *failures_df.columns[len(RECORD_KEY_COLUMNS) :]]
    return group_sum(
        union_by_name(row_counts_df, failures_df),
        ["file_year"],
        count_columns,
        skip_nulls=True,
    )


def split_by_load_year(enrollment: DataFrame) -> list[DataFrame]:
    """Split the rows into one batch per calendar year of ``loaded_at``.

    A single pass writes a staging table partitioned by year, so each batch reads only its files.
    """
    spark = enrollment.sparkSession
    staging_table = StoredTable(
        spark, new_work_folder(spark), partition_by=["year(loaded_at)"]
    )
    staging_table.replace(enrollment)
    return [staging_table.read([year]) for year in staging_table.partitions()] or [
        enrollment
    ]


def _collect_years(df: DataFrame, year_column: Column) -> list[int]:
    rows = collect_bounded(df.select(year_column).distinct(), MAX_YEARS, "years")
    return sorted(row[0] for row in rows)


def upsert_batches(table: StoredTable, batches: Iterable[DataFrame]) -> DataFrame:
    """Upsert batches, keeping the latest version per key and breaking ties by largest total.

    Each batch is committed atomically. To recover from an interruption, replay all batches.
    """
    for batch_df in batches:
        table.upsert(batch_df, RECORD_KEY_COLUMNS, VERSION_ORDER_COLUMNS)
    return table.read()


def publish_school_sizes(enrollment: DataFrame, dataset_path: str) -> DataFrame:
    """Publish ``enrollment_<year>`` for every year, revise the latest, and read all tables back.

    The first editions count every row. The latest year's table is then overwritten with a second
    edition that excludes exact duplicates and schools with no students.
    """

    def aggregate_school_sizes(df: DataFrame, edition: int) -> DataFrame:
        return df.groupBy("cds_code").agg(
            F.lit(edition).alias("edition"),
            F.count("*").alias("source_rows"),
            sum_or_zero("enr_total").alias("enrolled"),
        )

    yearly_dfs = {
        f"enrollment_{year}": enrollment.filter(F.col("file_year") == year)
        for year in _collect_years(enrollment, F.col("file_year"))
    }
    if not yearly_dfs:
        return union_tagged({"": aggregate_school_sizes(enrollment, 1)}, "table_name")
    publish_actions = [
        partial(publish_table, aggregate_school_sizes(df, 1), dataset_path, name)
        for name, df in yearly_dfs.items()
    ]
    spark = enrollment.sparkSession
    run_concurrently(spark, *publish_actions)
    *_, latest_name = yearly_dfs
    revised_df = aggregate_school_sizes(yearly_dfs[latest_name].distinct(), 2).filter(
        "enrolled != 0"
    )
    publish_table(revised_df, dataset_path, latest_name)
    published_dfs = {
        name: get_named_table(spark, dataset_path, name).read() for name in yearly_dfs
    }
    return union_tagged(published_dfs, "table_name")
