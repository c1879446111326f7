"""Entry points for loading downloaded delimited files."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.columns import drop_columns
from tallyward.plans.downloads import loads, readiness
from tallyward.plans.outputs import Outputs
from tallyward.sources.tables import read_table


def delimited_files_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's delimiter, column count, and valid and malformed line counts."""
    return loads.describe_files(read_table(spark, data_dir, "raw_files"))


def enrollment_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load enrollment files, partitioned by year, and return rows with the first and last grade."""
    downloads = read_table(spark, data_dir, "raw_files")
    stored_df = loads.load_files(
        downloads, loads.ENROLLMENT_FILES, Outputs(spark, output_dir)
    )
    return _with_int_line_numbers(
        drop_columns(stored_df, "district", ("gr_1", "gr_11"), "ungr_sec")
    )


def absenteeism_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load absenteeism files, partitioned by academic year, handling header changes over time."""
    downloads = read_table(spark, data_dir, "raw_files")
    return _with_int_line_numbers(
        loads.load_files(downloads, loads.ABSENTEEISM_FILES, Outputs(spark, output_dir))
    )


def _with_int_line_numbers(df: DataFrame) -> DataFrame:
    """Cast ``line_no`` to int. A file that fits in one row cannot overflow a 32-bit line number."""
    return df.withColumn("line_no", df["line_no"].cast("int"))


def dashboard_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the graduation, career and census-rate files and return their inferred schemas."""
    downloads = read_table(spark, data_dir, "raw_files")
    return loads.load_files_with_inferred_schema(downloads, Outputs(spark, output_dir))


def college_readiness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each student group's graduation and career-readiness rates to its county's rates."""
    return readiness.college_readiness_gaps(read_table(spark, data_dir, "raw_files"))
