"""Registry of named streams that can be started on a folder of incoming files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans.housing.classification import rent_lookup
from tallyward.sources.tables import read_table
from tallyward.streaming import broadband, housing, reports, schools
from tallyward.streaming.runner import FILES_PER_BATCH, LiveTable, read_file_stream


@dataclass(frozen=True)
class StreamDefinition:
    """A stream's source table, the function maintaining its result, and any static input."""

    table: str
    maintain: Callable[..., LiveTable]
    fixed_input: Callable[[SparkSession, str], DataFrame] | None = None

    def start(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        data_dir: str | None = None,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> LiveTable:
        """Stream Parquet files from ``input_dir``, storing results and checkpoints in ``folder``."""
        if self.fixed_input and data_dir is None:
            raise ValueError("this stream also needs the folder of the input tables")
        static_inputs = [self.fixed_input(spark, data_dir)] if self.fixed_input else []
        stream = read_file_stream(spark, input_dir, self.table, files_per_batch)
        return self.maintain(stream, *static_inputs, folder, every)


def _load_area_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rent_lookup(read_table(spark, data_dir, "persons"))


def _load_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "districts")


STREAMS = {
    "report_counts": StreamDefinition("report_pages", reports.maintain_report_counts),
    "fetch_health": StreamDefinition("report_pages", reports.maintain_fetch_health),
    "enrollment_totals": StreamDefinition(
        "enrollment", schools.maintain_enrollment_totals
    ),
    "absenteeism_rates": StreamDefinition(
        "absenteeism", schools.maintain_absence_rates
    ),
    "doubled_up_totals": StreamDefinition(
        "persons", housing.maintain_doubled_up_totals, _load_area_rents
    ),
    "district_broadband": StreamDefinition(
        "broadband_coverage", broadband.maintain_district_speeds, _load_districts
    ),
}
