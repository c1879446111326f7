"""Streaming jobs for person records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.estimation import (
    moment_rollup_aggregates,
    survey_moments,
    total_estimate,
)
from tallyward.operators.shares import with_group_summary
from tallyward.plans.housing.classification import classify_doubled_up
from tallyward.plans.settings import DEFAULTS, Settings
from tallyward.sources.store import StoredTable
from tallyward.sources.tables import REPLICATE_WEIGHTS
from tallyward.streaming.runner import LiveTable, add_to_sums, start_stream

GROUP = ("survey_year", "race_comb")
STORED_SUM_COLUMNS = ("unknown_count", "sum_z", "sum_zz")


def maintain_doubled_up_totals(
    persons: DataFrame,
    rents: DataFrame,
    folder: str,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> LiveTable:
    """Maintain doubled-up totals per year and race, classifying rows by static area ``rents``.

    The table stores the running sums needed for each estimate. Standard errors depend on the
    year's total sample size, so they are recomputed for every group after each batch.
    """
    table = StoredTable(persons.sparkSession, f"{folder}/table")

    # Stateful streams run without adaptive query execution, so they cannot split a skewed area key
    # when the rents table is too large to broadcast. Aggregate each batch separately instead.
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_doubled_up(batch, settings, rents)
        moments = survey_moments(classified, GROUP, "perwt", "doubledup")
        add_to_sums(table, moments, batch_id, _compute_estimates)

    records = persons.drop(*REPLICATE_WEIGHTS)
    return LiveTable(table, start_stream(records, apply_batch, folder, every))


def _compute_estimates(moments: DataFrame) -> DataFrame:
    group_moments = moments.groupBy(*GROUP).agg(*moment_rollup_aggregates(moments))
    sample_size_agg = {"n": F.sum("sample_size")}
    with_sample_size = with_group_summary(
        group_moments, ["survey_year"], sample_size_agg, small_groups=True
    )
    return with_sample_size.withColumns(total_estimate("total")).drop("n")
