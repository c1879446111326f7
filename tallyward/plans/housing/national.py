"""Doubled-up estimation job for microdata extracts covering any number of states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.aggregates import with_total_rows
from tallyward.operators.estimation import (
    moment_rollup_aggregates,
    ratio_estimate,
    total_estimate,
)
from tallyward.operators.joins import require_unique
from tallyward.plans.housing import estimates
from tallyward.plans.outputs import Outputs
from tallyward.plans.settings import DEFAULTS, Settings
from tallyward.sources.tables import SCHEMAS, conform_to_schema, get_schema

STATE_ESTIMATES = "final/doubled_up_by_state"

_COUNTY_KEY = ["statefip", "countyfip"]
_UNUSED_COLUMNS = ("person_id", "serial")


def run_national_job(
    extract: DataFrame,
    gazetteer: DataFrame,
    outputs: Outputs,
    states: Sequence[int] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write doubled-up totals and multipliers by year, state, county and race to CSV.

    ``states`` lists the state codes to report (default: all). Excluded states still count towards
    the sample size. County rows require a gazetteer match on state and county, and a nonzero total.
    State rows include all persons and use the state name as ``county``. Replicate weights are
    optional, but an extract missing a required column fails schema validation.
    """
    required_schema = {
        k: v for k, v in get_schema("persons", ()).items() if k not in _UNUSED_COLUMNS
    }
    persons = conform_to_schema(extract, required_schema, "the extract")
    counties = conform_to_schema(gazetteer, SCHEMAS["counties"], "the gazetteer")

    moments = estimates.county_moments(
        estimates.classified_design(persons, settings), _COUNTY_KEY
    )
    if states is not None:
        moments = moments.filter(F.col("statefip").isin(list(states)))
    keys = ["survey_year", "n", "statefip", "race_comb"]
    rollup = with_total_rows(
        moments, keys, {"countyfip": None}, moment_rollup_aggregates(moments)
    )

    county_names = require_unique(counties, _COUNTY_KEY, "the gazetteer").select(
        *_COUNTY_KEY, estimates.short_county_name()
    )
    state_names = counties.groupBy("statefip").agg(
        F.min("state_name").alias("state_name")
    )
    measures = total_estimate("total") | ratio_estimate("mult")
    result = (
        rollup.withColumns(measures)
        .join(county_names, _COUNTY_KEY, "left")
        .join(state_names, "statefip", "left")
        .transform(estimates.reportable_rows, F.col("state_name"))
        .select("survey_year", *_COUNTY_KEY, "county", "race_comb", *measures)
    )
    return outputs.replace(STATE_ESTIMATES, result, file_format="quoted_csv")
