"""Education release pipeline: three persisted panels and the downstream school analyses."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.reshape import union_tagged
from tallyward.plans.broadband import speeds
from tallyward.plans.outputs import Outputs
from tallyward.plans.reports import counts, pages
from tallyward.plans.schools import absence, enrollment, segregation
from tallyward.plans.stages import ReleaseRun
from tallyward.runtime import run_concurrently
from tallyward.sources.polygons import filter_by_layer
from tallyward.sources.tables import compute_control_totals

INPUTS = (
    "enrollment",
    "absenteeism",
    "report_pages",
    "districts",
    "broadband_coverage",
)


def _homeless_counts_panel(fetches: DataFrame) -> DataFrame:
    return counts.counts_panel(pages.parse_pages(fetches))


def _district_broadband(districts: DataFrame, coverage: DataFrame) -> DataFrame:
    consumer_coverage = filter_by_layer(coverage, speeds.CONSUMER_LAYER)
    return speeds.with_mean_speeds(districts, consumer_coverage).select(
        *speeds.DISTRICT_SPEEDS
    )


def _enrollment_trend(
    trend_fn: Callable[[DataFrame], DataFrame],
) -> tuple[Callable, str]:
    return lambda panel: trend_fn(enrollment.from_panel(panel)), "enrollment_panel"


# Maps each output to its build function, followed by the input tables or panels passed to it.
PANELS = {
    "enrollment_panel": (enrollment.enrollment_panel, "enrollment"),
    "absenteeism_panel": (absence.absenteeism_panel, "absenteeism"),
    "homeless_counts_panel": (_homeless_counts_panel, "report_pages"),
}
ANALYSES = {
    "homeless_group_share": (counts.homeless_group_share, "homeless_counts_panel"),
    "homeless_share_by_year": (counts.homeless_share_by_year, "homeless_counts_panel"),
    "school_majority": (segregation.school_majority, "enrollment"),
    "majority_distribution": (segregation.majority_distribution, "enrollment"),
    "school_concentration": (segregation.school_concentration, "enrollment"),
    "group_share_distribution": (segregation.group_share_distribution, "enrollment"),
    "district_broadband": (_district_broadband, "districts", "broadband_coverage"),
    "enrollment_by_grade": _enrollment_trend(enrollment.enrollment_by_grade),
    "enrollment_by_race": _enrollment_trend(enrollment.enrollment_by_race),
    "county_enrollment_index": _enrollment_trend(enrollment.county_enrollment_index),
    "county_share_trend": _enrollment_trend(enrollment.county_share_trend),
    "absenteeism_by_race": (absence.absenteeism_by_race, "absenteeism_panel"),
    "absenteeism_by_grade": (absence.absenteeism_by_grade, "absenteeism_panel"),
    "absenteeism_by_county": (absence.absenteeism_by_county, "absenteeism_panel"),
}
_PANEL_YEAR_COLUMNS = dict(
    zip(PANELS, (["year_tag"], ["academic_year"], ["school_year"]), strict=True)
)


def output_path(name: str) -> str:
    return f"{'intermediate' if name in PANELS else 'final'}/{name}"


def run_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    fresh: bool = False,
    panels_only: bool = False,
) -> list[str]:
    """Build or resume the release in ``output_dir`` and return the names of the outputs written.

    All inputs are validated before anything is written. A completed output is skipped unless
    ``fresh`` is set or its input files have changed.
    """
    outputs = Outputs(spark, output_dir)
    run = ReleaseRun(outputs, input_dir, INPUTS, {}, fresh)

    def read_source(source: str) -> DataFrame:
        return (
            outputs.table(output_path(source)).read()
            if source in PANELS
            else run.tables[source]
        )

    def build_output(name: str, build_fn: Callable, *sources: str) -> bool:
        def write_output(tag: Any) -> None:
            table = outputs.table(
                output_path(name), partition_by=_PANEL_YEAR_COLUMNS.get(name, ())
            )
            table.replace(build_fn(*map(read_source, sources)), tag)

        inputs = [
            PANELS[source][1] if source in PANELS else source for source in sources
        ]
        return run.complete([output_path(name)], inputs, write_output)

    def run_stage(stage: Mapping[str, tuple]) -> list[str]:
        results = run_concurrently(
            spark, *[partial(build_output, name, *spec) for name, spec in stage.items()]
        )
        return [
            name for name, was_built in zip(stage, results, strict=True) if was_built
        ]

    return run_stage(PANELS) + ([] if panels_only else run_stage(ANALYSES))


def summarize_release(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back a completed release and return each column's row count, null count and sum."""
    outputs = Outputs(spark, output_dir)
    totals = {
        name: compute_control_totals(outputs.table(output_path(name)).read())
        for name in PANELS | ANALYSES
    }
    return union_tagged(totals, "output_name").drop("column_no", "infinite_count")
