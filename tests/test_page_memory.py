"""Python memory per task must not grow with the page count, and no cell may be lost.

The report pages in these tests are synthetic.
"""

import tracemalloc

import pytest
from pyspark.sql import functions as F

from tallyward.plans.reports.counts import compute_dwelling_mix_by_race
from tallyward.plans.reports.pages import parse_pages, extract_report_cells
from tallyward.sources.html import extract_html_tables
from tests.support import (
    assert_rows_equal,
    march_datetime,
    create_input_table,
    build_report_page,
    table,
)

PERCENTAGES = (50.5, 25.25, 12.5, 8.25, 3.5)
LABELS = [f"Group {number}" for number in range(10)]
FEW_PAGES, MANY_PAGES = 900, 3600


def create_school_reports(spark, count: int):
    """Create one page per school ID from 1 to ``count``, using the ID as each group's size."""

    def build_page_row(school_id: int) -> dict:
        values = ["9,000", str(school_id), *[f"{percent}%" for percent in PERCENTAGES]]
        html = build_report_page("Elm", [[label, *values] for label in LABELS])
        return {"page_id": school_id, "cds": f"{school_id:014}", "html": html}

    defaults = {
        "agg_level": "school",
        "school_year": "2020-21",
        "fetched_at": march_datetime(1),
    }
    page_rows = map(build_page_row, range(1, count + 1))
    return create_input_table(
        spark, "report_pages", *page_rows, http_status=200, **defaults
    )


def collect_with_python_peak(spark, query) -> tuple[list, int]:
    """Return the rows of ``query()`` and its Arrow tasks' summed peak bytes, excluding input."""
    df_class = type(spark.range(0))
    peak_bytes = spark.sparkContext.accumulator(0)
    map_in_arrow = df_class.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run_traced(batches):
            input_batches = list(batches)
            # Warm up first so that module imports are excluded from the measurement.
            list(func(batch.slice(0, 1) for batch in input_batches))
            tracemalloc.start()
            try:
                yield from func(iter(input_batches))
                peak_bytes.add(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, run_traced, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
        return query().collect(), peak_bytes.value


def test_cell_extraction_memory_does_not_grow_with_page_count(spark):
    def measure_peak(count):
        pages = create_school_reports(spark, count)
        cell_counts, peak_bytes = collect_with_python_peak(
            spark, lambda: extract_report_cells(pages).groupBy("page_id").count()
        )
        assert_rows_equal(
            cell_counts,
            [(school_id, len(LABELS) * 8 + 1) for school_id in range(1, count + 1)],
        )
        return peak_bytes

    assert 0 < measure_peak(MANY_PAGES) < 1.5 * measure_peak(FEW_PAGES)


def test_dwelling_mix_memory_does_not_grow_with_page_count(spark):
    def measure_peak(count):
        pages = create_school_reports(spark, count)
        dwelling_mix, peak_bytes = collect_with_python_peak(
            spark, lambda: compute_dwelling_mix_by_race(parse_pages(pages))
        )
        expected = [
            (
                "school",
                "2020-21",
                label,
                number,
                count,
                count * (count + 1) // 2,
                percent,
            )
            for label in LABELS
            for number, percent in enumerate(PERCENTAGES, start=1)
        ]
        assert_rows_equal(dwelling_mix, expected)
        return peak_bytes

    assert 0 < measure_peak(MANY_PAGES) < 1.5 * measure_peak(FEW_PAGES)


def test_arrow_batch_size_is_bounded_for_large_pages(spark, monkeypatch):
    # Use a new session to avoid inheriting a batch size limit from other tests.
    pages = create_school_reports(spark.newSession(), FEW_PAGES).repartition(3)
    large_pages = pages.withColumn(
        "html", F.concat(F.repeat(F.lit(" "), 80_000), "html")
    )
    received_rows, oversized_batches = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    map_in_arrow = type(pages).mapInArrow

    def track_batches(batches):
        for batch in batches:
            received_rows.add(len(batch))
            oversized_batches.add(int(batch.nbytes > 9 << 20))
            yield batch

    def tracked_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: func(track_batches(batches)), schema)

    monkeypatch.setattr(type(pages), "mapInArrow", tracked_map_in_arrow)
    total_students = FEW_PAGES * (FEW_PAGES + 1) // 2
    expected = [
        ("school", "2020-21", label, number, FEW_PAGES, total_students, percent)
        for label in LABELS
        for number, percent in enumerate(PERCENTAGES, start=1)
    ]
    assert_rows_equal(
        compute_dwelling_mix_by_race(parse_pages(large_pages)).collect(), expected
    )
    assert (received_rows.value, oversized_batches.value) == (FEW_PAGES, 0)


def test_custom_batch_limit_is_preserved_and_does_not_truncate_pages(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "1k")
    texts = {page_id: str(page_id) * 5_000 for page_id in range(4)}
    rows = [
        (page_id, f"<table id=t><td>{text}</table>") for page_id, text in texts.items()
    ]
    pages = table(session, "id int, html string", *rows).coalesce(1)
    expected = [(page_id, [[text]]) for page_id, text in texts.items()]
    assert_rows_equal(extract_html_tables(pages, "html", {"t": "t"}), expected)
    assert session.conf.get(config_key, None) == "1k"


def test_table_extraction_preserves_row_alignment_with_large_and_null_pages(spark):
    lengths = [
        600_000,
        5,
        None,
        0,
        100_000,
        100_000,
        None,
        100_000,
        7,
        600_000,
        None,
        3,
    ]
    rows, expected = [], []
    for page_id, length in enumerate(lengths):
        text = None if length is None else f"{page_id}{'é' * length}"
        html = text and f"<table id=t><td>{text}</table>"
        name = f"page {page_id}" if page_id % 3 else None
        marks = [page_id] * (page_id % 4)
        rows.append((page_id, name, html, marks))
        expected.append((page_id, name, marks, text and [[text]]))
    pages = table(spark, "id int, name string, html string, marks array<int>", *rows)
    assert_rows_equal(
        extract_html_tables(pages.coalesce(1), "html", {"t": "t"}), expected
    )
