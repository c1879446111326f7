"""Test streaming queries with restarts between batches and failures during batch commits."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyward.plans.housing.classification import rent_lookup
from tallyward.plans.statements import render_statement
from tallyward.sources.store import StoredTable
from tallyward.sources.tables import read_table
from tallyward.streaming import broadband, housing, reports, runner, schools
from tallyward.streaming.runner import read_file_stream
from tests.geometry import as_geom, box
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    march_datetime,
    create_input_table,
    build_report_page,
)


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Return a function that feeds batches to a streaming query, restarting it for each batch.

    Two failures are injected before the last batch succeeds. The first occurs just before a table
    commit, which risks data loss. The second occurs just after, before Spark has checkpointed the
    batch, so the batch is replayed against a table that already contains it.
    """
    original_commit = StoredTable._commit

    def make_failing_commit(max_commits: int):
        results = []

        def commit_and_crash(table, *args):
            if len(results) < max_commits:
                results.append(original_commit(table, *args))
            if len(results) < max_commits:
                return results[-1]
            raise OSError("lost the connection")

        return commit_and_crash

    def run(start_query, table_name, batch_dfs, *static_dfs, crash_after_commits=1):
        def process_available():
            stream_df = read_file_stream(spark, f"{tmp_path}/in", table_name)
            return start_query(stream_df, *static_dfs, str(tmp_path)).result()

        for i, batch_df in enumerate(batch_dfs):
            if i:
                process_available()
            batch_df.write.parquet(f"{tmp_path}/in", mode="append")
        for max_commits in (0, crash_after_commits):
            monkeypatch.setattr(
                StoredTable, "_commit", make_failing_commit(max_commits)
            )
            with pytest.raises(StreamingQueryException, match="lost the connection"):
                process_available()
        monkeypatch.setattr(StoredTable, "_commit", original_commit)
        return process_available()

    return run


def test_append_to_log_is_idempotent_and_compacts_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    log = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2, 2, 3):
        runner.append_to_log(log, spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(log.read(), [(0,), (1,), (2,), (3,)])
    assert len(log.folders()) == 2


def test_late_and_failed_pages_do_not_overwrite_latest_report(
    spark, run_roughly, tmp_path
):
    def make_page_row(page_id, cds, fetch_day, count, status=200):
        html = build_report_page("Elm", [["White", "9", count]])
        return {
            "page_id": page_id,
            "cds": cds,
            "fetched_at": march_datetime(fetch_day),
            "http_status": status,
            "html": html,
        }

    batches = [
        [
            make_page_row(5, "01", 2, "10"),
            make_page_row(6, "02", 2, "20"),
            make_page_row(1, "03", 2, "0", status=500),
        ],
        [
            make_page_row(7, "01", 1, "11"),
            make_page_row(8, "01", 3, "12", status=404),
            make_page_row(9, "02", 2, "*"),
        ],
    ]
    batch_dfs = [
        create_input_table(
            spark, "report_pages", *rows, agg_level="county", school_year="2022-23"
        )
        for rows in batches
    ]
    counts_df = run_roughly(reports.maintain_report_counts, "report_pages", batch_dfs)
    assert_rows_equal(
        counts_df.select("cds", "page_id", "white"), [("01", 5, 10), ("02", 9, None)]
    )
    assert_rows_equal(
        StoredTable(spark, f"{tmp_path}/set_aside").read().select("page_id"),
        [(1,), (8,)],
    )


def test_late_fetches_count_in_their_event_time_window(spark, run_roughly):
    batches = [
        [
            {"fetched_at": march_datetime(28, 6), "http_status": 200, "html": "é"},
            {"fetched_at": march_datetime(12, 2)},
        ],
        [{"fetched_at": march_datetime(12, 5), "http_status": 404, "html": "gone"}],
    ]
    batch_dfs = [
        create_input_table(spark, "report_pages", *rows, agg_level="state")
        for rows in batches
    ]
    assert_rows_equal(
        run_roughly(reports.maintain_fetch_health, "report_pages", batch_dfs),
        [
            (march_datetime(12), "state", 2, 1, 1, 4, 1.0),
            (march_datetime(28, 6), "state", 1, 0, 0, 2, 0.0),
        ],
    )


def test_redelivered_enrollment_rows_are_deduplicated(spark, run_roughly):
    valid_row = {"enr_total": 10, "loaded_at": march_datetime(1)}
    null_row = {"loaded_at": march_datetime(1)}
    batches = [
        [valid_row, valid_row, null_row],
        [null_row, valid_row, {**valid_row, "loaded_at": march_datetime(2)}],
    ]
    batch_dfs = [
        create_input_table(spark, "enrollment", *rows, cds_code="0712", file_year=2020)
        for rows in batches
    ]
    assert_rows_equal(
        run_roughly(schools.maintain_enrollment_totals, "enrollment", batch_dfs),
        [(2020, "07", None, 3, 1, 20)],
    )


@pytest.mark.parametrize("crash_after_commits", [1, 2])
def test_corrected_absence_record_replaces_earlier_version(
    spark, run_roughly, monkeypatch, crash_after_commits
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", crash_after_commits)

    def make_absence_row(school_code, load_day, absent, eligible, category="GRKN"):
        counts = {"absent_count": absent, "eligible_count": eligible}
        return {
            "school_code": school_code,
            "loaded_at": march_datetime(load_day),
            "reporting_category": category,
            **counts,
        }

    batches = [
        [
            make_absence_row(1, 1, 50, 100, "GRK"),
            make_absence_row(2, 5, 2, 20),
            make_absence_row(3, 1, None, 30),
            make_absence_row(None, 1, 9, 9),
        ],
        [
            make_absence_row(1, 2, None, 10),
            make_absence_row(2, 4, 99, 99),
            make_absence_row(3, 1, 0, 5),
            make_absence_row(4, 1, 6, 5),
        ],
    ]
    defaults = {
        "academic_year": "2020-21",
        "aggregate_level": "S",
        "county_code": 1,
        "district_code": 2,
    }
    batch_dfs = [
        create_input_table(spark, "absenteeism", *rows, **defaults) for rows in batches
    ]
    rates_df = run_roughly(
        schools.maintain_absence_rates,
        "absenteeism",
        batch_dfs,
        crash_after_commits=crash_after_commits,
    )
    assert_rows_equal(rates_df, [("2020-21", 1, 2, "GRKN", 4, 8, 40, 0.2)])


def test_standard_errors_of_unchanged_groups_update_as_sample_grows(spark, run_roughly):
    input_dir = data_dir("sf0.001")
    persons_df = read_table(spark, input_dir, "persons")
    batch_dfs = [persons_df.filter("hispan = 0"), persons_df.filter("hispan != 0")]
    totals_df = run_roughly(
        housing.maintain_doubled_up_totals,
        "persons",
        batch_dfs,
        rent_lookup(persons_df),
    ).drop(*housing.STORED_SUM_COLUMNS)
    estimates_sql = render_statement("doubled_up_estimates")
    statewide_sql = f"SELECT {', '.join(totals_df.columns)} FROM ({estimates_sql}) WHERE countyfip IS NULL"
    assert_matches_sql(totals_df, statewide_sql, input_dir)


def test_speeds_are_weighted_by_area_across_batches(spark, run_roughly):
    district_rows = [
        {"cd_code": str(min_x), "geom": as_geom(box(min_x, 0, min_x + 10, 10))}
        for min_x in range(0, 50_000, 1000)
    ]
    districts_df = create_input_table(spark, "districts", *district_rows, srid=3857)
    batches = [
        [{"max_ad_dn": 100.0, "max_ad_up": None, "geom": as_geom(box(0, 0, 5, 10))}],
        [{"geom": as_geom(box(4, 0, 6, 10))}, {"geom": as_geom(box(10, 0, 20, 10))}],
    ]
    defaults = {
        "layer_name": "Fixed_Consumer_Deployment",
        "srid": 3857,
        "max_ad_dn": 10.0,
        "max_ad_up": 1.0,
    }
    batch_dfs = [
        create_input_table(spark, "broadband_coverage", *rows, **defaults)
        for rows in batches
    ]
    means_df = run_roughly(
        broadband.maintain_district_speeds,
        "broadband_coverage",
        batch_dfs,
        districts_df,
    )
    assert_rows_equal(
        means_df.select("pair_count", "overlap_area", "avg_dn", "avg_up"),
        [(3, 70.0, 5200 / 70, None)],
    )


def test_single_county_batch_rewrites_only_its_rates_bucket(spark, tmp_path):
    defaults = {
        "academic_year": "2020-21",
        "aggregate_level": "S",
        "reporting_category": "TA",
    }
    defaults |= {
        "district_code": 1,
        "absent_count": 1,
        "eligible_count": 4,
        "loaded_at": march_datetime(1),
    }
    bucket_dirs = []
    for school_code, counties in enumerate([range(1, 59), [7]]):
        rows = [
            {"county_code": county, "school_code": school_code} for county in counties
        ]
        create_input_table(spark, "absenteeism", *rows, **defaults).write.parquet(
            f"{tmp_path}/in", "append"
        )
        stream_df = read_file_stream(spark, f"{tmp_path}/in", "absenteeism")
        query = schools.maintain_absence_rates(stream_df, str(tmp_path))
        assert query.result().groupBy().sum("schools").first()[0] == 58 + school_code
        bucket_dirs.append(set(query.table.folders()))
    assert len(bucket_dirs[0]) == 8 and len(bucket_dirs[0] - bucket_dirs[1]) == 1
