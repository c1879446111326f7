"""Tests for the outputs and quarantined records of the report, school, download and broadband jobs."""

import math
import re
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyward.operators.spatial import with_area
from tallyward.plans.broadband import queries as broadband
from tallyward.plans.broadband.service import speed_access, underserved_regions
from tallyward.plans.downloads import loads
from tallyward.plans.downloads.jobs import loaded_downloads, ingest_delivery
from tallyward.plans.equity import release as education
from tallyward.plans.outputs import Outputs
from tallyward.plans.schools import absence, enrollment, segregation, upkeep
from tallyward.plans.schools import queries as schools
from tallyward.plans.statements import render_statement
from tallyward.sources.store import StoredTable
from tallyward.sources.tables import GRADE_COLUMNS, read_table
from tests.geometry import as_geom, box
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    march_datetime,
    create_input_table,
    get_physical_plan,
    run_sql,
    compute_sql_column_totals,
    table,
    write_files,
)


def read_stored_table(spark, output_dir, name):
    return StoredTable(spark, f"{output_dir}/{name}").read()


def test_majority_requires_more_than_half_of_known_total(spark):
    schools_by_name = {
        "just over": [(5, 30), (5, 21), (7, 50)],
        "halves": [(5, 50), (7, 50)],
        "retired code": [(8, 9)],
        "unlisted code": [(12, 9)],
        "no code": [(None, 9), (5, 1)],
        "gap": [(5, 90), (7, None)],
        "closed": [(5, 0)],
    }
    rows = [
        {"school": name, "ethnic": code, "enr_total": count}
        for name, groups in schools_by_name.items()
        for code, count in groups
    ]
    labels = dict(
        segregation.school_majority(create_input_table(spark, "enrollment", *rows))
        .select("school", "majority")
        .collect()
    )
    assert labels == {
        **dict.fromkeys(schools_by_name, "Mixed"),
        "just over": "Latino",
        "retired code": "None",
        "unlisted code": None,
    }


def test_size_threshold_is_applied_after_computing_index(spark):
    enrollment_by_year = {2017: 10_000, 2018: 10_001, 2019: 9_000}
    snapshots = {
        year: table(spark, "county string, enr_total bigint", ("Elm", total))
        for year, total in enrollment_by_year.items()
    }
    assert_rows_equal(
        enrollment.county_enrollment_index(enrollment.union_snapshots(snapshots)),
        [(2018, "Elm", 10_001, 1.0001)],
    )


def test_turnover_decomposes_change_for_consecutive_years_only(spark):
    enrollment_by_school = {
        "01-stays": {2017: 50, 2018: 45, 2020: 9},
        "01-closes": {2017: 20, 2018: 0},
        "01-opens": {2017: None, 2018: 30},
    }
    rows = [
        {"cds_code": code, "file_year": year, "enr_total": total}
        for code, totals_by_year in enrollment_by_school.items()
        for year, total in totals_by_year.items()
    ]
    assert_rows_equal(
        enrollment.compute_school_turnover(
            create_input_table(spark, "enrollment", *rows)
        ),
        [(2018, "01", 70, 75, 1, 1, 30, -20, -5)],
    )


def test_absence_gap_uses_latest_records_of_schools_with_both_categories(spark):
    records = [
        (1, "TA", 1, 99, 999),
        (1, "TA", 2, 15, 110),
        (1, "SH", 1, 5, 10),
        (1, "SH", 1, 5, 10),
        (2, "TA", 1, 50, 100),
        (2, "SH", 1, None, None),
    ]
    columns = (
        "school_code",
        "reporting_category",
        "loaded_at",
        "absent_count",
        "eligible_count",
    )
    rows = [
        {**dict(zip(columns, record)), "loaded_at": march_datetime(record[2])}
        for record in records
    ]
    defaults = {
        "academic_year": "2020-21",
        "aggregate_level": "S",
        "county_code": 1,
        "district_code": 2,
    }
    gaps = absence.compute_homeless_absence_gap(
        create_input_table(spark, "absenteeism", *rows, **defaults)
    )
    assert_rows_equal(gaps, [("2020-21", "01", 1, 10, 0.5, 0.1, 0.4)])


def test_invalid_rows_list_violated_rules(spark):
    valid_row = {
        "cds_code": "1" * 14,
        "file_year": 2020,
        "ethnic": 5,
        **dict.fromkeys(GRADE_COLUMNS, 1),
        "enr_total": 15,
    }
    rows = [
        {"gender": "sound"},
        *[{"gender": "repeated"}] * 2,
        {"gender": "corrected"},
        {"gender": "corrected", "enr_total": 16},
        {"gender": "broken", "cds_code": "1", "ethnic": 8, "kdgn": None},
    ]
    assert_rows_equal(
        upkeep.find_invalid_rows(
            create_input_table(spark, "enrollment", *rows, **valid_row)
        ).select("gender", "broken_rules"),
        [
            ("repeated", ["exact_repeat"]),
            ("corrected", ["conflicting_versions"]),
            ("corrected", ["wrong_total", "conflicting_versions"]),
            ("broken", ["bad_code", "bad_ethnic", "missing_count"]),
        ],
    )


def test_reloading_a_year_overwrites_only_that_year(spark, tmp_path):
    def load_and_count_by_year(input_dir):
        panel = schools.enrollment_panel(spark, input_dir, f"{tmp_path}/output")
        return dict(panel.groupBy("year_tag").count().collect())

    create_input_table(spark, "enrollment", {"file_year": 2019}).write.parquet(
        f"{tmp_path}/enrollment.parquet"
    )
    assert {
        **load_and_count_by_year(data_dir("sf0.001")),
        "2019": 1,
    } == load_and_count_by_year(str(tmp_path))


def test_single_county_upsert_rewrites_few_files(spark, tmp_path):
    before = schools.enrollment_upsert(spark, data_dir("sf0.01"), f"{tmp_path}/output")
    updates = read_table(spark, data_dir("sf0.01"), "enrollment").where(
        "cds_code LIKE '23%'"
    )
    updates.withColumn("loaded_at", F.lit(march_datetime(30))).write.parquet(
        f"{tmp_path}/enrollment.parquet"
    )
    after = schools.enrollment_upsert(spark, str(tmp_path), f"{tmp_path}/output")
    rewritten = set(before.inputFiles()) - set(after.inputFiles())
    assert (
        after.count() == before.count()
        and 0 < len(rewritten) < len(before.inputFiles()) / 3
    )


def test_education_release_resumes_and_outputs_match_sql(
    spark, rough_dir, tmp_path, executed_plans
):
    run = partial(education.run_release, spark, rough_dir, str(tmp_path))
    assert run(panels_only=True) == list(education.PANELS)
    executed_plans.clear()
    assert run() == list(education.ANALYSES) and run() == []
    assert not re.search("(absenteeism|report_pages).parquet", "".join(executed_plans))
    totals = education.summarize_release(spark, str(tmp_path)).collect()
    for name in education.PANELS | education.ANALYSES:
        df = read_stored_table(spark, tmp_path, education.output_path(name))
        assert_matches_sql(df, render_statement(name), rough_dir, tolerance=1e-7)
        expected = [
            (row[0], *row[2:4], row[5])
            for row in compute_sql_column_totals(render_statement(name), rough_dir)
        ]
        assert_rows_equal(
            [row[1:] for row in totals if row.output_name == name], expected, 1e-7
        )


def test_absence_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(schools.absenteeism_by_grade(spark, data_dir("sf0.001")))
    assert "EqualTo(aggregate_level,S)" in plan and "In(reporting_category" in plan
    assert "school_code" not in plan


def test_absenteeism_panel_raises_on_missing_required_column(spark):
    with pytest.raises(ValueError, match="eligible_count"):
        absence.absenteeism_panel(
            read_table(spark, data_dir("sf0.001"), "absenteeism").drop("eligible_count")
        )


def test_load_quarantines_rejected_files_and_malformed_lines(spark, tmp_path):
    bodies = [
        "ENR_TOTAL|GR_5|CDS_CODE|ETHNIC\nshort\n1,200|7| 007 |*",
        "CDS_CODE,GENDER\n1,F",
        None,
    ]
    rows = [{"file_id": file_id, "body": body} for file_id, body in enumerate(bodies)]
    downloads = create_input_table(
        spark, "raw_files", *rows, dataset="enrollment", file_year=2020
    )
    loaded = loads.load_files(
        downloads, loads.ENROLLMENT_FILES, Outputs(spark, str(tmp_path))
    )
    assert_rows_equal(
        loaded.select("line_no", "cds_code", "ethnic", "gr_5", "kdgn", "enr_total"),
        [(2, "007", None, 7, None, 1200)],
    )
    assert_rows_equal(
        read_stored_table(spark, tmp_path, "set_aside/enrollment_lines").drop(
            "file_name"
        ),
        [(0, 1, "too few fields", "short")],
    )
    assert_rows_equal(
        read_stored_table(spark, tmp_path, "set_aside/enrollment_files").drop(
            "file_name"
        ),
        [
            (1, "lacks the columns ETHNIC, ENR_TOTAL"),
            (2, "lacks the columns CDS_CODE, ETHNIC, ENR_TOTAL"),
        ],
    )


@pytest.mark.parametrize("layout", [loads.ENROLLMENT_FILES, loads.ABSENTEEISM_FILES])
def test_incremental_loads_are_idempotent_and_match_full_load(spark, rough_dir, layout):
    downloads = read_table(spark, rough_dir, "raw_files")
    full, incremental = Outputs(spark), Outputs(spark)
    loads.load_files(downloads, layout, full)
    for batch_filter in ("file_id % 2 = 0", "file_id % 2 != 0", "file_id % 3 = 0"):
        loads.load_files(downloads.where(batch_filter), layout, incremental)
    for path in (layout.table_path, layout.rejected_path, layout.bad_lines_path):
        assert_rows_equal(
            incremental.table(path).read(), full.table(path).read().collect()
        )


def test_corrected_download_replaces_only_its_own_rows(spark, tmp_path):
    header = "CDS_CODE,ETHNIC,ENR_TOTAL"
    source_dir = write_files(
        tmp_path / "site",
        a=f"{header}\nshort\n1,5,10",
        b=f"{header}\n2,5,20",
        c="x",
        d=header,
    )
    outputs = Outputs(spark, f"{tmp_path}/output")

    def ingest(names):
        rows = [
            (f"file://{source_dir}/{name}.txt", "enrollment", 2020) for name in names
        ]
        requests = table(spark, "url string, dataset string, file_year int", *rows)
        ingest_delivery(requests, outputs, names, schemes=["file"])
        return loaded_downloads(outputs).selectExpr(
            "substr(url, -5, 1)", "outcome", "enr_total"
        )

    unchanged = [("b", "loaded", 20), ("d", "empty", None), ("e", "failed", None)]
    assert_rows_equal(
        ingest("abcde"), [("a", "loaded", 10), ("c", "rejected", None), *unchanged]
    )
    write_files(tmp_path / "site", a=f"{header}\n1,5,11", c=f"{header}\n3,5,30")
    assert_rows_equal(
        ingest("ac"), [("a", "loaded", 11), ("c", "loaded", 30), *unchanged]
    )
    assert outputs.table(loads.ENROLLMENT_FILES.bad_lines_path).read().isEmpty()


def test_schema_inference_preserves_large_integers_and_metadata_column_names(
    spark, tmp_path, caplog
):
    values = [1234567890123456789, -(2**63), 2**63, int("9" * 39)]
    body = "line_no,file_id,wide,vast\n" + ",".join(map(str, values))
    files = [
        {"dataset": "career", "body": body},
        {"dataset": "graduation", "body": "a,b,c,d,e"},
    ]
    with pytest.raises(ValueError, match="columns in graduation"):
        loads.load_files_with_inferred_schema(
            create_input_table(spark, "raw_files", *files),
            Outputs(spark, str(tmp_path)),
            max_columns=4,
        )
    career = read_stored_table(spark, tmp_path, "intermediate/career_files").drop(
        "file#", "line#"
    )
    assert career.columns == ["line_no", "file_id", "wide", "vast"]
    assert_rows_equal(career, [(*values[:2], Decimal(values[2]), str(values[3]))])
    assert "vast of career" in caplog.text
    assert read_stored_table(spark, tmp_path, loads.DETECTED_COLUMNS).count() == 9


def test_dashboard_tables_are_stored_with_inferred_types(spark, tmp_path):
    downloads = create_input_table(
        spark,
        "raw_files",
        {
            "file_id": 4,
            "dataset": "career",
            "body": "cds,2021 rate,n\n01,0.5,3\n02,*,-4",
        },
    )
    loads.load_files_with_inferred_schema(downloads, Outputs(spark, str(tmp_path)))
    career = read_stored_table(spark, tmp_path, "intermediate/career_files")
    assert career.columns == ["file#", "line#", "cds", "X2021.rate", "n"]
    assert_rows_equal(career, [(4, 1, "01", 0.5, 3), (4, 2, "02", None, -4)])


def test_slower_offer_does_not_reduce_high_speed_coverage(spark):
    offers = [
        (100.0, box(0, 0, 4, 10)),
        (25.0, box(0, 0, 7, 10)),
        (math.nan, box(0, 0, 10, 10)),
    ]
    rows = [{"max_ad_dn": speed, "geom": as_geom(shape)} for speed, shape in offers]
    district = {"cd_code": "d", "geom": as_geom(box(0, 0, 10, 10))}
    access = speed_access(
        create_input_table(spark, "districts", district, srid=3857),
        create_input_table(spark, "broadband_coverage", *rows, srid=3857),
    )
    assert_rows_equal(
        access.select("min_speed", "covered_share"),
        [(25, 0.7), (100, 0.4), (1000, 0.0)],
    )


def test_served_district_does_not_connect_underserved_regions(spark):
    adjacent_rows = [
        {"cd_code": code, "geom": as_geom(box(x, 0, x + 1, 1))}
        for x, code in enumerate("cabxde")
    ]
    districts = create_input_table(
        spark, "districts", *adjacent_rows, {"cd_code": "no shape"}, srid=3857
    )
    speeds = [
        ("c", 1.0, 99.9994),
        ("a", 0.0, None),
        ("x", 1.0, 99.9996),
        ("e", 1.0, None),
    ]
    regions = underserved_regions(
        districts,
        table(spark, "cd_code string, overlap_area double, avg_dn double", *speeds),
    )
    assert_rows_equal(
        regions,
        [
            *[(code, "a", 3) for code in "abc"],
            ("d", "d", 1),
            ("no shape", "no shape", 1),
        ],
    )


def test_broadband_job_writes_geometries_and_quarantines_invalid_features(
    spark, rough_dir, tmp_path
):
    broadband.district_broadband(spark, rough_dir, str(tmp_path))
    assert {"geom", "srid", "avg_dn", "avg_up"} <= set(
        read_stored_table(spark, tmp_path, "final/district_broadband").columns
    )
    _, invalid_features = run_sql(
        """SELECT feature_id,
                  if(len(flatten(flatten(geom))) > 0, 'unknown_crs', 'no_shape') AS reason
           FROM broadband_coverage WHERE layer_name = 'Fixed_Consumer_Deployment'
           AND (reason = 'no_shape' OR coalesce(srid, 0) NOT IN (3857, 4326))""",
        rough_dir,
    )
    assert_rows_equal(
        read_stored_table(spark, tmp_path, "set_aside/coverage_features").select(
            "feature_id", "reason"
        ),
        invalid_features,
    )


@pytest.mark.parametrize(
    "query",
    [
        broadband.overlay_pieces,
        broadband.district_covered_area,
        broadband.provider_footprints,
    ],
)
def test_output_geometries_match_area_column(spark, tmp_path, query):
    query(spark, data_dir("sf0.001"), str(tmp_path))
    areas = (
        with_area(
            read_stored_table(spark, tmp_path, f"final/{query.__name__}"), "drawn"
        )
        .select("area", "drawn")
        .toPandas()
    )
    assert len(areas) and areas["drawn"].to_numpy() == pytest.approx(
        areas["area"].to_numpy(), abs=1e-4
    )
