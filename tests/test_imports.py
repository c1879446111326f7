"""Tests for importing published files into the input tables, using synthetic data."""

import json

from pyspark.sql import functions as F

from tallyward.plans.broadband.speeds import CONSUMER_LAYER, mean_speeds
from tallyward.plans.downloads import imports, jobs
from tallyward.plans.schools.absence import absenteeism_panel
from tallyward.sources.tables import SCHEMAS
from tests.geometry import box
from tests.support import assert_rows_equal, table, write_files


def test_import_person_extract_makes_ids_unique_across_years(spark, tmp_path):
    other_columns = [
        name.upper()
        for name in SCHEMAS["persons"]
        if name not in ("person_id", "survey_year")
    ]
    lines = [",".join(["YEAR", "SAMPLE", *other_columns])]
    lines += [
        ",".join([year, "9", *["1"] * len(other_columns)]) for year in ("2019", "2021")
    ]
    persons = imports.import_person_extract(
        spark, write_files(tmp_path, extract="\n".join(lines))
    )
    assert dict(persons.dtypes) == SCHEMAS["persons"]
    assert_rows_equal(
        persons.select(*map(F.countDistinct, ["person_id", "serial", "survey_year"])),
        [(2, 2, 2)],
    )


def test_import_census_export_maps_columns_by_position(spark, tmp_path):
    export = "Label (Grouping),All,a,b,c,d,e,f,!g.h,i,Note\r\n"
    export += '"Elm County, Marovia","1,000",1,2,3,4,5,6,7,8,x\r\n'
    row = imports.import_census_export(
        spark, write_files(tmp_path, export=export)
    ).first()
    assert (row.area_label, row.total_population, row.white, row.latino) == (
        "Elm County, Marovia",
        "1,000",
        "1",
        "8",
    )


def test_import_gazetteer_maps_columns_by_name(spark, tmp_path):
    text = "STATEFIP,STATE_NAME,COUNTYFIP,COUNTY_NAME\n07,Arden,001,Elm County"
    counties = imports.import_gazetteer(spark, write_files(tmp_path, counties=text))
    assert_rows_equal(counties, [(1, 7, "Arden", "Elm County")])


def test_import_downloads_parses_dataset_and_year_from_filename(spark, tmp_path):
    downloads = imports.import_downloads(
        spark, write_files(tmp_path, census_rates_2021_0100101="a\r\n1")
    )
    assert_rows_equal(
        downloads.select("dataset", "file_year", "body"),
        [("census_rates", 2021, "a\r\n1")],
    )


def test_fetch_downloads_retains_failures_and_replaces_invalid_bytes(spark, tmp_path):
    (tmp_path / "2020").write_bytes(b"name\nPe\xf1a")
    rows = [((tmp_path / str(year)).as_uri(), "career", year) for year in (2020, 2021)]
    requests = table(spark, "url string, dataset string, file_year int", *rows)
    downloads = jobs.fetch_downloads(requests, f"{tmp_path}/store", schemes=["file"])
    expected = [(2020, "name\nPe\N{REPLACEMENT CHARACTER}a"), (2021, None)]
    assert_rows_equal(downloads.select("file_year", "body"), expected)


def test_import_enrollment_warns_about_rejected_lines(spark, tmp_path, caplog):
    input_dir = write_files(
        tmp_path, enrollment_2020="CDS_CODE\tETHNIC\tENR_TOTAL\n007\t5\t12\nshort"
    )
    enrollment = imports.import_enrollment(spark, input_dir)
    assert dict(enrollment.dtypes) == SCHEMAS["enrollment"]
    assert_rows_equal(
        enrollment.select("cds_code", "file_year", "enr_total"), [("007", 2020, 12)]
    )
    assert "1 lines were set aside" in caplog.text


def test_import_enrollment_rejects_empty_download_and_ignores_marker_file(
    spark, tmp_path, caplog
):
    text = "CDS_CODE\tETHNIC\tENR_TOTAL\n007\t5\t12\n"
    input_dir = write_files(
        tmp_path, enrollment_2020=text, enrollment_2021="", READY=""
    )
    assert_rows_equal(
        imports.import_enrollment(spark, input_dir).select("file_year"), [(2020,)]
    )
    assert "1 files were set aside" in caplog.text


def test_builds_absenteeism_panel_from_imported_rows(spark, tmp_path):
    text = (
        "Academic Year|Aggregate Level|County Code|District Code|School Code|County Name"
        "|School Name|Reporting Category|ChronicAbsenteeismEligibleCumula|ChronicAbsenteeismCount\n"
        "2020-21|S|01|00002|0000003|Elm|Elm High|GRK|1,000|*"
    )
    absenteeism = imports.import_absenteeism(
        spark, write_files(tmp_path, absenteeism_2020=text)
    )
    assert_rows_equal(
        absenteeism_panel(absenteeism),
        [("2020-21", "01000020000003", "Elm", "Elm High", "GRKN", 1000, None)],
    )


def test_imported_layers_support_spatial_overlay(spark, tmp_path):
    def make_feature(coordinates, **properties):
        geometry = {"type": "MultiPolygon", "coordinates": coordinates}
        return json.dumps(
            {"type": "Feature", "properties": properties, "geometry": geometry}
        )

    districts_dir = write_files(
        tmp_path / "areas", areas=make_feature(box(0, 0, 4, 1), CDCode="0100001")
    )
    coverage_features = [
        make_feature(box(-1, 0, 1, 1), MaxAdDn=100),
        make_feature(box(1, 0, 4, 1), MaxAdDn=20),
    ]
    layers_dir = write_files(
        tmp_path / "layers", **{CONSUMER_LAYER: "\n".join(coverage_features)}
    )
    coverage = imports.import_coverage(spark, layers_dir)
    assert_rows_equal(coverage.select("layer_name").distinct(), [(CONSUMER_LAYER,)])
    means = mean_speeds(imports.import_districts(spark, districts_dir), coverage)
    assert_rows_equal(means.drop("overlap_area"), [("0100001", 40.0, None)])
