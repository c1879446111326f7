"""End-to-end CLI tests, from published source files to stored results."""

from pathlib import Path

import pytest

from tallyward.cli import catalog, main
from tallyward.plans.reports.counts import RACE_LABELS
from tallyward.sources.store import StoredTable
from tallyward.streaming.catalog import STREAMS
from tests.support import (
    assert_rows_equal,
    data_dir,
    march_datetime,
    create_input_table,
    write_files,
)


def test_list_prints_every_analysis_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(catalog()) and all(line.endswith(".") for line in lines)


def test_every_analysis_and_stream_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "analyses.md").read_text()
    assert [
        name for name in (*catalog(), *STREAMS) if f"| `{name}` |" not in page
    ] == []


def test_run_prints_result_without_output_dir(spark, capsys):
    main(["run", "enrollment_by_grade", "--data", data_dir("sf0.001")], spark)
    assert "KDGN" in capsys.readouterr().out


def test_estimate_writes_csv_from_summary_files(spark, tmp_path, capsys):
    labels = ",".join(f'"{label}"' for label in RACE_LABELS.values())
    files = {
        "students": f'{labels},"county","cds"\n5,NA,0,0,NA,NA,10,NA,NA,"Elm","01"\n',
        "census": 'a,b,c,d,e,f,g,h,i,j\r\n"Elm County, Arden",9,"3,000",1000,0,0,0,0,0,0\r\n',
        "multipliers": '"YEAR","RACE_COMB","MULT","MULT_se"\n2021,"White",7.5,NA\n',
        "doubled_up": '"RACE_COMB","COUNT","COUNT_se","county"\n"Black",1e+05,2.5,"Elm"\n',
    }
    input_dir = write_files(tmp_path, **files)
    paths = [f"{input_dir}/{name}.txt" for name in files]
    main(
        ["estimate", *paths, "--output", f"{tmp_path}/out", "--state-name", "Arden"],
        spark,
    )
    (csv_file,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert csv_file.read_text().splitlines()[1:] == [
        "Elm,Black,NA,NA,NA,NA,NA,100000,1.0",
        "Elm,White,10,3000,0.75,75.0,1.0,NA,NA",
    ]


def test_stream_processes_new_files_on_each_run(spark, tmp_path):
    command = [
        "stream",
        "fetch_health",
        "--inbox",
        f"{tmp_path}/in",
        "--output",
        f"{tmp_path}/out",
    ]
    for expected_fetches in (1, 2):
        batch_df = create_input_table(
            spark, "report_pages", {"fetched_at": march_datetime(1)}
        )
        batch_df.write.parquet(f"{tmp_path}/in", mode="append")
        main(command, spark)
        assert (
            StoredTable(spark, f"{tmp_path}/out/table").read().first().fetches
            == expected_fetches
        )


def test_stream_with_static_input_requires_data_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="input tables"):
        main(
            [
                "stream",
                "district_broadband",
                "--inbox",
                "in",
                "--output",
                str(tmp_path),
            ],
            spark,
        )


def test_release_reports_result_row_counts(spark, tmp_path, capsys):
    main(["release", "--data", data_dir("sf0.001"), "--output", str(tmp_path)], spark)
    assert "|student_multipliers|21 " in capsys.readouterr().out
    load_stats = StoredTable(spark, f"{tmp_path}/checks/persons_loaded").read().first()
    persons = spark.read.parquet(f"{data_dir('sf0.001')}/persons.parquet")
    assert (load_stats.rows, load_stats.columns.split()) == (
        persons.count(),
        persons.columns,
    )


def test_single_file_option_exports_one_file(spark, tmp_path):
    path_args = ["--data", data_dir("sf0.001"), "--output", str(tmp_path)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    main(
        [
            "run",
            "school_rates_csv_export",
            *path_args,
            "--format",
            "csv",
            "--single-file",
        ],
        session,
    )
    for path in ("final/school_rates", "results/school_rates_csv_export"):
        assert len(StoredTable(spark, f"{tmp_path}/{path}").read().inputFiles()) == 1


def test_crawl_accepts_multiple_years(spark, tmp_path):
    template = f"{tmp_path.as_uri()}/{{cds}}-{{school_year}}.html"
    path_args = ["--data", f"{tmp_path}/data", "--store", f"{tmp_path}/responses"]
    main(
        ["crawl", template, *path_args, "--county-count", "1", "--years", "a", "b"],
        spark,
    )
    pages = spark.read.parquet(f"{tmp_path}/data/report_pages.parquet")
    assert_rows_equal(pages.groupBy("school_year").count(), [("a", 2), ("b", 2)])


def test_download_loads_files_from_request_list(spark, tmp_path, capsys):
    requests_csv = (
        f"url,dataset,file_year\n{tmp_path.as_uri()}/file.txt,enrollment,2020"
    )
    write_files(
        tmp_path, requests=requests_csv, file="CDS_CODE,ETHNIC,ENR_TOTAL\n1,5,10"
    )
    options = [
        "--output",
        f"{tmp_path}/out",
        "--delivery",
        "first",
        "--schemes",
        "file",
    ]
    main(["download", f"{tmp_path}/requests.txt", *options], spark)
    assert "|enrollment|loaded|1|" in capsys.readouterr().out.replace(" ", "")


def test_convert_infers_schema(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", one="Cohort Size|rate\n12|0.5")
    main(
        [
            "convert",
            input_dir,
            "--output",
            f"{tmp_path}/out",
            "--header-style",
            "compact",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().asDict() == {
        "CohortSize": 12,
        "rate": 0.5,
    }
