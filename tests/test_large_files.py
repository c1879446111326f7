"""Tests for files too large for one row or task, and for caller-declared schemas and delimiters.

All test files, including their malformed lines, are synthetic.
"""

import bz2
import gzip
import io
import random
import tracemalloc
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyward import runtime
from tallyward.cli import main
from tallyward.plans.downloads.jobs import (
    DOWNLOAD_LOG,
    loaded_downloads,
    ingest_delivery,
)
from tallyward.plans.downloads.loads import (
    ENROLLMENT_FILES,
    load_files_with_declared_schema,
)
from tallyward.plans.downloads.statewide import load_statewide_files, school_totals
from tallyward.plans.outputs import Outputs
from tallyward.sources import delimited, transfer, web
from tallyward.sources.lines import chunks_to_blocks, list_files, read_line_blocks
from tallyward.sources.store import StoredTable
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    count_rows_per_partition,
    table,
    write_files,
)

HEADER = "CDS_CODE\tSCHOOL\tETHNIC\tENR_TOTAL\n"


@pytest.fixture
def session(spark):
    """Return a session with 16 KB file splits and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def build_enrollment_file(num_schools: int) -> str:
    """Return file contents with two valid lines per school and a malformed line between them."""
    lines = (
        f'{n:05}\t"Peña, {n}"\t5\t{n}\r\n"\n\n{n:05}\t\t7\t1\n'
        for n in range(num_schools)
    )
    return "\N{BYTE ORDER MARK}" + HEADER + "".join(lines)


def local_mirror_options(source_dir) -> dict:
    base_uri = F.lit(f"{Path(source_dir).as_uri()}/")
    return {
        "mirror": lambda url: F.concat(base_uri, F.substring_index(url, "/", -1)),
        "schemes": ["file"],
    }


@pytest.mark.parametrize("broadcast_bytes", [runtime.MAX_BROADCAST_BYTES, 0])
def test_large_file_is_split_across_partitions(
    session, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    path = write_files(
        tmp_path, long="n,x\n" + "".join(f"{n},x\n" for n in range(1, 60_001))
    )
    lines = delimited.split_records(
        delimited.with_layout(read_line_blocks(session, path))
    )
    numbered = lines.filter("int(fields[0]) = line_no AND header = array('n', 'x')")
    assert (
        sum(row_counts := count_rows_per_partition(numbered)) == 60_000
        and max(row_counts) < 15_000
    )
    exchanges = [
        node
        for node in get_physical_plan(lines).split("\n\n")
        if ") Exchange\n" in node
    ]
    assert any("lines#" in node for node in exchanges) == (not broadcast_bytes)


def test_gzip_file_is_repartitioned_after_single_task_read(spark, tmp_path):
    (tmp_path / "long.gz").write_bytes(gzip.compress(b"n\n" + b"1\n" * 30_000))
    lines = delimited.check_lines(
        delimited.with_layout(read_line_blocks(spark, str(tmp_path)))
    )
    assert max(count_rows_per_partition(lines)) < 15_000
    assert_rows_equal(
        lines.agg(F.countDistinct("line_no"), F.max("line_no")), [(30_000, 30_000)]
    )


def test_line_numbers_match_across_whole_file_block_and_chunk_reads(spark, tmp_path):
    rng = random.Random(5)
    tokens = ["\n", "\n", "\r\n", "a,b", "é", '"', " ", "\N{BYTE ORDER MARK}"]
    texts = {f"f{n}": "".join(rng.choices(tokens, k=1 + n % 12)) for n in range(48)}
    source_dir = write_files(tmp_path / "site", **texts)
    requests = table(
        spark, "url string", *[(f"https://x.example/{name}.txt",) for name in texts]
    )
    fetched = web.fetch_documents(
        requests, f"{tmp_path}/s", chunk_bytes=1, **local_mirror_options(source_dir)
    )
    chunks = fetched.selectExpr("url AS file_name", "chunk_no", "string(body) AS body")
    name = F.regexp_extract("file_name", r"(f\d+)(\.txt)?$", 1)
    whole_file_result, *block_results = (
        delimited.split_records(
            delimited.with_layout(files), keep_empty_files=True
        ).select(name, "header", "line_no", "line")
        for files in (
            table(spark, "file_name string, body string", *texts.items()),
            read_line_blocks(spark, source_dir, lines_per_block=1),
            chunks_to_blocks(chunks),
        )
    )
    for lines in block_results:
        assert_rows_equal(lines, whole_file_result.collect())


class SyntheticStreamingResponse(io.RawIOBase):
    """Fake HTTP response that generates ``num_chunks`` 64 KB chunks without buffering them."""

    status, headers = 200, {}

    def __init__(self, num_chunks: int):
        self.pieces = (b"x" * 65_535 + b"\n" for _ in range(num_chunks))

    def read1(self, _: int) -> bytes:
        return next(self.pieces, b"")


def test_streams_3gb_response_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(
        transfer, "urlopen", lambda *_, **__: SyntheticStreamingResponse(3 << 14)
    )
    tracemalloc.start()
    chunks = transfer.fetch_chunks("https://site.example/", 60, web.WEB_SCHEMES)
    received_bytes = sum(len(chunk["body"]) for chunk in chunks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert received_bytes == 3 << 30 and peak_bytes < 8e6


def test_aborted_download_discards_partial_chunks_and_is_refetched(spark, tmp_path):
    body = random.Random(1).randbytes(200_000)
    (tmp_path / "file").write_bytes(body)
    requests = table(spark, "url string", ((tmp_path / "file").as_uri(),))

    def fetch(**overrides):
        options = {"schemes": ["file"], "chunk_bytes": 5000, **overrides}
        return web.fetch_documents(requests, f"{tmp_path}/store", **options)

    aborted = fetch(max_body_bytes=150_000)
    assert_rows_equal(
        aborted.selectExpr("chunk_no", "body", "error_text IS NULL"), [(0, None, False)]
    )
    retried = fetch()
    assert retried.count() > 30
    assert_rows_equal(
        web.assemble_bodies(retried).select("body", "error_text"), [(body, None)]
    )


def test_downloads_larger_than_worker_buffer_are_fully_loaded(spark, tmp_path):
    padded = "".join(f"{n}\t{'x' * 1000}\t5\t1\n" for n in range(1, 10_001))
    assert len(padded) > web._BYTES_PER_BATCH
    rates = "cds,rate\n" + "01,0.5\n" * 100_000
    source_dir = write_files(tmp_path / "site", large=HEADER + padded, rates=rates)
    rows = [
        ("https://x.example/large.txt", "enrollment", 2020),
        ("https://x.example/rates.txt", "career", 2020),
    ]
    requests = table(spark, "url string, dataset string, file_year int", *rows)
    outputs = Outputs(spark, f"{tmp_path}/out")
    ingest_delivery(requests, outputs, "first", **local_mirror_options(source_dir))
    grouped = loaded_downloads(outputs).groupBy(
        "outcome", F.expr("int(cds_code) = line_no")
    )
    assert_rows_equal(grouped.count(), [("loaded", True, 10_000)])
    career = outputs.table("intermediate/career_files").read()
    assert_rows_equal(
        career.agg(F.sum("rate"), F.countDistinct("line#")), [(50_000.0, 100_000)]
    )


def test_statewide_files_load_identically_from_disk_and_url(session, tmp_path, caplog):
    source_dir = write_files(tmp_path / "site", big=build_enrollment_file(2000))
    sources = {
        f"{source_dir}/big.txt": 2019,
        "https://x.example/big.txt": 2020,
        "https://x.example/absent.txt": 2021,
    }
    outputs = Outputs(session, f"{tmp_path}/out")
    lines = load_statewide_files(
        sources, outputs, chunk_bytes=3000, **local_mirror_options(source_dir)
    )
    totals = [
        (f"{n:05}", f"Peña, {n}", 2, 3 * n + 1, 3 * n + 3, n + 1) for n in range(2000)
    ]
    assert_rows_equal(
        school_totals(lines), [(year, *row) for year in (2019, 2020) for row in totals]
    )
    bad_lines = outputs.table(ENROLLMENT_FILES.bad_lines_path).read()
    assert_rows_equal(
        bad_lines.groupBy("line_no").count(), [(3 * n + 2, 2) for n in range(2000)]
    )
    attempts = outputs.table(DOWNLOAD_LOG).read().select("file_year", "fetched")
    assert_rows_equal(attempts, [(2020, True), (2021, False)])
    assert "1 of 2 files could not be fetched" in caplog.text


def test_corrected_statewide_file_replaces_only_its_own_year(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "site", a=build_enrollment_file(3), b=build_enrollment_file(4)
    )
    output_args = ["--output", f"{tmp_path}/out"]
    main(
        [
            "statewide",
            "enrollment",
            f"2019={source_dir}/a.txt",
            f"2020={source_dir}/b.txt",
            *output_args,
        ],
        spark,
    )
    write_files(Path(source_dir), b=build_enrollment_file(1))
    lines = load_statewide_files(
        {f"{source_dir}/b.txt": 2020}, Outputs(spark, output_args[1])
    )
    assert_rows_equal(lines.groupBy("file_year").count(), [(2019, 6), (2020, 2)])


def test_compressed_and_empty_files_load_identically_from_disk_and_url(spark, tmp_path):
    body = build_enrollment_file(300).encode()
    source_dir = tmp_path / "site"
    files = {
        "a.txt.gz": gzip.compress(body),
        "b.txt.bz2": bz2.compress(body),
        "c.txt": b"",
    }
    source_dir.mkdir()
    for name, content in files.items():
        (source_dir / name).write_bytes(content)
    sources = [
        f"{root}/{name}" for name in files for root in (source_dir, "https://x.example")
    ]
    outputs = Outputs(spark, f"{tmp_path}/out")
    year_by_source = dict(zip(sources, range(2016, 2022)))
    lines = load_statewide_files(
        year_by_source, outputs, chunk_bytes=900, **local_mirror_options(source_dir)
    )
    totals = [
        (f"{n:05}", f"Peña, {n}", 2, 3 * n + 1, 3 * n + 3, n + 1) for n in range(300)
    ]
    expected = [(year, *row) for year in range(2016, 2020) for row in totals]
    assert_rows_equal(school_totals(lines), expected)
    rejected = outputs.table(ENROLLMENT_FILES.rejected_path).read().select("file_name")
    assert_rows_equal(
        rejected, [(f"file:{source_dir}/c.txt",), ("https://x.example/c.txt",)]
    )


def test_each_file_is_listed_once_regardless_of_name_or_size(spark, tmp_path):
    names = ["plain", "two words", "100%25", "a+b#c"]
    texts = {f"{name}{len(text)}": text for name in names for text in ("", "x")}
    source_dir = write_files(tmp_path / "in box", _SUCCESS="", **texts)
    listing = list_files(spark, source_dir).collect()
    assert (
        sorted(file.fetched_at is None for file in listing) == [False] * 4 + [True] * 4
    )
    non_empty_listing = list_files(
        spark, write_files(Path(source_dir), **dict.fromkeys(texts, "x"))
    )
    assert_rows_equal(
        non_empty_listing.select("file_name"), [(file.file_name,) for file in listing]
    )


AMBIGUOUS_DELIMITER_CSV = 'Code (county, district, school);Group (a, b);N\n12;"*";7\n 34 ;NA;*\n56;"x;y";1.5\n'


@pytest.mark.parametrize(
    ("declared", "dtypes", "rows"),
    [
        (
            {},
            ["bigint", "string", "double"],
            [(12, None, 7.0, 0), (34, None, None, 0), (56, "x;y", 1.5, 0)],
        ),
        (
            {"schema": {"code": "string", "group": "string", "n": "int"}},
            ["string", "string", "int"],
            [("12", "*", 7, 0), ("34", None, None, 1), ("56", "x;y", None, 1)],
        ),
        (
            {"schema": {"code": None, "group": "date"}},
            ["bigint", "date", "double"],
            [(12, None, 7.0, 1), (34, None, None, 0), (56, None, 1.5, 1)],
        ),
        (
            {"types": {"N": "string", "absent": "int"}},
            ["bigint", "string", "string", "int"],
            [
                (12, None, "7", None, 0),
                (34, None, "*", None, 0),
                (56, "x;y", "1.5", None, 0),
            ],
        ),
    ],
    ids=["separator alone", "whole schema", "part of a schema", "types by name"],
)
def test_declared_options_override_inference(spark, tmp_path, declared, dtypes, rows):
    path = write_files(tmp_path, one=AMBIGUOUS_DELIMITER_CSV)
    loaded = delimited.read_delimited(
        spark, path, ";", unfit_column="unfit", **declared
    )
    assert [dtype for _, dtype in loaded.dtypes] == [*dtypes, "int"]
    assert loaded.columns[: len(declared.get("schema", ()))] == list(
        declared.get("schema", ())
    )
    assert_rows_equal(loaded, rows)


def test_delimiter_is_detected_per_file_when_only_schema_is_declared(spark, tmp_path):
    path = write_files(
        tmp_path / "in", one="a\tb\n007\t1\nshort\n", two="c|d\n008|x\n", none=""
    )
    outputs = Outputs(spark, f"{tmp_path}/out")
    loaded = load_files_with_declared_schema(
        path, "codes", outputs, schema={"code": "string", "n": "int"}
    )
    assert_rows_equal(loaded.drop("file#"), [(1, "007", 1, 0), (1, "008", None, 1)])
    bad_lines = outputs.table("set_aside/codes_lines").read()
    assert_rows_equal(bad_lines.select("line_no", "reason"), [(2, "too few fields")])


@pytest.mark.parametrize("sep", ["^", "\\", "'", "d", "§", "\x01", "tab"])
def test_supports_custom_delimiters(spark, sep):
    delimiter = delimited.SEPARATORS.get(sep, sep)
    body = 'a,b_c\n1,2_\n"x_y"_"z"\n"x"_"z"\n1_2_3\n1_"open'.replace("_", delimiter)
    files = delimited.with_layout(table(spark, "body string", (body,)), sep=sep)
    records = delimited.split_records(files)
    expected = [(["1,2", ""],), ([f"x{delimiter}y", "z"],), (["x", "z"],)]
    assert_rows_equal(records.filter("problem IS NULL").select("fields"), expected)
    assert_rows_equal(delimited.check_lines(files), records.drop("fields").collect())


def test_invalid_delimiter_or_schema_raises_or_warns(spark, tmp_path, caplog):
    path = write_files(tmp_path, one=AMBIGUOUS_DELIMITER_CSV)
    with pytest.raises(ValueError, match="one character"):
        delimited.read_delimited(spark, path, sep='"')
    with pytest.raises(Exception, match="2 columns were declared"):
        delimited.read_delimited(spark, path, "|", {"a": "int", "b": "int"})
    assert delimited.read_delimited(spark, path).count() == 0
    assert "3 lines do not fit" in caplog.text


def test_multi_part_csv_round_trips_quoted_and_multiline_values(
    session, tmp_path, executed_plans
):
    text_expr = r"element_at(array('NA', NULL, '', 'a,\"b'), int(id % 4) + 1)"
    df = session.range(0, 20_000, 1, 4).selectExpr(
        f"{text_expr} AS t", "string(id) AS id"
    )
    edge_cases = table(
        session, "t string, id string", ("t", "id"), ("two\nt,id\nlines", "NA")
    )
    csv_table = StoredTable(session, str(tmp_path), file_format="quoted_csv")
    for source in (df, df.union(edge_cases)):
        stored = csv_table.replace(source)
        assert_rows_equal(stored, source.collect())
        assert max(count_rows_per_partition(stored)) < 5000
    first_part, *other_parts = sorted(Path(csv_table.folders()[0]).glob("*.csv"))
    assert (
        first_part.read_text().startswith('t,id\n"NA",0\nNA,1\n"",2\n"a,""b",3\n')
        and len(other_parts) > 3
    )
    assert "SinglePartition" not in "".join(executed_plans)


@pytest.mark.parametrize("file_format", ["csv", "quoted_csv"])
def test_csv_round_trips_timestamps_and_decimals(spark, tmp_path, file_format):
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 5)
    rows = [
        (timestamp, date(2020, 1, 2), Decimal("0.10"), True),
        (None, None, None, None),
    ]
    df = table(spark, "at timestamp_ntz, on date, n decimal(5,2), is boolean", *rows)
    assert_rows_equal(
        StoredTable(spark, str(tmp_path), file_format=file_format).replace(df), rows
    )
