"""Tests for CSV, delimited text, HTML parsing, downloads, polygon files and imports.

The malformed files and pages in these tests are synthetic.
"""

import csv
import json
import math
import random
import time
from html.parser import HTMLParser
from pathlib import Path
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyward.functions.shapes import SHAPE_TYPE
from tallyward.plans.reports.pages import TABLE_IDS
from tallyward.sources import delimited, polygons, transfer, web
from tallyward.sources.csv import read_csv_table, read_quoted_csv, write_quoted_csv
from tallyward.sources.html import (
    extract_html_tables,
    parse_tables,
    explode_table_cells,
)
from tallyward.sources.lines import read_line_blocks, read_text_files
from tallyward.sources.store import StoredTable
from tallyward.sources.tables import SCHEMAS, profile_table, read_table
from tests.geometry import as_geom, box, from_geom, with_hole
from tests.rough_tables import EDGE_CASE_NAMES
from tests.support import assert_rows_equal, data_dir, table, write_files


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [*EDGE_CASE_NAMES, None, "007", '"', '""', "\r", "ends in \\", "Inf"]
    numbers = [math.inf, -math.inf, None, 0.1 + 0.2, 1e-300, -0.0]
    rows = [
        (text, numbers[index % 6], 2**63 - 1 - index)
        for index, text in enumerate(texts)
    ]
    stored = StoredTable(spark, str(tmp_path), file_format="csv").replace(
        table(spark, "t string, x double, n bigint", *rows)
    )
    assert_rows_equal(stored, rows, tolerance=0)


@pytest.mark.parametrize("file_format", ["csv", "quoted_csv"])
def test_csv_round_trip_preserves_random_text(spark, tmp_path, file_format):
    rng = random.Random(12)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "N",
        "é",
        "\0",
        "\x1a",
        "\N{BYTE ORDER MARK}",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "ab")
        for _ in range(3000)
    ]
    stored = StoredTable(spark, str(tmp_path), file_format=file_format)
    assert_rows_equal(stored.replace(table(spark, "a string, b string", *rows)), rows)


def test_csv_output_uses_na_and_inf_for_statistical_tools(spark, tmp_path):
    export = StoredTable(spark, str(tmp_path), file_format="csv", single_file=True)
    export.replace(
        table(
            spark,
            "code string, x double",
            ("01", math.inf),
            (None, -math.inf),
            ("", None),
        )
    )
    (file,) = Path(export.folders()[0]).glob("*.csv")
    assert file.read_text() == 'code,x\n01,Inf\nNA,-Inf\n"",NA\n'


def test_quoted_csv_overwrites_atomically_and_distinguishes_na_from_null(
    spark, tmp_path
):
    path = tmp_path / "out.csv"
    schema = {"t": "string", "x": "double"}
    for rows in ([], [("NA", math.inf), (None, None), ("", -math.inf), ('a"b', 0.5)]):
        write_quoted_csv(table(spark, "t string, x double", *rows), str(path))
        assert_rows_equal(read_quoted_csv(spark, [str(path)], schema), rows)
    assert path.read_text() == '"t","x"\n"NA",Inf\nNA,NA\n"",-Inf\n"a""b",0.5\n'
    with pytest.raises(Exception, match="broken"):
        write_quoted_csv(
            spark.range(1).selectExpr("string(raise_error('broken'))"), str(path)
        )
    assert list(tmp_path.iterdir()) == [path] and path.read_text().endswith("0.5\n")


def test_schema_columns_are_resolved_by_name(spark, tmp_path):
    path = write_files(tmp_path, one='EXTRA,B,A\r\nx,"1,5",01\r\n\r\ny,NA,NA\r\n')
    assert_rows_equal(
        read_csv_table(spark, path, {"a": "int", "b": "string"}),
        [(1, "1,5"), (None, None)],
    )
    assert read_csv_table(spark, path).first().A == "01"
    with pytest.raises(ValueError, match=r"lacks the required columns \['c'\]"):
        read_csv_table(spark, path, {"a": "int", "c": "int"})


@pytest.mark.parametrize(
    "second", ["a\n3\n", "b,a\n3,4\n", "a,b\n3,x\n"], ids=["lacks", "reordered", "text"]
)
def test_load_fails_if_any_file_is_invalid(spark, tmp_path, second):
    path = write_files(tmp_path, first="a,b\n" + "1,2\n" * 9, second=second)
    with pytest.raises(Exception, match="second.txt"):
        read_csv_table(spark, path, {"a": "int", "b": "int"}).collect()


def test_read_table_casts_to_schema_and_rejects_missing_columns(spark, tmp_path):
    raw_df = table(
        spark,
        "county_name string, state_name string, statefip bigint, countyfip int, x int",
        ("a", "b", 7, 1, 0),
    )
    raw_df.write.parquet(f"{tmp_path}/counties.parquet")
    raw_df.write.parquet(f"{tmp_path}/districts.parquet")
    assert (
        dict(read_table(spark, str(tmp_path), "counties").dtypes) == SCHEMAS["counties"]
    )
    with pytest.raises(ValueError, match="districts lacks"):
        read_table(spark, str(tmp_path), "districts")


def test_profiles_populated_and_empty_tables(spark):
    df = table(
        spark,
        "id bigint, name string, gap int",
        (2**63 - 1, "a", None),
        (-4, None, None),
    )
    assert_rows_equal(
        profile_table(df),
        [
            ("id", 1, 2, 0, -4, 2**63 - 1),
            ("name", 2, 2, 1, None, None),
            ("gap", 3, 2, 2, None, None),
        ],
    )
    assert_rows_equal(
        profile_table(df.select("id").limit(0)), [("id", 1, 0, 0, None, None)]
    )


@pytest.mark.parametrize("lines_per_block", [1, 2, 5, 1000])
def test_split_records_parses_fields_and_flags_malformed_lines(spark, lines_per_block):
    body = '\ufeff\na;b\r\n"x;""y""";\n\n1;2;3\n1\n1;"open;\nin"side;"a"b'
    files = delimited.with_layout(table(spark, "body string", (body,)), lines_per_block)
    lines = delimited.split_records(files)
    assert_rows_equal(
        lines.select("separator", "header", "line_no", "fields", "problem"),
        [
            ("semicolon", ["a", "b"], 1, ['x;"y"', ""], None),
            ("semicolon", ["a", "b"], 2, ["1", "2", "3"], "too many fields"),
            ("semicolon", ["a", "b"], 3, ["1"], "too few fields"),
            ("semicolon", ["a", "b"], 4, ["1", "open;"], "unclosed quote"),
            ("semicolon", ["a", "b"], 5, ['in"side', "ab"], None),
        ],
    )


def test_split_records_matches_stdlib_csv_reader_on_random_input(spark):
    rng = random.Random(11)
    tokens = [
        *delimited.SEPARATORS.values(),
        ",",
        '"',
        '"',
        '""',
        "a",
        " ",
        "\\",
        "$1",
        "\n",
        "\r\n",
    ]
    bodies = ["".join(rng.choices(tokens, k=40)) for _ in range(1500)]
    expected = []
    for file_id, body in enumerate(bodies):
        header, *lines = filter(None, body.replace("\r\n", "\n").split("\n"))
        delimiter = max(delimited.SEPARATORS.values(), key=header.count)
        for line_no, line in enumerate(lines, start=1):
            (fields,) = csv.reader([line], delimiter=delimiter)
            has_unclosed_quote = (
                len(list(csv.reader([line, "next"], delimiter=delimiter))) == 1
            )
            expected.append((file_id, line_no, fields, has_unclosed_quote))
    files = delimited.with_layout(
        table(spark, "id int, body string", *enumerate(bodies))
    )
    unclosed_quote_col = F.expr("problem <=> 'unclosed quote'")
    records = delimited.split_records(files)
    assert_rows_equal(
        records.select("id", "line_no", "fields", unclosed_quote_col), expected
    )
    assert_rows_equal(delimited.check_lines(files), records.drop("fields").collect())


def test_long_quoted_field_is_not_truncated(spark):
    files = table(spark, "body string", ('a,b\n1,"' + 'x,""' * 100_000 + '"',))
    record = delimited.split_records(delimited.with_layout(files)).first()
    assert record.fields[1] == 'x,"' * 100_000


def test_block_read_matches_whole_file_read(spark, tmp_path):
    long_body = "\N{BYTE ORDER MARK}\r\na;b\r\n" + "".join(
        f"{n};x\ry\r\n\n" for n in range(3000)
    )
    path = write_files(tmp_path, long=long_body, header="a,b", blank="\n\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    block_df, whole_file_df = (
        delimited.split_records(
            delimited.with_layout(reader(session, path)), keep_empty_files=True
        )
        for reader in (read_line_blocks, read_text_files)
    )
    assert_rows_equal(block_df.select(*whole_file_df.columns), whole_file_df.collect())


def test_read_delimited_unions_mixed_dialects_and_infers_types(spark, tmp_path):
    path = write_files(
        tmp_path,
        one="code\tn\trate\n01\t5\t*\n",
        two="code|rate|n|N\n2|0.5|NA|x\nshort\n",
    )
    combined = delimited.read_delimited(spark, path)
    assert combined.dtypes == [
        ("code", "string"),
        ("n", "bigint"),
        ("rate", "double"),
        ("N.1", "string"),
    ]
    assert_rows_equal(combined, [("01", 5, None, None), ("2", None, 0.5, "x")])


@pytest.mark.parametrize(
    ("page", "rows"),
    [
        ("<TABLE class=x ID = t><TR><TD>a</TD></TR></TABLE>", [["a"]]),
        (
            "<table id='t'><tr><th>a<td>b<tr><td>c</table><td>outside",
            [["a", "b"], ["c"]],
        ),
        (
            "<table id=t><td>no row<tbody><tr></tr><tr><td>cut off",
            [["no row"], [], ["cut off"]],
        ),
        (
            "<table id=t><tr><td>a<table><tr><td>b</td></tr></table>c</td><td>d</td></tr></table>",
            [["abc", "d"]],
        ),
        (
            "<table><tr><td><table id=t><tr><td>in</td></tr></table></td><td>out</td></tr></table>",
            [["in"]],
        ),
        (
            "<table id=t><td><table><td>a</td> <td>b</td></table><td>c > d</td>",
            [["a b", "c > d"]],
        ),
        (
            "<table id=t><tr><td>first</table><table id=t><tr><td>second</table>",
            [["first"]],
        ),
        (
            "<!-- <table id=t><td>x --><script>'<table id=t><td>y'</script><table id=t><td>z",
            [["z"]],
        ),
        (
            "<table id=t><td>a<!-- </td><td> -->b<SCRIPT>c</SCRIPT ></td>stray<td></td></table>",
            [["ab", ""]],
        ),
        (
            '<table id=t><td><a title="1 > <td>0">&nbsp;1 < 2 &amp;lt; &Ouml;&#x27;\n</a></td>',
            [["1 < 2 &lt; Ö'"]],
        ),
        (
            "<table id=t><caption>title</caption><tr><td a=it's>x</td></tr></table>",
            [["x"]],
        ),
        ('<table data-id="t" title=" id=t" id="T"><td>x</table><div id=t></div>', None),
    ],
)
def test_parses_html_table(page, rows):
    assert parse_tables(page, ["t"]).get("t") == rows


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<a b="', "<a b='\"", "<!--", "<script ", "<td>", "<b>x", "&"]
)
def test_malformed_html_is_parsed_in_linear_time(junk):
    page = "<table id=t><tr><td>" + junk * 300_000
    start = time.process_time()
    parse_tables(page, ["t"])
    assert time.process_time() - start < 1.5


class ReferenceTableParser(HTMLParser):
    """Reference parser for well-formed tables, built on the standard library's HTMLParser."""

    def __init__(self):
        super().__init__()
        self.tables = {}
        self.open_tables = []
        self.in_cell = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.open_tables.append([])
            self.tables.setdefault(dict(attrs).get("id"), self.open_tables[-1])
        elif tag == "tr":
            self.open_tables[-1].append([])
        elif tag in ("td", "th"):
            self.open_tables[-1][-1].append("")
        self.in_cell = tag in ("td", "th") or (self.in_cell and tag != "table")

    def handle_endtag(self, tag):
        self.in_cell = self.in_cell and tag not in ("td", "th")
        if tag == "table":
            self.open_tables.pop()

    def handle_data(self, data):
        if self.in_cell:
            self.open_tables[-1][-1][-1] += data


def test_parse_tables_matches_stdlib_parser_on_sample_pages():
    pages = pq.read_table(f"{data_dir('sf0.01')}/report_pages.parquet")
    for page in pages["html"].drop_null().to_pylist():
        reference_parser = ReferenceTableParser()
        reference_parser.feed(page)
        assert parse_tables(page, list(TABLE_IDS.values())) == {
            table_id: [[cell.strip() for cell in row] for row in rows]
            for table_id, rows in reference_parser.tables.items()
            if table_id in TABLE_IDS.values()
        }


def test_cells_beyond_header_width_have_null_header(spark):
    pages = table(
        spark,
        "id int, html string",
        (1, "<table id=t><th>h<tr><td>a<td>"),
        (2, None),
        (3, "<p>"),
    )
    assert_rows_equal(
        explode_table_cells(extract_html_tables(pages, "html", {"t": "t"}), "t"),
        [(1, 1, 1, "h", "a"), (1, 1, 2, None, "")],
    )


def test_request_grid_expands_url_template(spark):
    grid = web.build_request_grid(
        table(spark, "cds int", (1,)),
        "https://site.example/{cds}?y={year}&z",
        year=["a", "b"],
    )
    assert_rows_equal(
        grid.select("url"),
        [("https://site.example/1?y=a&z",), ("https://site.example/1?y=b&z",)],
    )


def test_resumed_crawl_fetches_only_missing_documents(spark, tmp_path):
    site_dir = Path(write_files(tmp_path / "site", a="first\r\né", empty=""))
    urls = {
        name: (site_dir / f"{name}.txt").as_uri()
        for name in ("a", "b", "empty", "never")
    }
    requests = table(
        spark, "url string", *[(url,) for url in [*urls.values(), urls["a"]]]
    )

    def crawl():
        responses = web.fetch_documents(
            requests, f"{tmp_path}/store", connections=2, wave_size=2, schemes=["file"]
        )
        return [
            (row.url, row.body, bool(row.error_text)) for row in responses.collect()
        ]

    unchanged_rows = [
        (urls["a"], "first\r\né".encode(), False),
        (urls["empty"], b"", False),
        (urls["never"], None, True),
    ]
    assert_rows_equal(crawl(), [*unchanged_rows, (urls["b"], None, True)])
    write_files(site_dir, a="changed", b="late")
    assert_rows_equal(crawl(), [*unchanged_rows, (urls["b"], b"late", False)])


def test_wave_size_determines_crawl_batch_count(spark):
    batches = web._split_into_waves(
        spark.range(2500).selectExpr("string(id) AS url"), wave_size=10
    )
    assert len(batches) == 250


def test_fetch_fails_on_size_limit_or_timeout():
    url = Path(__file__).as_uri()
    (oversized,) = transfer.fetch_chunks(url, 9, ["file"], max_body_bytes=10)
    (timed_out,) = transfer.fetch_chunks(url, 0, ["file"])
    assert (
        "10 bytes" in oversized["error_text"] and "0 seconds" in timed_out["error_text"]
    )


def test_file_scheme_is_rejected_unless_allowed():
    (response,) = transfer.fetch_chunks(Path(__file__).as_uri(), 1, web.WEB_SCHEMES)
    assert "schemes" in response["error_text"]


@pytest.mark.parametrize(
    ("failure", "status"),
    [(TimeoutError("timed out"), None), (HTTPError("", 503, "busy", None, None), 503)],
)
def test_failed_request_returns_error_row(monkeypatch, failure, status):
    def failing_urlopen(*_, **__):
        raise failure

    monkeypatch.setattr(transfer, "urlopen", failing_urlopen)
    (response,) = transfer.fetch_chunks("https://site.example/", 1, web.WEB_SCHEMES)
    assert (
        response["error_text"]
        and response.get("http_status") == status
        and "body" not in response
    )


@pytest.mark.parametrize("file_format", ["geojson", "wkt", "parquet"])
def test_polygon_layer_round_trip_is_lossless(spark, tmp_path, file_format):
    shell = box(-152.1234567890123, 1e-7, 1.7e7, 0.1 + 0.2)
    multipolygon = with_hole(shell, box(1, 0.1, 2, 0.2)) + box(0, 5, 1, 6)
    rows = [
        ("kept", 'A, "B"', math.nan, 4326, as_geom(multipolygon)),
        ("kept", None, None, None, None),
        ("kept", "", 1.5, 3857, []),
        ("kept", "", 2.5, 3857, [[]]),
        ("other", "x", 0.0, 3857, as_geom(multipolygon)),
    ]
    layer = table(
        spark,
        f"layer_name string, name string, speed double, srid int, geom {SHAPE_TYPE}",
        *rows,
    )
    polygons.write_polygon_layer(layer, f"{tmp_path}/layer", file_format)
    loaded = polygons.read_polygon_layer(
        spark, f"{tmp_path}/layer", file_format, dict(layer.dtypes[:3]), "kept"
    )
    assert_rows_equal(
        loaded, layer.filter("layer_name = 'kept'").collect(), tolerance=0
    )


def test_describe_shapes_uses_source_crs(spark):
    geom_with_hole = as_geom(with_hole(box(0, 1, 8, 9), box(2, 2, 3, 3)))
    layer = table(
        spark,
        f"srid int, geom {SHAPE_TYPE}",
        (4326, geom_with_hole),
        (None, geom_with_hole),
        (3857, []),
    )
    assert_rows_equal(
        polygons.describe_shapes(layer),
        [
            (4326, "ok", 1, 2, 10, 0.0, 1.0, 8.0, 9.0),
            (None, "unknown_crs", 1, 2, 10, 0.0, 1.0, 8.0, 9.0),
            (3857, "no_shape", 0, 0, 0, None, None, None, None),
        ],
    )


def test_reads_third_party_geojson_and_wkt_polygons(spark, tmp_path):
    triangle = [[[(0, 0), (4, 0), (0, -3), (0, 0)]]]
    geometry = {
        "coordinates": [[[0, 0, 9], [4, 0, 9], [0, -3, 9], [0, 0, 9]]],
        "type": "Polygon",
    }
    path = write_files(
        tmp_path,
        features=json.dumps({"geometry": geometry, "properties": {"code": "01"}}),
    )
    (feature,) = polygons.read_polygon_layer(
        spark, path, "geojson", {"code": "string"}, srid=4326
    ).collect()
    assert (feature.code, feature.srid, from_geom(feature.geom)) == (
        "01",
        4326,
        triangle,
    )
    wkt_strings = ["polygon Z (( 0 0 9,4 0 9 , 0 -3e0 9,0 0 9 ))", "POLYGON EMPTY", " "]
    shapes = (
        table(spark, "wkt string", *[(wkt,) for wkt in wkt_strings])
        .select(polygons.from_wkt(F.col("wkt")))
        .collect()
    )
    assert [shape and from_geom(shape) for (shape,) in shapes] == [triangle, [[]], None]


@pytest.mark.parametrize(
    "text", ["POINT (1 2)", "POLYGON ((0 0, 1 x, 0 0))", "POLYGON ((0 0, 1 1"]
)
def test_from_wkt_rejects_non_polygon_or_malformed_geometry(spark, text):
    with pytest.raises(Exception, match="not a polygon|MALFORMED"):
        spark.range(1).select(polygons.from_wkt(F.lit(text))).collect()
