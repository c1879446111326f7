"""Tests for decoding non-UTF-8 files. All content, including invalid text, is synthetic."""

import pytest

from tallyward.cli import main
from tallyward.functions.text import decode_text
from tallyward.plans.downloads.statewide import load_statewide_files
from tallyward.plans.outputs import Outputs
from tests.support import assert_rows_equal, table
from tests.test_large_files import local_mirror_options


@pytest.mark.parametrize(
    "encoding", ["cp1252", "latin-1", "iso-8859-15", "cp437", "ascii"]
)
def test_decode_text_matches_python_for_every_byte(spark, encoding):
    raw_df = table(spark, "raw binary", (bytes(range(256)),), (b"",), (None,))
    expected = [(bytes(range(256)).decode(encoding, "replace"),), ("",), (None,)]
    assert_rows_equal(raw_df.select(decode_text("raw", encoding)), expected)


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_rejects_encodings_unsafe_for_line_splitting(encoding):
    with pytest.raises(ValueError, match="single-byte"):
        decode_text("raw", encoding)


@pytest.mark.parametrize("encoding", ["cp1252", "utf-8"])
def test_local_and_downloaded_files_decode_identically(spark, tmp_path, encoding):
    names = [name.encode("cp1252") for name in ("San José", "Peña", "O’Neil", "Cañón")]
    records = [b"%d\t5\t1\t%s\r\n\r\n" % line for line in enumerate(names, start=1)]
    (tmp_path / "a.txt").write_bytes(
        b"CDS_CODE\tETHNIC\tENR_TOTAL\tSCHOOL\r\n" + b"".join(records)
    )
    sources = {f"{tmp_path}/a.txt": 2019, "https://x.example/a.txt": 2020}
    outputs = Outputs(spark, f"{tmp_path}/out")
    lines = load_statewide_files(
        sources, outputs, encoding=encoding, **local_mirror_options(tmp_path)
    )
    decoded = list(
        enumerate((name.decode(encoding, "replace") for name in names), start=1)
    )
    expected = [(year, *line) for year in (2019, 2020) for line in decoded]
    assert_rows_equal(lines.select("file_year", "line_no", "school"), expected)


def test_convert_decodes_headers(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("Año;Coste\n2020;5 €\n".encode("cp1252"))
    output = f"{tmp_path}/out"
    main(
        ["convert", f"{tmp_path}/a.txt", "--output", output, "--encoding", "cp1252"],
        spark,
    )
    assert spark.read.parquet(output).first().asDict() == {"Año": 2020, "Coste": "5 €"}
