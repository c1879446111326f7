"""Tests for parallel, segmented downloads of large files. Servers and files are synthetic."""

import gzip
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyward import runtime
from tallyward.plans.downloads.statewide import load_statewide_files, school_totals
from tallyward.plans.outputs import Outputs
from tallyward.sources import transfer, web
from tallyward.sources.store import StoredTable
from tests.support import assert_rows_equal, table, write_files
from tests.test_large_files import build_enrollment_file, local_mirror_options
from tests.test_transfer import (
    BODY,
    LAST_MODIFIED_HEADERS,
    ETAG_HEADERS,
    FakeServer,
    make_http_error,
)

BASE_URL = "https://site.example/"
DOWNLOAD_OPTIONS = {
    "timeout_seconds": 60,
    "schemes": ["https"],
    "chunk_bytes": 1000,
    "retries": 3,
}


def ask(server: FakeServer, fetch, *args, **options) -> list[dict]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(transfer, "urlopen", server)
        patch.setattr(transfer, "sleep", lambda seconds: None)
        return list(fetch(BASE_URL, *args, **DOWNLOAD_OPTIONS | options))


def fetch_segment_or_error(
    server: FakeServer, segment_bytes: int, segment_no: int, size: int = len(BODY)
) -> bytes | str:
    """Return one segment of the file's original version, or the error text on failure."""
    chunks = ask(
        server,
        transfer.fetch_segment,
        ETAG_HEADERS["ETag"],
        size,
        segment_bytes,
        segment_no,
    )
    return chunks[-1].get("error_text") or b"".join(chunk["body"] for chunk in chunks)


@settings(max_examples=500, deadline=None)
@given(
    st.text("ab\r\n", min_size=1, max_size=40), st.integers(1, 12), st.integers(1, 9)
)
def test_segment_contains_lines_starting_in_its_byte_range(
    text, segment_bytes, piece_bytes
):
    body, line_start = text.encode(), 0
    expected = [b""] * -(-len(body) // segment_bytes)
    for offset, byte in enumerate(body):
        expected[line_start // segment_bytes] += bytes([byte])
        line_start = offset + 1 if byte == ord("\n") else line_start
    server = FakeServer(body, piece_bytes=piece_bytes)
    assert [
        fetch_segment_or_error(server, segment_bytes, n, len(body))
        for n in range(len(expected))
    ] == expected


def test_segment_download_retries_on_disconnects_and_http_503():
    server = FakeServer(
        mishaps=[0, 1234, ConnectionResetError(), make_http_error(503), 3000] * 100
    )
    assert (
        b"".join(
            fetch_segment_or_error(server, 9000, n)
            for n in range(len(BODY) // 9000 + 1)
        )
        == BODY
    )


@pytest.mark.parametrize("number", [0, 2])
@pytest.mark.parametrize(
    "change", [{"version": {"ETag": '"second"'}}, {"body": BODY + b"1\n"}]
)
def test_segment_download_fails_if_file_changed(change, number):
    assert "has changed" in fetch_segment_or_error(FakeServer(**change), 9000, number)


@pytest.mark.parametrize("version", [ETAG_HEADERS, LAST_MODIFIED_HEADERS])
def test_probe_returns_version_and_size(version):
    metadata = ask(
        FakeServer(mishaps=[make_http_error(429)], version=version),
        transfer.probe_for_segments,
        9000,
    )
    assert metadata == [{"version": next(iter(version.values())), "size": len(BODY)}]


def test_probe_skips_files_that_cannot_be_segmented():
    no_range_server = FakeServer()
    no_range_server.start_for = lambda request: 0
    servers = [
        FakeServer(BODY[:9000]),
        FakeServer(version={}),
        FakeServer(mishaps=[make_http_error(404)]),
        no_range_server,
    ]
    for server in [*servers, FakeServer(gzip.compress(BODY))]:
        assert not ask(server, transfer.probe_for_segments, 9000, decompress=True)
    disallowed_server = FakeServer()
    assert not ask(
        disallowed_server, transfer.probe_for_segments, 9000, schemes=["file"]
    )
    assert disallowed_server.requests == 0


@pytest.fixture
def fetch(spark, tmp_path):
    """Return a function that fetches files in ``tmp_path`` by name into a shared store."""

    def fetch_files(*names: str, **options):
        urls = [((tmp_path / name).as_uri(), name) for name in names]
        options = {
            "segment_bytes": 2000,
            "chunk_bytes": 700,
            "connections": 8,
            **options,
        }
        requests = table(spark, "url string, name string", *urls)
        store_path = f"{tmp_path}/store"
        return web.fetch_documents(
            requests, store_path, ["name"], schemes=["file"], **options
        )

    return fetch_files


def assemble_response_bodies(responses):
    return web.assemble_bodies(responses).select("name", "body")


@pytest.mark.parametrize("broadcast_bytes", [runtime.MAX_BROADCAST_BYTES, 0])
def test_large_file_download_is_spread_across_tasks(
    spark, tmp_path, fetch, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    files = {
        "large": BODY,
        "binary": random.Random(2).randbytes(7000),
        "small": b"a\n",
        "no": b"",
    }
    for name, content in (files | {"too large": BODY * 2}).items():
        (tmp_path / name).write_bytes(content)
    responses = fetch(*files, "large", "absent", "too large", max_body_bytes=len(BODY))
    assert_rows_equal(
        assemble_response_bodies(responses),
        [*files.items(), ("absent", None), ("too large", None)],
    )
    chunks = responses.filter("name = 'large'").select("chunk_no", "is_last").collect()
    assert_rows_equal(chunks, [(n, n == len(chunks) - 1) for n in range(len(chunks))])
    stored = (
        StoredTable(spark, f"{tmp_path}/store/segments")
        .read()
        .filter(f"size = {len(BODY)}")
    )
    bytes_per_task = stored.groupBy("_metadata.file_path").agg(F.sum(F.length("body")))
    assert max(size for _, size in bytes_per_task.collect()) < len(BODY) / 4


@pytest.mark.parametrize("is_changed", [False, True], ids=["same file", "changed file"])
def test_resumed_download_fetches_only_missing_segments(
    spark, tmp_path, fetch, monkeypatch, is_changed
):
    file = tmp_path / "large"
    fetch_segment = transfer.fetch_segment
    file.write_bytes(BODY)

    def fail_two_segments(location, segment_no, **kwargs):
        first_chunk, *remaining_chunks = fetch_segment(
            location, segment_no=segment_no, **kwargs
        )
        error_chunks = [
            {"is_last": True, "error_text": f"segment {segment_no} broke off"}
        ]
        return [
            first_chunk,
            *(error_chunks if segment_no in (3, 11) else remaining_chunks),
        ]

    with monkeypatch.context() as patch:
        patch.setattr(web, "fetch_segment", fail_two_segments)
        failed = fetch("large").select("chunk_no", "is_last", "body", "error_text")
    assert_rows_equal(failed, [(0, True, None, "segment 3 broke off")])

    body = BODY.replace(b"1", b"7") if is_changed else BODY
    if is_changed:
        file.write_bytes(body)
        os.utime(file, (0, 0))
    assert_rows_equal(assemble_response_bodies(fetch("large")), [("large", body)])
    stored = StoredTable(spark, f"{tmp_path}/store/segments").read()
    refetched = stored.filter("attempt = 2 AND is_last").select("segment_no")
    assert_rows_equal(
        refetched, zip(range(len(BODY) // 2000 + 1) if is_changed else (3, 11))
    )

    file.write_bytes(b"no longer asked for")
    assert_rows_equal(
        assemble_response_bodies(fetch("large", segment_bytes=999)), [("large", body)]
    )


def test_interrupted_download_keeps_committed_batches(
    spark, tmp_path, fetch, monkeypatch
):
    (tmp_path / "large").write_bytes(BODY)
    monkeypatch.setattr(web, "SEGMENTS_PER_TASK", 5)
    original_append = StoredTable.append

    def append_and_interrupt(store, df, tag):
        original_append(store, df, tag)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", append_and_interrupt)
        fetch("large", connections=2)
    assert_rows_equal(
        assemble_response_bodies(fetch("large", connections=2)), [("large", BODY)]
    )
    final_chunks = (
        StoredTable(spark, f"{tmp_path}/store/segments").read().filter("is_last")
    )
    counts = final_chunks.agg(F.count("*"), F.countDistinct("attempt"))
    assert_rows_equal(counts, [(len(BODY) // 2000 + 1, 2)])
    assert fetch().isEmpty()


def test_segmented_statewide_download_matches_local_file(spark, tmp_path):
    site_dir = write_files(tmp_path / "site", big=build_enrollment_file(2000))
    sources = {f"{site_dir}/big.txt": 2019, "https://x.example/big.txt": 2020}
    options = {
        "segment_bytes": 3001,
        "chunk_bytes": 1000,
        **local_mirror_options(site_dir),
    }
    lines = load_statewide_files(sources, Outputs(spark, f"{tmp_path}/out"), **options)
    totals = [
        (f"{n:05}", f"Peña, {n}", 2, 3 * n + 1, 3 * n + 3, n + 1) for n in range(2000)
    ]
    assert_rows_equal(
        school_totals(lines), [(year, *row) for year in (2019, 2020) for row in totals]
    )
    assert any(tmp_path.rglob("segments"))
