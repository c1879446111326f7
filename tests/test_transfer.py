"""Download tests using a fake server that throttles, drops connections or changes its file."""

import bz2
import gzip
import io
import random
import tracemalloc
from collections.abc import Sequence
from urllib.error import HTTPError
from urllib.request import Request

import pytest

from tallyward.sources import transfer

BODY = b"".join(b"%d,%d\n" % (n, random.Random(n).getrandbits(40)) for n in range(3000))
ETAG_HEADERS = {"ETag": '"first"'}
LAST_MODIFIED_HEADERS = {"Last-Modified": "Mon, 06 Mar 2023 08:00:00 GMT"}


class FakeResponse(io.BytesIO):
    def __init__(self, content: bytes, status: int, headers: dict, piece_bytes: int):
        super().__init__(content)
        self.status = status
        self.headers = headers
        self.piece_bytes = piece_bytes

    def read1(self, size: int) -> bytes:
        return super().read1(min(size, self.piece_bytes))


class FakeServer:
    """Fake ``urlopen`` that injects the next fault from ``mishaps`` into each request.

    A fault is an exception to raise or a byte count at which to truncate the response.
    """

    def __init__(
        self, body=BODY, mishaps: Sequence = (), version=ETAG_HEADERS, piece_bytes=700
    ):
        self.body = body
        self.mishaps = list(mishaps)
        self.piece_bytes = piece_bytes
        self.version = self.next_version = version
        self.requests = self.sent = 0

    def start_for(self, request: Request) -> int:
        is_current = request.get_header("If-range") in self.version.values()
        return int(request.get_header("Range")[len("bytes=") : -1]) if is_current else 0

    def __call__(self, request: Request, timeout: float) -> FakeResponse:
        self.requests += 1
        fault = self.mishaps.pop(0) if self.mishaps else None
        if isinstance(fault, Exception):
            raise fault
        start = self.start_for(request)
        size = len(self.body)
        headers = {**self.version, "Content-Length": str(size - start)}
        if start:
            headers["Content-Range"] = f"bytes {start}-{size - 1}/{size}"
        content, self.version = self.body[start:][:fault], self.next_version
        self.sent += len(content)
        return FakeResponse(content, 206 if start else 200, headers, self.piece_bytes)


def make_http_error(status: int, headers: dict | None = None) -> HTTPError:
    return HTTPError("", status, "no", headers, None)


@pytest.fixture
def pauses(monkeypatch) -> list[int]:
    delays = []
    monkeypatch.setattr(transfer, "sleep", delays.append)
    return delays


@pytest.fixture
def fetch(monkeypatch, pauses):
    """Provide a download function that returns the full body, or the error text on failure."""

    def download(server: FakeServer, **options) -> bytes | str:
        monkeypatch.setattr(transfer, "urlopen", server)
        options = {"chunk_bytes": 1000, "retries": 3, **options}
        *chunks, last = transfer.fetch_chunks(
            "https://site.example/", 60, ["https"], **options
        )
        assert all(
            (chunk["http_status"], chunk["body"][-1:]) == (200, b"\n")
            for chunk in chunks
        )
        return last.get("error_text") or b"".join(
            chunk["body"] for chunk in (*chunks, last)
        )

    return download


@pytest.mark.parametrize("version", [ETAG_HEADERS, LAST_MODIFIED_HEADERS])
def test_interrupted_download_resumes_without_refetching_bytes(fetch, version):
    server = FakeServer(
        mishaps=[1234, ConnectionResetError(), make_http_error(503)] * 20,
        version=version,
    )
    assert fetch(server) == BODY and server.sent == len(BODY)


def test_download_with_negligible_progress_exhausts_retries(fetch, pauses):
    assert "cut short" in fetch(FakeServer(mishaps=[5] * 100))
    assert pauses == [1, 2, 4]


@pytest.mark.parametrize("version", [{}, {"ETag": 'W/"about the same"'}])
def test_download_without_strong_validator_is_not_resumed(fetch, version):
    server = FakeServer(mishaps=[5000], version=version)
    assert "cut short" in fetch(server) and server.requests == 1


@pytest.mark.parametrize(
    ("tag", "start"),
    [('"second"', 0), ('"second"', 5000), ('"first"', 0), ('"first"', 4000)],
    ids=["changed", "condition ignored", "range ignored", "other range"],
)
def test_resume_requires_matching_etag_and_range(fetch, tag, start):
    server = FakeServer(mishaps=[5000])
    server.next_version = {"ETag": tag}
    server.start_for = lambda request: start if request.has_header("Range") else 0
    assert "has changed or cannot be continued" in fetch(server)


def test_retry_after_is_honored_up_to_max_backoff(fetch, pauses):
    rate_limit_errors = [
        make_http_error(429, {"Retry-After": seconds}) for seconds in ("7", "86400")
    ]
    assert fetch(FakeServer(mishaps=[*rate_limit_errors, make_http_error(503)])) == BODY
    assert pauses == [7, transfer.MAX_BACKOFF_SECONDS, 4]


@pytest.mark.parametrize("error", [make_http_error(404), ConnectionRefusedError()])
def test_not_found_or_connection_refused_fails_fast(fetch, pauses, error):
    assert isinstance(fetch(FakeServer(mishaps=[error])), str) and not pauses


@pytest.mark.parametrize("compress", [gzip.compress, bz2.compress])
@pytest.mark.parametrize("piece_bytes", [1, 700])
def test_multi_member_file_decompresses_across_interruptions(
    fetch, compress, piece_bytes
):
    compressed = compress(BODY[:9999]) + compress(BODY[9999:])
    assert (
        fetch(
            FakeServer(compressed, [3, 2000, 2000], piece_bytes=piece_bytes),
            decompress=True,
        )
        == BODY
    )
    assert fetch(FakeServer(compressed)) == compressed
    assert fetch(FakeServer(compress(b"")), decompress=True) == b""


@pytest.mark.parametrize("body", [b"", b"a", b"BZh9 is a school\n"])
def test_plain_text_is_not_detected_as_compressed(fetch, body):
    assert fetch(FakeServer(body), decompress=True) == body


@pytest.mark.parametrize("compress", [gzip.compress, bz2.compress])
def test_corrupt_compressed_file_returns_error(fetch, compress):
    # Simulate corruption by truncating the file or zeroing a byte range.
    compressed = compress(BODY)
    for corrupted in (compressed[:-9], compressed[:500] + bytes(20) + compressed[520:]):
        assert isinstance(fetch(FakeServer(corrupted), decompress=True), str)


def test_highly_compressed_file_decompresses_in_bounded_memory(fetch):
    server = FakeServer(
        gzip.compress((b"x" * 1023 + b"\n") * 4096) * 50, piece_bytes=1 << 16
    )
    assert "more than 100000 bytes" in fetch(
        server, decompress=True, max_body_bytes=100_000
    )
    tracemalloc.start()
    chunks = transfer.fetch_chunks(
        "https://site.example/", 60, ["https"], decompress=True
    )
    decompressed_bytes = sum(len(chunk["body"]) for chunk in chunks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert decompressed_bytes == 200 << 20 and peak_bytes < 8e6
