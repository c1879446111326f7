"""Download one URL within a task, streaming the response body into line-aligned chunks.

Large downloads are more likely to lose their connection. They resume with a range request
(RFC 9110) that is conditional on the file being unchanged, so two versions are never mixed.
Range requests also let several tasks download one file in parallel, one segment each.
"""

import bz2
import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from http import HTTPStatus
from http.client import HTTPException, HTTPResponse
from itertools import chain
from time import monotonic, sleep
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

CHUNK_BYTES = 1 << 19
MAX_BACKOFF_SECONDS = 60

_BYTES_PER_READ = 1 << 16
# HTTP statuses that indicate rate limiting or a transient server error.
_RETRYABLE_STATUSES = (
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
)
# Maps each compression format's magic bytes to its decompressor.
_COMPRESSION_SIGNATURES = {
    rb"\x1f\x8b\x08": gzip.open,
    rb"BZh[1-9](1AY&SY|\x17rE8P\x90)": bz2.open,
}
_SIGNATURE_BYTES = 10
_TRANSFER_ERRORS = (OSError, HTTPException, ValueError, EOFError, zlib.error)


def fetch_chunks(
    location: str,
    timeout_seconds: float,
    schemes: Sequence[str],
    max_body_bytes: int | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    retries: int = 0,
    decompress: bool = False,
) -> Iterator[dict[str, Any]]:
    """Yield one record per response chunk. On failure, the final record has ``error_text``."""
    try:
        download = _ResumableDownload(
            location, timeout_seconds, schemes, chunk_bytes, retries
        )
        blocks = (
            _decompress_stream(download.pieces()) if decompress else download.pieces()
        )
        for body, is_last in _chunks(blocks, max_body_bytes, chunk_bytes):
            yield {"http_status": download.status, "is_last": is_last, "body": body}
    except _TRANSFER_ERRORS as error:
        yield _build_error_record(error)


def probe_for_segments(
    location: str, segment_bytes: int, decompress: bool = False, **terms: Any
) -> Iterator[dict[str, Any]]:
    """Yield a file's ``version`` and ``size`` if it can be downloaded in multiple segments.

    Range support is verified by requesting the last byte rather than trusting response headers.
    Errors yield nothing; they are reported when the file is then downloaded unsegmented.
    """
    download = _ResumableDownload(location, **terms)
    try:
        with closing(download.pieces()) as blocks:
            is_compressed = _detect_decompressor(_read_magic_bytes(blocks)) is not None
        size = download.announced
        if (
            size <= segment_bytes
            or download.version is None
            or (is_compressed and decompress)
        ):
            return
        if len(b"".join(replace(download, received=size - 1).pieces())) == 1:
            yield {"version": download.version, "size": size}
    except _TRANSFER_ERRORS:
        return


def fetch_segment(
    location: str,
    version: str,
    size: int,
    segment_bytes: int,
    segment_no: int,
    **terms: Any,
) -> Iterator[dict[str, Any]]:
    """Like :func:`fetch_chunks`, but fetch only the lines starting in a segment of ``version``."""
    start = segment_no * segment_bytes
    pinned_state = {"version": version, "announced": size, "is_pinned": True}
    download = _ResumableDownload(
        location, **terms, **pinned_state, received=max(start - 1, 0)
    )
    try:
        with closing(download.pieces()) as blocks:
            lines = _iter_lines_in_range(blocks, start, start + segment_bytes)
            for body, is_last in _chunks(lines, None, download.chunk_bytes):
                yield {
                    "http_status": int(HTTPStatus.OK),
                    "is_last": is_last,
                    "body": body,
                }
    except _TRANSFER_ERRORS as error:
        yield _build_error_record(error)


def _build_error_record(error: Exception) -> dict[str, Any]:
    if isinstance(error, HTTPError):
        return {"http_status": error.code, "is_last": True, "error_text": str(error)}
    return {"is_last": True, "error_text": f"{type(error).__name__}: {error}"}


def _iter_lines_in_range(
    blocks: Iterator[bytes], start: int, end: int
) -> Iterator[bytes]:
    """Yield all bytes of the lines that start in the byte range ``[start, end)``.

    Unless ``start`` is 0, ``blocks`` must begin one byte earlier to detect a line boundary there.
    """
    offset = max(start - 1, 0)
    has_started = start == 0
    for block in blocks:
        first = 0 if has_started else block.find(b"\n") + 1
        stop = block.find(b"\n", max(end - 1 - offset, 0)) + 1
        offset = offset + len(block)
        has_started = has_started or first > 0
        if has_started:
            yield block[first : stop or None]
        if stop or (not has_started and offset >= end - 1):
            return


@dataclass
class _ResumableDownload:
    """A download of one URL that resumes after connection failures."""

    location: str
    timeout_seconds: float
    schemes: Sequence[str]
    chunk_bytes: int = CHUNK_BYTES
    retries: int = 0
    status: int | None = None
    version: str | None = None
    announced: int = 0
    received: int = 0
    # Set when other tasks rely on the version and size, which must then match even from byte 0.
    is_pinned: bool = False

    def pieces(self) -> Iterator[bytes]:
        """Yield the remaining bytes. Retries reset whenever a connection delivers a full chunk."""
        if urlsplit(self.location).scheme not in self.schemes:
            raise ValueError(
                f"only these schemes are fetched: {', '.join(self.schemes)}"
            )
        failures = 0
        while True:
            start_offset = self.received
            try:
                yield from self._rest()
                return
            except (OSError, HTTPException) as error:
                failures = (
                    1
                    if self.received - start_offset >= self.chunk_bytes
                    else failures + 1
                )
                if failures > self.retries or not self._can_go_on(error):
                    raise
                sleep(_get_retry_delay(error, failures))

    def _can_go_on(self, error: Exception) -> bool:
        return (
            error.code in _RETRYABLE_STATUSES
            if isinstance(error, HTTPError)
            else self.version is not None
        )

    def _rest(self) -> Iterator[bytes]:
        range_headers = {"Range": f"bytes={self.received}-", "If-Range": self.version}
        request = Request(self.location, headers=range_headers if self.received else {})
        with urlopen(request, timeout=self.timeout_seconds) as response:
            if self.received and request.type == "file":
                _emulate_range_response(response, self.received)
            self._accept(response)
            chunk_start_time, chunk_offset = monotonic(), self.received
            while block := response.read1(_BYTES_PER_READ):
                if monotonic() - chunk_start_time > self.timeout_seconds:
                    raise TimeoutError(
                        f"a chunk took more than {self.timeout_seconds} seconds"
                    )
                self.received += len(block)
                yield block
                if self.received - chunk_offset >= self.chunk_bytes:
                    chunk_start_time, chunk_offset = monotonic(), self.received
        if self.received < self.announced:
            raise ConnectionError("the body was cut short")

    def _accept(self, response: HTTPResponse) -> None:
        """Record the initial response's metadata, or validate a range response against it."""
        headers = response.headers
        if not self.received:
            version_and_size = _get_resource_version(headers), int(
                headers.get("Content-Length", 0)
            )
            if self.is_pinned and version_and_size != (self.version, self.announced):
                raise ValueError("the body has changed")
            self.status = int(response.status or HTTPStatus.OK)
            self.version, self.announced = version_and_size
            return
        match = re.fullmatch(
            r"bytes (\d+)-(\d+)/(?:(\d+)|\*)", headers.get("Content-Range", "")
        )
        is_same_version = _get_resource_version(headers) in (None, self.version)
        if not (match and is_same_version and int(match[1]) == self.received):
            raise ValueError("the body has changed or cannot be continued")
        if self.announced and int(match[3] or self.announced) != self.announced:
            raise ValueError("the body has changed its size")
        self.announced = max(self.announced, int(match[3] or int(match[2]) + 1))


def _emulate_range_response(file: HTTPResponse, place: int) -> None:
    """Emulate an HTTP range response for a ``file:`` URL, starting at byte offset ``place``."""
    size = int(file.headers["Content-Length"])
    file.seek(place)
    file.headers["Content-Range"] = f"bytes {place}-{max(size - 1, 0)}/{size}"


def _get_resource_version(headers: Mapping[str, str]) -> str | None:
    """Return the ETag or Last-Modified value, or None if it is missing or weak (not byte-exact)."""
    validator = headers.get("ETag") or headers.get("Last-Modified")
    return None if not validator or validator.startswith("W/") else validator


def _get_retry_delay(error: Exception, failures: int) -> int:
    """Return the capped delay in seconds, from Retry-After or else exponential backoff."""
    retry_after = (getattr(error, "headers", None) or {}).get("Retry-After", "")
    return min(
        int(retry_after) if retry_after.isdecimal() else 2 ** (failures - 1),
        MAX_BACKOFF_SECONDS,
    )


def _decompress_stream(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress a gzip or bzip2 stream. Any other stream is passed through unchanged."""
    head = _read_magic_bytes(blocks)
    blocks = chain([head], blocks)
    if reader := _detect_decompressor(head):
        decompressed = reader(io.BufferedReader(_ChunkStream(blocks)))
        return iter(partial(decompressed.read1, _BYTES_PER_READ), b"")
    return blocks


def _read_magic_bytes(blocks: Iterator[bytes]) -> bytes:
    """Consume and return enough leading blocks to detect the compression format."""
    head = b""
    while len(head) < _SIGNATURE_BYTES and (block := next(blocks, b"")):
        head += block
    return head


def _detect_decompressor(head: bytes) -> Callable | None:
    return next(
        (
            reader
            for signature, reader in _COMPRESSION_SIGNATURES.items()
            if re.match(signature, head)
        ),
        None,
    )


class _ChunkStream(io.RawIOBase):
    def __init__(self, blocks: Iterator[bytes]):
        self._pieces, self._held = blocks, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._held or next(self._pieces, b"")
        size = min(len(pending), len(buffer))
        buffer[:size], self._held = pending[:size], pending[size:]
        return size


def _chunks(
    blocks: Iterator[bytes], max_body_bytes: int | None, chunk_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(chunk, is_last)``, splitting at the first newline once ``chunk_bytes`` is reached."""
    buffer, total_bytes = bytearray(), 0
    for block in blocks:
        search_offset = len(buffer)
        buffer += block
        total_bytes += len(block)
        if max_body_bytes is not None and total_bytes > max_body_bytes:
            raise ValueError(f"the body has more than {max_body_bytes} bytes")
        while end := buffer.find(b"\n", max(search_offset, chunk_bytes - 1)) + 1:
            yield bytes(buffer[:end]), False
            del buffer[:end]
            search_offset = 0
    yield bytes(buffer), True
