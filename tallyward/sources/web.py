"""Build the URLs of a crawl and fetch them with support for resuming.

Each response is streamed into one row per *chunk*, so no task holds a whole body in memory and
body size is unbounded. Chunks end on line boundaries, so each can be decoded and parsed separately.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from string import Formatter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyward.functions.text import decode_text
from tallyward.operators.reshape import union_by_name
from tallyward.runtime import (
    broadcast_if_small_in_bytes,
    checkpoint_measured,
    apply_join_hint,
)
from tallyward.session import new_work_folder
from tallyward.sources import segments
from tallyward.sources.store import StoredTable
from tallyward.sources.transfer import (
    CHUNK_BYTES,
    fetch_chunks,
    fetch_segment,
    probe_for_segments,
)

WEB_SCHEMES = ("http", "https")

_RESPONSE_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "body": pa.binary(),
        "error_text": pa.string(),
    }
)
_PROBE_SCHEMA = pa.schema({"version": pa.string(), "size": pa.int64()})

# Segments fetched per connection in each wave. This bounds the work repeated when a task is lost.
SEGMENTS_PER_TASK = 32

# Yield responses to Spark in small batches to limit the number of chunks held in memory.
_BYTES_PER_BATCH = 8 << 20


def build_request_grid(
    areas: DataFrame, template: str, **axes: Sequence[str]
) -> DataFrame:
    """Expand ``areas`` by every combination of the ``axes`` values and add a ``url`` column.

    ``template`` names columns and axes in braces, as in ``https://host/r?cds={cds}&year={year}``.
    """
    grid = areas
    for name, values in axes.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    url_parts = []
    for text, column, _, _ in Formatter().parse(template):
        url_parts += (
            [F.lit(text), F.col(column).cast("string")] if column else [F.lit(text)]
        )
    return grid.withColumn("url", F.concat(*url_parts))


def fetch_documents(
    requests: DataFrame,
    store_path: str,
    carry: Sequence[str] = (),
    mirror: Callable[[Column], Column] | None = None,
    connections: int = 8,
    timeout_seconds: float = 300.0,
    max_body_bytes: int | None = None,
    wave_size: int = 100_000,
    schemes: Sequence[str] = WEB_SCHEMES,
    chunk_bytes: int = CHUNK_BYTES,
    retries: int = 3,
    decompress: bool = False,
    segment_bytes: int | None = None,
) -> DataFrame:
    """Fetch every distinct ``url`` that has no stored body yet, and store the responses.

    Returns one response per URL and combination of the ``carry`` columns, which are stored with it
    to avoid joining the bodies. A response has one row per chunk of about ``chunk_bytes``, with
    that part of the ``body``, a zero-based ``chunk_no``, ``is_last``, ``fetched_at`` in UTC and
    any ``http_status``. Use :func:`assemble_bodies` to concatenate the chunks. With
    ``decompress``, gzip and bzip2 bodies are decompressed.

    Requests are retried after a delay when the server reports that it is busy. If a download is
    interrupted or a chunk exceeds ``timeout_seconds``, it is resumed if the server supports that.
    A request fails after ``retries`` retries without a new chunk, on any other error, or when it
    exceeds ``max_body_bytes``. A failed request yields one row with an ``error_text`` and no body,
    even if some chunks were received. Failures never stop the job and are retried on the next call.

    Responses are committed in waves of about ``wave_size``, so an interruption loses at most one
    wave. ``connections`` caps concurrent requests to limit server load. ``mirror`` optionally maps
    each URL to an alternative location. URLs come from input data, so only the listed ``schemes``
    are allowed.

    With ``segment_bytes``, larger bodies are downloaded in parallel, one segment per connection,
    and the next call fetches only the missing segments. The server must support range requests and
    report the body's version; other bodies, and those to decompress, are not segmented. Probing
    costs extra requests for every URL, so this is intended for large files rather than pages.
    """
    if segment_bytes is not None and segment_bytes < 1:
        raise ValueError(f"a segment has at least one byte, not {segment_bytes}")
    responses = StoredTable(requests.sparkSession, store_path)
    attempt = (responses.tag or 0) + 1
    pending = requested = requests.groupBy("url").agg(
        F.collect_set(F.struct("url", *carry)).alias("requests")
    )
    if responses.exists():
        complete = responses.read().where("is_last AND error_text IS NULL")
        pending = requested.join(complete, "url", "left_anti")

    fetch_options = {
        "timeout_seconds": timeout_seconds,
        "schemes": schemes,
        "chunk_bytes": chunk_bytes,
        "retries": retries,
    }
    config = _FetchConfig(
        mirror(F.col("url")) if mirror else F.col("url"), connections, fetch_options
    )
    body_options = {"max_body_bytes": max_body_bytes, "decompress": decompress}
    segmented = []
    if segment_bytes:
        segment_store = StoredTable(requests.sparkSession, f"{store_path}/segments")
        segmented, pending = _fetch_in_segments(
            pending, segment_store, config, segment_bytes, **body_options
        )
    for wave in _split_into_waves(pending, wave_size):
        fetched = config.ask(
            wave.repartition(connections, "url"), partial(fetch_chunks, **body_options)
        )
        responses.append(fetched.withColumn("attempt", F.lit(attempt)), tag=attempt)

    stored = _drop_partial_bodies(responses.read())
    if attempt > 1:
        still_valid = F.col("error_text").isNull() | (F.col("attempt") == attempt)
        stored = _filter_requested_urls(
            stored.where(still_valid), requested.select("url")
        )
    response_dfs = [
        df.select(F.inline("requests"), *_RESPONSE_SCHEMA.names)
        for df in (stored, *segmented)
    ]
    return union_by_name(*response_dfs)


@dataclass(frozen=True)
class _FetchConfig:
    """The location to fetch each URL from, the connection limit and the fetch options."""

    location: Column
    connections: int
    terms: dict[str, Any]

    def ask(
        self,
        requests: DataFrame,
        fetch: Callable,
        argument_columns: Sequence[str] = (),
        answer: pa.Schema = _RESPONSE_SCHEMA,
    ) -> DataFrame:
        """Call ``fetch`` with each request's location and ``argument_columns``.

        Returns one row per result, with the request's columns and those of the ``answer`` schema.
        """
        response_schema = from_arrow_schema(answer, prefer_timestamp_ntz=True)
        arguments = F.struct(self.location.alias("location"), *argument_columns)
        return requests.withColumn("arguments", arguments).mapInArrow(
            partial(_fetch_batches, fetch=partial(fetch, **self.terms), answer=answer),
            StructType([*requests.schema, *response_schema]).toNullable(),
        )


def _fetch_in_segments(
    pending: DataFrame,
    store: StoredTable,
    config: _FetchConfig,
    segment_bytes: int,
    max_body_bytes: int | None,
    decompress: bool,
) -> tuple[list[DataFrame], DataFrame]:
    """Fetch eligible bodies in segments, and return any responses and the remaining requests."""
    stored = store.read() if store.exists() else None
    urls_to_probe = pending.select("url")
    complete = []
    if stored is not None:
        complete.append(segments.find_complete_files(stored))
        urls_to_probe = urls_to_probe.join(complete[0], "url", "anti")
    probe = partial(
        probe_for_segments, segment_bytes=segment_bytes, decompress=decompress
    )
    probed = config.ask(
        urls_to_probe.repartition(config.connections, "url"),
        probe,
        answer=_PROBE_SCHEMA,
    )
    if max_body_bytes is not None:
        probed = probed.where(F.col("size") <= max_body_bytes)
    probed = probed.withColumn("segment_bytes", F.lit(segment_bytes).cast("bigint"))
    files, metrics = checkpoint_measured(
        union_by_name(probed, *complete).join(pending, "url"), files=F.count("*")
    )
    if not metrics["files"]:
        return [], pending

    attempt = (store.tag or 0) + 1
    missing = segments.find_missing_segments(files, stored)
    for wave in _split_into_waves(
        missing, config.connections * SEGMENTS_PER_TASK, by="url, segment_no"
    ):
        fetched = config.ask(
            wave.repartition(config.connections),
            fetch_segment,
            segments.SEGMENT_KEY_COLUMNS[1:],
        )
        stored = store.append(
            fetched.withColumn("attempt", F.lit(attempt)), tag=attempt
        )
    return [segments.assemble_segments(files, stored, attempt)], pending.join(
        files, "url", "anti"
    )


def _drop_partial_bodies(stored: DataFrame) -> DataFrame:
    """Keep only the final error row of each response that failed partway through its body."""
    partial_failures = stored.where("error_text IS NOT NULL AND chunk_no > 0")
    if partial_failures.isEmpty():
        return stored
    keys = broadcast_if_small_in_bytes(
        partial_failures.selectExpr("url", "attempt", "false AS is_last")
    )
    filtered = stored.join(keys, keys.columns, "anti")
    return filtered.withColumn(
        "chunk_no", F.expr("IF(error_text IS NULL, chunk_no, 0)")
    )


def assemble_bodies(responses: DataFrame) -> DataFrame:
    """Concatenate the chunks from :func:`fetch_documents` into one row per response.

    Use this for pages that must be parsed whole. Only multi-chunk bodies are shuffled. A body too
    large for a single row fails the job.
    """
    group_columns = responses.drop("chunk_no", "is_last", "body").columns
    is_single_chunk = F.expr("chunk_no = 0 AND is_last")
    # Casts between binary and string neither validate nor modify the bytes.
    sorted_chunks = "sort_array(collect_list((chunk_no, string(body) AS bytes))).bytes"
    body = F.expr(f"binary(array_join({sorted_chunks}, '')) AS body")
    assembled = responses.where(~is_single_chunk).groupBy(*group_columns).agg(body)
    return (
        responses.where(is_single_chunk)
        .drop("chunk_no", "is_last")
        .unionByName(assembled)
    )


def _split_into_waves(
    pending: DataFrame, wave_size: int, by: str = "url"
) -> list[DataFrame]:
    """Hash-partition the requests into one or more waves, each of which scans only its own rows."""
    pending, metrics = checkpoint_measured(pending, rows=F.count("*"))
    if metrics["rows"] <= wave_size:
        return [pending]
    wave_expr = f"pmod(xxhash64({by}), {math.ceil(metrics['rows'] / wave_size)})"
    queue = StoredTable(
        pending.sparkSession, new_work_folder(pending.sparkSession), [wave_expr]
    )
    queue.replace(pending.repartition(F.expr(wave_expr)))
    return [queue.read([label]) for label in queue.partitions()]


def _filter_requested_urls(responses: DataFrame, requested: DataFrame) -> DataFrame:
    """Keep only the responses for the requested URLs.

    Joins against the smaller of the requested and excluded URL sets to avoid shuffling the bodies.
    """
    row_count = F.count("*")
    requested, requested_metrics = checkpoint_measured(requested, rows=row_count)
    excluded = responses.select("url").join(requested, "url", "anti")
    excluded, excluded_metrics = checkpoint_measured(excluded, rows=row_count)
    if excluded_metrics["rows"] < requested_metrics["rows"]:
        return responses.join(
            apply_join_hint(excluded, excluded_metrics["rows"]), "url", "anti"
        )
    return responses.join(
        apply_join_hint(requested, requested_metrics["rows"]), "url", "semi"
    )


def decode_body(encoding: str = "utf-8") -> Column:
    """Decode the response body as text, with a replacement character for each invalid byte."""
    return decode_text("body", encoding)


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], fetch: Callable, answer: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        requests = batch.drop_columns("arguments")
        row_indices = []
        chunks = []
        buffered_bytes = 0
        for row_index, arguments in enumerate(batch["arguments"].to_pylist()):
            now = datetime.now(UTC).replace(tzinfo=None)
            for chunk_no, chunk in enumerate(
                fetch(arguments.pop("location") or "", **arguments)
            ):
                row_indices.append(row_index)
                chunks.append({"fetched_at": now, "chunk_no": chunk_no, **chunk})
                buffered_bytes += len(chunk.get("body", b""))
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield _build_response_batch(
                        requests.take(row_indices), chunks, answer
                    )
                    row_indices, chunks, buffered_bytes = [], [], 0
        if row_indices:
            yield _build_response_batch(requests.take(row_indices), chunks, answer)


def _build_response_batch(
    requests: pa.RecordBatch, chunks: list[dict], answer: pa.Schema
) -> pa.RecordBatch:
    columns = requests.columns + pa.RecordBatch.from_pylist(chunks, answer).columns
    return pa.record_batch(columns, names=requests.column_names + answer.names)
