"""Download yearly files from their URLs and load them into typed tables."""

from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import case_when
from tallyward.operators.columns import relocate_columns
from tallyward.operators.reshape import union_by_name
from tallyward.plans.downloads import loads
from tallyward.plans.outputs import Outputs
from tallyward.runtime import run_concurrently
from tallyward.sources.lines import chunks_to_blocks
from tallyward.sources.web import decode_body, fetch_documents

RESPONSES = "intermediate/download_responses"
DASHBOARD_DOWNLOADS = "intermediate/dashboard_downloads"
DOWNLOAD_LOG = "checks/downloads"

DOWNLOAD_COLUMNS = ("file_name", "dataset", "file_year")
LAYOUTS = [
    replace(layout, from_file=DOWNLOAD_COLUMNS)
    for layout in (loads.ENROLLMENT_FILES, loads.ABSENTEEISM_FILES)
]


def fetch_downloads(
    requests: DataFrame, store_path: str, encoding: str = "utf-8", **options: Any
) -> DataFrame:
    """Download files of any size, given each one's ``url``, ``dataset`` and ``file_year``.

    Rows resemble ``raw_files``, but each ``body`` is one chunk, numbered by ``chunk_no``. The URL
    is used as ``file_name`` and hashed into ``file_id``. A failed download yields one row with a
    null body and is retried on the next call. Gzip and bzip2 files are decompressed, as they are
    when read from disk. The bytes are persisted, so a wrong ``encoding`` can be corrected without
    downloading again. ``options`` are passed to :func:`~.web.fetch_documents`.
    """
    options = {"decompress": True, **options}
    responses = fetch_documents(
        requests, store_path, carry=["dataset", "file_year"], **options
    )
    downloads = responses.withColumns(
        {
            "file_id": F.xxhash64("url"),
            "file_name": F.col("url"),
            "body": decode_body(encoding),
        }
    )
    return downloads.select(
        "file_id", *DOWNLOAD_COLUMNS, "fetched_at", "error_text", "chunk_no", "body"
    )


def download_blocks(
    requests: DataFrame, outputs: Outputs, delivery: str, **options: Any
) -> tuple[DataFrame, DataFrame]:
    """Return the line blocks of successful downloads and a log with one row per attempt."""
    downloads = fetch_downloads(
        requests, f"{outputs.folder}/{RESPONSES}/{delivery}", **options
    )
    is_fetched = F.isnull("error_text")
    attempts = downloads.filter("chunk_no = 0").select(
        *DOWNLOAD_COLUMNS, "fetched_at", is_fetched.alias("fetched")
    )
    return chunks_to_blocks(downloads.filter(is_fetched).drop("error_text")), attempts


def ingest_delivery(
    requests: DataFrame, outputs: Outputs, delivery: str, **options: Any
) -> None:
    """Download ``requests`` with :func:`fetch_downloads` and upsert the files into the tables.

    Each file replaces only its own existing rows, including quarantined ones, and a failed
    download leaves them unchanged. Rerunning with the same ``delivery`` name resumes the previous
    run; a new name downloads every file again.
    """
    blocks, attempts = download_blocks(requests, outputs, delivery, **options)

    def load_dashboards() -> None:
        updates = blocks.filter(F.col("dataset").isin(*loads.DASHBOARD_DATASETS))
        table = outputs.table(DASHBOARD_DOWNLOADS)
        if not (table.exists() and updates.isEmpty()):
            loads.load_files_with_inferred_schema(
                table.replace_keys(updates, loads.file_ids(updates)), outputs
            )

    load_tasks = [
        partial(loads.load_files, blocks, layout, outputs) for layout in LAYOUTS
    ]
    run_concurrently(outputs.spark, *load_tasks, load_dashboards)
    outputs.table(DOWNLOAD_LOG).append(attempts)


def loaded_downloads(outputs: Outputs) -> DataFrame:
    """Union the enrollment and absenteeism tables, with an ``outcome`` for every requested ``url``.

    Loaded lines have the outcome "loaded". A URL with no loaded lines gets one placeholder row
    with ``line_no`` 0 and the outcome "failed", "rejected" or "empty".
    """
    lines = union_by_name(
        *[outputs.table(layout.table_path).read() for layout in LAYOUTS]
    )
    rejected = union_by_name(
        *[outputs.table(layout.rejected_path).read() for layout in LAYOUTS]
    )
    outcome = case_when(
        [(~F.col("fetched"), "failed"), (F.col("reason").isNotNull(), "rejected")],
        "empty",
    )
    placeholders = (
        outputs.table(DOWNLOAD_LOG)
        .read()
        .filter(F.col("dataset").isin([layout.dataset for layout in LAYOUTS]))
        .groupBy(*DOWNLOAD_COLUMNS)
        .agg(F.max("fetched").alias("fetched"))
        .join(lines.select("file_name").distinct(), "file_name", "anti")
        .join(rejected, "file_name", "left")
        .select(*DOWNLOAD_COLUMNS, F.lit(0).alias("line_no"), outcome.alias("outcome"))
    )
    result = union_by_name(lines.withColumn("outcome", F.lit("loaded")), placeholders)
    result = result.drop("file_id").withColumnRenamed("file_name", "url")
    return relocate_columns(result, "url", "line_no", "dataset", "file_year", "outcome")
