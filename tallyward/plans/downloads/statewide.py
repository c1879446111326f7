"""Ingest statewide files (one very large file per year) from disk or from a URL.

Both source types are split across many tasks for reading and parsing, so there is no file size
limit, and both produce the same rows and line numbers.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions import sum_or_zero
from tallyward.operators.reshape import union_by_name, union_tagged
from tallyward.plans.downloads.jobs import (
    DOWNLOAD_COLUMNS,
    DOWNLOAD_LOG,
    download_blocks,
)
from tallyward.plans.downloads.loads import ENROLLMENT_FILES, FileLayout, load_files
from tallyward.plans.outputs import Outputs
from tallyward.runtime import create_small_dataframe
from tallyward.sources.lines import list_files, read_line_blocks
from tallyward.sources.segments import SEGMENT_BYTES
from tallyward.sources.web import WEB_SCHEMES

log = logging.getLogger(__name__)

_REQUEST_SCHEMA = {"url": "string", "dataset": "string", "file_year": "int"}


def load_statewide_files(
    years: Mapping[str, int],
    outputs: Outputs,
    layout: FileLayout = ENROLLMENT_FILES,
    delivery: str = "statewide",
    encoding: str = "utf-8",
    **options: Any,
) -> DataFrame:
    """Load files, given as ``{path or URL: year}``, into their dataset's table and return it.

    URLs are downloaded, with ``options`` passed to :func:`~.web.fetch_documents`. Any other source
    is treated as a Spark-readable path. Reloading a file overwrites only that file's rows, and
    malformed lines are quarantined with their file and line number. Failed downloads are logged
    and leave the table unchanged. Reusing a ``delivery`` name downloads only what is missing,
    while a new name downloads everything again.
    """
    spark = outputs.spark
    urls = [source for source in years if urlsplit(source).scheme in WEB_SCHEMES]
    paths = {source: year for source, year in years.items() if source not in urls}
    block_dfs = (
        [_read_blocks_from_disk(spark, paths, layout.dataset, encoding)]
        if paths
        else []
    )
    if urls or not paths:
        request_rows = [(url, layout.dataset, years[url]) for url in urls]
        requests = create_small_dataframe(spark, request_rows, _REQUEST_SCHEMA)
        options = {"segment_bytes": SEGMENT_BYTES, "encoding": encoding, **options}
        downloaded, attempts = download_blocks(requests, outputs, delivery, **options)
        outputs.table(DOWNLOAD_LOG).append(attempts)
        if failed_count := attempts.filter("NOT fetched").count():
            log.warning("%d of %d files could not be fetched", failed_count, len(urls))
        block_dfs.append(downloaded)
    blocks = union_by_name(*[df.drop("fetched_at") for df in block_dfs])
    return load_files(blocks, replace(layout, from_file=DOWNLOAD_COLUMNS), outputs)


def _read_blocks_from_disk(
    spark: SparkSession, years: Mapping[str, int], dataset: str, encoding: str
) -> DataFrame:
    files_by_year = {
        year: list_files(spark, [path for path in years if years[path] == year])
        for year in sorted(set(years.values()))
    }
    files = union_tagged(files_by_year, "file_year").withColumns(
        {"file_id": F.xxhash64("file_name"), "dataset": F.lit(dataset)}
    )
    return read_line_blocks(spark, list(years), files=files, encoding=encoding)


def school_totals(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the school name, line count and total enrollment for each year and school.

    The first and last line numbers locate the school in the source file. Lines with no school code
    are grouped together.
    """
    return lines.groupBy(*group_cols, "file_year", "cds_code").agg(
        F.max("school").alias("school"),
        F.count("*").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        sum_or_zero("enr_total").alias("enrolled"),
    )
