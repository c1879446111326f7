"""Streaming jobs for fetched report pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import sum_or_zero
from tallyward.plans.reports.counts import with_race_counts
from tallyward.plans.reports.pages import (
    HTTP_OK,
    VERSION_ORDER_COLUMNS,
    REPORT_KEY_COLUMNS,
    parse_pages,
    filter_invalid_pages,
    filter_valid_pages,
)
from tallyward.plans.settings import COUNTY_DIGITS
from tallyward.runtime import checkpoint, run_concurrently
from tallyward.sources.store import DEFAULT_NUM_BUCKETS, StoredTable, bucket_expression
from tallyward.streaming.runner import (
    LiveTable,
    append_to_log,
    materialize_aggregate,
    start_stream,
)


def maintain_report_counts(
    fetches: DataFrame,
    folder: str,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> LiveTable:
    """Upsert each report's homeless student counts from its latest valid page.

    Invalid pages do not affect the counts and are quarantined with their rejection reason in
    ``<folder>/set_aside``. Each year is bucketed by county into ``buckets`` partitions, and each
    batch rewrites only the affected ones.
    """
    spark = fetches.sparkSession
    county_bucket = bucket_expression(f"left(cds, {COUNTY_DIGITS})", buckets)
    counts = StoredTable(
        spark, f"{folder}/table", partition_by=["school_year", county_bucket]
    )
    quarantine = StoredTable(spark, f"{folder}/set_aside")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        pages = checkpoint(with_race_counts(parse_pages(batch)))
        run_concurrently(
            batch.sparkSession,
            partial(
                counts.upsert,
                filter_valid_pages(pages),
                REPORT_KEY_COLUMNS,
                VERSION_ORDER_COLUMNS,
            ),
            partial(append_to_log, quarantine, filter_invalid_pages(pages), batch_id),
        )

    return LiveTable(counts, start_stream(fetches, apply_batch, folder, every))


def maintain_fetch_health(
    fetches: DataFrame, folder: str, every: str | None = None, window: str = "6 hours"
) -> LiveTable:
    """Maintain a crawl's fetch, failure and byte counts per time window and report level."""
    window_counts = fetches.groupBy(F.window("fetched_at", window), "agg_level").agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        F.count_if(F.col("http_status") != HTTP_OK).alias("http_errors"),
        sum_or_zero(F.octet_length("html")).alias("html_bytes"),
    )
    health = window_counts.selectExpr(
        "window.start AS window_start",
        "* EXCEPT (window)",
        "(timeouts + http_errors) / fetches AS failure_rate",
    )
    return materialize_aggregate(health, folder, every)
