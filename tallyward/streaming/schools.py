"""Streaming jobs for enrollment and absence records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import sum_or_zero
from tallyward.functions.hashing import fingerprint
from tallyward.functions.names import quoted
from tallyward.operators.aggregates import ratio_of_sums
from tallyward.plans.schools.absence import VERSION_ORDER_COLUMNS, select_school_rows
from tallyward.plans.schools.codes import extract_county_code
from tallyward.runtime import MAX_BROADCAST_ROWS, checkpoint, checkpoint_measured
from tallyward.sources.store import DEFAULT_NUM_BUCKETS, StoredTable, bucket_expression
from tallyward.streaming.runner import (
    LiveTable,
    add_to_sums,
    append_to_log,
    materialize_aggregate,
    start_stream,
)

DISTRICT_KEY_COLUMNS = (
    "academic_year",
    "county_code",
    "district_code",
    "reporting_category",
)
SCHOOL_KEY_COLUMNS = (*DISTRICT_KEY_COLUMNS, "school_code")


def maintain_enrollment_totals(
    enrollment: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain enrollment totals per year, county and ethnic code, deduplicating redelivered rows.

    The state holds a 16-byte fingerprint for every distinct row ever seen, so a large deployment
    should keep it on disk with Spark's RocksDB state store.
    """
    row_fingerprint = fingerprint(*map(quoted, enrollment.columns)).alias("row")
    projected = enrollment.select(
        row_fingerprint, "file_year", extract_county_code(), "ethnic", "enr_total"
    )
    totals = (
        projected.mapInArrow(_deduplicate_map_side, projected.schema)
        .dropDuplicates(["row"])
        .groupBy("file_year", "county_cds", "ethnic")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("enr_total").isNull()).alias("missing_rows"),
            sum_or_zero("enr_total").alias("enrolled"),
        )
    )
    return materialize_aggregate(totals, folder, every)


def _deduplicate_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to avoid skew, as streaming deduplication has no map-side step."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def maintain_absence_rates(
    absenteeism: DataFrame,
    folder: str,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> LiveTable:
    """Maintain district absence rates from the latest version of each school's record.

    Newer versions are appended to a log in ``<folder>/versions``, and the rates are updated with
    the delta from the superseded version. Both tables bucket each year by county into ``buckets``
    partitions. Each batch rewrites the affected partitions of the rates table, but only scans
    those of the much larger log, which is compacted periodically.
    """
    spark = absenteeism.sparkSession
    partition_by = ["academic_year", bucket_expression("county_code", buckets)]
    rates = StoredTable(spark, f"{folder}/table", partition_by)
    versions = StoredTable(spark, f"{folder}/versions", partition_by)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if versions.tag == batch_id:
            return
        changes = _find_changed_records(batch, versions)
        # Commit the rates first: until the log is also committed, a replay finds the same changes.
        add_to_sums(
            rates, _compute_count_deltas(changes), batch_id, _compute_district_rates
        )
        append_to_log(
            versions, changes.drop("displaced"), batch_id, _get_latest_versions
        )

    school_records = select_school_rows(absenteeism).dropna(
        subset=list(SCHOOL_KEY_COLUMNS)
    )
    stream = school_records.select(
        *SCHOOL_KEY_COLUMNS, F.struct(*VERSION_ORDER_COLUMNS).alias("version")
    )
    return LiveTable(rates, start_stream(stream, apply_batch, folder, every))


def _get_latest_versions(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*SCHOOL_KEY_COLUMNS).agg(F.max("version").alias("version"))


def _find_changed_records(batch: DataFrame, versions: StoredTable) -> DataFrame:
    """Return the batch's new or updated records, with any superseded version in ``displaced``."""
    join_keys = list(SCHOOL_KEY_COLUMNS)
    incoming, metrics = checkpoint_measured(
        _get_latest_versions(batch),
        rows=F.count("*"),
        labels=F.collect_set(versions.partition_label()),
    )
    stored = (
        versions.read(metrics["labels"]) if versions.exists() else incoming.limit(0)
    )
    if metrics["rows"] <= MAX_BROADCAST_ROWS:
        stored = stored.join(
            F.broadcast(incoming.select(*join_keys)), join_keys, "left_semi"
        )
    latest_stored = _get_latest_versions(stored).withColumnRenamed(
        "version", "displaced"
    )
    joined = incoming.join(latest_stored, join_keys, "left")
    return checkpoint(joined.filter("displaced IS NULL OR version > displaced"))


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        *DISTRICT_KEY_COLUMNS,
        "bigint(displaced IS NULL) AS schools",
        "nvl(version.absent_count, 0) - nvl(displaced.absent_count, 0) AS absent_total",
        "nvl(version.eligible_count, 0) - nvl(displaced.eligible_count, 0) AS eligible_total",
    )


def _compute_district_rates(sums: DataFrame) -> DataFrame:
    school_count = F.sum("schools").alias("schools")
    return ratio_of_sums(
        sums,
        DISTRICT_KEY_COLUMNS,
        "absent_total",
        "eligible_total",
        also=[school_count],
    )
