"""Spark execution helpers for checkpointing, size checks and parallelism."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.names import schema_ddl
from tallyward.session import shared_folder

# About 100 MB as a hash table, for the narrow rows of keys and numbers that are broadcast here.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

NARROW_ROWS_PER_TASK = 200_000

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = checkpoint(df.observe(observation, *metric_columns))
    return checkpointed_df, observation.get


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in this block, unless already configured.

    Otherwise the files remain until garbage collection, and a job with many materialized steps
    needs disk space for all of them at once.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def limit_python_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    A worker uses several times the batch size in memory, and Spark's default limit is 64 MB. The
    limit is read at query execution time, so it is left set. A larger row is still sent whole.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def coalesce_by_row_count(saved: DataFrame, rows: int) -> DataFrame:
    """Coalesce a checkpoint of narrow rows by its row count, to avoid many small tasks."""
    parallelism = saved.sparkSession.sparkContext.defaultParallelism
    return saved.coalesce(max(parallelism, rows // NARROW_ROWS_PER_TASK))


def apply_join_hint(
    lookup_df: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Apply a join hint to a narrow lookup table based on its row count, ``rows``.

    Tables of up to ``max_rows`` are broadcast. Larger ones use a sort-merge join, where adaptive
    query execution splits skewed keys across tasks.
    """
    return F.broadcast(lookup_df) if rows <= max_rows else lookup_df.hint("merge")


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly checkpoint and count a lookup table, then pass it to :func:`apply_join_hint`.

    Without the hint, Spark would shuffle the large side of the join before detecting that the
    lookup is small.
    """
    checkpointed_df, metrics = checkpoint_measured(lookup_df, rows=F.count("*"))
    return apply_join_hint(checkpointed_df, metrics["rows"], max_rows)


def broadcast_if_small_in_bytes(lookup_df: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but use a byte limit for lookups with string columns."""
    checkpointed_df, metrics = checkpoint_measured(
        lookup_df, bytes=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return apply_join_hint(checkpointed_df, metrics["bytes"] or 0, MAX_BROADCAST_BYTES)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver. Above ``max_rows``, raise an error instead of truncating."""
    checkpointed_df, metrics = checkpoint_measured(df, rows=F.count("*"))
    if metrics["rows"] > max_rows:
        raise ValueError(
            f"expected at most {max_rows} {description}, found {metrics['rows']}"
        )
    return checkpointed_df.collect()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients, without a Python worker."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), schema_ddl(schema))


def spread(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with enough parallelism is returned unchanged, without a shuffle. ``rows`` should come
    directly from a file scan; if it is expensive to compute, pass the underlying ``scan``.
    """
    scan = rows if scan is None else scan
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    num_partitions = scan.rdd.getNumPartitions()
    has_enough_partitions = num_partitions >= 2 * parallelism
    if parallelism <= num_partitions < 2 * parallelism:
        # Spark creates one file split per core, but a split without a row group is empty.
        has_enough_partitions = (
            scan.select(F.spark_partition_id()).distinct().count() >= 0.75 * parallelism
        )
    return rows if has_enough_partitions else rows.repartition(parallelism)


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Predicate pushdown through a projection inlines the column's expression into the filter. Spark
    does not do this for generators, so the expression is wrapped in one that yields a single row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
