"""Helpers for reading file streams and writing streams to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward.functions.names import schema_ddl
from tallyward.runtime import checkpoint_measured
from tallyward.sources.store import StoredTable
from tallyward.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000
BATCHES_PER_COMPACTION = 100


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the running query that updates it after each batch."""

    table: StoredTable
    query: StreamingQuery

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the schema of the input ``table``."""
    reader = spark.readStream.schema(schema_ddl(SCHEMAS[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def start_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch, resuming from the checkpoint under ``folder``.

    ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes all
    available data and stops, which suits a scheduled job. Spark can replay the last batch after a
    restart, so ``apply_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{folder}/progress").start()


def materialize_aggregate(
    aggregate: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Overwrite a stored table with a low-cardinality streaming aggregate after each batch."""
    table = StoredTable(aggregate.sparkSession, f"{folder}/table")

    def overwrite_table(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch, tag=batch_id)

    return LiveTable(
        table,
        start_stream(aggregate, overwrite_table, folder, every, output_mode="complete"),
    )


def add_to_sums(
    table: StoredTable,
    increments: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Add a batch's increments to stored sums exactly once, applying ``combine`` to their union.

    Only the affected partitions are read and rewritten. The batch ID is committed together with
    the sums, so a replayed batch is skipped.
    """
    if table.tag == batch_id:
        return
    if table.exists():
        affected_partitions = None
        if table.partition_by:
            labels = F.collect_set(table.partition_label())
            increments, metrics = checkpoint_measured(increments, labels=labels)
            affected_partitions = metrics["labels"]
        increments = increments.unionByName(
            table.read(affected_partitions).select(*increments.columns)
        )
    table.replace_partitions(combine(increments), tag=batch_id)


def append_to_log(
    log: StoredTable,
    rows: DataFrame,
    batch_id: int,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append a batch's rows exactly once, and periodically compact the log.

    ``condense`` optionally drops obsolete rows during compaction.
    """
    if log.tag == batch_id:
        return
    stored = log.append(rows, tag=batch_id)
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        log.replace(condense(stored) if condense else stored, tag=batch_id)
