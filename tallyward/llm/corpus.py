"""Input preparation and checkpointing helpers for the corpus operators.

**Edge cases.** Null text is treated as an empty string, and long texts are never truncated.
Row-wise operators return one row per input row, regardless of its id, and replace any input column
that has the same name as an output column. Cross-document operators read only the id and text
columns, deduplicated with :func:`deduplicate_by_id`. Empty input gives empty output.
"""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.names import ColumnOrName, as_column
from tallyward.operators.joins import join_left
from tallyward.runtime import (
    MAX_BROADCAST_ROWS,
    checkpoint_measured,
    coalesce_by_row_count,
    limit_python_batches,
    releasing_shuffles,
    apply_join_hint,
    spread,
)
from tallyward.session import new_work_folder
from tallyward.sources.folder import Folder


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and apply :func:`prepare_corpus`."""
    return prepare_corpus(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def prepare_corpus(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame read directly from files for processing long texts.

    Small inputs are repartitioned across the cores. Unless already configured, Python worker
    batches are capped at 8 MB for the rest of the session, an eighth of Spark's default.
    """
    limit_python_batches(df.sparkSession)
    return spread(df)


def text_or_empty(column: ColumnOrName) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(as_column(column).cast("string"), F.lit(""))


def ascii_lower(column: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    text = as_column(column)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        translated
    )


def pack_other_columns(df: DataFrame, but: Collection[str] = ()) -> Column:
    """Pack all columns not listed in ``but`` into an ``others`` struct to avoid name collisions."""
    other_cols = [as_column(name) for name in df.columns if name.lower() not in but]
    return F.struct(*other_cols).alias("others")


def select_keyed_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select non-null ``doc_id`` and ``text``, deduplicated with :func:`deduplicate_by_id`."""
    doc_id = as_column(id_col).cast("long").alias("doc_id")
    return deduplicate_by_id(docs.select(doc_id, text_or_empty(text_col).alias("text")))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate rows by the id in the first column.

    Rows with a null id are dropped. For duplicate ids, the maximum row by the remaining columns is
    kept. Only ids are shuffled to detect duplicates, so a table without any avoids a full shuffle.
    """
    key, *value_cols = df.columns
    df = df.filter(as_column(key).isNotNull())
    id_counts_df = df.groupBy(as_column(key)).agg(F.count("*").alias("_times"))
    duplicate_ids_df, num_duplicate_ids = checkpoint_with_count(
        id_counts_df.filter("_times > 1").drop("_times")
    )
    if not num_duplicate_ids:
        return df
    duplicate_ids_df = apply_join_hint(duplicate_ids_df, num_duplicate_ids)
    max_row = F.max(F.struct(*map(as_column, value_cols))).alias("_row")
    deduplicated_df = (
        df.join(duplicate_ids_df, key, "semi").groupBy(as_column(key)).agg(max_row)
    )
    return df.join(duplicate_ids_df, key, "anti").union(
        deduplicated_df.select(as_column(key), "_row.*")
    )


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` to shared storage, compute ``metrics`` and release its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return checkpoint_measured(df, **metrics)


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` via :func:`checkpoint_with_metrics` and return it with its row count."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
    return checkpointed_df, metrics["rows"]


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` via :func:`checkpoint_with_metrics` and return only the DataFrame."""
    return checkpoint_with_count(df)[0]


def checkpoint_narrow(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame of ids and numbers, coalescing it if it has few rows."""
    return coalesce_by_row_count(*checkpoint_with_count(df))


def checkpoint_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table, adding a broadcast hint if its row count is small."""
    checkpointed_df, num_rows = checkpoint_with_count(df)
    return apply_join_hint(coalesce_by_row_count(checkpointed_df, num_rows), num_rows)


class WorkTables:
    """Intermediate tables in shared storage that a long job can delete when no longer needed."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_work_folder(spark))
        self._names: dict[DataFrame, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        name = self._folder.new_subfolder("step")
        with releasing_shuffles(spark):
            df.write.parquet(f"{self._folder.path}/{name}")
        table = spark.read.schema(df.schema).parquet(f"{self._folder.path}/{name}")
        self._names[table] = name
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables previously returned by :meth:`write`."""
        for table in tables:
            self._folder.discard_if_own(self._names.pop(table))


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join ``df`` to a narrow summary with one row per ``join_key``, including the null key.

    The summary is broadcast if its row count is small. Otherwise hot keys are split to reduce skew.
    """
    checkpointed_df, num_rows = checkpoint_with_count(summary_df)
    lookup_df = apply_join_hint(
        coalesce_by_row_count(checkpointed_df, num_rows), num_rows, max_broadcast_rows
    )
    return join_left(
        df, lookup_df, [join_key], split_hot_keys=num_rows > max_broadcast_rows
    )
