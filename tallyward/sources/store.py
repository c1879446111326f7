"""Versioned tables with atomic commits, so readers never see a partial write.

Every write goes to a new folder of plain Parquet or CSV files. Once Spark has finished, a small
manifest in ``_editions`` commits that folder as current. A job that fails midway leaves the
previous version intact and can safely be rerun. Files from earlier runs are superseded but never
deleted; :meth:`StoredTable.superseded` lists them for a retention policy.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.names import schema_ddl
from tallyward.operators.aggregates import deduplicate_by_key
from tallyward.operators.reshape import union_by_name
from tallyward.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    create_small_dataframe,
)
from tallyward.sources.csv import (
    read_quoted_csv,
    read_written_csv,
    write_csv_table,
    write_quoted_csv,
)
from tallyward.sources.folder import Folder, Journal

log = logging.getLogger(__name__)

# For a batch below this fraction of the existing rows, a key lookup is cheaper than shuffling them.
SMALL_BATCH_SHARE = 0.1

_DEFAULT_PARTITION = "all"
_PARTITION_COLUMN = "partition"
_DATA_FOLDER_PATTERN = rf"(edition-[^/]+(?:/{_PARTITION_COLUMN}=[^/]+)?)/[^/]+\z"

# Default bucket count for tables that receive frequent small batches. Jobs can configure more.
DEFAULT_NUM_BUCKETS = 8


def bucket_expression(expression: str, num_buckets: int = DEFAULT_NUM_BUCKETS) -> str:
    """Return a SQL expression that hash-partitions ``expression`` into ``num_buckets`` buckets."""
    return f"pmod(hash({expression}), {num_buckets})"


class StoredTable:
    """A versioned table stored under ``path``. Supports one writer at a time.

    ``partition_by`` lists low-cardinality columns or SQL expressions; for an upsert they must be
    derived from its key. ``quoted_csv`` distinguishes the string "NA" from null on read, which
    costs one more pass than ``csv``. Both are written as parallel part files unless
    ``single_file`` is set, which is intended for small, county-level tables.

    A write can include a ``tag``, any JSON value, which is committed atomically with its rows.
    Jobs use it to record progress, such as the last streaming batch applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: Literal["parquet", "csv", "quoted_csv"] = "parquet",
        single_file: bool = False,
    ):
        if partition_by and file_format != "parquet":
            raise ValueError("only Parquet tables can be partitioned")
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.single_file = single_file
        self._folder = Folder(spark, path)
        self._editions = Journal(spark, f"{self._folder.path}/_editions")
        self._retired: set[str] = set()

    def exists(self) -> bool:
        return self._editions.latest()[0] > 0

    @property
    def tag(self) -> Any:
        """The tag of the latest commit, or None if the table does not exist yet."""
        return self._manifest()["tag"] if self.exists() else None

    def partitions(self) -> list[str]:
        """Return the labels of the partitions that have been written."""
        return sorted(self._manifest()["folders"])

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current version's data folders, readable by Spark or any other tool."""
        current = self._manifest()["folders"]
        labels = sorted(current if partitions is None else partitions)
        return [
            f"{self._folder.path}/{name}"
            for label in labels
            for name in current.get(label, [])
        ]

    def superseded(self) -> list[str]:
        """Return the folders with no current data: superseded versions and uncommitted writes."""
        current = self.folders()
        all_folders = [f"{self._folder.path}/{name}" for name in self._folder.names()]
        return [
            folder
            for folder in all_folders
            if re.search(r"/edition-\d+-\w+$", folder)
            and not any(path.startswith(folder) for path in current)
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partition labels."""
        return self._read(self.folders(partitions))

    def replace(self, rows: DataFrame, tag: Any = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return it as read back from storage."""
        version, _ = self._editions.latest()
        return self._commit(version + 1, rows, self._write(version + 1, rows), tag)

    def replace_partitions(self, rows: DataFrame, tag: Any = None) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return the updated table."""
        version, current = self._extensible_by(rows)
        return self._commit(
            version + 1, rows, current | self._write(version + 1, rows), tag
        )

    def append(self, rows: DataFrame, tag: Any = None) -> DataFrame:
        """Append ``rows`` without rewriting existing files and return the updated table."""
        version, current = self._extensible_by(rows)
        return self._add(version + 1, rows, current, tag)

    def replace_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Delete the existing rows matching ``keys``, insert ``rows`` and return the updated table.

        A key's rows are deleted even if there are no replacements. Only folders containing a
        matching key are rewritten, so rows with new keys are simply appended.
        """
        version, current = self._extensible_by(rows)
        if current:
            keys = broadcast_if_small(keys)
            folder = F.regexp_extract(
                "_metadata.file_path", _DATA_FOLDER_PATTERN, 1
            ).alias("_folder")
            matched_df = (
                self.read()
                .select(*keys.columns, folder)
                .join(keys, keys.columns, "semi")
            )
            affected = {
                row["_folder"]
                for row in matched_df.select("_folder").distinct().collect()
            }
            existing_df = self._read(
                [f"{self._folder.path}/{name}" for name in affected]
            )
            rows = rows.unionByName(existing_df.join(keys, keys.columns, "anti"))
            current = {
                label: sorted(set(names) - affected) for label, names in current.items()
            }
        return self._add(version + 1, rows, current, None)

    def upsert(
        self, batch_df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Upsert a batch, keeping the entire latest row per key according to ``order_by``.

        The operation is idempotent and independent of batch order. Only the affected partitions
        are rewritten, and for a small batch only the existing rows with matching keys are
        shuffled. The batch is evaluated several times, so checkpoint it first if it is expensive
        to compute.
        """
        labels_df = batch_df.select(*key).select(self.partition_label().alias("label"))
        if not self.exists():
            return self.replace(deduplicate_by_key(batch_df, key, order_by))
        num_rows, affected_partitions = labels_df.agg(
            F.count("*"), F.collect_set("label")
        ).first()
        existing_df = self.read(affected_partitions)
        unchanged_dfs = []
        if (
            num_rows <= MAX_BROADCAST_ROWS
            and num_rows < SMALL_BATCH_SHARE * existing_df.count()
        ):
            keys_df = F.broadcast(batch_df.select(F.struct(*key).alias("_key")))
            join_condition = F.struct(*key) == F.col("_key")
            unchanged_dfs.append(existing_df.join(keys_df, join_condition, "left_anti"))
            existing_df = existing_df.join(keys_df, join_condition, "left_semi")
        latest_df = deduplicate_by_key(existing_df.unionByName(batch_df), key, order_by)
        return self.replace_partitions(union_by_name(latest_df, *unchanged_dfs))

    def partition_label(self) -> Column:
        """Build a row's partition label, hex-encoding values that are unsafe in a folder name."""
        parts = []
        for expression in self.partition_by:
            value = F.expr(expression).cast("string")
            safe_value = F.when(value.rlike(r"\A[A-Za-z0-9-]+\z"), value)
            parts.append(
                F.coalesce(
                    safe_value, F.concat(F.lit("_"), F.hex(value)), F.lit("_null")
                )
            )
        return F.concat_ws(".", *parts) if parts else F.lit(_DEFAULT_PARTITION)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        manifest = self._manifest()
        if not folders:
            return create_small_dataframe(self.spark, [], manifest["schema"])
        if manifest["format"] == "parquet":
            return self.spark.read.schema(schema_ddl(manifest["schema"])).parquet(
                *folders
            )
        reader = read_written_csv if manifest["format"] == "csv" else read_quoted_csv
        return reader(self.spark, folders, manifest["schema"])

    def _add(
        self, version: int, rows: DataFrame, kept: dict[str, list[str]], tag: Any
    ) -> DataFrame:
        kept = {label: names for label, names in kept.items() if names}
        new_folders = self._write(version, rows)
        merged = {
            label: kept.get(label, []) + names for label, names in new_folders.items()
        }
        return self._commit(version, rows, kept | merged, tag)

    def _manifest(self) -> dict[str, Any]:
        _, manifest = self._editions.latest()
        if manifest is None:
            raise FileNotFoundError(f"no table has been stored in {self._folder.path}")
        return manifest

    def _extensible_by(self, rows: DataFrame) -> tuple[int, dict[str, list[str]]]:
        """Validate ``rows`` against the table layout and return the current version and folders."""
        version, manifest = self._editions.latest()
        if manifest is None:
            return 0, {}
        layout = self._layout(rows)
        if any(manifest[field] != value for field, value in layout.items()):
            raise ValueError(
                f"rows laid out as {layout} do not fit into {self._folder.path}"
            )
        return version, manifest["folders"]

    def _layout(self, rows: DataFrame) -> dict[str, Any]:
        return {
            "format": self.file_format,
            "partition_by": list(self.partition_by),
            "schema": dict(rows.dtypes),
        }

    def _write(self, version: int, rows: DataFrame) -> dict[str, list[str]]:
        """Stage ``rows`` in an uncommitted folder and return the new folders by partition."""
        name = self._folder.new_subfolder(f"edition-{version}")
        path = f"{self._folder.path}/{name}"
        if self.partition_by:
            labelled_df = rows.select(
                "*", self.partition_label().alias(_PARTITION_COLUMN)
            )
            labelled_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
            children = [child for child in self._folder.names(name) if "=" in child]
            return {child.partition("=")[2]: [f"{name}/{child}"] for child in children}
        if self.file_format == "parquet":
            rows.write.parquet(path)
        elif self.file_format == "quoted_csv" and self.single_file:
            write_quoted_csv(rows, f"{path}/table.csv")
        else:
            write_csv_table(rows, path, self.single_file)
        return {_DEFAULT_PARTITION: [name]}

    def _commit(
        self, version: int, rows: DataFrame, folders: dict[str, list[str]], tag: Any
    ) -> DataFrame:
        previous_folders = self._manifest()["folders"] if version > 1 else {}
        self._editions.add(
            version, {"tag": tag, **self._layout(rows), "folders": folders}
        )
        log.info("stored edition %d of %s", version, self._folder.path)
        # A long-running job, such as a stream, cleans up the superseded folders it wrote itself.
        # The previous version is retained for one more commit because it may still have readers.
        for name in self._retired:
            self._folder.discard_if_own(name)
        self._retired = _get_referenced_folders(
            previous_folders
        ) - _get_referenced_folders(folders)
        return self.read()


def _get_referenced_folders(folders: dict[str, list[str]]) -> set[str]:
    """Return a manifest's data folders and their parent version folders."""
    names = set().union(*folders.values())
    return names | {name.partition("/")[0] for name in names}


def get_named_table(spark: SparkSession, dataset: str, name: str) -> StoredTable:
    """Return the table called ``name`` in the ``dataset`` folder."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_ -]*", name):
        raise ValueError(f"not a valid table name: {name!r}")
    return StoredTable(spark, f"{dataset}/{name}")


def publish_table(df: DataFrame, dataset: str, name: str) -> DataFrame:
    """Create or overwrite one table in a dataset and read it back. Other tables are unaffected."""
    return get_named_table(df.sparkSession, dataset, name).replace(df)
