"""A job's output directory, with tables organised into subdirectories by purpose:

* ``intermediate``: tables used by downstream jobs
* ``checks``: tables for an analyst to review before publishing
* ``final``: results for publication
* ``set_aside``: rejected input records, with the rejection reason
* ``models``: fitted coefficients and cluster centres
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyward.runtime import run_concurrently
from tallyward.session import new_work_folder
from tallyward.sources.store import StoredTable


class Outputs:
    """Manage the tables in an output directory, by default a new one under the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or new_work_folder(spark)

    def table(self, path: str, **options: Any) -> StoredTable:
        """Return the table at the relative ``path``. ``options`` go to :class:`StoredTable`."""
        return StoredTable(self.spark, f"{self.folder}/{path}", **options)

    def replace(self, path: str, rows: DataFrame, **options: Any) -> DataFrame:
        """Overwrite the table at ``path`` with ``rows``, then read it back and return it."""
        return self.table(path, **options).replace(rows)

    def replace_all(
        self, tables: Mapping[str, DataFrame], tag: Any = None, **options: Any
    ) -> None:
        """Overwrite multiple tables concurrently, given a mapping of path to DataFrame."""
        write_tasks = [
            partial(self.table(path, **options).replace, df, tag)
            for path, df in tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)
