"""A suffix index persisted to a directory, so each corpus batch can be ingested by a separate job."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyward.llm.repeats import SPAN_SCHEMA, ShardingConfig, SuffixIndex
from tallyward.llm.suffix_arrays import SuffixSampler, Window
from tallyward.sources.folder import Folder, Journal


class StoredSuffixIndex:
    """Stores :class:`SuffixIndex` levels and detected duplicate spans as Parquet under ``path``.

    Each batch writes one level and its spans, then commits atomically with a single journal entry.
    A job that stops before committing leaves the index unchanged. If two jobs write concurrently,
    the second fails. Levels compacted by a later job remain on disk but are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, f"{self._folder.path}/journal")

    def create(
        self,
        sample_docs: DataFrame,
        num_batches: int,
        min_bytes: int = 50,
        sharding: ShardingConfig = ShardingConfig(),
    ) -> None:
        """Create an empty index sized for ``num_batches`` batches. Never overwrites an existing index."""
        sampler = SuffixIndex.planned_for(
            sample_docs, num_batches, min_bytes, sharding
        ).sampler
        config = {
            "min_bytes": min_bytes,
            "shards": sampler.shards,
            "sharding": asdict(sharding),
        }
        initial_state = {
            "hot_seeds": sampler.hot_seeds.tolist(),
            "levels": [],
            "spans": [],
        }
        self._journal.add(1, config | initial_state)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its duplicate spans, as in :meth:`SuffixIndex.add`.

        Re-ingesting unchanged documents or adding an empty batch marks no additional text for
        removal. An id must not be reused with different text.
        """
        version, state = self._latest()
        hot_seeds = np.array(state["hot_seeds"], np.int64)
        spans, updated_index = SuffixIndex(
            SuffixSampler(Window(state["min_bytes"]), state["shards"], hot_seeds),
            ShardingConfig(**state["sharding"]),
            deliveries=len(state["spans"]),
            levels=tuple(
                self._spark.read.parquet(self._path(name)) for name in state["levels"]
            ),
        ).add(docs)
        level_dir = self._write("level", updated_index.levels[-1])
        spans_dir = self._write("spans", spans)
        levels = [*state["levels"][: len(updated_index.levels) - 1], level_dir]
        self._journal.add(
            version + 1,
            state | {"levels": levels, "spans": [*state["spans"], spans_dir]},
        )
        return self._read_spans([spans_dir])

    def spans(self) -> DataFrame:
        """Return the duplicate spans from all batches, for use with ``remove_spans``."""
        return self._read_spans(self._latest()[1]["spans"])

    def _latest(self) -> tuple[int, dict]:
        version, state = self._journal.latest()
        if state is None:
            raise FileNotFoundError(
                f"no suffix index has been created in {self._folder.path}"
            )
        return version, state

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def _write(self, prefix: str, df: DataFrame) -> str:
        name = self._folder.new_subfolder(prefix)
        df.write.parquet(self._path(name))
        return name

    def _read_spans(self, names: list[str]) -> DataFrame:
        return self._spark.read.schema(SPAN_SCHEMA).parquet(*map(self._path, names))
