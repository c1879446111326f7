"""Remove substrings that duplicate text in earlier documents, using suffix arrays.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), except that
the first document keeps its copy. Sampled suffixes are sharded by content. Each shard builds a
suffix array for every incoming batch, merge-scans it against the existing levels, and merges
levels of equal size; see ``suffix_arrays``. :class:`SuffixIndex` persists these levels between
incremental loads.

Each task deduplicates its own batch before the shuffle, so even a passage that appears in a third
of the corpus is sent only once per batch. With very many shards the shuffle runs in several
stages, each of which deduplicates in the same way.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.llm.arrays import (
    lists_from,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    run_starts,
    strings_to_bytes,
    strings_from_bytes,
)
from tallyward.llm.batches import Batches, iter_text_chunks
from tallyward.llm.corpus import (
    pack_other_columns,
    select_keyed_texts,
    checkpoint_step,
    text_or_empty,
)
from tallyward.llm.suffix_arrays import (
    MIN_WINDOW,
    SuffixArrayLevels,
    SuffixSampler,
    Suffixes,
    Window,
    covered_spans,
    hash_windows,
    merge_scan,
)
from tallyward.llm.words import find_byte_runs
from tallyward.runtime import evaluate_once

MAX_HOT_SEEDS = 1 << 16
# Sample one in N excerpts to detect hot seeds. They affect only partitioning, never the result.
_HOT_SEED_SAMPLING = 64
_EXCERPT_BYTES = 4096
# Estimated peak task memory per suffix in a shard, reached while merging the largest levels.
BYTES_PER_SUFFIX = 512
_KEPT_LEVEL, _MERGED_LEVEL, _NEW, _REPEATED = range(4)
_MESSAGE_SCHEMA = "address int, role int, frames array<binary>"
SPAN_SCHEMA = "doc_id long, start int, end int"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings for the search. None of them affect the result.

    Each task indexes about ``shard_suffixes`` suffixes, in batches of ``batch_suffixes``, and
    writes to at most ``fan_out`` partitions. Shards are processed in sequential ``waves``. Each
    wave rereads all texts but needs only its share of the total shuffle space, which is about twice
    the size of the texts.

    If a wave would exceed ``wave_shards`` shards, the shard size grows up to the limit set by the
    executors' Python memory. Beyond that, more waves are added.
    """

    shard_suffixes: int = 400_000
    batch_suffixes: int = 64_000
    fan_out: int = 256
    waves: int = 2
    wave_shards: int = 100_000

    def shard_size(self, total_suffixes: int, task_bytes: int) -> int:
        """Return the number of suffixes per shard, given the total and the memory per task."""
        target_size = total_suffixes // (self.waves * self.wave_shards) + 1
        return max(
            self.shard_suffixes, min(target_size, task_bytes // BYTES_PER_SUFFIX)
        )

    def in_waves(self, shards: int) -> list[range]:
        """Split the given number of shards into waves of roughly equal size."""
        size = -(-shards // max(self.waves, -(-shards // self.wave_shards)))
        return [
            range(start, min(start + size, shards)) for start in range(0, shards, size)
        ]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are all computed
    on the original input. Text repeated only within one document is kept. Returns the same columns
    as :func:`remove_spans`.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are left unchanged. Rows
    with a null id are dropped, and for duplicate ids the greatest text is used. Other columns are
    not read. Empty input produces empty output.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    return remove_spans(texts, find_repeated_spans(texts, min_bytes, sharding))


def find_repeated_spans(
    texts: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Find the spans (``doc_id``, ``start``, ``end``) :func:`remove_repeats` removes from keyed texts."""
    sampler = _build_sampler(texts, min_bytes, sharding, growth=1)
    spans = []
    for shards in sharding.in_waves(sampler.shards):
        results = _search_shards(
            _Route(sampler, sharding, shards), texts, levels=[], keep_level=False
        )
        spans.append(checkpoint_step(_merge_spans(results)))
    return reduce(DataFrame.union, spans)


@dataclass(frozen=True)
class SuffixIndex:
    """Incremental suffix array index over all documents loaded so far.

    ``levels`` are materialized tables, oldest and largest first. They are merged like carries in a
    binary counter, so each suffix is rewritten a logarithmic number of times.
    """

    sampler: SuffixSampler
    sharding: ShardingConfig
    deliveries: int = 0
    levels: tuple[DataFrame, ...] = ()

    @staticmethod
    def planned_for(
        docs: DataFrame,
        deliveries: int,
        min_bytes: int = 50,
        sharding: ShardingConfig = ShardingConfig(),
    ) -> "SuffixIndex":
        """Create an empty index sized for ``deliveries`` incremental loads similar to ``docs``."""
        return SuffixIndex(
            _build_sampler(select_keyed_texts(docs), min_bytes, sharding, deliveries),
            sharding,
        )

    def add(self, docs: DataFrame) -> tuple[DataFrame, "SuffixIndex"]:
        """Return the new duplicate spans (``doc_id``, ``start``, ``end``) and the updated index.

        A new document with a small id can turn previously loaded text into a duplicate, and those
        spans are reported too. Combined across all loads, the spans match :func:`remove_repeats`.
        """
        n_merged = ((self.deliveries + 1) & ~self.deliveries).bit_length() - 1
        kept_levels = self.levels[: len(self.levels) - n_merged]
        roles = [_KEPT_LEVEL] * len(kept_levels) + [_MERGED_LEVEL] * n_merged
        levels = [
            level.select("address", F.lit(role), "frames")
            for level, role in zip(self.levels, roles, strict=True)
        ]
        route = _Route(self.sampler, self.sharding, range(self.sampler.shards))
        results = checkpoint_step(
            _search_shards(route, select_keyed_texts(docs), levels, keep_level=True)
        )
        level = results.filter("frames IS NOT NULL").select("address", "frames")
        updated_index = replace(
            self, deliveries=self.deliveries + 1, levels=(*kept_levels, level)
        )
        return _merge_spans(results), updated_index


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove possibly overlapping byte ranges from keyed ``texts``.

    ``text`` is replaced by ``n_bytes``, ``spans`` (the maximal removed ranges), ``kept`` (the
    remaining bytes) and a new ``text``, which also omits any partially removed UTF-8 character.
    Input columns with those names are overwritten, and all others pass through regardless of their
    names. Null text is treated as empty.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    passthrough = pack_other_columns(texts, but=("text", "n_bytes", "spans", "kept"))
    packed = texts.select("doc_id", passthrough, text_or_empty("text").alias("text"))
    added_ddl = (
        "n_bytes long, starts array<long>, ends array<long>, kept binary, mended string"
    )
    schema = StructType(
        [packed.schema["others"], *StructType.fromDDL(added_ddl)]
    ).toNullable()
    joined = packed.join(spans_by_doc, "doc_id", "left").select(
        "others", "text", "spans"
    )
    return joined.mapInArrow(_cut, schema).selectExpr(
        "others.*",
        "n_bytes",
        "zip_with(starts, ends, (a, b) -> named_struct('start', a, 'end', b)) AS spans",
        "kept",
        "coalesce(mended, string(kept)) AS text",
    )


def _build_sampler(
    texts: DataFrame, min_bytes: int, sharding: ShardingConfig, growth: int
) -> SuffixSampler:
    """Choose the shard count from the corpus size and detect hot seeds that would cause skew."""
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"a repeat has at least {MIN_WINDOW} bytes")
    window = Window(min_bytes)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_suffixes = growth * n_bytes * 3 // (2 * window.reach + 1)
    cores = texts.sparkSession.sparkContext.defaultParallelism
    min_shards = min(cores * sharding.waves, n_suffixes // sharding.batch_suffixes)
    shard_size = sharding.shard_size(n_suffixes, _task_bytes(texts.sparkSession))
    n_shards = max(n_suffixes // shard_size + 1, min_shards)

    base_sampler = SuffixSampler(window, 1, np.zeros(0, np.int64))
    hot_seeds = (
        _sample_excerpts(texts)
        .mapInArrow(partial(_count_seeds, base_sampler), "seed long, keys long")
        .groupBy("seed")
        .agg(F.sum("keys").alias("keys"))
        .filter(F.col("keys") * (growth * _HOT_SEED_SAMPLING) > shard_size / 4)
        .orderBy(F.desc("keys"), "seed")
        .limit(MAX_HOT_SEEDS)
    )
    return SuffixSampler(
        window,
        n_shards,
        np.array(sorted(row.seed for row in hot_seeds.collect()), np.int64),
    )


def _sample_excerpts(texts: DataFrame) -> DataFrame:
    """Sample evenly spaced excerpts for hot seed detection, offset by a hash of the document id.

    Every byte is equally likely to be sampled. Sampling whole documents would also be uniform, but
    would usually miss the few long documents that can overload a shard on their own.
    """
    offset_sql = f"pmod(xxhash64(doc_id), {_HOT_SEED_SAMPLING}) * {_EXCERPT_BYTES}"
    starts_sql = f"sequence({offset_sql}, length(raw) - 1, {_HOT_SEED_SAMPLING * _EXCERPT_BYTES})"
    excerpt_sql = (
        f"make_valid_utf8(string(substring(raw, int(start) + 1, {_EXCERPT_BYTES})))"
    )
    sampled_texts = texts.filter(f"octet_length(text) > {offset_sql}")
    return evaluate_once(sampled_texts, "raw", F.col("text").cast("binary")).selectExpr(
        "doc_id", f"explode(transform({starts_sql}, start -> {excerpt_sql})) AS text"
    )


def _task_bytes(spark: SparkSession) -> int:
    """Return the executor Python memory per core in bytes, or 0 if unknown."""
    conf = spark.sparkContext._jsc.getConf()
    cores = conf.getInt("spark.executor.cores", 0)
    return (
        cores
        and (conf.getSizeAsMb("spark.executor.pyspark.memory", "0") << 20) // cores
    )


def _count_seeds(sampler: SuffixSampler, batches: Batches) -> Batches:
    for suffixes in _sample_suffixes(sampler, range(1), batches):
        if suffixes.size:
            keys = np.unique(suffixes.key)
            starts = np.arange(len(keys)) * keys.itemsize
            seeds = hash_windows(keys.view(np.uint8), starts, sampler.window.seed)
            seeds, counts = np.unique(seeds, return_counts=True)
            yield pa.record_batch({"seed": seeds, "keys": counts})


def _sample_suffixes(
    sampler: SuffixSampler, shards: range, batches: Batches
) -> Iterator[Suffixes]:
    for chunk in iter_text_chunks(batches):
        yield from sampler.sample(
            chunk["doc_id"].to_numpy(), *strings_to_bytes(chunk["text"]), shards
        )


def _batch_suffixes(parts: Iterable[Suffixes], size: int) -> Iterator[Suffixes]:
    pending, count = [], 0
    for part in parts:
        pending.append(part)
        count += part.size
        if count >= size:
            batch = Suffixes.joined(pending)
            pending = []
            count = 0
            yield batch
    if count:
        yield Suffixes.joined(pending)


def _search_shards(
    route: "_Route", texts: DataFrame, levels: Sequence[DataFrame], keep_level: bool
) -> DataFrame:
    """Return duplicate span rows, plus one row per shard with its new level if ``keep_level``."""
    n_partitions, spread = len(route.shards), 1
    while spread * route.sharding.fan_out < n_partitions:
        spread *= route.sharding.fan_out
    messages = texts.mapInArrow(partial(route.send, spread), _MESSAGE_SCHEMA)
    while spread > 1:
        spread //= route.sharding.fan_out
        shuffled = messages.repartitionById(n_partitions, "address")
        messages = shuffled.mapInArrow(partial(route.forward, spread), _MESSAGE_SCHEMA)
    shuffled = reduce(DataFrame.union, levels, messages).repartitionById(
        n_partitions, "address"
    )
    if levels:
        shuffled = shuffled.sortWithinPartitions("role")
    schema = f"{SPAN_SCHEMA}, address int, frames array<binary>"
    return shuffled.mapInArrow(partial(route.index, keep_level), schema)


@dataclass(frozen=True)
class _Route:
    """Partition functions that route suffixes to ``shards`` as compressed messages and index them.

    A stage with ``spread`` > 1 routes a suffix only to the correct group of ``spread`` shards.
    """

    sampler: SuffixSampler
    sharding: ShardingConfig
    shards: range

    def send(self, spread: int, batches: Batches) -> Batches:
        return self._dispatch(
            _sample_suffixes(self.sampler, self.shards, batches), spread
        )

    def forward(self, spread: int, batches: Batches) -> Batches:
        repeat_batches: list[pa.RecordBatch] = []

        def iter_new_suffixes() -> Iterator[Suffixes]:
            for batch in batches:
                is_new = batch["role"].to_numpy() == _NEW
                repeat_batches.append(batch.filter(~is_new))
                yield from (
                    suffixes for _, suffixes in self._opened([batch.filter(is_new)])
                )

        yield from self._dispatch(iter_new_suffixes(), spread)
        yield from repeat_batches

    def index(self, keep_level: bool, batches: Batches) -> Batches:
        shard_index = SuffixArrayLevels(self.sampler.window)
        by_role: dict[int, list[Suffixes]] = {
            _KEPT_LEVEL: [],
            _MERGED_LEVEL: [],
            _REPEATED: [],
        }

        def iter_new_suffixes() -> Iterator[Suffixes]:
            for role, suffixes in self._opened(batches):
                if role == _NEW:
                    yield suffixes
                else:
                    by_role[role].append(suffixes)

        for batch in _batch_suffixes(iter_new_suffixes(), self.sharding.batch_suffixes):
            yield self._span_rows(
                shard_index.add(batch, by_role[_KEPT_LEVEL] + by_role[_MERGED_LEVEL])
            )
        yield from map(self._span_rows, by_role[_REPEATED])
        if keep_level and (
            levels_to_merge := by_role[_MERGED_LEVEL] + shard_index.levels
        ):
            level = Suffixes.joined(levels_to_merge).sorted()
            message = _build_message_batch(
                [TaskContext.get().partitionId()], _NEW, [level]
            )
            yield _build_result_batch(
                1, address=message["address"], frames=message["frames"]
            )

    def _dispatch(self, parts: Iterable[Suffixes], spread: int) -> Batches:
        n_partitions = len(self.shards)
        for batch in _batch_suffixes(parts, 3 * self.sharding.batch_suffixes):
            batch = batch.sorted().condensed(self.sampler.window)
            repeats = merge_scan(batch, [], self.sampler.window)
            batch = batch.take(np.flatnonzero(batch.fresh))
            # Partition ids depend only on the data, so routing is deterministic on task retry.
            for role, suffixes in ((_NEW, batch), (_REPEATED, repeats)):
                group_start = (
                    (suffixes.shard.astype(np.int64) - self.shards.start)
                    // spread
                    * spread
                )
                salt = suffixes.doc_id + suffixes.anchor
                partition_ids = group_start + salt % np.minimum(
                    spread, n_partitions - group_start
                )
                if role == _REPEATED:
                    partition_ids = salt % n_partitions
                    suffixes = suffixes._replace(key=np.zeros_like(suffixes.key))
                order = np.lexsort((suffixes.anchor, suffixes.doc_id, partition_ids))
                starts = np.flatnonzero(run_starts(partition_ids[order]))
                if len(starts):
                    payloads = map(suffixes.take, np.split(order, starts[1:]))
                    yield _build_message_batch(
                        partition_ids[order[starts]], role, payloads
                    )

    def _opened(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Suffixes]]:
        for batch in batches:
            for role, frames in zip(batch["role"].to_pylist(), batch["frames"]):
                yield role, Suffixes.from_frames(frames.as_py(), self.sampler.window)

    def _span_rows(self, repeats: Suffixes) -> pa.RecordBatch:
        start, end = covered_spans(repeats, self.sampler.window)
        return _build_result_batch(
            repeats.size, doc_id=repeats.doc_id, start=start, end=end
        )


def _build_message_batch(
    partition_ids: Sequence[int], role: int, payloads: Iterable[Suffixes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "address": pa.array(partition_ids, pa.int32()),
            "role": np.full(len(partition_ids), role, np.int32),
            "frames": pa.array(
                [payload.to_frames() for payload in payloads], pa.list_(pa.binary())
            ),
        }
    )


def _build_result_batch(count: int, **columns) -> pa.RecordBatch:
    int_fields = dict.fromkeys(["start", "end", "address"], pa.int32())
    fields = {"doc_id": pa.int64(), **int_fields, "frames": pa.list_(pa.binary())}
    return pa.record_batch(
        {name: pa.nulls(count, dtype) for name, dtype in fields.items()} | columns
    )


def _merge_spans(results: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans within each Arrow batch."""

    def merge(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids, starts, ends = (column.to_numpy() for column in batch.columns)
            doc_offsets = np.cumsum(run_starts(doc_ids)) << 32
            running_max_end = np.maximum.accumulate(doc_offsets + ends)
            group_starts = np.flatnonzero(
                doc_offsets + starts > np.append(0, running_max_end[:-1])
            )
            merged = [
                doc_ids[group_starts],
                starts[group_starts],
                np.maximum.reduceat(ends, group_starts),
            ]
            yield pa.record_batch(merged, names=batch.column_names)

    spans = results.filter("doc_id IS NOT NULL").select("doc_id", "start", "end")
    sorted_spans = spans.repartition("doc_id").sortWithinPartitions("doc_id", "start")
    return sorted_spans.mapInArrow(merge, SPAN_SCHEMA)


def _cut(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        data, lengths = strings_to_bytes(chunk["text"])
        doc_indices = lengths_to_row_indices(
            chunk["spans"].value_lengths().fill_null(0).to_numpy()
        )
        deltas = np.zeros(len(data) + 1, np.int32)
        for boundary, delta in zip(chunk["spans"].flatten().flatten(), (1, -1)):
            positions = lengths_to_offsets(lengths)[doc_indices] + np.clip(
                boundary.to_numpy(), 0, lengths[doc_indices]
            )
            np.add.at(deltas, positions, np.int32(delta))
        removed = np.cumsum(deltas[:-1], dtype=np.int32) > 0
        starts, sizes, counts = find_byte_runs(removed, lengths)
        kept_bytes = strings_from_bytes(
            data[~removed], lengths - row_sums(sizes, counts), pa.binary()
        )
        relative_starts = starts - np.repeat(lengths_to_offsets(lengths)[:-1], counts)
        yield pa.record_batch(
            {
                "others": chunk["others"],
                "n_bytes": lengths,
                "starts": lists_from(relative_starts, counts),
                "ends": lists_from(relative_starts + sizes, counts),
                "kept": kept_bytes,
                "mended": _drop_split_characters(
                    data, lengths, removed, starts, starts + sizes
                ),
            }
        )


def _drop_split_characters(data, lengths, removed, starts, ends) -> pa.Array:
    """Return each remaining text without partial UTF-8 characters, or null if it has none."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    is_continuation[lengths_to_offsets(lengths)] = False
    drop_mask = removed.copy()
    for _ in range(3):
        starts = starts[is_continuation[starts]] - 1
        ends = ends[is_continuation[ends]] + 1
        drop_mask[starts] = drop_mask[ends - 1] = True
    has_split = np.zeros(len(lengths), bool)
    has_split[
        lengths_to_offsets(lengths).searchsorted(
            np.flatnonzero(drop_mask ^ removed), "right"
        )
        - 1
    ] = True
    keep_mask = np.repeat(has_split, lengths) & ~drop_mask
    texts = strings_from_bytes(data[keep_mask], row_sums(keep_mask, lengths))
    return texts.take(pa.array(np.arange(len(lengths)), mask=~has_split))
