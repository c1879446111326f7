"""Test sharding of repeat detection for corpora from a few documents to 100 TB."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm import repeats
from tallyward.llm.repeats import BYTES_PER_SUFFIX, ShardingConfig, remove_repeats
from tallyward.llm.suffix_arrays import SuffixSampler, Window
from tests.llm.samples import make_documents
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("suffixes", "task_bytes", "size", "waves"),
    [
        (2 * 10**9, 4 << 30, 400_000, 2),
        (6 * 10**11, 4 << 30, 3_000_001, 2),
        (6 * 10**12, 4 << 30, 1 << 23, 8),
        (6 * 10**11, 0, 400_000, 16),
    ],
    ids=["small shards", "grown shards", "memory is full", "memory is unknown"],
)
def test_shard_size_grows_before_wave_count(suffixes, task_bytes, size, waves):
    sharding = ShardingConfig()
    num_shards = suffixes // size + 1
    assert sharding.shard_size(suffixes, task_bytes) == size
    planned_waves = sharding.in_waves(num_shards)
    assert (
        len(planned_waves) == waves
        and max(map(len, planned_waves)) <= sharding.wave_shards
    )
    assert [0, *(wave.stop for wave in planned_waves)] == [
        *(wave.start for wave in planned_waves),
        num_shards,
    ]


def test_shard_stays_within_memory_budget():
    rng = random.Random(1)
    sampler = SuffixSampler(Window(50), 1, np.zeros(0, np.int64))
    texts = [rng.randbytes(2000).hex() for _ in range(4000)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    num_suffixes = sum(
        part.size for part in repeats._sample_suffixes(sampler, range(1), [batch])
    )
    route = repeats._Route(sampler, ShardingConfig(), range(1))
    routed_batches = list(route.send(1, [batch]))
    tracemalloc.start()
    num_output_rows = sum(map(len, route.index(False, routed_batches)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_output_rows == 0 and peak_bytes / num_suffixes < BYTES_PER_SUFFIX


@pytest.mark.parametrize("task_bytes", [100 * BYTES_PER_SUFFIX, 1 << 30])
def test_result_is_independent_of_shard_size_and_wave_count(
    spark, monkeypatch, task_bytes
):
    monkeypatch.setattr(repeats, "_task_bytes", lambda _: task_bytes)
    passages = [random.Random(seed).randbytes(100).hex() for seed in range(21)]
    texts = {
        doc_id: f"{passages[doc_id]} {passages[doc_id + 1]}" for doc_id in range(20)
    }
    sharding = ShardingConfig(shard_suffixes=20, waves=1, wave_shards=2)
    result_df = remove_repeats(make_documents(spark, texts), sharding=sharding).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        result_df, [(n, text[200:] if n else text) for n, text in texts.items()]
    )
