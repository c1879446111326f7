import hashlib
import random
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tallyward.llm import queries
from tallyward.llm.arrays import strings_to_bytes
from tallyward.llm.repeats import (
    ShardingConfig,
    SuffixIndex,
    remove_spans,
    remove_repeats,
)
from tallyward.llm.suffix_arrays import (
    SuffixArrayLevels,
    SuffixSampler,
    Suffixes,
    Window,
    covered_spans,
)
from tests.llm import brute_force
from tests.llm.samples import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS_BY_ID,
    make_documents,
    generate_near_duplicates,
    make_edge_case_documents,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_dir, table

TINY_SHARDING = ShardingConfig(
    shard_suffixes=400, batch_suffixes=50, fan_out=3, waves=2
)


def sample_suffixes(texts: dict[int, str], sampler: SuffixSampler) -> list[Suffixes]:
    data, lengths = strings_to_bytes(pa.array(texts.values(), pa.string()))
    return list(
        sampler.sample(np.array(list(texts)), data, lengths, range(sampler.shards))
    )


def assert_repeats_removed(
    result_df: DataFrame, texts: dict[int, str], length: int = 50
) -> None:
    actual = {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    }
    assert actual == brute_force.without_repeats(texts, length)


@settings(max_examples=200, deadline=None)
@given(st.data(), st.sampled_from([16, 17, 50, 90]))
def test_levels_find_all_repeats_in_any_insertion_order(data, length):
    fragments = data.draw(
        st.lists(st.text("ab\0é", min_size=1, max_size=40), min_size=1, max_size=5)
    )
    text_strategy = st.lists(st.sampled_from(fragments), max_size=25).map("".join)
    texts = data.draw(st.dictionaries(st.integers(-9, 9), text_strategy, max_size=9))
    window = Window(length)
    index = SuffixArrayLevels(window)
    sampler = SuffixSampler(window, 1, np.zeros(0, np.int64))
    actual = set()
    for doc_id, content in texts.items():
        for batch in sample_suffixes({doc_id: content}, sampler):
            repeats = index.add(batch.sorted().condensed(window))
            for repeat_doc_id, start, end in zip(
                repeats.doc_id, *covered_spans(repeats, window)
            ):
                actual |= {(repeat_doc_id, offset) for offset in range(start, end)}
    expected = brute_force.without_repeats(texts, length).items()
    assert actual == {
        (i, offset)
        for i, (spans, _) in expected
        for span in spans
        for offset in range(*span)
    }


def test_levels_of_equal_size_merge():
    rng, window = random.Random(0), Window(50)
    index = SuffixArrayLevels(window)
    sampler = SuffixSampler(window, 1, np.zeros(0, np.int64))
    for doc_id in range(23):
        index.add(*sample_suffixes({doc_id: generate_text(rng, 100)}, sampler))
    assert [len(set(level.doc_id)) for level in index.levels] == [16, 4, 2, 1]
    assert all((level.key[1:] >= level.key[:-1]).all() for level in index.levels)


@pytest.mark.parametrize("sharding", [ShardingConfig(), TINY_SHARDING])
def test_result_is_independent_of_sharding_config(spark, sharding):
    texts = generate_near_duplicates(3)
    assert_repeats_removed(
        remove_repeats(make_documents(spark, texts), sharding=sharding), texts
    )


def test_long_periodic_text_condenses_to_few_suffixes(spark):
    texts = {1: "ab" * 40, 2: "x" + "ab" * 500_000 + "y", 3: "z" * 1_000_000}
    window = Window(50)
    sampled = Suffixes.joined(
        sample_suffixes(texts, SuffixSampler(window, 1, np.zeros(0, np.int64)))
    )
    assert sampled.sorted().condensed(window).size < 100
    assert_repeats_removed(remove_repeats(make_documents(spark, texts)), texts)


def test_boilerplate_line_does_not_skew_shards(spark):
    rng = random.Random(5)
    line = "Subscribe to our newsletter for daily updates."
    texts = {
        n: generate_text(rng, 2) + line + generate_text(rng, 2) for n in range(3000)
    }
    sharding = ShardingConfig(shard_suffixes=600)
    sampler = SuffixIndex.planned_for(
        make_documents(spark, texts), 1, sharding=sharding
    ).sampler
    shard_sizes = np.bincount(Suffixes.joined(sample_suffixes(texts, sampler)).shard)
    assert len(sampler.hot_seeds) and shard_sizes.max() < 1.5 * shard_sizes.mean()
    assert_repeats_removed(
        remove_repeats(make_documents(spark, texts), sharding=sharding), texts
    )


@pytest.mark.parametrize("doc_id", [1, 2, 3])
def test_hot_seed_in_one_long_document_does_not_skew_shards(spark, doc_id):
    rng = random.Random(doc_id)
    phrase = "the very same forty-odd bytes come up again"
    texts = {
        doc_id: "".join(phrase + rng.randbytes(8).hex() for _ in range(9000)),
        9: "",
    }
    sharding = ShardingConfig(shard_suffixes=2000)
    sampler = SuffixIndex.planned_for(
        make_documents(spark, texts), 1, sharding=sharding
    ).sampler

    def measure_skew(sampler: SuffixSampler) -> float:
        suffixes = Suffixes.joined(sample_suffixes(texts, sampler))
        shard_sizes = np.bincount(
            suffixes.shard[np.unique(suffixes.key, return_index=True)[1]]
        )
        return shard_sizes.max() / shard_sizes.mean()

    baseline_sampler = SuffixSampler(
        sampler.window, sampler.shards, np.zeros(0, np.int64)
    )
    assert measure_skew(sampler) < 1.5 and measure_skew(baseline_sampler) > 3


def test_incremental_indexing_matches_full_run(spark):
    texts = generate_near_duplicates(8, originals=12)
    batches = [
        make_documents(spark, list(texts.items())[start::5]) for start in range(5)
    ]
    index = SuffixIndex.planned_for(batches[0], 1, sharding=TINY_SHARDING)
    span_dfs = []
    level_counts = []
    for batch_df in batches:
        new_spans_df, index = index.add(batch_df)
        span_dfs.append(new_spans_df)
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1, 2]
    assert_repeats_removed(
        remove_spans(make_documents(spark, texts), reduce(DataFrame.union, span_dfs)),
        texts,
    )


def test_partial_utf8_characters_are_dropped_from_text(spark):
    passage = "x" * 30 + "y" * 30
    texts = {1: f"Щ{passage}é", 2: f"aé{passage}èb", 3: passage[:49], 4: "z" * 200}
    rows = {
        row.doc_id: row
        for row in remove_repeats(make_documents(spark, texts)).collect()
    }
    assert bytes(rows[2].kept) == b"a\xc3\xa8b"
    assert {doc_id: row.text for doc_id, row in rows.items()} == texts | {2: "ab"}


def test_edge_case_rows(spark):
    assert_repeats_removed(
        remove_repeats(make_edge_case_documents(spark)), EDGE_CASE_TEXTS_BY_ID
    )


def test_empty_input(spark):
    assert remove_repeats(make_documents(spark, {})).count() == 0


def test_sample_corpus_matches_reference(spark):
    texts = load_sample_texts()
    expected = [
        (
            i,
            size := len(texts[i].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes),
        )
        for i, (spans, kept_bytes) in brute_force.without_repeats(texts, 50).items()
    ]
    result_df = queries.repeated_passages(spark, data_dir("sf0.01"))
    assert_rows_equal(result_df, [(*row[:4], row[4].hexdigest()) for row in expected])


def test_remove_spans_overwrites_output_columns_and_preserves_others(spark):
    docs_df = with_clashing_columns(make_documents(spark, {1: "abcdef", 2: None}))
    result_df = remove_spans(
        docs_df, table(spark, "doc_id bigint, start bigint, end bigint", (1, 1, 3))
    )
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    extras = ["extra"] * (len(CLASHING_NAMES) - 3)
    assert_rows_equal(
        result_df.drop("spans"),
        [(1, *extras, 6, b"adef", "adef"), (2, *extras, 0, b"", "")],
    )
