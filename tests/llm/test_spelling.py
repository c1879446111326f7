"""Test spelling variant grouping against a brute-force reference. Words and typos are synthetic."""

import random
import re
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm.reduced_words import reduce_words
from tallyward.llm.spelling import group_variants, extract_words
from tests.llm.brute_force import group_spelling_variants
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    make_documents,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, table


def make_word_occurrences(spark, words):
    return table(spark, "word string", *zip(words)).repartition(3)


def reference_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


@pytest.mark.parametrize("symbols", [1, 4, 9])
def test_dense_vocabulary_with_repeated_characters_and_ties(spark, symbols):
    rng = random.Random(symbols)
    vocabulary = [
        "".join(rng.choices("aaabéÉ中🙂", k=rng.randint(1, 8))) for _ in range(2500)
    ]
    vocabulary += [
        "a" * length + suffix for length in range(44, 70) for suffix in ("", "b", "ba")
    ]
    words = [word for word in vocabulary for _ in range(rng.choice([1, 1, 2, 5, 12]))]
    grouped_df = group_variants(
        make_word_occurrences(spark, words), 1, 1, dominance=2, symbols=symbols
    )
    assert_rows_equal(grouped_df, group_spelling_variants(words, 1, 1, 2))


def test_variants_require_a_dominant_form_and_resolve_to_a_root(spark):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelang": 20,
        "spelanx": 2,
        "spelank": 3,
    }
    counts |= {"spellinq": 1, "spelin": 50, "aaaaaaz": 2, "aaaaaaé": 20, "aaaaaay": 20}
    words = [word for word, n in counts.items() for _ in range(n)] + [
        None,
        None,
        "",
        "",
    ]
    grouped_df = group_variants(
        with_clashing_columns(make_word_occurrences(spark, words))
    )
    assert_rows_equal(
        grouped_df,
        [
            ("spelling", None, "spelling", 2000, 1, None),
            ("speling", "spelling", "spelling", 200, 2, 2000),
            ("spelang", "speling", "spelling", 20, 3, 200),
            ("spelanx", "spelang", "spelling", 2, 2, 20),
            ("spelank", None, "spelank", 3, 2, None),
            ("aaaaaaz", "aaaaaay", "aaaaaay", 2, 2, 20),
            ("aaaaaay", None, "aaaaaay", 20, 2, None),
            ("aaaaaaé", None, "aaaaaaé", 20, 2, None),
        ],
    )


def test_very_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(1).choices("abcdé", k=150_000))
    words = [word] * 10 + [
        word[:70_000] + word[70_001:],
        word[:-1] + "z",
        "zz" + word[2:],
    ]
    grouped_df = group_variants(make_word_occurrences(spark, words), min_count=1)
    assert_rows_equal(
        grouped_df.select("n", "n_near", "form_n"),
        [(10, 2, None), (1, 1, 10), (1, 1, 10), (1, 0, None)],
    )


def test_words_sharing_a_reduced_word_are_split_into_small_buckets():
    words = [
        "international" + "".join(suffix)
        for suffix in product(ascii_lowercase[:9], repeat=5)
    ]
    index_entries = [
        group.listings() for _, group in reduce_words(pa.array(words), symbols=1)
    ]
    reduced_keys, buckets = (np.concatenate(column) for column in zip(*index_entries))
    assert len(np.unique(reduced_keys)) == 1
    assert np.unique(buckets, return_counts=True)[1].max() <= 9**3 + 1


def test_extracts_words_from_edge_case_texts(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate([*EDGE_CASE_TEXTS, "ÀbC×d÷Éÿ Āx O'Neil"])]
    words_df = extract_words(
        with_clashing_columns(make_documents(spark, rows)), min_length=2
    )
    expected = [
        (doc_id, word)
        for doc_id, text in rows
        for word in reference_letter_runs(text)
        if word[1:]
    ]
    assert_rows_equal(words_df, expected)


def test_sample_corpus_matches_reference(spark):
    texts = load_sample_texts("sf0.001")
    grouped_df = group_variants(
        extract_words(make_documents(spark, texts)), 5, 2, dominance=3
    )
    assert_rows_equal(
        grouped_df,
        group_spelling_variants(
            reference_letter_runs(" ".join(texts.values())), 5, 2, 3
        ),
    )


def test_handles_empty_input_and_rejects_dominance_that_allows_cycles(spark):
    assert group_variants(extract_words(make_documents(spark, {}))).count() == 0
    with pytest.raises(ValueError, match="dominance"):
        group_variants(make_word_occurrences(spark, []), dominance=1)
