"""Test token counts and the BPE codec against the reference tokenizer libraries."""

import hashlib
import json
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyward.llm import queries
from tallyward.llm.arrays import lists_from, strings_to_bytes
from tallyward.llm.bpe import Encoder, build_codec
from tallyward.llm.lexicon import Lexicon, compile_lexicon
from tallyward.llm.token_counts import count_tokens
from tallyward.llm.tokenizer_files import tokenizer_path
from tallyward.llm.vocabulary import select_frequent_words, to_word_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS_BY_ID,
    make_documents,
    generate_near_duplicates,
    make_edge_case_documents,
    load_sample_texts,
)
from tests.support import assert_rows_equal, data_dir, get_physical_plan, table

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXTS = generate_near_duplicates(1, originals=5) | dict(
    enumerate(EDGE_CASE_TEXTS, start=9000)
)


@cache
def library(name: str):
    path = str(tokenizer_path(name))
    load = (
        sentencepiece.SentencePieceProcessor if name == PIECES else Tokenizer.from_file
    )
    return load(path)


@cache
def plain_encoder(name: str) -> Encoder:
    return Encoder(library(name), Lexicon(compile_lexicon({})))


def encode_token_ids(name: str, text: str | None) -> list[int]:
    if name == PIECES:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_token_counts(name: str, texts: dict[int, str]) -> list[tuple]:
    return [
        (i, len(text.encode()), len(encode_token_ids(name, text)))
        for i, text in texts.items()
    ]


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
def test_token_counts_match_reference_for_frequent_and_rare_words(spark, name):
    result_df = count_tokens(
        make_documents(spark, TEXTS), tokenizer_path(name), broadcast_words=20
    )
    assert_rows_equal(result_df, reference_token_counts(name, TEXTS))


def test_long_pre_token_can_be_frequent_and_does_not_collide_with_its_digest(spark):
    long_word = "abc/" * 40
    counts_df = table(
        spark,
        "word string, times bigint",
        (long_word, 900),
        (sha256(long_word), 8),
        ("a", 2),
    )
    frequent_df = select_frequent_words(
        counts_df.withColumn("word", to_word_key("word")), 2
    )
    assert_rows_equal(
        frequent_df, [(sha256(long_word), 900), (sha256(sha256(long_word)), 8)]
    )
    texts = dict(
        enumerate(
            [
                long_word,
                long_word,
                long_word,
                sha256(long_word),
                long_word + "d",
                long_word[:63],
                long_word[:64],
            ]
        )
    )
    result_df = count_tokens(
        make_documents(spark, texts), tokenizer_path(BYTES), broadcast_words=1
    )
    assert_rows_equal(result_df, reference_token_counts(BYTES, texts))


def test_texts_are_pre_tokenized_twice_and_words_do_not_collide_with_doc_ids(
    spark, executed_plans
):
    texts = {1234567: "7654321", 7654321: "1234567 and so on", 5: "5 and so on", 6: ""}
    result_df = count_tokens(make_documents(spark, texts), tokenizer_path(BYTES))
    assert (
        "".join([*executed_plans, get_physical_plan(result_df)]).count(") MapInArrow")
        == 2
    )
    assert_rows_equal(result_df, reference_token_counts(BYTES, texts))


def test_token_counts_for_edge_case_rows_and_empty_input(spark):
    result_df = count_tokens(make_edge_case_documents(spark), tokenizer_path(PIECES))
    assert_rows_equal(result_df, reference_token_counts(PIECES, EDGE_CASE_TEXTS_BY_ID))
    assert count_tokens(make_documents(spark, {}), tokenizer_path(PIECES)).count() == 0


def test_sample_corpus_token_counts_match_reference(spark):
    expected = [
        (*row, row[2] > 4096)
        for row in reference_token_counts(PIECES, load_sample_texts())
    ]
    assert_rows_equal(
        queries.document_token_counts(spark, data_dir("sf0.01")), expected
    )


@pytest.mark.parametrize("operator", [count_tokens, build_codec])
def test_rejects_tokenizer_with_prepend_normalizer(spark, tmp_path, operator):
    config = json.loads(tokenizer_path(BYTES).read_text(encoding="utf-8"))
    config["normalizer"] = {"type": "Prepend", "prepend": "start "}
    (tmp_path / "prepending.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="one by one"):
        operator(make_documents(spark, TEXTS), tmp_path / "prepending.json")


_WORD = st.text("abé", max_size=5).map(str.encode)


@given(
    st.dictionaries(_WORD, st.lists(st.integers(0, 3), max_size=4).map(tuple)),
    st.lists(_WORD),
)
def test_lexicon_lookup_finds_exactly_the_compiled_entries(entries, other_words):
    words = [*entries, *other_words]
    lexicon = Lexicon(compile_lexicon(entries))
    is_known, ids, counts = lexicon.look_up(
        *strings_to_bytes(pa.array(words, pa.binary()))
    )
    assert is_known.tolist() == [word in entries for word in words]
    assert lists_from(ids, counts).to_pylist() == [
        list(entries.get(word, ())) for word in words
    ]


def test_lexicon_shares_states_for_common_suffixes():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ed": 7, b"ing": 8}
    entries = {
        stem + suffix: (a, b)
        for stem, a in stems.items()
        for suffix, b in suffixes.items()
    }
    lexicon = Lexicon(compile_lexicon(entries))
    assert (lexicon.states, lexicon.arcs) == (10, 12)


_FRAGMENT = st.text(max_size=4) | st.sampled_from(
    [" ", "\n", "'s", "the", *EDGE_CASE_TEXTS]
)


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(_FRAGMENT, max_size=12).map("".join), min_size=1, max_size=4))
def test_bpe_merges_match_reference_on_arbitrary_text(name, texts):
    actual = lists_from(*plain_encoder(name).encode(pa.array(texts))).to_pylist()
    assert actual == [encode_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encoding_and_decoding_match_reference(spark, name):
    docs_df = make_documents(spark, TEXTS)
    codec = build_codec(docs_df, tokenizer_path(name), lexicon_words=100)
    rows = codec.decode(codec.encode(docs_df)).collect()
    assert len(rows) == len(TEXTS)
    for doc_id, ids, text in rows:
        assert ids == encode_token_ids(name, TEXTS[doc_id])
        assert text == library(name).decode(ids, skip_special_tokens=False)
        assert name != BYTES or text == TEXTS[doc_id]


def test_codec_handles_edge_case_rows_and_empty_input(spark):
    empty_df = make_documents(spark, {})
    codec = build_codec(empty_df, tokenizer_path(BYTES))
    assert codec.decode(codec.encode(empty_df)).count() == 0
    round_trip_df = codec.decode(codec.encode(make_edge_case_documents(spark))).select(
        "doc_id", "text", "word"
    )
    assert_rows_equal(
        round_trip_df,
        [(doc_id, text or "", "extra") for doc_id, text in EDGE_CASE_ROWS],
    )
    edge_case_ids_df = table(
        spark, "ids array<int>", [None], [[]], [[64, None, -1, 10**6, 65]], [[127]]
    )
    assert [row.text for row in codec.decode(edge_case_ids_df).collect()] == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


def test_sample_corpus_round_trip_matches_reference(spark):
    expected = []
    for doc_id, text in load_sample_texts().items():
        ids = encode_token_ids(WORDS, text)
        decoded = library(WORDS).decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir("sf0.01")), expected)
