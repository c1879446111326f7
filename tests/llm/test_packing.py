import random
import zlib
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyward.llm import queries
from tallyward.llm.bins import best_fit_decreasing, lower_bound
from tallyward.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tallyward.llm.tokenizer_files import tokenizer_path
from tests.llm.brute_force import assert_valid_packing
from tests.llm.samples import (
    EDGE_CASE_TEXTS_BY_ID,
    make_documents,
    generate_near_duplicates,
    make_edge_case_documents,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_dir, table

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def split_into_pieces(texts: dict[int, str], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.WORD_TOKENIZER)))
    pieces = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(ordered_lengths: tuple[int, ...]) -> int:
        num_bins = remaining = 0
        for length in ordered_lengths:
            num_bins, remaining = (
                (num_bins, remaining - length)
                if length <= remaining
                else (num_bins + 1, capacity - length)
            )
        return num_bins

    return min(map(count_next_fit_bins, permutations(lengths)))


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths):
    bin_ids, _ = best_fit_decreasing(np.array(lengths), 20)
    assert np.bincount(bin_ids, lengths).max() <= 20
    assert (
        lower_bound(np.array(lengths), 20)
        <= optimal_bin_count(lengths, 20)
        <= bin_ids.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 9, 9), ([34] * 20, 10), ([70, 31] * 8, 11)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)


def test_exchanging_pieces_between_partitions_above_lower_bound_reduces_sequences(
    spark,
):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(20, 62)) for doc_id in range(1500)]
    packing = pack_pieces(table(spark, PIECES_SCHEMA, *rows), 100, part_pieces=60)
    placements = packing.placements.collect()
    certificates = packing.certificates.collect()
    assert_rows_equal([row[:3] for row in placements], rows)
    initial_sequences = sum(row.sequences for row in certificates if row.exchange == 0)
    saved_sequences = sum(row.saved for row in certificates)
    assert (
        saved_sequences > 0
        and assert_valid_packing(placements, 100) == initial_sequences - saved_sequences
    )
    assert all(row.sequences >= row.lower_bound for row in certificates)


def test_packing_handles_edge_case_pieces(spark):
    packable_rows = [(1, 0, 5), (1, 0, 5), (None, None, 5), (2, 0, 10)]
    pieces = with_clashing_columns(
        table(spark, PIECES_SCHEMA, *packable_rows, (3, 0, 0), (4, 0, None))
    )
    placements = pack_pieces(pieces, 10).placements.collect()
    assert_rows_equal(
        [(*row[:3], row.word) for row in placements],
        [(*row, "extra") for row in packable_rows],
    )
    assert assert_valid_packing(placements, 10) == 3
    with pytest.raises(Exception, match="longer than 9"):
        pack_pieces(pieces, 9)


def test_tokenization_handles_edge_case_rows(spark):
    pieces = tokenize_into_pieces(
        make_edge_case_documents(spark), tokenizer_path(queries.WORD_TOKENIZER), 4, 1
    )
    assert_rows_equal(pieces, split_into_pieces(EDGE_CASE_TEXTS_BY_ID, 4))


def test_assembled_sequences_contain_every_piece_at_its_offset(spark):
    texts = generate_near_duplicates(2, originals=4)
    tokenizer = tokenizer_path(queries.WORD_TOKENIZER)
    pieces = tokenize_into_pieces(make_documents(spark, texts), tokenizer, 64, 1)
    sequences = assemble_sequences(
        pieces, pack_pieces(pieces.drop("ids"), 64).placements
    )
    actual = [
        (doc_id, piece.tobytes())
        for _, token_ids, doc_ids, offsets in sequences.collect()
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
        )
    ]
    assert_rows_equal(
        actual, [(piece[0], piece[4]) for piece in split_into_pieces(texts, 64)]
    )


def test_empty_input(spark):
    assert queries.packing_plan(make_documents(spark, {})).count() == 0


def test_sample_corpus_packs_within_one_sequence_of_token_count_bound(spark):
    placements = queries.packed_sequences(spark, data_dir("sf0.01")).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in split_into_pieces(load_sample_texts(), 4096)
    ]
    assert_rows_equal([row[:5] for row in placements], expected)
    total_tokens = sum(row.length for row in placements)
    assert assert_valid_packing(placements, 4096) < total_tokens / 4096 + 2
