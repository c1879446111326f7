"""Tokenization, pre-tokenization and shingling of text batches, operating on UTF-8 bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyward.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    strings_to_bytes,
    strings_from_bytes,
)


def find_byte_runs(
    mask: np.ndarray, text_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start and length of each run of true values in ``mask``, and the count per text.

    Runs never cross text boundaries.
    """
    offsets = lengths_to_offsets(text_lengths)
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return starts, lengths, np.diff(np.searchsorted(starts, offsets))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and their count per text."""
    data, text_lengths = strings_to_bytes(pc.ascii_lower(texts))
    word_mask = _is_word_byte(data)
    _, lengths, counts = find_byte_runs(word_mask, text_lengths)
    return strings_from_bytes(data[word_mask], lengths), counts


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens that keep their leading whitespace, and count them per text.

    Splits occur before a space or line feed that follows a character known not to be whitespace.
    Subword tokenizers never merge across such a boundary, so each side can be encoded separately.
    """
    data, text_lengths = strings_to_bytes(texts)
    offsets = lengths_to_offsets(text_lengths)
    candidates = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace and the SentencePiece space marker have lead byte C2, E1, E2 or E3.
    maybe_whitespace = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates[(prev1 > 0x20) & ~maybe_whitespace]] = True
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return strings_from_bytes(data, np.diff(splits)), np.diff(
        np.searchsorted(splits, offsets)
    )


def distinct_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode words, returning the distinct words and each input's index into them."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def word_frequencies(
    codes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct (text index, word code) pair and its term frequency."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``width``-word shingle, and the shingle count per text.

    Words are split as in :func:`tokenize_lowercase`. A text with fewer than ``width`` words yields
    one shingle, and a text with no words yields none.
    """
    data, text_lengths = strings_to_bytes(pc.ascii_lower(texts))
    starts, lengths, word_counts = find_byte_runs(_is_word_byte(data), text_lengths)
    # Zero-pad each text so that a short one still fills a shingle.
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hash_spans(data, starts, lengths)
    hashes = padded[: offsets[-1]].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + offsets[-1]]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(hashes[concat_ranges(offsets[:-1], shingle_counts)]), shingle_counts


def sorted_unique_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and their count. Reorders ``values`` in place."""
    offsets = lengths_to_offsets(counts).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        values[start:stop].sort()
    is_first = run_starts(values, lengths_to_row_indices(counts))
    return values[is_first], row_sums(is_first, counts)
