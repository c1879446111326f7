"""Single-edit neighbourhood generation for words over a reduced alphabet (Boytsov 2011).

Hashing characters to a few symbols maps one edit to at most one edit. The full neighbourhood of a
reduced word has about two entries per character and symbol, regardless of the original alphabet
size. Reduced words are keyed by a polynomial hash, so each neighbour's key takes constant time.

Many words can share a reduced word, so they are split into sub-buckets called *lanes*. Each word is
divided into short blocks, and an edit changes only one block. The edited word is looked up in the
lane given by the hash of the original characters outside that block, and every word is indexed
under one lane per block. Words in a lane thus differ in only one block, which bounds the lane size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyward.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

BLOCK_LETTERS = 3
# Longer words use larger blocks, since a word is replicated once per block.
MAX_BLOCKS = 16

_LETTERS_PER_STEP = 1 << 15
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class ReducedWords:
    """Reduced-alphabet hashes of equal-length words, built from one row of code points per word."""

    def __init__(self, code_points: np.ndarray, symbols: int):
        self.length = code_points.shape[1]
        hashed = mix64(code_points.astype(np.uint64) * GOLDEN_GAMMA)
        self._powers = GOLDEN_GAMMA ** np.arange(self.length + 1, dtype=np.uint64)
        self._alphabet = np.arange(1, symbols + 1, dtype=np.uint64)
        self._reduced = self._prefix_hashes(self._alphabet[hashed % np.uint64(symbols)])
        self._heads, self._tails = map(self._prefix_hashes, (hashed, hashed[:, ::-1]))

    def listings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index keys (reduced-word hash and lane) for each word and block."""
        lanes = self._lanes(self.length)
        return np.broadcast_to(self._reduced[:, -1:], lanes.shape), lanes

    def neighbourhoods(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lookup keys (edited reduced-word hash and lane) for each word and edit.

        Includes substituting a symbol with itself, because different characters can map to it.
        """
        prefixes = self._reduced[:, :, None]
        suffixes = prefixes[:, -1:] - prefixes
        symbol_terms = self._powers[:, None] * self._alphabet
        hashes_by_length = {
            self.length - 1: prefixes[:, :-1] + suffixes[:, 1:] * _GOLDEN_GAMMA_INVERSE,
            self.length: prefixes[:, :-1] + suffixes[:, 1:] + symbol_terms[:-1],
            self.length + 1: prefixes + suffixes * GOLDEN_GAMMA + symbol_terms,
        }
        hashes, lanes = [], []
        for length, edited_hashes in hashes_by_length.items():
            if length:
                num_words, num_positions, num_choices = edited_hashes.shape
                hashes.append(edited_hashes.reshape(num_words, -1))
                blocks = _block_index(np.arange(num_positions), length).repeat(
                    num_choices
                )
                lanes.append(self._lanes(length)[:, blocks])
        return np.hstack(hashes), np.hstack(lanes)

    def _prefix_hashes(self, values: np.ndarray) -> np.ndarray:
        return np.pad(np.cumsum(values * self._powers[:-1], axis=1), ((0, 0), (1, 0)))

    def _lanes(self, length: int) -> np.ndarray:
        """Hash the original characters before and after each block of a word of ``length``."""
        block_size = _block_size(length)
        starts = np.arange(0, length, block_size)
        context_hashes = self._heads[:, starts] + mix64(
            self._tails[:, (length - starts - block_size).clip(0)]
        )
        return (mix64(context_hashes) >> np.uint64(33)).astype(np.int32)


def reduce_words(
    words: pa.Array, symbols: int
) -> Iterator[tuple[np.ndarray, ReducedWords]]:
    """Yield row indices and reduced words in bounded batches by length. Words must be non-empty."""
    code_points, offsets = _to_code_points(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        batch_size = max(1, _LETTERS_PER_STEP // length)
        for batch_rows in np.split(rows, range(batch_size, len(rows), batch_size)):
            yield batch_rows, ReducedWords(
                code_points[offsets[batch_rows, None] + np.arange(length)], symbols
            )


def edited_blocks(words: pa.Array, others: pa.Array) -> pa.Array:
    """Return the block index where each of ``others`` first differs from the corresponding word.

    The result is null unless they differ by exactly one inserted, deleted or substituted code point.
    """
    (left, left_offsets), (right, right_offsets) = _to_code_points(
        words
    ), _to_code_points(others)
    min_lengths, max_lengths = np.sort(
        [np.diff(left_offsets), np.diff(right_offsets)], axis=0
    )
    pair = lengths_to_row_indices(min_lengths)
    position = concat_ranges(0, min_lengths)

    def find_first_mismatch(is_mismatch: np.ndarray) -> np.ndarray:
        first_mismatch = min_lengths.copy()
        np.minimum.at(first_mismatch, pair[is_mismatch], position[is_mismatch])
        return first_mismatch

    prefix_lengths = find_first_mismatch(
        left[left_offsets[pair] + position] != right[right_offsets[pair] + position]
    )
    suffix_lengths = find_first_mismatch(
        left[left_offsets[1:][pair] + ~position]
        != right[right_offsets[1:][pair] + ~position]
    )
    is_single_edit = (
        (max_lengths - min_lengths <= 1)
        & (prefix_lengths + suffix_lengths >= max_lengths - 1)
        & (prefix_lengths < max_lengths)
    )
    return pa.array(
        _block_index(prefix_lengths, np.diff(right_offsets)).astype(np.int32),
        mask=~is_single_edit,
    )


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        "".join(words.to_numpy(False)).encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(words).to_numpy())


def _block_size(length: np.ndarray | int) -> np.ndarray:
    return np.maximum(BLOCK_LETTERS, -(-length // MAX_BLOCKS))


def _block_index(position: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return np.minimum(position, length - 1) // _block_size(length)
