"""Vectorized word splitting and merging for byte-level BPE tokenizers.

Anything that depends on Unicode tables is delegated to the ``tokenizers`` library, once per
character or per context-dependent word, so the results match the library's.
"""

import json
import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tallyward.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    strings_to_bytes,
    strings_from_bytes,
)

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)}

# Split pattern of end-of-word suffix tokenizers: contractions, letters, single digits, symbol runs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNSEEN, _SPACE, _LETTER, _DIGIT, _OTHER, _AWKWARD = range(6)

# This byte never occurs in UTF-8, so it can mark a word as an added token.
_ADDED_TOKEN_MARKER = b"\xfd"
_MAX_VECTORIZED_LENGTH = 64
_NO_MERGE = 1 << 24


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


class WordSplitter:
    """Normalizes pre-tokens and splits them into the words within which merges apply."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._awkward = {"'", *(content[0] for content in added_tokens)}
        self._by_table = json.dumps(_WORD_PATTERN) in tokenizer.to_str()
        self._kinds = np.zeros(0x110000, np.uint8)
        self._normal = np.zeros(0x110000, "<u4")

    def split(self, pre_tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the words as bytes, plus each pre-token's first word index and word count."""
        words, counts, fallback_indices = self._split_by_table(pre_tokens)
        starts = lengths_to_offsets(counts)[:-1]
        fallback_splits = [
            self._split_by_library(text)
            for text in pre_tokens.take(fallback_indices).to_pylist()
        ]
        counts[fallback_indices] = [len(split_words) for split_words in fallback_splits]
        starts[fallback_indices] = (
            len(words) + lengths_to_offsets(counts[fallback_indices])[:-1]
        )
        fallback_words = pa.array(
            [word for split_words in fallback_splits for word in split_words],
            pa.binary(),
        )
        return pa.concat_arrays([words, fallback_words]), starts, counts

    def _split_by_table(
        self, pre_tokens: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        if not self._by_table:
            all_indices = np.arange(len(pre_tokens))
            return pa.array([], pa.binary()), np.zeros_like(all_indices), all_indices
        data, lengths = strings_to_bytes(pre_tokens)
        offsets = lengths_to_offsets(row_sums(data & 0xC0 != 0x80, lengths))
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        if len(unseen := code_points[self._kinds[code_points] == _UNSEEN]):
            for code_point in np.unique(unseen).tolist():
                self._kinds[code_point], self._normal[code_point] = self._classify(
                    chr(code_point)
                )
        char_classes = self._kinds[code_points]
        is_word_start = np.append(char_classes == _DIGIT, True)
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_word_start[offsets] = True
        is_non_space = char_classes != _SPACE
        is_word_start = is_word_start[:-1] & is_non_space
        normalized = (
            self._normal[code_points[is_non_space]]
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        normalized = np.frombuffer(normalized, np.uint8)
        word_offsets = np.flatnonzero(normalized & 0xC0 != 0x80)[
            is_word_start[is_non_space]
        ]
        words = strings_from_bytes(
            normalized, np.diff(word_offsets, append=len(normalized)), pa.binary()
        )
        fallback_indices = np.unique(
            offsets.searchsorted(np.flatnonzero(char_classes == _AWKWARD), "right") - 1
        )
        return words, row_sums(is_word_start, np.diff(offsets)), fallback_indices

    def _classify(self, char: str) -> tuple[int, int]:
        """Return a character's class and normalized code point (``_AWKWARD`` if context matters)."""
        normalized = self._normalised(char)
        category = unicodedata.category(char)
        may_compose = (
            category[0] == "M" or category == "Cn" or "\u1100" <= char <= "\u11ff"
        )
        if may_compose or len(normalized) != 1 or self._awkward & {char, normalized}:
            return _AWKWARD, 0
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        if not split(normalized):
            return _SPACE, 0
        if len(split("a" + normalized)) == 1:
            return _LETTER, ord(normalized)
        return _OTHER if len(split("!" + normalized)) == 1 else _DIGIT, ord(normalized)

    def _normalised(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _split_by_library(self, text: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            else:
                splits = self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    self._normalised(part)
                )
                words += [token_to_bytes(word) for word, _ in splits]
        return words


class BpeMerger:
    """Applies exact BPE by repeatedly merging the lowest-ranked symbol pair, leftmost first."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or set(_BYTE_TO_UNICODE) - set(vocab)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self._tokenizer = tokenizer
        self._inner = np.array([vocab[char] for char in _BYTE_TO_UNICODE], np.int32)
        self._final = np.array(
            [vocab[char + suffix] for char in _BYTE_TO_UNICODE], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )
        self._results = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.int32
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts for words from a :class:`WordSplitter`."""
        data, lengths = strings_to_bytes(words)
        starts = lengths_to_offsets(lengths)[:-1]
        token_ids = np.zeros(len(data), np.int32)
        counts = np.zeros(len(words), np.int64)
        needs_fallback = (lengths > _MAX_VECTORIZED_LENGTH) | (
            data[starts] == _ADDED_TOKEN_MARKER[0]
        )
        for index in np.flatnonzero(needs_fallback).tolist():
            fallback_ids = self._merge_one(words[index].as_py())
            (
                token_ids[starts[index] : starts[index] + len(fallback_ids)],
                counts[index],
            ) = fallback_ids, len(fallback_ids)

        # Equal-length words form the columns of a matrix. A merge moves a word to the next shorter one.
        lengths = np.where(needs_fallback, 0, lengths)
        max_length = int(lengths.max(initial=1))
        active = np.zeros(0, np.int64)
        symbols = np.zeros((max_length, 0), np.int32)
        ranks = np.zeros((max_length - 1, 0), np.int32)
        for length in range(max_length, 0, -1):
            rows = np.arange(length, dtype=np.int32)[:, None]
            new_indices = np.flatnonzero(lengths == length)
            word_bytes = data[starts[new_indices] + rows]
            new_symbols = np.vstack(
                [self._inner.take(word_bytes[:-1]), self._final.take(word_bytes[-1:])]
            )
            active = np.append(active, new_indices)
            symbols = np.hstack([symbols, new_symbols])
            ranks = np.hstack([ranks, self._rank(new_symbols[:-1], new_symbols[1:])])
            best_merges = (ranks * _MAX_VECTORIZED_LENGTH + rows[:-1]).min(
                axis=0, initial=2**31 - 1
            )
            can_merge = best_merges < _NO_MERGE * _MAX_VECTORIZED_LENGTH
            token_ids[starts[active[~can_merge]] + rows] = symbols.compress(
                ~can_merge, axis=1
            )
            counts[active[~can_merge]] = length
            active = active[can_merge]
            if length > 1:
                symbols, ranks = self._merge_best(
                    symbols.compress(can_merge, axis=1),
                    ranks.compress(can_merge, axis=1),
                    best_merges[can_merge],
                )
        return token_ids[concat_ranges(starts, counts)], counts

    def _merge_best(self, symbols, ranks, best_merges) -> tuple[np.ndarray, np.ndarray]:
        rank, position = np.divmod(best_merges, _MAX_VECTORIZED_LENGTH)
        is_before_merge = np.arange(len(ranks), dtype=np.int32)[:, None] < position
        symbols = np.where(is_before_merge, symbols[:-1], symbols[1:])
        ranks = np.where(is_before_merge[:-1], ranks[:-1], ranks[1:])
        symbols[position, np.arange(len(best_merges))] = self._results[rank]
        for row in (position - 1, position):
            word_indices = np.flatnonzero((row >= 0) & (row < len(ranks)))
            row = row[word_indices]
            ranks[row, word_indices] = self._rank(
                symbols[row, word_indices], symbols[row + 1, word_indices]
            )
        return symbols, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32).reshape(left.shape)
        )

    def _merge_one(self, word: bytes) -> list[int]:
        if word.startswith(_ADDED_TOKEN_MARKER):
            return [self._tokenizer.token_to_id(word[1:].decode())]
        byte_level_word = word.decode("latin-1").translate(_BYTE_TO_UNICODE)
        return [token.id for token in self._tokenizer.model.tokenize(byte_level_word)]
