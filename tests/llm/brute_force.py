"""Brute-force reference implementations of the operators, written for clarity over speed."""

import re
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction


def split_words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def build_shingles(text: str, width: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def jaccard_classes(
    texts: Mapping[int, str], width: int, threshold: str
) -> list[tuple]:
    """Return each document's ID, shingle count, smallest ID in its component and neighbor count."""
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    neighbors = {
        a: [
            b
            for b in shingles
            if a != b and jaccard(shingles[a], shingles[b]) >= min_similarity
        ]
        for a in shingles
    }
    component_ids: dict[int, int] = {}
    for root_id in sorted(shingles):
        pending = [root_id]
        while pending:
            if (doc_id := pending.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                pending += neighbors[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    ]


def without_repeats(
    texts: Mapping[int, str], length: int
) -> dict[int, tuple[list, bytes]]:
    """Remove substrings of ``length`` bytes that occur in earlier documents.

    Returns the maximal removed spans and the remaining bytes for each document.
    """
    seen_windows: set[bytes] = set()
    results = {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[start : start + length] = b"\1" * length
        seen_windows.update(windows)
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def assert_valid_packing(placements: list, capacity: int) -> int:
    """Assert that no sequence has gaps or exceeds ``capacity``, and return the sequence count."""
    sequence_lengths: dict[int, int] = {}
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def group_spelling_variants(
    words, min_length: int, min_count: int, dominance: float
) -> list[tuple]:
    """Compute the expected rows of ``group_variants`` by enumerating all single-character edits."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    parents = {}
    for word, n in counts.items():
        edits = {
            word[:position] + letter + word[position + num_deleted :]
            for position in range(len(word) + 1)
            for num_deleted in (0, 1)
            for letter in alphabet
        }
        neighbors[word] = (edits & counts.keys()) - {word}
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = (
            most_frequent if counts.get(most_frequent, 0) >= dominance * n else None
        )

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    ]
