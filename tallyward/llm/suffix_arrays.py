"""Sparse suffix arrays, and the log-structured index of them that each shard maintains.

A *window* is a substring of the minimum duplicate length. Each window selects one *anchor* among
its leading bytes based only on its content (mod-sampling, Groot Koerkamp and Pibiri, 2024), and
adjacent windows usually share an anchor. Identical windows have the same anchor offset, so only
the suffixes that start at anchors need sorting: about one in sixteen. Each suffix stores the bytes
of its windows, so matching always compares bytes and never relies on hashes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard

from tallyward.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sliding_view,
)

MIN_WINDOW = 16
_BLOCK_BYTES = 1 << 17
_NUMBER_TYPES = ("<i8", "<i4", "<i4", "<u4", "<u4")


@dataclass(frozen=True)
class Window:
    """A window ``length`` and the sizes derived from it."""

    length: int

    @property
    def reach(self) -> int:
        """Number of leading positions in a window that can be its anchor."""
        return min((self.length - 4) // 2, 31)

    @property
    def seed(self) -> int:
        """Number of bytes, starting at an anchor, that all of its windows contain."""
        return self.length - self.reach + 1

    @property
    def key_bytes(self) -> int:
        return self.length + self.reach + 1


class Suffixes(NamedTuple):
    """Sampled suffixes, which form a suffix array when sorted by ``key``.

    A key holds the bytes from the anchor onward, then the preceding bytes in reverse (both zeroed
    outside its windows), then the offsets from the anchor back to its last and first window starts.
    Bit ``i`` of ``fresh`` is set while the window ``i`` bytes before the anchor is not a known
    duplicate. Identical, overlapping suffixes continue in the same document for ``stretch`` bytes.
    """

    key: np.ndarray
    doc_id: np.ndarray
    anchor: np.ndarray
    stretch: np.ndarray
    fresh: np.ndarray
    shard: np.ndarray

    @property
    def size(self) -> int:
        return len(self.key)

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(*(column.take(indices) for column in self))

    def sorted(self) -> "Suffixes":
        """Sort by key and drop entries with no ``fresh`` bits. Presorted runs are just merged."""
        order = np.argsort(self.key, kind="stable")
        return self.take(order[self.fresh[order] != 0])

    def condensed(self, window: Window) -> "Suffixes":
        """Collapse each run of identical suffixes from periodic text into a single entry."""
        ends = self.anchor + self.stretch
        gaps = self.anchor[1:] - ends[:-1]
        mergeable = (
            ~run_starts(self.doc_id, self.fresh)[1:]
            & (gaps > 0)
            & (gaps <= window.length)
        )
        candidates = np.flatnonzero(mergeable)
        mergeable[candidates] = self.key[candidates] == self.key[candidates + 1]
        if not mergeable.any():
            return self
        first = np.flatnonzero(np.append(True, ~mergeable))
        last = np.append(~mergeable, True)
        return self.take(first)._replace(stretch=ends[last] - self.anchor[first])

    def to_frames(self) -> list[bytes]:
        planes = [_to_byte_matrix(column).T for column in self[1:]]
        compress = zstandard.ZstdCompressor(level=3).compress
        return [compress(part.tobytes()) for part in (self.key, *planes)]

    @staticmethod
    def from_frames(frames: Sequence[bytes], window: Window) -> "Suffixes":
        key, *planes = map(zstandard.ZstdDecompressor().decompress, frames)
        columns = [
            np.frombuffer(plane, np.uint8)
            .reshape(np.dtype(dtype).itemsize, -1)
            .T.copy()
            .view(dtype)
            for plane, dtype in zip(planes, _NUMBER_TYPES)
        ]
        return Suffixes(
            np.frombuffer(key, f"S{window.key_bytes}"), *map(np.ravel, columns)
        )

    @staticmethod
    def joined(parts: Iterable["Suffixes"]) -> "Suffixes":
        return Suffixes(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes and partitions them so that identical windows go to the same shard.

    Suffixes are partitioned by seed hash. ``hot_seeds`` lists the skewed seeds, shared by too many
    distinct windows. Each of their windows is instead anchored at its own start and partitioned by
    a hash of its full content.
    """

    window: Window
    shards: int
    hot_seeds: np.ndarray

    def sample(
        self,
        doc_ids: np.ndarray,
        data: np.ndarray,
        lengths: np.ndarray,
        shard_range: range,
    ) -> Iterator[Suffixes]:
        """Yield the suffixes in ``shard_range``, sampled from the concatenated text bytes."""
        length = self.window.length
        margin = self.window.reach - 1
        offsets = lengths_to_offsets(lengths)
        padded = np.pad(data, (margin, 2 * length))
        has_full_window = np.ones(len(data), bool)
        tail_lengths = np.minimum(lengths, length - 1)
        has_full_window[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        for block_start in range(0, len(data), _BLOCK_BYTES):
            valid = has_full_window[block_start : block_start + _BLOCK_BYTES]
            block = padded[block_start : block_start + margin + len(valid) + 2 * length]
            anchor, first, last, shard = self._runs(block[margin:], valid)
            in_range = (shard >= shard_range.start) & (shard < shard_range.stop)
            anchor, shard = anchor[in_range], shard[in_range]
            min_offset = anchor - last[in_range]
            max_offset = anchor - first[in_range]
            doc_indices = offsets.searchsorted(block_start + anchor, "right") - 1
            yield Suffixes(
                self._keys(
                    block,
                    anchor,
                    min_offset.astype(np.uint8),
                    max_offset.astype(np.uint8),
                ),
                doc_ids[doc_indices],
                (block_start + anchor - offsets[doc_indices]).astype(np.int32),
                np.zeros(len(anchor), np.int32),
                ((2 << max_offset) - (1 << min_offset)).astype(np.uint32),
                shard.astype(np.uint32),
            )

    def _runs(self, data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (anchor, first start, last start, shard) per run of windows sharing an anchor."""
        anchors = np.where(
            valid, _find_minimizers(data, len(valid), self.window.reach), -1
        )
        first = np.flatnonzero(run_starts(anchors))
        last = np.append(first[1:], len(valid)) - 1
        first, last = first[valid[first]], last[valid[first]]
        anchor = anchors[first]
        hashes = hash_windows(data, anchor, self.window.seed)
        if len(self.hot_seeds):
            is_hot = (
                self.hot_seeds.take(self.hot_seeds.searchsorted(hashes), mode="clip")
                == hashes
            )
            hot_starts = concat_ranges(first[is_hot], (last - first + 1)[is_hot])
            anchor, first, last = (
                np.append(x[~is_hot], hot_starts) for x in (anchor, first, last)
            )
            hashes = np.append(
                hashes[~is_hot], hash_windows(data, hot_starts, self.window.length)
            )
        return anchor, first, last, hashes % self.shards

    def _keys(self, block, anchor, min_offset, max_offset) -> np.ndarray:
        length = self.window.length
        margin = self.window.reach - 1
        context = _to_byte_matrix(sliding_view(block, f"S{margin + length}")[anchor])
        keys = np.empty((len(anchor), self.window.key_bytes), np.uint8)
        right_mask = np.arange(length) < length - np.arange(margin + 1)[:, None]
        left_mask = np.arange(margin) < np.arange(margin + 1)[:, None]
        keys[:, :length] = context[:, margin:] * right_mask.view(np.uint8).take(
            min_offset, axis=0
        )
        keys[:, length:-2] = context[:, margin - 1 :: -1] * left_mask.view(
            np.uint8
        ).take(max_offset, 0)
        keys[:, -2], keys[:, -1] = min_offset, max_offset
        return _to_byte_strings(keys)


def _find_minimizers(data: np.ndarray, num_windows: int, reach: int) -> np.ndarray:
    """Return each window's anchor: its start plus its min-hash 4-gram's offset modulo ``reach``."""
    span = 2 * reach
    hashes = (
        sliding_view(data, "<u4")[: num_windows + span - 1] + np.uint32(1)
    ) * np.uint32(0x9E3779B1)
    minima = hashes.astype(np.int64) << 20 | np.arange(len(hashes))
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    positions = minima & (1 << 20) - 1
    return positions - reach * (positions - np.arange(num_windows) >= reach)


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a non-negative hash of ``length`` bytes at each start. Requires ``length >= 8``."""
    limbs = sliding_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = (hashes ^ hashes >> np.uint64(29)) * GOLDEN_GAMMA + limbs[
            starts + offset
        ]
    return (mix64(hashes) >> np.uint64(1)).view(np.int64)


class SuffixArrayLevels:
    """Suffix arrays of doubling sizes, with at most one per size (Bentley and Saxe, 1980)."""

    def __init__(self, window: Window):
        self.window = window
        self.levels: list[Suffixes] = []
        self._batches = 0

    def add(
        self, suffixes: Suffixes, prior_arrays: Sequence[Suffixes] = ()
    ) -> Suffixes:
        """Index a batch and return duplicates within it or against levels and ``prior_arrays``."""
        # Defer compaction until the next batch arrives, so a finished run skips its final merges.
        carry = self._batches
        while carry and carry % 2 == 0:
            self.levels[-2:] = [Suffixes.joined(self.levels[-2:]).sorted()]
            carry //= 2
        batch = suffixes.sorted()
        duplicates = merge_scan(batch, [*prior_arrays, *self.levels], self.window)
        self.levels.append(batch)
        self._batches += 1
        return duplicates


def merge_scan(batch: Suffixes, levels: Sequence[Suffixes], window: Window) -> Suffixes:
    """Find duplicate windows within the suffix array ``batch`` and between it and ``levels``.

    Of two identical windows, the one with the higher document id is the duplicate, whichever array
    holds it. New duplicates are cleared from ``fresh`` in place and returned as the ``fresh`` bits
    of a copy of their suffixes.
    """
    seeds = batch.key.astype(f"S{window.seed}")
    is_start = run_starts(seeds)
    seed_ids = np.cumsum(is_start) - 1
    seeds = seeds[is_start]
    matched = np.bincount(seed_ids) > 1
    level_indices = []
    for level in levels:
        found, indices = _find_seed_ranges(level.key, seeds)
        matched[found] = True
        level_indices.append(indices)
    sources = list(
        zip([batch, *levels], [np.flatnonzero(matched[seed_ids]), *level_indices])
    )
    candidates = Suffixes.joined(source.take(indices) for source, indices in sources)
    order = np.argsort(candidates.key, kind="stable")
    duplicate_bits = np.empty(candidates.size, np.uint32)
    duplicate_bits[order] = _find_repeated_windows(
        candidates.key[order], candidates.doc_id[order], window
    )
    duplicate_bits &= candidates.fresh
    for (source, indices), start in zip(
        sources, lengths_to_offsets([len(indices) for _, indices in sources])
    ):
        source.fresh[indices] &= ~duplicate_bits[start : start + len(indices)]
    return candidates._replace(fresh=duplicate_bits).take(
        np.flatnonzero(duplicate_bits)
    )


def _find_seed_ranges(
    keys: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of seeds that prefix a key, and of those keys. Inputs must be sorted."""
    first = keys.searchsorted(seeds)
    in_bounds = np.flatnonzero(first < len(keys))
    found = in_bounds[keys[first[in_bounds]].astype(seeds.dtype) == seeds[in_bounds]]
    upper_bounds = np.full((len(found), keys.itemsize), 0xFF, np.uint8)
    upper_bounds[:, : seeds.itemsize] = _to_byte_matrix(seeds[found])
    stop = keys.searchsorted(_to_byte_strings(upper_bounds), "right")
    return found, concat_ranges(first[found], stop - first[found])


def _find_repeated_windows(
    keys: np.ndarray, doc_ids: np.ndarray, window: Window
) -> np.ndarray:
    """Return a bitmask per sorted suffix of the windows that also occur in a lower-id document."""
    is_start = run_starts(keys)
    key_ids = np.cumsum(is_start) - 1
    unique_keys = keys[is_start]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))
    seed_ids = np.cumsum(run_starts(unique_keys.astype(f"S{window.seed}"))) - 1
    candidates = np.flatnonzero(np.bincount(seed_ids)[seed_ids] > 1)
    duplicate_bits = np.zeros(len(unique_keys), np.uint32)
    if len(candidates):
        duplicate_bits[candidates] = _find_partial_repeats(
            _to_byte_matrix(unique_keys[candidates]), min_doc_ids[candidates], window
        )
    return np.where(
        doc_ids > min_doc_ids[key_ids], np.uint32(0xFFFFFFFF), duplicate_bits[key_ids]
    )


def _find_partial_repeats(
    keys: np.ndarray, doc_ids: np.ndarray, window: Window
) -> np.ndarray:
    """Return bitmasks of the windows that are duplicated across distinct keys.

    Two windows are identical if they match both left and right of the anchor. Suffixes sharing a
    prefix of a given length form an interval of the longest-common-prefix (LCP) array. A separate
    LCP array covers the bytes to the left of the anchors.
    """
    left_context = keys[:, window.length : -2]
    left_order = np.argsort(_to_byte_strings(left_context))
    left_rank = np.argsort(left_order)
    right_lcp = _common_prefix_lengths(keys[:, : window.length])
    left_lcp = _common_prefix_lengths(left_context[left_order])
    max_right_lcp = np.maximum(right_lcp, np.append(right_lcp[1:], 0))
    min_offset = np.maximum(keys[:, -2], window.length - max_right_lcp)
    duplicate_bits = np.zeros(len(keys), np.uint32)
    for offset in range(window.reach):
        rows = np.flatnonzero((min_offset <= offset) & (offset <= keys[:, -1]))
        right_groups = np.cumsum(right_lcp < window.length - offset)[rows]
        group_keys = right_groups << 32 | np.cumsum(left_lcp < offset)[left_rank[rows]]
        order = np.argsort(group_keys)
        rows = rows[order]
        is_start = run_starts(group_keys[order])
        min_doc_ids = np.minimum.reduceat(doc_ids[rows], np.flatnonzero(is_start))
        duplicate_bits[
            rows[doc_ids[rows] > min_doc_ids[np.cumsum(is_start) - 1]]
        ] |= np.uint32(1 << offset)
    return duplicate_bits


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of the prefix that each row shares with the previous row."""
    differs = np.pad(rows[1:] != rows[:-1], ((1, 0), (0, 1)), constant_values=True)
    return differs.argmax(axis=1)


def covered_spans(
    duplicates: Suffixes, window: Window
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets covered by each suffix's ``fresh`` windows."""
    bits = duplicates.fresh.astype(np.int64)
    max_offset = np.frexp(bits)[1] - 1
    min_offset = np.frexp(bits & -bits)[1] - 1
    return (
        duplicates.anchor - max_offset,
        duplicates.anchor + duplicates.stretch - min_offset + window.length,
    )


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
    )


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
