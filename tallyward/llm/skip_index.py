"""Exact set similarity join within one tile, using index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017). The tokens of every set are sorted in the same global order, rarest first.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyward.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_starts,
)
from tallyward.llm.linking import LinkForest, meets_threshold


@dataclass(frozen=True)
class JaccardBounds:
    """Integer size, overlap and prefix bounds implied by a Jaccard threshold."""

    threshold: Fraction

    def smallest_partner(self, size):
        """Return the minimum size of a similar set, which is also the minimum overlap with one."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def overlap(self, size, other_size):
        """Return the minimum overlap for sets of these two sizes to be similar."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set that is still similar with the given overlap."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) // numerator - size

    def probe_prefix(self, size):
        """Return the prefix length that includes the first token shared with any similar set."""
        return size - self.smallest_partner(size) + 1

    def index_prefix(self, size):
        """Return the prefix length needed to match only similar sets of equal or greater size."""
        return size - self.overlap(size, size) + 1


class SkipIndex:
    """Inverted index of prefix tokens, grouped into blocks by set size and sorted by position.

    The later the first shared token occurs in a set, the smaller the possible overlap. Once an
    entry fails this position filter, the rest of its block is skipped.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        owned: np.ndarray,
        bounds: JaccardBounds,
    ):
        self._bounds = bounds
        self._radix = int(sizes.max()) + 1
        prefix_lengths = bounds.index_prefix(sizes)
        set_ids = lengths_to_row_indices(prefix_lengths)
        positions = concat_ranges(0, prefix_lengths)
        token_indices = lengths_to_offsets(sizes)[set_ids] + positions
        block_keys = tokens[token_indices] * self._radix + sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        is_block_start = run_starts(block_keys[order])
        self._blocks = block_keys[order][is_block_start]
        self._starts = np.flatnonzero(is_block_start)
        self._entries = (np.cumsum(is_block_start) - 1) * self._radix + positions[order]
        self._sets = set_ids[order]
        self._owned = owned[token_indices][order]

    def candidates(self, tokens: np.ndarray) -> np.ndarray:
        """Return the candidate sets no larger than this one whose first shared token is owned."""
        size, bounds = len(tokens), self._bounds
        base_keys = tokens[: bounds.probe_prefix(size)] * self._radix
        max_sizes = np.minimum(
            size, bounds.largest_partner(size, size - np.arange(len(base_keys)))
        )
        first = self._blocks.searchsorted(base_keys + bounds.smallest_partner(size))
        stop = self._blocks.searchsorted(base_keys + max_sizes, "right")
        blocks = concat_ranges(first, np.maximum(stop - first, 0))
        sizes = self._blocks[blocks] % self._radix
        max_entry_keys = blocks * self._radix + sizes - bounds.overlap(size, sizes)
        starts = self._starts[blocks]
        entries = concat_ranges(
            starts, self._entries.searchsorted(max_entry_keys, "right") - starts
        )
        set_ids, first_matches = np.unique(self._sets[entries], return_index=True)
        return set_ids[self._owned[entries[first_matches]]]


class Postings:
    """Posting lists for all tokens in a tile, keyed by dense, order-preserving token ids."""

    def __init__(self, ranks: np.ndarray, sizes: np.ndarray):
        order = np.argsort(ranks)
        is_list_start = run_starts(ranks[order])
        self.tokens = np.empty(len(ranks), np.int64)
        self.tokens[order] = np.cumsum(is_list_start) - 1
        self._offsets = np.append(np.flatnonzero(is_list_start), len(ranks))
        self._holders = lengths_to_row_indices(sizes)[order]
        self._sets = len(sizes)

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        starts = self._offsets[tokens]
        set_ids = self._holders[
            concat_ranges(starts, self._offsets[tokens + 1] - starts)
        ]
        return np.bincount(set_ids, minlength=self._sets)


def join_sets(
    ranks: np.ndarray,
    sizes: np.ndarray,
    owned: np.ndarray,
    bounds: JaccardBounds,
    forest: LinkForest,
) -> None:
    """Link the similar pairs whose first shared token is ``owned`` in the smaller set.

    Overlaps are computed in full only for pivots. For a set similar to a pivot, they are derived
    incrementally from the pivot's, using the posting lists of the few added or removed tokens.
    """
    postings = Postings(ranks, sizes)
    index = SkipIndex(postings.tokens, sizes, owned, bounds)
    sets = np.split(postings.tokens, lengths_to_offsets(sizes)[1:-1])
    unvisited = np.ones(len(sizes), bool)

    def visit_and_probe(set_id: int) -> np.ndarray:
        unvisited[set_id] = False
        return forest.due(set_id, index.candidates(sets[set_id]))

    def filter_similar(
        set_id: int, other_ids: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return other_ids[
            meets_threshold(
                overlaps[other_ids], sizes[set_id] + sizes[other_ids], bounds.threshold
            )
        ]

    for pivot in reversed(range(len(sizes))):
        if not unvisited[pivot] or not len(candidates := visit_and_probe(pivot)):
            continue
        overlaps = postings.overlaps(sets[pivot])
        forest.link(pivot, filter_similar(pivot, candidates, overlaps))
        for neighbor in filter_similar(pivot, np.flatnonzero(unvisited), overlaps):
            if len(candidates := visit_and_probe(neighbor)):
                added = postings.overlaps(
                    _sorted_difference(sets[neighbor], sets[pivot])
                )
                removed = postings.overlaps(
                    _sorted_difference(sets[pivot], sets[neighbor])
                )
                forest.link(
                    neighbor,
                    filter_similar(neighbor, candidates, overlaps + added - removed),
                )


def _sorted_difference(tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
    return tokens[
        other_tokens.take(other_tokens.searchsorted(tokens), mode="clip") != tokens
    ]
