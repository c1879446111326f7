"""A minimal acyclic transducer from words to token ids, stored as one memory-mappable array.

Each arc consumes a byte and emits token ids. Ids are emitted as soon as the input prefix determines
them, and equivalent states are merged, so words share both prefixes and suffixes
(Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2000).
"""

from bisect import bisect_left
from collections.abc import Mapping
from os.path import commonprefix

import numpy as np

from tallyward.llm.arrays import lengths_to_offsets, concat_ranges

# End-of-word sentinel. This byte never occurs in UTF-8.
_END_MARKER = 0xFE
_MASKS_PER_STATE = 8


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> np.ndarray:
    """Compile short UTF-8 words and their token ids into the array backing a :class:`Lexicon`."""
    words = sorted(word + bytes([_END_MARKER]) for word in entries)
    state_ids: dict[tuple, int] = {(): 0}

    def build_state(start: int, stop: int, depth: int) -> tuple[int, tuple[int, ...]]:
        """Return the state for the shared prefix of ``words[start:stop]`` and their common output."""
        arcs = []
        while start < stop:
            word = words[start]
            if (label := word[depth]) == _END_MARKER:
                next_start, target, ids = start + 1, 0, entries[word[:-1]]
            else:
                next_start = bisect_left(
                    words, word[:depth] + bytes([label + 1]), start, stop
                )
                target, ids = build_state(start, next_start, depth + 1)
            arcs.append((label, target, ids))
            start = next_start
        output_prefix = (
            arcs[0][2] if len(arcs) == 1 else commonprefix([ids for _, _, ids in arcs])
        )
        num_emitted = len(output_prefix) if depth else 0
        state = tuple(
            part
            for label, next_state, ids in arcs
            for part in (label, next_state, ids[num_emitted:])
        )
        return state_ids.setdefault(state, len(state_ids)), output_prefix

    root = build_state(0, len(words), 0)[0] if words else 0
    labels, targets, outputs = (
        [x for state in state_ids for x in state[i::3]] for i in range(3)
    )
    labels = np.array(labels, np.int64)
    source_states = np.repeat(
        np.arange(len(state_ids)), [len(state) // 3 for state in state_ids]
    )
    masks = np.zeros(len(state_ids) * _MASKS_PER_STATE, np.uint32)
    bits = (1 << labels % 32).astype(np.uint32)
    np.bitwise_or.at(masks, source_states * _MASKS_PER_STATE + labels // 32, bits)
    sections = [
        [root, len(state_ids), len(targets)],
        np.column_stack(
            [masks, lengths_to_offsets(np.bitwise_count(masks))[:-1]]
        ).ravel(),
        targets,
        lengths_to_offsets(np.array([len(ids) for ids in outputs], np.int64)),
        [token for ids in outputs for token in ids],
    ]
    return np.concatenate([np.asarray(section, "<u4") for section in sections])


class Lexicon:
    """A compiled transducer. Each state indexes its arcs by rank in a bitmap of input bytes."""

    def __init__(self, compiled: np.ndarray):
        self._root, self.states, self.arcs = compiled[:3].tolist()
        section_ends = np.cumsum(
            [2 * _MASKS_PER_STATE * self.states, self.arcs, self.arcs + 1]
        )
        slots, self._targets, self._output_starts, self._outputs = np.split(
            compiled[3:], section_ends
        )
        self._slots = slots.reshape(-1, 2)

    @staticmethod
    def mapped(path: str) -> "Lexicon":
        """Memory-map a lexicon file so that all workers on a machine share one copy."""
        return Lexicon(np.asarray(np.memmap(path, "<u4", "r")))

    def look_up(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up a batch of words, returning a known-word mask, token ids and per-word id counts."""
        stream = np.insert(data, lengths_to_offsets(lengths)[1:], _END_MARKER).astype(
            np.uint32
        )
        word_indices = np.arange(len(lengths))
        positions = lengths_to_offsets(lengths + 1)[:-1]
        states = np.full(len(lengths), self._root, np.uint32)
        is_known = np.zeros(len(lengths), bool)
        traversed_arcs = np.zeros(len(stream), np.uint32)
        while len(word_indices):
            labels = stream[positions]
            masks, arc_offsets = self._slots.take(
                states * _MASKS_PER_STATE + (labels >> 5), 0
            ).T
            bits = np.uint32(1) << (labels & 31)
            active = np.flatnonzero(masks & bits)
            arcs = (arc_offsets + np.bitwise_count(masks & (bits - 1)))[active]
            word_indices = word_indices[active]
            positions = positions[active]
            states = self._targets.take(arcs)
            traversed_arcs[positions] = arcs
            is_known[word_indices[states == 0]] = True
            active = np.flatnonzero(states)
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = states[active]
        arcs = traversed_arcs[np.repeat(is_known, lengths + 1)]
        output_starts = self._output_starts.take(arcs)
        output_lengths = (self._output_starts.take(arcs + 1) - output_starts).astype(
            np.int64
        )
        token_counts = np.diff(
            lengths_to_offsets(output_lengths)[
                lengths_to_offsets((lengths + 1) * is_known)
            ]
        )
        nonempty = np.flatnonzero(output_lengths)
        return (
            is_known,
            self._outputs[
                concat_ranges(output_starts[nonempty], output_lengths[nonempty])
            ],
            token_counts,
        )
