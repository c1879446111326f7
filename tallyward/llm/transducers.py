"""Weighted finite-state transducers: union, composition, and the sum over accepting paths.

An arc's weight is a set of named factors representing their product. Composition multiplies weights
symbolically, so each path retains its factors and their values can be fitted after counting paths.
"""

from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

Weight = frozenset[str]
Arc = tuple[Hashable, Hashable, Weight]

ONE: Weight = frozenset()


def factor(name: str, condition: bool = True) -> Weight:
    return frozenset([name]) if condition else ONE


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arcs(state, symbol)`` yields (next state, output symbol, weight)."""

    starts: tuple[Hashable, ...]
    arcs: Callable[[Hashable, Hashable], Iterable[Arc]]

    def __or__(self, other: "Transducer") -> "Transducer":
        """Return the union of the two transducers."""
        branches = (self, other)

        def arcs(state: tuple, symbol: Hashable) -> Iterable[Arc]:
            branch, branch_state = state
            for next_state, output, weight in branches[branch].arcs(
                branch_state, symbol
            ):
                yield (branch, next_state), output, weight

        starts = [
            (branch, start) for branch in (0, 1) for start in branches[branch].starts
        ]
        return Transducer(tuple(starts), arcs)

    def __matmul__(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def arcs(state: tuple, symbol: Hashable) -> Iterable[Arc]:
            for left_state, intermediate, left_weight in self.arcs(state[0], symbol):
                for right_state, output, right_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield (left_state, right_state), output, left_weight | right_weight

        return Transducer(
            tuple((a, b) for a in self.starts for b in other.starts), arcs
        )


class Recognizer:
    """Transition table of a transducer's reachable states. Accepts paths that output ``accept``."""

    def __init__(
        self, transducer: Transducer, alphabet: Sequence[Hashable], accept: Hashable
    ):
        states = list(transducer.starts)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        self._starts = len(states)
        self._table: list[list[list[tuple[int | None, Weight]]]] = []
        for state in states:
            self._table.append(row := [[] for _ in alphabet])
            for arcs, symbol in zip(row, alphabet):
                for next_state, output, weight in transducer.arcs(state, symbol):
                    if output != accept and next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    arcs.append(
                        (None if output == accept else state_ids[next_state], weight)
                    )

    def accepted(self, symbols: Iterable[int]) -> Counter[Weight]:
        """Count the accepting paths by weight. ``symbols`` are indices into the alphabet."""
        path_counts: Counter[Weight] = Counter()
        active = {(start, ONE): 1 for start in range(self._starts)}
        for symbol in symbols:
            previous, active = active, {}
            for (state, weight), count in previous.items():
                for next_state, arc_weight in self._table[state][symbol]:
                    product = weight | arc_weight if arc_weight else weight
                    if next_state is None:
                        path_counts[product] += count
                    else:
                        active[next_state, product] = (
                            active.get((next_state, product), 0) + count
                        )
        return path_counts
