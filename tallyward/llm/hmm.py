"""A hidden Markov model with forward-backward recursions vectorized across sequences.

Follows Rabiner, "A Tutorial on Hidden Markov Models" (1989). The forward variables are normalized
at every step, and the product of the scaling factors is the exact likelihood.

Sequences are concatenated and reshaped into fixed-length *runs* that are processed in parallel, so
one long sequence is no slower than many short ones. Each run starts from an estimate and is then
recomputed from its predecessor's final vector until convergence. Sequences are never truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyward.llm.arrays import lengths_to_offsets, row_sums

RUN_TOKENS = 512
# Number of runs held in memory at once. Only one vector is retained from each earlier window.
WINDOW_RUNS = 1536
_STEPS_PER_CHECK = 16


@dataclass(frozen=True)
class _Window:
    """A batch of ``symbols`` with sequence start and end masks, each shaped (step, run)."""

    symbols: np.ndarray
    opens: np.ndarray
    closes: np.ndarray
    # The last run contains only padding after this step.
    last_step: int


@dataclass(frozen=True)
class Hmm:
    """An HMM defined by its initial state, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @property
    def count_shape(self) -> tuple[int, int]:
        """Shape of the expected counts: one row of starts, transitions and emissions per state."""
        num_states, num_symbols = self.emissions.shape
        return num_states, 1 + num_states + num_symbols

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        table = self._table(np.float64)
        incoming = self.start
        scales = []
        for window in self._windows(symbols, lengths):
            emission_probs, predicted, incoming = self._forward(window, table, incoming)
            scales.append(np.einsum("tsr,tsr->rt", predicted, emission_probs).ravel())
        return row_sums(np.log10(np.concatenate(scales)[: len(symbols)]), lengths)

    def add_expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, counts: np.ndarray
    ):
        """Run the Baum-Welch E-step, accumulating expected counts into ``counts`` in place."""
        num_states = len(self.start)
        table = self._table(np.float32)
        windows = list(self._windows(symbols, lengths))
        incoming_vectors = [self.start]
        for window in windows[:-1]:
            incoming_vectors.append(
                self._forward(window, table, incoming_vectors[-1])[2]
            )
        boundary_message = ones = np.ones(num_states)
        for window, incoming in zip(
            reversed(windows), reversed(incoming_vectors), strict=True
        ):
            emission_probs, predicted, _ = self._forward(window, table, incoming)
            last_beta = self.transitions @ boundary_message
            is_end = window.closes
            beta = _run_scaled_recursion(
                emission_probs[::-1],
                is_end[::-1],
                ones,
                self.transitions,
                last_beta,
                -1,
            )
            transition_weights, boundary_message = _compute_posteriors(
                predicted, emission_probs, beta[-2::-1], is_end, boundary_message
            )
            posterior, (start_steps, start_runs) = predicted, np.nonzero(window.opens)
            counts[:, 0] += posterior[start_steps, :, start_runs].sum(
                axis=0, dtype=float
            )
            counts[:, 1 : 1 + num_states] += transition_weights * self.transitions
            posterior[window.last_step + 1 :, :, -1] = 0
            flat_symbols = window.symbols.ravel()
            weights = np.empty(window.symbols.shape)
            for state, emission_counts in enumerate(counts[:, 1 + num_states :]):
                weights[:] = posterior[:, state]
                emission_counts += np.bincount(
                    flat_symbols, weights.ravel(), len(emission_counts)
                )

    def _table(self, dtype: type) -> np.ndarray:
        """Return the emission matrix indexed by symbol, with each row contiguous in memory."""
        return np.ascontiguousarray(self.emissions.T, dtype)

    def _windows(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[_Window]:
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[lengths_to_offsets(lengths)] = True
        num_steps = min(RUN_TOKENS, len(symbols))
        padding_specs = (
            (symbols, symbols[-1]),
            (is_boundary[:-1], False),
            (is_boundary[1:], True),
        )
        runs = [
            np.append(values, np.full(-len(values) % num_steps, pad_value)).reshape(
                -1, num_steps
            )
            for values, pad_value in padding_specs
        ]
        for first_run in range(0, len(runs[0]), WINDOW_RUNS):
            by_step = [
                values[first_run : first_run + WINDOW_RUNS].T.copy() for values in runs
            ]
            end = min(len(symbols), (first_run + WINDOW_RUNS) * num_steps)
            yield _Window(*by_step, last_step=(end - 1) % num_steps)

    def _forward(
        self, window: _Window, table: np.ndarray, incoming: np.ndarray
    ) -> tuple:
        """Run the forward pass over one window.

        Returns the emission and predicted state probabilities, both shaped (step, state, run), and
        the incoming state distribution for the next window.
        """
        num_steps, num_runs = window.symbols.shape
        emission_probs = np.empty((num_steps, len(self.start), num_runs), table.dtype)
        for step, symbols in enumerate(window.symbols):
            emission_probs[step] = table.take(symbols, axis=0).T
        predicted = _run_scaled_recursion(
            emission_probs, window.opens, self.start, self.transitions.T, incoming, 1
        )
        return emission_probs, predicted[:-1], predicted[-1, :, -1].copy()


def _compute_posteriors(
    predicted: np.ndarray,
    emission_probs: np.ndarray,
    beta: np.ndarray,
    is_end: np.ndarray,
    boundary_message: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Overwrite ``predicted`` with state posteriors, one step at a time for cache locality.

    Returns the expected transition counts divided by the transition probabilities, and the
    backward ``boundary_message`` for the previous window.
    """
    ones = np.ones(len(boundary_message), emission_probs.dtype)

    def compute_message(step: int) -> np.ndarray:
        joint = emission_probs[step] * beta[step]
        return np.multiply(joint, 1 / (ones @ joint), out=joint)

    transition_weights = np.zeros((len(boundary_message),) * 2)
    next_message = np.column_stack([compute_message(0)[:, 1:], boundary_message])
    for step in reversed(range(len(emission_probs))):
        alpha = predicted[step] * emission_probs[step]
        posterior = np.multiply(alpha, beta[step], out=predicted[step])
        scale = 1 / (ones @ posterior)
        posterior *= scale
        alpha *= scale * ~is_end[step]
        transition_weights += alpha @ next_message.T
        next_message = compute_message(step)
    return transition_weights, next_message[:, 0]


def _run_scaled_recursion(
    emission_probs: np.ndarray,
    reset_mask: np.ndarray,
    initial: np.ndarray,
    transitions: np.ndarray,
    incoming: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the scaled recursion's input vector at each step of each run, plus the final output.

    The vector is reset to ``initial`` wherever ``reset_mask`` is set. Runs are chained in
    ``direction`` (1 or -1), and the first run in that order starts from ``incoming``.
    """
    (num_steps, num_states, num_runs), dtype = (
        emission_probs.shape,
        emission_probs.dtype,
    )
    initial, transitions = initial.astype(dtype)[:, None], transitions.astype(
        dtype, "C"
    )
    messages = np.empty((num_steps + 1, num_states, num_runs), dtype)
    ones = np.ones(num_states, dtype)
    rtol = 16 * np.finfo(dtype).eps

    def propagate(
        vectors: np.ndarray, emissions: np.ndarray, reset_mask: np.ndarray
    ) -> np.ndarray:
        """Compute ``vectors[1:]`` in place, starting from ``vectors[0]``."""
        for step, emission in enumerate(emissions):
            if len(reset_runs := reset_mask[step].nonzero()[0]):
                vectors[step][:, reset_runs] = initial
            joint = vectors[step] * emission
            joint *= 1 / (ones @ joint)
            np.matmul(transitions, joint, out=vectors[step + 1])
        return vectors

    messages[0] = initial
    propagate(messages, emission_probs, reset_mask)
    stale_runs = np.arange(num_runs)
    while len(stale_runs):
        boundary_vectors = np.column_stack([messages[-1], incoming.astype(dtype)])
        messages[0][:, stale_runs] = boundary_vectors[:, stale_runs - direction]
        for start in range(0, num_steps, _STEPS_PER_CHECK):
            end = min(start + _STEPS_PER_CHECK, num_steps)
            previous = messages[end].take(stale_runs, axis=1)
            span = (
                messages[start : end + 1],
                emission_probs[start:end],
                reset_mask[start:end],
            )
            # Gathering many stale runs costs more than also recomputing the converged ones.
            if len(stale_runs) > num_runs / 4:
                propagate(*span)
            else:
                span[0][..., stale_runs] = propagate(
                    *(values.take(stale_runs, axis=-1) for values in span)
                )
            if end < num_steps:
                messages[end][:, reset_mask[end]] = initial
            delta = abs(messages[end].take(stale_runs, axis=1) - previous)
            if not len(stale_runs := stale_runs[(delta > rtol * previous).any(axis=0)]):
                return messages
        stale_runs = (
            stale_runs[
                (stale_runs + direction >= 0) & (stale_runs + direction < num_runs)
            ]
            + direction
        )
    return messages
