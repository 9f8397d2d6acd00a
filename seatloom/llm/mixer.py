"""Online logistic mixing of bit predictors, based on Mahoney, "Adaptive weighing of context models" (2005).

Each predictor outputs log-odds, which are combined in a weighted sum. A gate selects the weights according to which of
the last two predictors have enough observations. An adaptive probability map then calibrates the sum. The weights and
map start from fitted values and are updated by gradient descent within each text. Every binary decision is scored
before it is used for an update.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from seatloom.llm.batches import take_unchecked

# A prediction is one signed byte: the upper seven bits hold log-odds in units of 1/8, and the lowest is the "trusted" flag.
LOG_ODDS_UNIT = 1 / 8
MIN_TRUSTED_COUNT = 12
PRIOR_COUNT = 0.1
MAX_LOG_ODDS = 12
N_INPUTS = N_GATES = 4
N_MAP_CELLS = 2 * MAX_LOG_ODDS + 1
# Number of Newton steps per fit, and the L2 regularisation strength towards uniform weights and zero corrections.
FIT_STEPS = 10
FIT_PRIOR = 20
# For packed decisions: the shifts that move each input to the top byte, and the "trusted" bit pattern of each gate.
_INPUT_SHIFTS = np.array([24, 16, 8, 0], np.int32)[:, None, None]
_GATE_BITS = np.array([0, 1 << 16, 1 << 24, 1 << 24 | 1 << 16], np.int32)[:, None, None]

# Computes additive statistics for a batch of decisions from its prediction rows, outcomes and occurrence counts.
type Sums = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def predictions_from(counts: np.ndarray) -> np.ndarray:
    """Compute the quantised prediction for each slot from its row of (zeros, ones) counts."""
    log_odds = np.log((counts[:, 1] + PRIOR_COUNT) / (counts[:, 0] + PRIOR_COUNT))
    quantized = np.clip(np.rint(log_odds / LOG_ODDS_UNIT), -63, 63)
    return (2 * quantized + (counts.sum(axis=1) >= MIN_TRUSTED_COUNT)).astype(np.int8)


def pack_decisions(
    predictions: Sequence[np.ndarray], outcomes: np.ndarray
) -> np.ndarray:
    """Pack each decision's N_INPUTS predictions into an int32. The outcome replaces the first one's "trusted" flag."""
    return (
        np.column_stack(
            [predictions[0] & -2 | outcomes.astype(np.int8), *predictions[1:]]
        )
        .view("<i4")
        .ravel()
    )


def unpack_decisions(decisions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_decisions` into prediction rows and outcomes."""
    return decisions.astype("<i4").view(np.int8).reshape(-1, N_INPUTS).T, decisions & 1


@dataclass(frozen=True)
class Mixer:
    """The initial per-gate `weights` and map `corrections` for each text, plus the online learning hyperparameters."""

    weights: np.ndarray = field(
        default_factory=lambda: np.full((N_GATES, N_INPUTS), 1 / N_INPUTS)
    )
    corrections: np.ndarray = field(default_factory=lambda: np.zeros(N_MAP_CELLS))
    weight_rate: float = 0.004
    map_rate: float = 0.01
    # Mini-batch size, in decisions per update. Must be a multiple of four.
    step: int = 512
    # Clipping threshold for updates, which would otherwise overshoot badly on repetitive text.
    max_change: float = 0.15

    @classmethod
    def fitted(
        cls, predictions: np.ndarray, outcomes: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Fit the initial weights, then the map, to decisions weighted by `counts`."""
        return cls.fitted_by(lambda stats_fn: stats_fn(predictions, outcomes, counts))

    @classmethod
    def fitted_by(cls, aggregate: Callable[[Sums], np.ndarray]) -> Self:
        """Fit like `fitted`, but on external data. Each step calls `aggregate` to sum statistics over all decisions."""
        mixer = cls()
        for _ in range(FIT_STEPS):
            for weights, stats in zip(
                mixer.weights,
                aggregate(mixer._weight_sums).reshape(N_GATES, -1, N_INPUTS),
            ):
                gradient = stats[0] - FIT_PRIOR * (weights - 1 / N_INPUTS)
                update = np.linalg.solve(
                    stats[1:] + FIT_PRIOR * np.eye(N_INPUTS), gradient
                )
                weights += update / max(np.abs(update).max() / mixer.max_change, 1)
        corrections = mixer.corrections
        for _ in range(FIT_STEPS):
            map_gradient, map_hessian = aggregate(mixer._map_sums).reshape(
                2, N_MAP_CELLS
            )
            corrections += mixer._limited(
                (map_gradient - FIT_PRIOR * corrections) / (map_hessian + FIT_PRIOR)
            )
        return mixer

    def _weight_sums(
        self, predictions: np.ndarray, outcomes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient for each gate's weights, stacked above the rows of the negative Hessian."""
        inputs = LOG_ODDS_UNIT * (predictions >> 1)
        gates = _gate_indices(predictions)
        stats = []
        for gate, weights in enumerate(self.weights):
            gate_inputs = inputs[:, (indices := np.flatnonzero(gates == gate))]
            gradient, hessian = _gradient_and_hessian(
                weights @ gate_inputs, outcomes[indices], counts[indices]
            )
            stats.append(
                np.vstack(
                    [gate_inputs @ gradient, gate_inputs * hessian @ gate_inputs.T]
                )
            )
        return np.stack(stats)

    def _map_sums(
        self, predictions: np.ndarray, outcomes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient and negative Hessian for each map cell."""
        log_odds = (
            self.weights[_gate_indices(predictions)].T
            * (LOG_ODDS_UNIT * (predictions >> 1))
        ).sum(axis=0)
        log_odds = log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        cells = (log_odds + MAX_LOG_ODDS + 0.5).astype(np.int64)
        derivatives = _gradient_and_hessian(
            log_odds + self.corrections[cells], outcomes, counts
        )
        return np.stack(
            [np.bincount(cells, derivative, N_MAP_CELLS) for derivative in derivatives]
        )

    def code_lengths(self, decisions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each lane, a contiguous run of packed decisions sized by `lengths`.

        Lanes adapt independently. They are sorted longest first and processed in lockstep, one mini-batch at a time.
        """
        windows = sliding_window_view(
            np.append(decisions, np.zeros(self.step, decisions.dtype)), self.step
        )
        n_active = len(lengths)
        order = np.argsort(-lengths)
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order].tolist()
        cell_offsets = np.repeat(
            N_MAP_CELLS * np.arange(n_active, dtype=np.int32), self.step
        ).reshape(n_active, -1)
        weights = np.tile(self.weights.astype(np.float32), (n_active, 1, 1))
        corrections = np.tile(self.corrections.astype(np.float32), n_active)
        bits = np.zeros(n_active)

        for offset in range(0, lengths[0], self.step):
            active = slice(n_active)
            (inputs, gate_masks, signs), weights = (
                _unpack_block(windows[starts[active] + offset]),
                weights[active],
            )
            # Padding past the end of a lane gets sign 0: it has no gradient and costs exactly one bit, subtracted here.
            while (
                n_active
                and (n_remaining := lengths[n_active - 1] - offset) <= self.step
            ):
                n_active -= 1
                signs[n_active, n_remaining:] = 0
                bits[n_active] -= self.step - n_remaining

            log_odds = np.einsum(
                "lgd,gld->ld", LOG_ODDS_UNIT * weights @ inputs, gate_masks
            )
            log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=log_odds)
            cells = (
                (log_odds + (MAX_LOG_ODDS + 0.5)).astype(np.int32)
                + cell_offsets[active]
            ).astype(np.int64)
            log_odds += take_unchecked(corrections, cells)
            odds = np.exp(np.multiply(log_odds, signs, out=log_odds), out=log_odds)
            inverse_probs = odds + 1
            gradients = np.multiply(
                np.divide(odds, inverse_probs, out=odds), signs, out=odds
            )
            bits[active] += np.add.reduce(
                np.log2(inverse_probs, out=inverse_probs), axis=1
            )

            gate_masks *= gradients
            weight_gradients = gate_masks.swapaxes(0, 1) @ inputs.swapaxes(1, 2)
            map_gradients = np.bincount(cells.ravel(), gradients.ravel())
            weights -= self._limited(
                self.weight_rate * LOG_ODDS_UNIT * weight_gradients
            )
            corrections[: len(map_gradients)] -= self._limited(
                self.map_rate * map_gradients
            )
        return bits[np.argsort(order)]

    def _limited(self, updates: np.ndarray) -> np.ndarray:
        return np.minimum(np.maximum(updates, -self.max_change), self.max_change)


def _unpack_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows of packed decisions into per-row inputs, per-gate masks and signs (1 for outcome 0, otherwise -1)."""
    inputs, signs = block << _INPUT_SHIFTS, block & 1
    inputs >>= 25
    signs *= -2
    signs += 1
    gate_masks = (block & _GATE_BITS[-1] == _GATE_BITS).view(np.int8)
    return (
        inputs.astype(np.float32).swapaxes(0, 1),
        gate_masks.astype(np.float32),
        signs.astype(np.float32),
    )


def _gradient_and_hessian(
    log_odds: np.ndarray, outcomes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probability = 1 / (1 + np.exp(-log_odds))
    return counts * (outcomes - probability), counts * probability * (1 - probability)


def _gate_indices(predictions: np.ndarray) -> np.ndarray:
    return 2 * (predictions[-1] & 1) + (predictions[-2] & 1)
