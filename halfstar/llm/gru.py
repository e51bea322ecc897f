"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Windows are the columns of a `(time, window)` byte matrix, padded with `PAD`. Both directions are
computed in the same vectorized operations, with the backward direction reading the rows in reverse.
Hidden states have shape `(direction, window, unit)`. The initial state defaults to zero.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

PAD = 256
N_SYMBOLS = 257

# Large enough to saturate the update gate, so padding leaves the hidden state unchanged.
GATE_SATURATION = 100.0

# Decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
MOMENTUM, SCALE_MOMENTUM = 0.9, 0.99


class _StepActivations(NamedTuple):
    """Activations of one time step, each with shape `(direction, window, unit)`."""

    keep: np.ndarray
    reset: np.ndarray
    proposal: np.ndarray
    recalled: np.ndarray
    before: np.ndarray
    state: np.ndarray


class GruNetwork(NamedTuple):
    """GRU weights. The gate order is update, reset, candidate.

    Shapes are `(gate, direction, symbol, unit)` for `inputs`, `(gate, direction, unit, unit)` for
    `recurrent`, `(direction, label, unit)` for `outputs` and `(label,)` for `bias`.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, n_units: int, n_labels: int, rng: np.random.Generator) -> GruNetwork:
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = init_normal(0.3, 3, 2, N_SYMBOLS, n_units)
        # Vary the update gate bias so units range from short-term memory (spelling) to long-term.
        inputs[0] += np.linspace(-1, 1.5, n_units, dtype=np.float32)
        inputs[0, :, PAD] = GATE_SATURATION
        scale = 0.5 * n_units**-0.5
        recurrent = init_normal(scale, 3, 2, n_units, n_units)
        return cls(
            inputs,
            recurrent,
            init_normal(scale, 2, n_labels, n_units),
            init_normal(0, n_labels),
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape `(time, label, window)`, all zero at padding."""
        return self.read(windows)[0]

    def read(
        self, windows: np.ndarray, initial_state: np.ndarray | float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass, returning label probabilities and the final hidden states."""
        direction_logits = []
        for step in self._steps(windows, initial_state):
            direction_logits.append(self.outputs @ step.state.swapaxes(1, 2))
        return self._chances(windows, np.stack(direction_logits)), step.state

    def leaving(self, windows: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return the final hidden states after reading only the last `n_bytes` in each direction."""
        return (
            deque(self._steps(windows, 0, len(windows) - n_bytes), maxlen=1).pop().state
        )

    def gradient(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        initial_state: np.ndarray | float = 0,
    ) -> GruNetwork:
        """Compute the gradient of the mean per-byte log loss by backpropagation through time.

        `labels` holds one label per window.
        """
        steps = list(self._steps(windows, initial_state))
        states = np.stack([step.state for step in steps])
        d_logits = self._chances(windows, self.outputs @ states.swapaxes(2, 3))
        d_logits[:, labels, np.arange(len(labels))] -= windows != PAD
        d_logits /= max(1, np.count_nonzero(windows != PAD))
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_direction_logits.swapaxes(2, 3) @ self.outputs

        d_inputs = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        recurrent_transposed = self.recurrent.swapaxes(2, 3)
        d_prev_state = 0
        for t, step in reversed(list(enumerate(steps))):
            d_state = d_prev_state + d_output_states[t]
            d_candidate = d_state * (1 - step.keep) * (1 - step.proposal**2)
            d_update = (
                d_state
                * (step.before - step.proposal)
                * 2
                * step.keep
                * (1 - step.keep)
            )
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_inputs[t] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * step.reset])
            d_recurrent += step.before.swapaxes(1, 2) @ d_hidden_proj
            d_prev_state = d_state * step.keep + (
                d_hidden_proj @ recurrent_transposed
            ).sum(axis=0)

        n_units = states.shape[-1]
        flat_idx = np.stack([*self._input_rows(windows)])[
            ..., None
        ] * n_units + np.arange(n_units)
        d_embeddings = np.bincount(flat_idx.ravel(), d_inputs.ravel(), self.inputs.size)
        return GruNetwork(
            d_embeddings.reshape(self.inputs.shape).astype(states.dtype),
            d_recurrent,
            (d_direction_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2)),
        )

    def _input_rows(
        self, windows: np.ndarray, n_skipped: int = 0
    ) -> Iterator[np.ndarray]:
        """Yield each time step's row indices into `inputs`, shaped `(gate, direction, window)`."""
        offsets = N_SYMBOLS * np.arange(6).reshape(3, 2, 1)
        sequences = np.stack([windows[n_skipped:], windows[::-1][n_skipped:]], axis=1)
        return (offsets + symbols for symbols in sequences)

    def _steps(
        self, windows: np.ndarray, initial_state: np.ndarray | float, n_skipped: int = 0
    ) -> Iterator[_StepActivations]:
        embeddings = self.inputs.reshape(6 * N_SYMBOLS, -1)
        state = np.full(
            (2, windows.shape[1], embeddings.shape[1]), initial_state, embeddings.dtype
        )
        for rows in self._input_rows(windows, n_skipped):
            prev_state = state
            input_proj = embeddings.take(rows, axis=0)
            hidden_proj = state @ self.recurrent
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster to compute.
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates
            candidate += np.multiply(reset, hidden_proj[2], out=hidden_proj[0])
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= update
            state += candidate
            yield _StepActivations(
                update, reset, candidate, hidden_proj[2], prev_state, state
            )

    def _chances(self, windows: np.ndarray, direction_logits: np.ndarray) -> np.ndarray:
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def train(
    network: GruNetwork,
    batches: Sequence[tuple[np.ndarray, np.ndarray]],
    learning_rate: float,
) -> None:
    """Train the network in place with Adam, decaying the learning rate to zero.

    Each batch is a `(windows, labels)` pair. Every other window starts from the final hidden state
    of a window in the previous batch, often with a different label, so that the network learns to
    handle label transitions.
    """
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    n_steps, initial_state = len(batches), 0
    for step, (windows, labels) in enumerate(batches, 1):
        grads = network.gradient(windows, labels, initial_state)
        initial_state = network.leaving(windows, len(windows))
        initial_state[:, ::2] = 0
        clip_divisor = max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        bias_correction = (1 - SCALE_MOMENTUM**step) ** 0.5 / (1 - MOMENTUM**step)
        step_size = (
            learning_rate * bias_correction * min(1, 2 * (1 - (step - 1) / n_steps))
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - MOMENTUM) * (grad / clip_divisor - first_moment)
            second_moment += (1 - SCALE_MOMENTUM) * (
                (grad / clip_divisor) ** 2 - second_moment
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
