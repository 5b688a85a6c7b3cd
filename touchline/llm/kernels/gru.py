"""Forward and backward passes of a bidirectional GRU (Cho et al., 2014) with attention pooling.

Sequences have shape (position, feature, window), so that each gate is one contiguous block.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]
_DIRECTIONS = {"forward": 1, "backward": -1}


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights. Rows in each direction are ordered as update gate, reset gate, candidate."""
    shapes = {"attention": (2 * hidden_dim,), "output": (2 * hidden_dim,)}
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * hidden_dim, input_dim),
            f"{direction}_state": (3 * hidden_dim, hidden_dim),
        }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        f"{direction}_bias": np.zeros((3 * hidden_dim, 1)) for direction in _DIRECTIONS
    }
    return {
        name: values.astype(np.float32)
        for name, values in (weights | {"output_bias": np.zeros(1)}).items()
    }


class _StepCache(NamedTuple):
    position: int
    state: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ForwardPass:
    """Computes ``logits`` for a batch of windows. With ``training``, caches the activations for ``gradients``."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, training: bool = False
    ) -> None:
        self._weights, self._inputs = weights, inputs
        self._hidden = hidden_dim = len(weights["output"]) // 2
        self._steps = {direction: [] for direction in _DIRECTIONS} if training else None
        self._states = np.empty(
            (len(inputs), 2 * hidden_dim, inputs.shape[2]), inputs.dtype
        )
        for i, direction in enumerate(_DIRECTIONS):
            self._recur(
                direction, self._states[:, i * hidden_dim : (i + 1) * hidden_dim]
            )

        scores = weights["attention"] @ self._states
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # Projecting the states before pooling gives the same logit with less computation.
        self._votes = weights["output"] @ self._states
        self.logits = (self._attention * self._votes).sum(axis=0) + weights[
            "output_bias"
        ]

    def _recur(self, direction: str, states: np.ndarray) -> None:
        w_input, w_state, bias = (
            self._weights[f"{direction}_{part}"] for part in ("input", "state", "bias")
        )
        hidden_dim = self._hidden
        state = np.zeros_like(states[0])
        for pos in range(len(states))[:: _DIRECTIONS[direction]]:
            input_proj = w_input @ self._inputs[pos]
            state_proj = w_state @ state
            input_proj += bias
            gates = input_proj[: 2 * hidden_dim]
            candidate = input_proj[2 * hidden_dim :]
            gates += state_proj[: 2 * hidden_dim]
            _sigmoid_in_place(gates)
            candidate += gates[hidden_dim:] * state_proj[2 * hidden_dim :]
            np.tanh(candidate, out=candidate)
            if self._steps:
                self._steps[direction].append(
                    _StepCache(
                        pos, state, gates, state_proj[2 * hidden_dim :], candidate
                    )
                )
            state = np.add(
                candidate, gates[:hidden_dim] * (state - candidate), out=states[pos]
            )

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        d_step_logits = d_logits * self._attention
        d_scores = d_step_logits * (
            self._votes - (self._attention * self._votes).sum(axis=0)
        )
        d_weights = {
            "output": np.einsum("pfw,pw->f", self._states, d_step_logits),
            "attention": np.einsum("pfw,pw->f", self._states, d_scores),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_states = self._weights["output"][:, None] * d_step_logits[:, None]
        d_states += self._weights["attention"][:, None] * d_scores[:, None]
        d_inputs = np.zeros(self._inputs.shape, self._inputs.dtype)
        for direction, d_direction_states in zip(
            _DIRECTIONS, np.split(d_states, 2, axis=1)
        ):
            d_weights |= self._back_through_time(
                direction, d_direction_states, d_inputs
            )
        return d_weights, d_inputs

    def _back_through_time(
        self, direction: str, d_states: np.ndarray, d_inputs: np.ndarray
    ) -> Weights:
        names = [f"{direction}_{part}" for part in ("input", "state", "bias")]
        w_input, w_state, _ = (self._weights[name] for name in names)
        d_w_input, d_w_state, d_bias = (
            np.zeros_like(self._weights[name]) for name in names
        )
        d_recurrent = 0
        for pos, state, gates, state_proj, candidate in reversed(
            self._steps[direction]
        ):
            update = gates[: self._hidden]
            reset = gates[self._hidden :]
            d_hidden = d_states[pos] + d_recurrent
            d_candidate = d_hidden * (1 - update) * (1 - candidate * candidate)
            d_gates = (
                np.concatenate(
                    (d_hidden * (state - candidate), d_candidate * state_proj)
                )
                * gates
                * (1 - gates)
            )
            d_input_proj = np.concatenate((d_gates, d_candidate))
            d_state_proj = np.concatenate((d_gates, d_candidate * reset))
            d_w_input += d_input_proj @ self._inputs[pos].T
            d_w_state += d_state_proj @ state.T
            d_bias += d_input_proj.sum(axis=1, keepdims=True)
            d_inputs[pos] += w_input.T @ d_input_proj
            d_recurrent = d_hidden * update + w_state.T @ d_state_proj
        return dict(zip(names, (d_w_input, d_w_state, d_bias)))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denom
            )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
