"""A bidirectional GRU with attention pooling, backpropagation and the Adam optimiser."""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights. Gate rows are ordered reset, update, candidate; axis 0 is the direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class ForwardPass:
    """A forward pass over windows. ``inputs`` has shape (step, window, feature) and ``mask`` is false for padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self.weights = weights
        self.inputs = inputs
        self._tape = []
        (seq_len, batch_size, _), hidden_size = inputs.shape, weights["state"].shape[2]
        states = np.empty((seq_len, 2, hidden_size, batch_size), inputs.dtype)
        for direction, order in enumerate((range(seq_len), reversed(range(seq_len)))):
            state = np.zeros((hidden_size, batch_size), inputs.dtype)
            for step in order:
                x_proj = weights["input"][direction] @ inputs[step].T
                h_proj = weights["state"][direction] @ state
                x_proj += weights["gate_bias"][direction]
                gates = sigmoid(x_proj[:-hidden_size] + h_proj[:-hidden_size])
                reset = gates[:hidden_size]
                update = gates[hidden_size:]
                candidate = np.tanh(
                    x_proj[-hidden_size:] + reset * h_proj[-hidden_size:]
                )
                if for_training:
                    self._tape.append(
                        (
                            direction,
                            step,
                            state,
                            reset,
                            update,
                            candidate,
                            h_proj[-hidden_size:],
                        )
                    )
                state = np.add(
                    candidate, update * (state - candidate), out=states[step, direction]
                )
        self._states = states.reshape(seq_len, 2 * hidden_size, batch_size)
        scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so it can be applied before the states are pooled.
        self._votes = weights["output"] @ self._states
        self.logits = (self._attention * self._votes).sum(axis=0) + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient with respect to each window's logit. Return weight and input gradients."""
        weights, (seq_len, _, batch_size) = self.weights, self._states.shape
        d_outputs = self._attention * d_logits
        d_scores = d_outputs * (self._votes - (self.logits - weights["bias"]))
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "state", "gate_bias")
        } | {
            "output": np.einsum("thw,tw->h", self._states, d_outputs),
            "attention": np.einsum("thw,tw->h", self._states, d_scores),
            "bias": d_logits.sum(keepdims=True),
        }
        d_states = (
            weights["output"][:, None] * d_outputs[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = d_states.reshape(seq_len, 2, -1, batch_size)
        d_inputs = np.zeros_like(self.inputs)
        d_next = [0, 0]
        for direction, step, prev_state, reset, update, candidate, h_proj in reversed(
            self._tape
        ):
            d_state = d_states[step, direction] + d_next[direction]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_x_proj = np.concatenate([d_reset, d_update, d_candidate])
            d_h_proj = np.concatenate([d_reset, d_update, d_candidate * reset])
            grads["input"][direction] += d_x_proj @ self.inputs[step]
            grads["state"][direction] += d_h_proj @ prev_state.T
            grads["gate_bias"][direction] += d_x_proj.sum(axis=1, keepdims=True)
            d_inputs[step] += d_x_proj.T @ weights["input"][direction]
            d_next[direction] = (
                d_state * update + weights["state"][direction].T @ d_h_proj
            )
        return grads, d_inputs


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba). Updates ``weights`` in place."""

    weights: Weights
    steps: int = 0
    means: Weights = field(default_factory=dict)
    squares: Weights = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means.get(name, 0) + 0.1 * gradient
            self.squares[name] = 0.99 * self.squares.get(name, 0) + 0.01 * gradient**2
            denom = np.sqrt(self.squares[name] / (1 - 0.99**self.steps)) + 1e-6
            self.weights[name] -= (
                learning_rate * self.means[name] / (1 - 0.9**self.steps) / denom
            )
