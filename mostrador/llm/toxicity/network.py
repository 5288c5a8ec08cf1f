"""A bidirectional GRU (Cho et al., 2014) with attention pooling, its gradients, and the Adam optimiser.

Arrays are laid out as (step, direction, unit, window), so that each operation is vectorised across windows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * units, input_size),
        "recurrent": sample_normal(2, 3 * units, units) / 2,
        "gate_bias": np.zeros((2, 3 * units, 1), np.float32),
        "attention": sample_normal(2 * units),
        "output": sample_normal(2 * units),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values * 0.5) * 0.5 + 0.5


class ForwardPass:
    """A forward pass over ``inputs`` (step, window, feature) that computes the ``logits`` of the windows.

    ``present`` (step, window) is false for padding, which is masked out of state updates and attention.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        present: np.ndarray,
        training: bool = False,
    ):
        num_steps, num_windows = present.shape
        units = weights["recurrent"].shape[-1]
        self._weights, self._steps = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._present = np.stack([present, present[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        self._states = np.empty((num_steps, 2 * units, num_windows), inputs.dtype)
        state = np.zeros((2, units, num_windows), inputs.dtype)
        for step in range(num_steps):
            input_proj = (
                weights["input"] @ self._inputs[step].swapaxes(1, 2)
                + weights["gate_bias"]
            )
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, units:] + hidden_proj[:, units:])
            reset = gates[:, :units]
            update = gates[:, units:] * self._present[step]
            candidate = np.tanh(input_proj[:, :units] + reset * hidden_proj[:, :units])
            if training:
                self._steps.append(
                    (state, reset, update, candidate, hidden_proj[:, :units])
                )
            state = state + update * (candidate - state)
            self._states[step, :units], self._states[-1 - step, units:] = state

        attention_scores = np.where(present, weights["attention"] @ self._states, -1e9)
        self._shares = np.exp(attention_scores - attention_scores.max(axis=0))
        self._shares /= self._shares.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._shares * self._votes).sum(axis=0)
        self.logits: np.ndarray = self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient with respect to the logits, and return the weight and input gradients."""
        weights = self._weights
        grad_step_logits = self._shares * grad_logits
        grad_attention_scores = grad_step_logits * (self._votes - self._pooled)
        grad_states = weights["output"][:, None] * grad_step_logits[:, None]
        grad_states += weights["attention"][:, None] * grad_attention_scores[:, None]
        forward, backward = np.split(grad_states, 2, axis=1)
        grad_states = np.stack([forward, backward[::-1]], axis=1)

        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grad_inputs = np.empty_like(self._inputs)
        grad_state = np.zeros_like(grad_states[0])
        for step, (state, reset, update, candidate, hidden_proj) in reversed(
            list(enumerate(self._steps))
        ):
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate * candidate)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_update = grad_state * (candidate - state) * update * (1 - update)
            grad_input_proj = np.concatenate(
                [grad_candidate, grad_reset, grad_update], axis=1
            )
            grad_hidden_proj = np.concatenate(
                [grad_candidate * reset, grad_reset, grad_update], axis=1
            )
            grads["input"] += grad_input_proj @ self._inputs[step]
            grads["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            grads["recurrent"] += grad_hidden_proj @ state.swapaxes(1, 2)
            grad_inputs[step] = grad_input_proj.swapaxes(1, 2) @ weights["input"]
            grad_state = (
                grad_state * (1 - update)
                + weights["recurrent"].swapaxes(1, 2) @ grad_hidden_proj
            )

        grads["attention"] = np.einsum("suw,sw->u", self._states, grad_attention_scores)
        grads["output"] = np.einsum("suw,sw->u", self._states, grad_step_logits)
        grads["output_bias"] = grad_logits.sum(keepdims=True)
        return grads, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates ``weights`` in place."""

    def __init__(
        self,
        weights: Weights,
        learning_rates: dict[str, float],
        weight_decay: float = 0.01,
    ):
        self._weights = weights
        self._rates = learning_rates
        self._decay = weight_decay
        self._count = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._count += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._count)
            v_hat = self._squares[name] / (1 - 0.99**self._count)
            update = m_hat / (np.sqrt(v_hat) + 1e-5) + self._decay * self._weights[name]
            self._weights[name] -= self._rates[name] * update
