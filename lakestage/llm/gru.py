"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape ``[step, window, feature]``. An all-zero step is padding: it is masked out of the
attention, and the backward direction stays in its initial state while passing over it. The last
feature of every non-padding step must be 1, which provides the bias term for the gates.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]


class _StepCache(NamedTuple):
    """Activations of one time step in both directions, each shaped ``[direction, unit, window]``."""

    earlier: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def init_parameters(
    num_features: int, units: int, rng: np.random.Generator
) -> Parameters:
    """Initialise small random weights for ``units`` hidden units per direction."""
    shapes = {
        "input": (2, 3 * units, num_features),
        "recurrent": (2, 3 * units, units),
        "attention": (2, 1, units),
        "output": (2, 1, units),
    }
    parameters = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    parameters["bias"] = np.zeros(1)
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


class ForwardPass:
    """A forward pass that computes ``logits`` for a batch of windows.

    Set ``recording`` to cache the activations required by ``gradients``.
    """

    def __init__(
        self, parameters: Parameters, inputs: np.ndarray, recording: bool = False
    ):
        self._parameters = parameters
        self._inputs = inputs
        self._steps: list[_StepCache] = []
        seq_len, batch_size, _ = inputs.shape
        units = parameters["recurrent"].shape[-1]
        # Pooling is linear, so only each state's attention score and output projection are needed.
        head_weights = np.concatenate(
            [parameters["attention"], parameters["output"]], axis=1
        )
        head_outputs = np.zeros((seq_len, 2, batch_size), inputs.dtype)
        state = np.zeros((2, units, batch_size), inputs.dtype)
        for step in range(seq_len):
            x_proj = parameters["input"] @ self._both_ends(inputs, step).swapaxes(1, 2)
            h_proj = parameters["recurrent"] @ state
            gates = sigmoid(x_proj[:, units:] + h_proj[:, units:])
            update, reset = gates[:, :units], gates[:, units:]
            candidate = np.tanh(x_proj[:, :units] + reset * h_proj[:, :units])
            if recording:
                self._steps.append(
                    _StepCache(state, update, reset, h_proj[:, :units], candidate)
                )
            state = state + update * (candidate - state)
            forward, backward = head_weights @ state
            head_outputs[step] += forward
            head_outputs[-1 - step] += backward

        scores = np.where(inputs[:, :, -1] > 0, head_outputs[:, 0], -1e4)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = head_outputs[:, 1]
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + parameters["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate through time and return the parameter and input gradients."""
        parameters = self._parameters
        names = ("input", "recurrent", "attention", "output")
        grad_params = {name: np.zeros_like(parameters[name]) for name in names}
        grad_params["bias"] = grad_logits.sum(keepdims=True)
        grad_inputs = np.zeros_like(self._inputs)
        grad_out = self._attention * grad_logits
        grad_heads = {
            "output": grad_out,
            "attention": grad_out * (self._votes - self._pooled),
        }
        grad_state = np.zeros_like(self._steps[0].earlier)
        for step in reversed(range(len(self._steps))):
            prev_state, update, reset, h_proj, candidate = self._steps[step]
            state = prev_state + update * (candidate - prev_state)
            for name, gradient in grad_heads.items():
                grad_step = self._both_ends(gradient, step)[:, None]
                grad_params[name] += grad_step @ state.swapaxes(1, 2)
                grad_state += parameters[name].swapaxes(1, 2) * grad_step
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * h_proj * reset * (1 - reset)
            grad_x_proj = np.concatenate(
                [grad_candidate, grad_update, grad_reset], axis=1
            )
            grad_h_proj = np.concatenate(
                [grad_candidate * reset, grad_update, grad_reset], axis=1
            )
            grad_params["input"] += grad_x_proj @ self._both_ends(self._inputs, step)
            grad_params["recurrent"] += grad_h_proj @ prev_state.swapaxes(1, 2)
            forward, backward = grad_x_proj.swapaxes(1, 2) @ parameters["input"]
            grad_inputs[step] += forward
            grad_inputs[-1 - step] += backward
            grad_state *= 1 - update
            grad_state += parameters["recurrent"].swapaxes(1, 2) @ grad_h_proj
        return grad_params, grad_inputs

    @staticmethod
    def _both_ends(values: np.ndarray, step: int) -> np.ndarray:
        """Return the values at ``step`` for the forward and backward directions."""
        return values[[step, -1 - step]]


@dataclass
class Adam:
    """In-place Adam optimiser with per-parameter learning rates (Kingma and Ba, 2015)."""

    parameters: Parameters
    rates: dict[str, float]

    def __post_init__(self) -> None:
        self._steps = 0
        self._means = {
            name: np.zeros_like(values) for name, values in self.parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in self.parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        self._steps += 1
        correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean = self._means[name]
            mean_sq = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            self.parameters[name] -= (
                self.rates[name] * correction * mean / (np.sqrt(mean_sq) + 1e-5)
            )
