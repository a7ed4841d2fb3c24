"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays use a batch-last layout so that each gate is a contiguous slice. Both directions are computed
together along a separate axis, with the backward direction reading the reversed window.
"""

from typing import NamedTuple

import numpy as np

from dialmart.llm.logistic import sigmoid


class Weights(NamedTuple):
    """Model weights. `inputs`, `biases` and `recurrent` stack the update, reset and candidate gates per direction."""

    inputs: np.ndarray
    biases: np.ndarray
    recurrent: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights for `input_dim` features per step and `hidden_dim` units per direction."""
    shapes = (
        (2, 3 * hidden_dim, input_dim),
        (2, 3 * hidden_dim, 1),
        (2, 3 * hidden_dim, hidden_dim),
        (2 * hidden_dim,),
        (2 * hidden_dim,),
        (1,),
    )
    return Weights(
        *[
            (rng.uniform(-1, 1, shape) / hidden_dim**0.5).astype(np.float32)
            for shape in shapes
        ]
    )


class ForwardPass:
    """A forward pass over `windows` of shape (steps, batch, input_dim). `logits` holds one value per window."""

    def __init__(self, weights: Weights, windows: np.ndarray):
        self._weights = weights
        hidden_dim = weights.recurrent.shape[2]
        self._inputs = np.stack([windows, windows[::-1]], axis=1).swapaxes(2, 3)
        self._states = np.zeros(
            (len(windows) + 1, 2, hidden_dim, windows.shape[1]), windows.dtype
        )
        self._steps = []
        for step, (inputs, state) in enumerate(zip(self._inputs, self._states)):
            input_proj = weights.inputs @ inputs
            hidden_proj = weights.recurrent @ state
            input_proj += weights.biases
            gates = sigmoid(
                input_proj[:, : 2 * hidden_dim] + hidden_proj[:, : 2 * hidden_dim]
            )
            update = gates[:, :hidden_dim]
            reset = gates[:, hidden_dim:]
            recurrent_term = hidden_proj[:, 2 * hidden_dim :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_dim :] + reset * recurrent_term
            )
            np.add(candidate, update * (state - candidate), out=self._states[step + 1])
            self._steps.append((update, reset, recurrent_term, candidate))
        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = weights.attention @ self._outputs
        self._votes = weights.output @ self._outputs
        self._focus = np.exp(scores - scores.max(axis=0))
        self._focus /= self._focus.sum(axis=0)
        self._pooled = (self._focus * self._votes).sum(axis=0)
        self.logits = self._pooled + weights.output_bias

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient `d_logits` and return the gradients for the weights and input windows."""
        weights = self._weights
        d_step_logits = self._focus * d_logits
        d_scores = d_step_logits * (self._votes - self._pooled)
        d_outputs = (
            weights.output[:, None] * d_step_logits[:, None]
            + weights.attention[:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_outputs, 2, axis=1)
        d_step_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_state, d_recurrent, d_input_proj = 0, 0, []
        for step in reversed(range(len(d_step_outputs))):
            (update, reset, recurrent_term, candidate), state = (
                self._steps[step],
                self._states[step],
            )
            d_state = d_state + d_step_outputs[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_recurrent = d_recurrent + d_hidden_proj @ state.swapaxes(1, 2)
            d_state = (
                d_state * update + weights.recurrent.swapaxes(1, 2) @ d_hidden_proj
            )

        d_input_proj = np.stack(d_input_proj[::-1])
        d_inputs = d_input_proj.swapaxes(2, 3) @ weights.inputs
        d_weights = Weights(
            inputs=(d_input_proj @ self._inputs.swapaxes(2, 3)).sum(axis=0),
            biases=d_input_proj.sum(axis=(0, 3))[..., None],
            recurrent=d_recurrent,
            attention=np.einsum("shb,sb->h", self._outputs, d_scores),
            output=np.einsum("shb,sb->h", self._outputs, d_step_logits),
            output_bias=d_logits.sum(keepdims=True),
        )
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step using `gradients`."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            self._weights, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
