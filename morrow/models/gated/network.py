"""The network's forward pass, backward pass and losses, for a batch of rows inside a task.

A day's features and the person's embedding pass through one GRU step (Cho et al. 2014) and a linear
head. The initial hidden state is zero, so the recurrent matrices vanish, and of the recurrent
biases only the candidate's has an independent effect.

Inputs have one row per sample; everything computed from them has one column per sample.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_CACHE_LINE_BYTES = 64
# NumPy converts a Python scalar on every use, which costs as much as processing a small batch.
_HALF = np.array(0.5, np.float32)
_ONE = np.array(1, np.float32)


class NetworkShape(NamedTuple):
    inputs: int
    hidden: int
    outputs: int

    @property
    def size(self) -> int:
        return self.hidden * (3 * (self.inputs + 1) + 1) + self.outputs * (
            self.hidden + 1
        )


class Activations:
    """Activation buffers for `batch_size` samples. `admitted` is one minus the update gate.

    Both passes work in place in these buffers, which can be reused across batches. If given,
    `memory` backs them and must come from activations with at least the same batch size.
    """

    def __init__(
        self,
        shape: NetworkShape,
        batch_size: int,
        dtype: np.dtype,
        memory: np.ndarray | None = None,
    ):
        size = 5 * shape.hidden * batch_size
        self.memory = aligned_zeros(size, dtype) if memory is None else memory
        layers = self.memory[:size].reshape(5, shape.hidden, batch_size)
        self.reset, self.admitted, self.candidate, self.hidden, self.spare = layers
        self.gates = layers[:2]
        self.sums = layers[:3].reshape(3 * shape.hidden, batch_size)
        self.outputs = np.empty((shape.outputs, batch_size), dtype)


class Network:
    """Named views on one flat vector of `parameters`, which is what gets updated and averaged.

    `gates` has a row per hidden unit for each of reset, update and candidate: its `bias`, then its
    `weights`. Inputs start with a constant 1 for the bias term.
    """

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        inputs, hidden, outputs = self.shape = shape
        self.parameters = parameters
        layout = [
            (3 * hidden, 1 + inputs),
            (hidden, 1),
            (outputs, hidden),
            (outputs, 1),
        ]
        parts = np.split(
            parameters, np.cumsum([rows * columns for rows, columns in layout[:-1]])
        )
        self.gates, self.state_bias, self.head, self.head_bias = (
            part.reshape(size) for part, size in zip(parts, layout, strict=True)
        )
        self.bias, self.weights = self.gates[:, :1], self.gates[:, 1:]

    def forward(
        self, inputs: np.ndarray, acts: Activations | None = None
    ) -> Activations:
        """Compute the activations for `inputs`, overwriting the buffers in `acts` if given."""
        acts = acts or Activations(
            self.shape, len(inputs), np.result_type(self.gates, inputs)
        )
        self.gates.dot(inputs.T, acts.sums)
        _sigmoid_in_place(acts.gates)
        acts.spare[:] = self.state_bias
        acts.spare *= acts.reset
        acts.candidate += acts.spare
        np.tanh(acts.candidate, acts.candidate)
        np.subtract(_ONE, acts.admitted, acts.admitted)
        np.multiply(acts.admitted, acts.candidate, acts.hidden)
        self.head.dot(acts.hidden, acts.outputs)
        acts.outputs += self.head_bias
        return acts

    def backward(
        self,
        inputs: np.ndarray,
        acts: Activations,
        grad_outputs: np.ndarray,
        gradient: Self,
    ) -> np.ndarray:
        """Backpropagate `grad_outputs` into `gradient` and return the pre-activation gradients.

        Gradients overwrite their activations in place, so only the outputs of `acts` stay valid.
        """
        reset = acts.reset
        admitted = acts.admitted
        candidate = acts.candidate
        hidden = acts.hidden
        grad_outputs.dot(hidden.T, gradient.head)
        grad_hidden = self.head.T.dot(grad_outputs, acts.spare)
        scaled = np.multiply(grad_hidden, hidden, hidden)
        grad_hidden *= admitted
        candidate *= scaled
        grad_candidate = np.subtract(grad_hidden, candidate, candidate)
        grad_update = np.subtract(admitted, _ONE, admitted)
        grad_update *= scaled
        grad_state_bias = np.multiply(grad_candidate, reset, scaled)
        grad_reset = np.subtract(_ONE, reset, reset)
        grad_reset *= grad_state_bias
        acts.spare[:] = self.state_bias
        grad_reset *= acts.spare

        ones = inputs[:, :1]
        grad_state_bias.dot(ones, gradient.state_bias)
        grad_outputs.dot(ones, gradient.head_bias)
        acts.sums.dot(inputs, gradient.gates)
        return acts.sums


@dataclass(frozen=True)
class SquaredLoss:
    """Regression loss on a single output, in the units of the label."""

    outputs = 1

    def ideal_outputs(self, labels: np.ndarray) -> np.ndarray:
        return labels[None, :]

    def targets(self, labels: np.ndarray) -> np.ndarray:
        return self.ideal_outputs(labels)

    def losses(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (outputs[0] - labels) ** 2

    def slope(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return 2 * (outputs - targets)

    def predictions(self, outputs: np.ndarray) -> np.ndarray:
        return outputs[0]


@dataclass(frozen=True)
class OrdinalLoss:
    """Classification loss on class logits, as in `morrow.operators.metrics.mean_ordinal_loss`."""

    outputs: int
    alpha: float

    def ideal_outputs(self, labels: np.ndarray) -> np.ndarray:
        distances = np.arange(self.outputs)[:, None] - labels
        return _log_softmax(-self.alpha * distances**2)

    def targets(self, labels: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(labels, return_inverse=True)
        return np.exp(self.ideal_outputs(distinct)).take(inverse, axis=1)

    def losses(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(labels, return_inverse=True)
        soft_labels = self.targets(distinct)
        entropy = -(soft_labels * self.ideal_outputs(distinct)).sum(axis=0)
        cross_entropy = -(
            soft_labels.take(inverse, axis=1) * _log_softmax(outputs)
        ).sum(axis=0)
        return (cross_entropy - entropy[inverse]).clip(0)

    def slope(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(outputs - outputs.max(axis=-2, keepdims=True))
        return exp_logits / exp_logits.sum(axis=-2, keepdims=True) - targets

    def predictions(self, outputs: np.ndarray) -> np.ndarray:
        return outputs.argmax(axis=0)


Loss = SquaredLoss | OrdinalLoss


def aligned_zeros(size: int, dtype: np.dtype) -> np.ndarray:
    """Allocate cache-line-aligned zeros, so that no SIMD instruction spans two cache lines."""
    num_bytes = size * np.dtype(dtype).itemsize
    memory = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return memory[-memory.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes].view(dtype)


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid in place using tanh, which cannot overflow."""
    values *= _HALF
    np.tanh(values, values)
    values *= _HALF
    values += _HALF


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))
