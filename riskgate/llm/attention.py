"""Gated-attention network for multiple instance learning (Ilse, Tomczak and Welling, 2018)."""

import math
from dataclasses import dataclass

import numpy as np

from riskgate.llm.texts import sizes_to_offsets, expand_runs

HIDDEN_UNITS = 32
ATTENTION_UNITS = 16
BAGS_PER_STEP = 32
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Bags:
    """Instance feature rows, stored contiguously by bag. Bags must be non-empty."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at ``indices``, in the given order."""
        bag_idx, instance_idx = expand_runs(self.sizes[indices])
        return Bags(
            self.features[
                sizes_to_offsets(self.sizes)[indices[bag_idx]] + instance_idx
            ],
            self.sizes[indices],
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-instance values to one value per bag."""
        return ufunc.reduceat(values, sizes_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each bag's value for its instances."""
        return np.repeat(values, self.sizes)


class GatedAttention:
    """Bag classifier that encodes each instance and applies attention pooling to the encodings.

    All parameters are views of the flat array ``weights``, so that networks can be averaged.
    """

    def __init__(self, input_dim: int, weights: np.ndarray):
        self.inputs, self.weights = input_dim, weights

    @classmethod
    def untrained(cls, input_dim: int, seed: int = 0) -> "GatedAttention":
        """Initialize a random encoder and gate, and a zeroed classifier that predicts 0.5."""
        num_params = sum(map(math.prod, _parameter_shapes(input_dim)))
        network = cls(input_dim, np.random.default_rng(seed).normal(0, 0.1, num_params))
        for param in network._parts()[-2:]:
            param[:] = 0
        return network

    def predict(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight."""
        *_, attention, _, probs = self._forward(bags)
        return probs, attention

    def gradient(self, bags: Bags, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss, flattened to match ``weights``."""
        _, _, w_content, w_gate, w_attention, w_classifier, _ = self._parts()
        encoded, content, gate, attention, pooled, probs = self._forward(bags)
        grad_logits = (probs - labels) / len(labels)
        grad_instance_logits = bags.spread(grad_logits) * attention
        grad_scores = grad_instance_logits * (
            encoded @ w_classifier - bags.spread(pooled @ w_classifier)
        )
        grad_gated = np.outer(grad_scores, w_attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = np.outer(grad_instance_logits, w_classifier)
        grad_encoded += grad_content @ w_content.T + grad_gate @ w_gate.T
        grad_preactivation = grad_encoded * (1 - encoded**2)
        grads = (
            bags.features.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            encoded.T @ grad_content,
            encoded.T @ grad_gate,
            grad_scores @ (content * gate),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )
        return np.concatenate([grad.ravel() for grad in grads])

    def trained(
        self, bags: Bags, labels: np.ndarray, num_steps: int, seed
    ) -> "GatedAttention":
        """Return a copy trained with Adam on random mini-batches, with linear learning rate decay."""
        network = GatedAttention(self.inputs, self.weights.copy())
        rng = np.random.default_rng(seed)
        first_moment = second_moment = np.zeros_like(self.weights)
        for step in range(1, num_steps + 1):
            batch_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
            grad = network.gradient(bags.take(batch_indices), labels[batch_indices])
            grad += WEIGHT_DECAY * network.weights
            first_moment = 0.9 * first_moment + 0.1 * grad
            second_moment = 0.999 * second_moment + 0.001 * grad**2
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            network.weights -= LEARNING_RATE * (1 - (step - 1) / num_steps) * update
        return network

    def _forward(self, bags: Bags) -> tuple[np.ndarray, ...]:
        (
            w_encoder,
            b_encoder,
            w_content,
            w_gate,
            w_attention,
            w_classifier,
            b_classifier,
        ) = self._parts()
        encoded = np.tanh(bags.features @ w_encoder + b_encoder)
        content = np.tanh(encoded @ w_content)
        gate = _sigmoid(encoded @ w_gate)
        scores = (content * gate) @ w_attention
        attention = np.exp(scores - bags.spread(bags.reduce(np.maximum, scores)))
        attention /= bags.spread(bags.reduce(np.add, attention))
        pooled = bags.reduce(np.add, attention[:, None] * encoded)
        return (
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ w_classifier + b_classifier),
        )

    def _parts(self) -> list[np.ndarray]:
        shapes = _parameter_shapes(self.inputs)
        offsets = sizes_to_offsets([math.prod(shape) for shape in shapes])
        return [
            param.reshape(shape)
            for param, shape in zip(np.split(self.weights, offsets[1:]), shapes)
        ]


def _parameter_shapes(input_dim: int) -> list[tuple[int, ...]]:
    gate_shape = (HIDDEN_UNITS, ATTENTION_UNITS)
    encoder_shapes = [(input_dim, HIDDEN_UNITS), (HIDDEN_UNITS,)]
    return [
        *encoder_shapes,
        gate_shape,
        gate_shape,
        (ATTENTION_UNITS,),
        (HIDDEN_UNITS,),
        (1,),
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
