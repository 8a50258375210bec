"""A small attention network that classifies bags of instances.

Implements the gated attention pooling of Ilse, Tomczak and Welling, "Attention-based Deep Multiple
Instance Learning" (2018). A bag is a row of a ``RaggedArray`` whose values are feature vectors, and
must contain at least one instance.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np

from textwarden.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

_HIDDEN, _ATTENTION = 24, 12
_STEPS, _BAGS_PER_STEP = 600, 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 3e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ForwardPassResult:
    """The per-bag ``score``, per-instance ``attention`` and intermediate activations."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """The weights of the instance encoder, attention layer and bag classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rng: np.random.Generator) -> GatedAttention:
        """Initialise a network that scores every bag 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attention = (
            init_weights(_HIDDEN, _ATTENTION),
            init_weights(_HIDDEN, _ATTENTION),
            init_weights(_ATTENTION),
        )
        encoder = init_weights(num_features, _HIDDEN), np.zeros(_HIDDEN)
        return cls(*encoder, *attention, np.zeros(_HIDDEN), np.zeros(1))

    def judge(self, bags: RaggedArray) -> ForwardPassResult:
        """Run the forward pass: encode instances, apply attention pooling and score each bag."""
        bag_starts = bags.bounds[:-1]
        bag_indices = bags.owners
        hidden = np.tanh(bags.values @ self.encoder + self.encoder_bias)
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        energy = (content * gate) @ self.focus
        attention = np.exp(
            energy - np.maximum.reduceat(energy, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)
        score = _sigmoid(pooled @ self.classifier + self.classifier_bias)
        return ForwardPassResult(hidden, content, gate, attention, pooled, score)

    def gradients(self, bags: RaggedArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight, in field order."""
        forward = self.judge(bags)
        bag_indices = bags.owners
        grad_logit = (forward.score - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, self.classifier)[bag_indices]
        grad_energy = forward.attention * (
            (forward.hidden - forward.pooled[bag_indices]) * grad_pooled
        ).sum(axis=1)
        grad_product = np.outer(grad_energy, self.focus)
        grad_content = grad_product * forward.gate * (1 - forward.content**2)
        grad_gate = grad_product * forward.content * forward.gate * (1 - forward.gate)
        grad_hidden = forward.attention[:, None] * grad_pooled
        grad_hidden += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = grad_hidden * (1 - forward.hidden**2)
        return [
            bags.values.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            forward.hidden.T @ grad_content,
            forward.hidden.T @ grad_gate,
            (forward.content * forward.gate).T @ grad_energy,
            forward.pooled.T @ grad_logit,
            grad_logit.sum(keepdims=True),
        ]


def train(bags: RaggedArray, labels: np.ndarray, seed: int = 0) -> GatedAttention:
    """Train a network on 0/1 labels with Adam, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    weights = astuple(GatedAttention.untrained(bags.values.shape[1], rng))
    network = GatedAttention(*weights)
    if len(labels) == 0:
        return network
    sample_weights = 1 / np.bincount(labels)[labels]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        indices = rng.choice(
            len(labels), _BAGS_PER_STEP, p=sample_weights / sample_weights.sum()
        )
        sizes = bags.sizes[indices]
        batch = RaggedArray(
            bags.values[concat_ranges(bags.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )
        grads = network.gradients(batch, labels[indices])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad += _WEIGHT_DECAY * weight
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
