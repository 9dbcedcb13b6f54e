"""A multiple-instance learning classifier with gated attention (Ilse, Tomczak and Welling, 2018).

A single layer encodes each instance. A gated attention layer assigns weights to the instances within a bag,
and the weighted mean of their encodings is scored. Only bags are labelled, so the model learns which
instances matter without instance-level supervision.

Bags are passed as a feature matrix with one row per instance, plus the ``offsets`` of the bags within it.
Bags must not be empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daybook.llm.adam import LayerWeights, optimise_with_adam
from daybook.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

_ENCODING, _ATTENTION = 32, 16
_BAGS_PER_BATCH = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 1e-4


@dataclass(frozen=True)
class AttentionModel:
    """A gated attention model stored as one weight matrix per layer. The last row of each matrix is the bias."""

    layers: dict[str, np.ndarray]

    @staticmethod
    def untrained(num_features: int, seed: int = 0) -> AttentionModel:
        """Initialise a model that scores every bag 0.5."""
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (num_features, _ENCODING),
            "content": (_ENCODING, _ATTENTION),
            "gate": (_ENCODING, _ATTENTION),
            "attention": (_ATTENTION, 1),
        }
        layers = {
            name: rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out))
            for name, (fan_in, fan_out) in shapes.items()
        }
        return AttentionModel({**layers, "output": np.zeros((_ENCODING + 1, 1))})

    def trained(
        self, bags: list[np.ndarray], labels: np.ndarray, num_steps: int, seed: int = 0
    ) -> AttentionModel:
        """Return a model trained for ``num_steps`` Adam steps on random mini-batches, decaying the learning rate to zero."""
        rng = np.random.default_rng(seed)

        def compute_batch_gradients(layers: LayerWeights) -> LayerWeights:
            batch_indices = rng.integers(len(bags), size=_BAGS_PER_BATCH)
            batch = [bags[i] for i in batch_indices]
            offsets = lengths_to_offsets(np.array([len(bag) for bag in batch]))
            gradients = AttentionModel(layers).gradients(
                np.vstack(batch), offsets, labels[batch_indices]
            )
            return {
                name: gradient + _WEIGHT_DECAY * layers[name]
                for name, gradient in gradients.items()
            }

        return AttentionModel(
            optimise_with_adam(
                self.layers, compute_batch_gradients, num_steps, _LEARNING_RATE
            )
        )

    def predict(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of label 1 for each bag and the attention weight of each instance."""
        *_, weights, _, scores = self._forward(features, offsets)
        return scores[:, 0], weights[:, 0]

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each layer."""
        encoded, content, gate, weights, pooled, scores = self._forward(
            features, offsets
        )
        bag_ids = offsets_to_segment_ids(offsets)
        grad_output = (scores - labels[:, None]) / len(labels)
        grad_pooled = self._back("output", grad_output)[bag_ids]
        grad_attention = weights * (grad_pooled * (encoded - pooled[bag_ids])).sum(
            axis=1, keepdims=True
        )
        grad_gated = self._back("attention", grad_attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (
            weights * grad_pooled
            + self._back("content", grad_content)
            + self._back("gate", grad_gate)
        )
        inputs_and_grads = {
            "encoder": (features, grad_encoded * (1 - encoded**2)),
            "content": (encoded, grad_content),
            "gate": (encoded, grad_gate),
            "attention": (content * gate, grad_attention),
            "output": (pooled, grad_output),
        }
        return {
            name: np.vstack([inputs.T @ grad, grad.sum(axis=0)])
            for name, (inputs, grad) in inputs_and_grads.items()
        }

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        bag_starts = offsets[:-1]
        bag_ids = offsets_to_segment_ids(offsets)
        encoded = np.tanh(self._apply("encoder", features))
        content = np.tanh(self._apply("content", encoded))
        gate = _sigmoid(self._apply("gate", encoded))
        logits = self._apply("attention", content * gate)
        weights = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        weights /= np.add.reduceat(weights, bag_starts)[bag_ids]
        pooled = np.add.reduceat(weights * encoded, bag_starts)
        return (
            encoded,
            content,
            gate,
            weights,
            pooled,
            _sigmoid(self._apply("output", pooled)),
        )

    def _apply(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.layers[layer][:-1] + self.layers[layer][-1]

    def _back(self, layer: str, grad: np.ndarray) -> np.ndarray:
        return grad @ self.layers[layer][:-1].T


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
