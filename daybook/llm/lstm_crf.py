"""A bidirectional LSTM with a linear-chain CRF output layer (Huang, Xu and Yu, 2015).

Symbols and tags have shape (positions, windows), and scores have shape (positions, tags, windows). Each time step
computes both directions: index 0 reads the window forwards and index 1 backwards. Tag 0 is the "outside" tag.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from daybook.llm.adam import LayerWeights, optimise_with_adam
from daybook.llm.arrays import find_run_offsets

_EMBEDDING_DIM = 8
_WINDOWS_PER_BATCH = 32
_LEARNING_RATE, _LONGEST_GRADIENT = 0.03, 0.25


@dataclass(frozen=True)
class LstmCrf:
    """A BiLSTM-CRF sequence tagger, with weights keyed by layer name."""

    layers: LayerWeights

    @staticmethod
    def untrained(
        vocab_size: int, num_tags: int, hidden_size: int, seed: int = 0
    ) -> LstmCrf:
        """Initialise a model that predicts the outside tag at every position."""
        rng = np.random.default_rng(seed)
        input_size = hidden_size + _EMBEDDING_DIM + 1
        gate_weights = rng.normal(0, input_size**-0.5, (2, 4 * hidden_size, input_size))
        # Set the forget gate bias to 1 so cells initially retain their state.
        gate_weights[:, :hidden_size, -1] = 1
        layers = {
            "embedding": rng.normal(0, 0.5, (_EMBEDDING_DIM, vocab_size)),
            "gates": gate_weights,
            "emission": np.zeros((2, num_tags, hidden_size)),
            "prior": 2 * np.eye(num_tags, 1),
            "transitions": np.zeros((num_tags, num_tags)),
        }
        return LstmCrf(
            {name: weights.astype(np.float32) for name, weights in layers.items()}
        )

    def trained(
        self, symbols: np.ndarray, tags: np.ndarray, num_steps: int, seed: int = 0
    ) -> LstmCrf:
        """Return the model after ``num_steps`` training steps on random mini-batches of the given windows."""
        rng = np.random.default_rng(seed)

        def compute_batch_gradients(layers: LayerWeights) -> LayerWeights:
            batch_indices = rng.integers(symbols.shape[1], size=_WINDOWS_PER_BATCH)
            gradients = LstmCrf(layers).gradients(
                symbols[:, batch_indices], tags[:, batch_indices]
            )
            grad_norm = (
                float(sum(np.square(gradient).sum() for gradient in gradients.values()))
                ** 0.5
            )
            return {
                name: gradient / max(1.0, grad_norm / _LONGEST_GRADIENT)
                for name, gradient in gradients.items()
            }

        return LstmCrf(
            optimise_with_adam(
                self.layers, compute_batch_gradients, num_steps, _LEARNING_RATE
            )
        )

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each position, excluding transition scores."""
        scores = np.tile(self.layers["prior"], (len(symbols), 1, symbols.shape[1]))
        for step, (*_, hidden) in enumerate(self._steps(symbols)):
            forward_scores, backward_scores = self.layers["emission"] @ hidden
            scores[step] += forward_scores
            scores[-1 - step] += backward_scores
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> LayerWeights:
        """Return the gradient of the mean per-position loss, keyed by layer name.

        The loss is the CRF negative log-likelihood of ``tags`` plus a per-position cross-entropy. The second term
        gives ordinary text a confident outside score, whereas the CRF alone would rely on its transitions.
        """
        weights, emission, transitions = (
            self.layers[name] for name in ("gates", "emission", "transitions")
        )
        states = [tuple(map(np.copy, state)) for state in self._steps(symbols)]
        inputs, gates, cells, hidden = map(np.stack, zip(*states, strict=True))
        direction_scores = emission @ hidden
        scores = (
            direction_scores[:, 0] + direction_scores[::-1, 1] + self.layers["prior"]
        )
        emission_probs = np.exp(scores - scores.max(axis=1, keepdims=True))
        emission_probs /= emission_probs.sum(axis=1, keepdims=True)
        marginals, expected_transitions = _forward_backward(
            emission_probs, np.exp(transitions)
        )
        one_hot_tags = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
            marginals.dtype
        )
        grad_scores = (marginals + emission_probs - 2 * one_hot_tags) / tags.size
        grad_direction_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_gates = _backprop_through_time(
            emission.mT @ grad_direction_scores, gates, cells, weights
        )

        grad_embedded = (
            (weights.mT[:, -1 - _EMBEDDING_DIM : -1] @ grad_gates)
            .transpose(2, 0, 1, 3)
            .reshape(_EMBEDDING_DIM, -1)
        )
        symbol_ids = np.stack([symbols, symbols[::-1]], axis=1).ravel()
        return {
            "embedding": np.stack(
                [
                    np.bincount(symbol_ids, row, self.layers["embedding"].shape[1])
                    for row in grad_embedded
                ]
            ),
            "gates": (grad_gates @ inputs.mT).sum(axis=0),
            "emission": (grad_direction_scores @ hidden.mT).sum(axis=0),
            "prior": grad_scores.sum(axis=(0, 2))[:, None],
            "transitions": (
                expected_transitions
                - (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
            )
            / tags.size,
        }

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the inputs, gates, cell state and hidden state of each time step. The next step overwrites them."""
        embedding = self.layers["embedding"]
        weights = self.layers["gates"]
        hidden_size = weights.shape[1] // 4
        buffer_sizes = weights.shape[2], 4 * hidden_size, hidden_size, hidden_size
        inputs, gates, cell, hidden = (
            np.zeros((2, size, symbols.shape[1]), weights.dtype)
            for size in buffer_sizes
        )
        inputs[:, -1] = 1
        sigmoid_gates = gates[:, : 3 * hidden_size]
        forget_gate, input_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        for step_symbols in zip(symbols, symbols[::-1], strict=True):
            inputs[:, :hidden_size] = hidden
            for direction_inputs, symbol_ids in zip(inputs, step_symbols, strict=True):
                embedding.take(
                    symbol_ids,
                    axis=1,
                    out=direction_inputs[hidden_size:-1],
                    mode="clip",
                )
            np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
            # Rescale tanh to a sigmoid: (tanh(x) + 1) / 2 = sigmoid(2x).
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=hidden)
            np.multiply(np.tanh(cell, out=hidden), output_gate, out=hidden)
            yield inputs, gates, cell, hidden


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path for ``scores`` of shape (tags, positions), starting and ending in the outside state.

    The sequence may have any length. The best path leaves the outside state only for segments that improve its
    score, and each position's gain has an upper bound. The recursion therefore runs only on segments whose bounds
    have a positive sum, vectorised across all such segments.
    """
    relative_transitions = transitions - transitions[0, 0]
    max_transition_gain = relative_transitions[1:].max(axis=1) + np.maximum(
        relative_transitions[0, 1:], 0
    )
    prefix_sums = np.append(
        0,
        np.cumsum(
            (scores[1:] + max_transition_gain[:, None]).max(axis=0) - scores[0],
            dtype=np.float64,
        ),
    )
    needs_decoding = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] > np.minimum.accumulate(prefix_sums[:-1])
    offsets = find_run_offsets(needs_decoding)
    starts, lengths = (
        values[needs_decoding[offsets[:-1]]]
        for values in (offsets[:-1], np.diff(offsets))
    )
    starts = starts[np.argsort(-lengths)]

    best_scores = np.tile(
        np.where(np.arange(len(scores)), -np.inf, 0), (len(starts), 1)
    )
    backpointers = []
    for step, active in enumerate(len(starts) - np.bincount(lengths).cumsum()[:-1]):
        path_scores = best_scores[:active, :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1).astype(np.uint8))
        best_scores[:active] = (
            path_scores.max(axis=1) + scores[:, starts[:active] + step].T
        )
    tags = np.zeros(scores.shape[1], np.uint8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, step_backpointers in reversed(list(enumerate(backpointers))):
        active = np.arange(len(step_backpointers))
        tags[starts[active] + step] = current_tags[active]
        current_tags[active] = step_backpointers[active, current_tags[active]]
    return tags


def _forward_backward(
    emission_probs: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position tag marginals and expected transition counts with the forward-backward algorithm."""
    messages = np.stack([emission_probs, emission_probs[::-1]], axis=1)
    direction_potentials = np.stack([transition_potentials.T, transition_potentials])
    for step in range(len(messages)):
        if step:
            messages[step] *= direction_potentials @ messages[step - 1]
        messages[step] /= messages[step].sum(axis=1, keepdims=True)
    forward = messages[:, 0]
    backward = messages[::-1, 1]
    marginals = forward.copy()
    marginals[:-1] *= transition_potentials @ backward[1:]
    normalisers = marginals.sum(axis=1, keepdims=True)
    return marginals / normalisers, transition_potentials * (
        (forward / normalisers)[:-1] @ backward[1:].mT
    ).sum(axis=0)


def _backprop_through_time(
    grad_hidden: np.ndarray, gates: np.ndarray, cells: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the gate pre-activations, given the gradient of each step's hidden state."""
    forget_gate, input_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cells = np.tanh(cells)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    gated_values = [prev_cells, candidate, tanh_cells]
    local_grads = [
        2 * gate * (1 - gate) * value
        for gate, value in zip(
            (forget_gate, input_gate, output_gate), gated_values, strict=True
        )
    ]
    grad_gates = np.concatenate([*local_grads, (1 - candidate**2) * input_gate], axis=2)
    d_hidden_d_cell = output_gate * (1 - tanh_cells**2)
    recurrent_weights = weights.mT[:, : cells.shape[2]].copy()
    grad_output_next = grad_cell_next = 0
    for step in reversed(range(len(gates))):
        grad_output = grad_hidden[step] + grad_output_next
        grad_cell = grad_output * d_hidden_d_cell[step] + grad_cell_next
        grad_gates[step] *= np.concatenate(
            [grad_cell, grad_cell, grad_output, grad_cell], axis=1
        )
        grad_output_next = recurrent_weights @ grad_gates[step]
        grad_cell_next = grad_cell * forget_gate[step]
    return grad_gates
