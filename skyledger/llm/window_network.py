"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one hidden layer. The token ID is then predicted one base-16 digit at a time,
with each digit conditioned on the previous ones. This factorised softmax gives a normalised distribution over
65,536 IDs using only 64 outputs.
"""

from __future__ import annotations

from math import prod

import numpy as np

from skyledger.llm.arrays import offsets_to_row_indices

BASE, DIGITS = 16, 4
VOCAB_SIZE = BASE**DIGITS
# Padding ID for positions before a text's first token and after its last.
BOUNDARY_ID = VOCAB_SIZE - 1
CONTEXT_RADIUS = 2

_EMBEDDING, _HIDDEN = 16, 32
_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
_PLACE_VALUES = (BASE ** np.arange(DIGITS))[:, None]
# Each digit prefix has a row of biases for the next digit. These are the starting rows for each prefix length.
_PREFIX_OFFSETS = (_PLACE_VALUES - 1) // (BASE - 1)
_LAYER_SHAPES = [
    (VOCAB_SIZE, _EMBEDDING),
    (_HIDDEN, len(_CONTEXT_OFFSETS) * _EMBEDDING),
    (DIGITS * BASE, _HIDDEN),
    ((VOCAB_SIZE - 1) // (BASE - 1), BASE),
]
_BATCH_SIZE = 1024


def build_context_windows(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the IDs of each token's neighbours within the same text, excluding the masked token itself."""
    positions = np.arange(len(token_ids)) + CONTEXT_RADIUS * (
        offsets_to_row_indices(offsets) + 1
    )
    padded = np.full(len(token_ids) + CONTEXT_RADIUS * len(offsets), BOUNDARY_ID)
    padded[positions] = token_ids
    return padded[positions[:, None] + _CONTEXT_OFFSETS]


def _decompose_ids(token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the digits of each ID and the bias row for each digit's prefix, both of shape (DIGITS, tokens)."""
    return (
        token_ids // _PLACE_VALUES % BASE,
        _PREFIX_OFFSETS + token_ids % _PLACE_VALUES,
    )


class WindowNetwork:
    """Masked-token model. Its layers are views of one flat `parameters` vector, so replicas are easy to average."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        layers = np.split(
            parameters, np.cumsum([prod(shape) for shape in _LAYER_SHAPES])[:-1]
        )
        self.embeddings, self.hidden, self.output, self.biases = map(
            np.reshape, layers, _LAYER_SHAPES
        )

    def __reduce__(self):
        return WindowNetwork, (self.parameters,)

    @classmethod
    def initial(cls, counts: np.ndarray, seed: int) -> WindowNetwork:
        """Initialise a network that predicts the smoothed unigram distribution regardless of context."""
        network = cls(np.zeros(sum(map(prod, _LAYER_SHAPES)), np.float32))
        rng = np.random.default_rng(seed)
        network.hidden[:] = rng.normal(
            0, network.hidden.shape[1] ** -0.5, network.hidden.shape
        )
        network.embeddings[:] = rng.normal(0, 0.02, network.embeddings.shape)
        digits, prefixes = _decompose_ids(np.arange(VOCAB_SIZE))
        digit_counts = np.zeros(network.biases.shape)
        np.add.at(
            digit_counts,
            (prefixes, digits),
            np.broadcast_to(counts + 0.01, digits.shape),
        )
        network.biases[:] = np.log(
            digit_counts / digit_counts.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        log_probs = np.zeros(len(targets), np.float32)
        for start in range(0, len(targets), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            digits, prefixes = _decompose_ids(targets[batch])
            *_, logits = self.forward(contexts[batch], prefixes)
            target_logits = np.take_along_axis(logits, digits[:, None], axis=1)[:, 0]
            log_probs[batch] = (
                target_logits - np.log(np.exp(logits, out=logits).sum(axis=1))
            ).sum(axis=0)
        return log_probs

    def forward(
        self, contexts: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input embeddings, hidden activations and logits.

        The logits have shape (DIGITS, BASE, tokens) and are shifted so that each digit's maximum is 0.
        """
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        activations = np.maximum(self.hidden @ inputs.T, 0)
        logits = (self.output @ activations).reshape(DIGITS, BASE, -1)
        logits += self.biases.take(prefixes, axis=0).transpose(0, 2, 1)
        logits -= logits.max(axis=1, keepdims=True)
        return inputs, activations, logits


class AdaGradTrainer:
    """Train a copy of a network with row-wise AdaGrad, which adapts one learning rate per row of each layer."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self.network = WindowNetwork(network.parameters.copy())
        self._rate = learning_rate
        self._squares = [np.ones(shape[0], np.float32) for shape in _LAYER_SHAPES]

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        for start in range(0, len(targets), _BATCH_SIZE):
            self._step(
                contexts[start : start + _BATCH_SIZE],
                targets[start : start + _BATCH_SIZE],
            )

    def _step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        network, (digits, prefixes) = self.network, _decompose_ids(targets)
        inputs, activations, logits = network.forward(contexts, prefixes)
        grad_logits = np.exp(logits, out=logits)
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        grad_logits[np.arange(DIGITS)[:, None], digits, np.arange(len(targets))] -= 1
        grad_output = grad_logits.reshape(DIGITS * BASE, -1)
        grad_hidden = (network.output.T @ grad_output) * (activations > 0)

        gradients = [
            _sum_gradients_by_row(
                contexts, (grad_hidden.T @ network.hidden).reshape(-1, _EMBEDDING)
            ),
            (np.arange(_HIDDEN), grad_hidden @ inputs),
            (np.arange(DIGITS * BASE), grad_output @ activations.T),
            _sum_gradients_by_row(
                prefixes, grad_logits.transpose(0, 2, 1).reshape(-1, BASE)
            ),
        ]
        layers = network.embeddings, network.hidden, network.output, network.biases
        for layer, accumulator, (rows, gradient) in zip(
            layers, self._squares, gradients
        ):
            accumulator[rows] = sum_squares = (
                accumulator[rows]
                + np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            gradient *= (self._rate / np.sqrt(sum_squares))[:, None]
            layer[rows] = layer.take(rows, axis=0) - gradient


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(rows.ravel().astype(np.uint16), kind="stable")
    sorted_rows = rows.ravel()[order]
    group_starts = np.flatnonzero(np.diff(sorted_rows, prepend=-1))
    # View float32 pairs as complex64 to sum two columns in one pass.
    column_pairs = gradients.take(order, axis=0).view(np.complex64)
    return sorted_rows[group_starts], np.add.reduceat(column_pairs, group_starts).view(
        np.float32
    )
