"""A linear-chain conditional random field (CRF) with exact forward-backward marginals and AdaGrad training.

Arrays have one row per label and one column per token. Multiple sequences are concatenated into a single chain.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

NUM_FEATURES = 1 << 18

_LEARNING_RATE = 0.15
# Scores are clipped to at most this far below a token's best score, to prevent underflow in products.
_MAX_SCORE_GAP = 40


@dataclass(frozen=True)
class Chain:
    """Concatenated token sequences. ``kinds`` holds each token's type ID, and ``opens`` marks sequence starts.

    Tokens of the same type share features: feature ``features[i]`` belongs to token type ``holders[i]``.
    """

    kinds: np.ndarray
    opens: np.ndarray
    features: np.ndarray
    holders: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF model with an emission weight per label and feature, and a transition weight per ordered label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, minibatches: Iterable[tuple[Chain, np.ndarray]], num_labels: int
    ) -> Self:
        """Maximize the conditional log-likelihood of the labels, taking one AdaGrad step per minibatch."""
        model = cls(
            np.zeros((num_labels, NUM_FEATURES), np.float32),
            np.zeros((num_labels, num_labels), np.float32),
        )
        parameters = (model.weights, model.transitions)
        accumulators = [np.full_like(param, 1e-4) for param in parameters]
        for chain, labels in minibatches:
            for param, accumulator, gradient in zip(
                parameters, accumulators, model.gradient(chain, labels)
            ):
                accumulator += gradient * gradient
                param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def marginals(self, chain: Chain) -> np.ndarray:
        """Return the marginal probability of each label at each token, given the token's entire sequence."""
        if not len(chain.kinds):
            return np.zeros((len(self.weights), 0), np.float32)
        forward, emissions, backward = self._forward_backward(chain)
        return _normalise(forward * emissions * backward)

    def gradient(
        self, chain: Chain, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradient: observed minus expected counts of features and of transitions."""
        forward, emissions, backward = self._forward_backward(chain)
        observed = np.eye(len(self.weights), dtype=np.float32)[:, labels]
        errors = observed - _normalise(forward * emissions * backward)
        errors_by_type = (np.bincount(chain.kinds, error) for error in errors)
        weight_grad = [
            np.bincount(chain.features, error[chain.holders], NUM_FEATURES)
            for error in errors_by_type
        ]

        transitions = np.exp(self.transitions)
        non_initial = np.flatnonzero(~chain.opens)
        left = _normalise(forward * emissions)[:, non_initial - 1]
        right = _normalise(emissions * backward)[:, non_initial]
        expected = transitions * (
            (left / (left * (transitions @ right)).sum(axis=0)) @ right.T
        )
        return (
            np.array(weight_grad, np.float32),
            observed[:, non_initial - 1] @ observed[:, non_initial].T - expected,
        )

    def _forward_backward(
        self, chain: Chain
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward messages, emission potentials and backward messages for each label and token."""
        scores = np.array(
            [
                np.bincount(chain.holders, weights.take(chain.features))
                for weights in self.weights
            ]
        )
        potentials = np.exp(
            np.maximum(scores - scores.max(axis=0), -_MAX_SCORE_GAP), dtype=np.float32
        )
        emissions = potentials.take(chain.kinds, axis=1)
        transitions = np.exp(self.transitions)
        is_end = np.append(chain.opens[1:], True)
        return (
            _forward_messages(emissions, transitions, chain.opens),
            emissions,
            _forward_messages(emissions[:, ::-1], transitions.T, is_end[::-1])[:, ::-1],
        )


def _forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each token's incoming message from the preceding tokens in its sequence, up to a scale factor.

    A per-token Python loop would be slow, so the chain is split into chunks and vectorized across them. The first
    pass computes each chunk's transfer matrix. These are chained to seed a second pass with the actual messages.
    """
    num_labels, num_tokens = potentials.shape
    chunk_size = math.isqrt(num_tokens // 8) + 1
    padding = -num_tokens % chunk_size
    potentials = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    step_potentials = (
        potentials.reshape(num_labels, -1, chunk_size).transpose(2, 0, 1).copy()
    )
    restarts = [
        np.flatnonzero(mask)
        for mask in np.pad(is_start, (0, padding)).reshape(-1, chunk_size).T
    ]

    def propagate(messages: np.ndarray, step: int) -> np.ndarray:
        propagated = transitions.T @ messages
        propagated[..., restarts[step]] = messages[..., restarts[step]].sum(
            axis=-2, keepdims=True
        )
        return propagated

    transfer_matrices = np.repeat(
        np.eye(num_labels, dtype=np.float32)[:, :, None],
        step_potentials.shape[2],
        axis=2,
    )
    for step in range(chunk_size):
        transfer_matrices = propagate(transfer_matrices, step) * step_potentials[step]
        transfer_matrices /= transfer_matrices.sum(axis=(0, 1))

    messages = np.ones_like(step_potentials[0])
    for chunk in range(1, step_potentials.shape[2]):
        messages[:, chunk] = _normalise(
            messages[:, chunk - 1] @ transfer_matrices[:, :, chunk - 1]
        )

    incoming = np.empty_like(step_potentials)
    for step in range(chunk_size):
        incoming[step] = propagate(messages, step)
        messages = _normalise(incoming[step] * step_potentials[step])
    return incoming.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_tokens]


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
