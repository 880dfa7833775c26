"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

Sequences are concatenated into one array of shape (positions, labels), and `is_first` marks the
start of each sequence. Scores are log-potentials.
"""

from __future__ import annotations

import numpy as np

_STRIP = 128
_MIN_SCORE = -200.0


def compute_marginals(
    emissions: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given its full sequence."""
    alpha, potentials, beta = _forward_backward(
        emissions, is_first, np.exp(transitions)
    )
    return _normalise_rows(alpha * potentials * beta)


def compute_expectations(
    emissions: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals and the expected transition counts summed over all sequences."""
    exp_transitions = np.exp(transitions)
    alpha, potentials, beta = _forward_backward(emissions, is_first, exp_transitions)
    non_initial = np.flatnonzero(~is_first)
    left = (alpha * potentials)[non_initial - 1]
    right = (potentials * beta)[non_initial]
    norm = np.sum((left @ exp_transitions) * right, axis=1, keepdims=True)
    return _normalise_rows(alpha * potentials * beta), exp_transitions * (
        (left / norm).T @ right
    )


def _forward_backward(
    emissions: np.ndarray, is_first: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    potentials = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), _MIN_SCORE)
    )
    is_last = np.roll(is_first, -1)
    beta = _forward_messages(potentials[::-1], is_last[::-1], exp_transitions.T)[::-1]
    return _forward_messages(potentials, is_first, exp_transitions), potentials, beta


def _forward_messages(
    potentials: np.ndarray, is_first: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute each position's forward message from the earlier positions in its sequence.

    The array is split into chunks of `_STRIP` positions, vectorised across chunks. Each chunk is
    then recomputed from the previous chunk's outgoing message until these messages converge. The
    initial message's influence decays quickly, so two passes usually suffice at any length.
    """
    n_positions, n_labels = potentials.shape
    padding = -n_positions % _STRIP
    chunks = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    chunks = chunks.reshape(-1, _STRIP, n_labels).transpose(1, 2, 0).copy()
    reset_mask = np.pad(is_first, (0, padding)).reshape(-1, _STRIP).T.copy()

    messages = np.empty_like(chunks)
    incoming = np.full(chunks.shape[1:], 1 / n_labels)
    while True:
        message = incoming
        for step in range(_STRIP):
            messages[step] = np.where(reset_mask[step], 1 / n_labels, message)
            message = exp_transitions.T @ (messages[step] * chunks[step])
            message /= message.sum(axis=0)
        next_incoming = np.concatenate([incoming[:, :1], message[:, :-1]], axis=1)
        if np.allclose(next_incoming, incoming, rtol=1e-12, atol=0):
            return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]
        incoming = next_incoming


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
