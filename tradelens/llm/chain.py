"""Batched forward-backward inference for a linear-chain model.

Sequences are concatenated and split into equal-length blocks, with computation vectorized across blocks, so one very
long sequence costs no more than many short ones. Each block starts from an estimate of its incoming message and is
recomputed until that message converges. Dependence on earlier positions decays quickly, so two passes usually suffice.
"""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-12
# Clamp log scores so that every label has a nonzero potential and messages cannot underflow to zero.
_MIN_LOG_SCORE = -50.0


class Posterior(NamedTuple):
    """Marginal label probabilities per position (`labels`) and expected transition counts per label pair (`steps`)."""

    labels: np.ndarray
    steps: np.ndarray


def _forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray, width: int
) -> np.ndarray:
    """Compute the unnormalized forward message into each position from the earlier positions of its sequence."""
    num_labels, length = potentials.shape
    num_blocks = -(-length // width)
    padding = (0, num_blocks * width - length)
    potentials = np.pad(potentials, ((0, 0), padding), constant_values=1).reshape(
        num_labels, num_blocks, width
    )
    potentials = np.ascontiguousarray(potentials.transpose(2, 0, 1))
    is_start = np.pad(is_start, padding).reshape(num_blocks, width).T

    messages = np.empty_like(potentials)
    incoming = np.ones((num_labels, num_blocks + 1))
    stale_blocks = np.arange(num_blocks)
    while len(stale_blocks):
        active_blocks = (
            slice(None) if len(stale_blocks) > num_blocks // 2 else stale_blocks
        )
        message = incoming[:, :-1][:, active_blocks]
        for offset in range(width):
            message = np.where(is_start[offset, active_blocks], 1.0, message)
            messages[offset][:, active_blocks] = message
            belief = message * potentials[offset][:, active_blocks]
            message = transitions.T @ (belief / belief.sum(axis=0))
        changed = (
            np.abs(message - incoming[:, 1:][:, active_blocks]) > _TOLERANCE * message
        ).any(axis=0)
        incoming[:, 1:][:, active_blocks] = message
        stale_blocks = np.arange(1, num_blocks + 1)[active_blocks][changed]
        stale_blocks = stale_blocks[stale_blocks < num_blocks]
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray, width: int = 128
) -> Posterior:
    """Compute exact marginals from log scores indexed [label, position] and log transition scores indexed [from, to].

    `is_start` marks the first position of each sequence. `width` is the block size and does not affect the result.
    """
    potentials = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_SCORE))
    edge_potentials = np.exp(transitions)
    forward = (
        _forward_messages(potentials, edge_potentials, is_start, width) * potentials
    )
    backward = _forward_messages(
        potentials[:, ::-1], edge_potentials.T, np.roll(is_start, -1)[::-1], width
    )[:, ::-1]
    joint = forward * backward

    prev_forward = forward[:, :-1]
    next_backward = (backward * potentials)[:, 1:]
    edge_weights = ~is_start[1:] / (
        (edge_potentials.T @ prev_forward) * next_backward
    ).sum(axis=0)
    return Posterior(
        joint / joint.sum(axis=0),
        (prev_forward * edge_weights) @ next_backward.T * edge_potentials,
    )
