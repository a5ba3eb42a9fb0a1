"""Forward-backward for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roomnights.llm.arrays import sizes_to_offsets, concat_ranges


class Messages(NamedTuple):
    """Total weight of the label paths reaching each (word, label). Each word's row is scaled independently."""

    forward: (
        np.ndarray
    )  # from the start of the sequence, including the word's own potential
    backward: (
        np.ndarray
    )  # from the end of the sequence, excluding the word's own potential


def forward_backward(
    potentials: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> Messages:
    """Compute forward and backward messages for a batch of sequences.

    ``potentials`` (word by label) and ``transitions`` (label by next label) are exponentiated scores.
    Words are packed in time-major order, longest sequence first, so that each step is one matrix product.
    """
    lengths = np.diff(bounds)
    positions = concat_ranges(0, lengths)
    step_offsets = sizes_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    word_indices = np.empty_like(packed_indices)
    word_indices[packed_indices] = np.arange(len(packed_indices))
    packed_potentials = potentials.take(word_indices, axis=0)
    step_bounds = list(
        zip(step_offsets.tolist(), step_offsets[1:].tolist(), step_offsets[2:].tolist())
    )
    ones = np.ones_like(transitions)

    forward = packed_potentials.copy()
    for prev_start, start, end in step_bounds:
        message = (
            forward[prev_start : prev_start + end - start].dot(transitions)
            * packed_potentials[start:end]
        )
        forward[start:end] = message / message.dot(ones)
    backward = np.ones_like(packed_potentials)
    reverse_transitions = np.ascontiguousarray(transitions.T)
    for prev_start, start, end in reversed(step_bounds):
        message = (backward[start:end] * packed_potentials[start:end]).dot(
            reverse_transitions
        )
        backward[prev_start : prev_start + end - start] = message / message.dot(ones)
    return Messages(
        forward.take(packed_indices, axis=0), backward.take(packed_indices, axis=0)
    )


def marginals(messages: Messages) -> np.ndarray:
    """Return the marginal probability of each label at each word."""
    joint = messages.forward * messages.backward
    return joint / joint.dot(np.ones(joint.shape[1]))[:, None]


def expected_transitions(
    messages: Messages, target_indices: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the expected label-to-label counts for transitions into the words at ``target_indices``."""
    prev_forward = messages.forward[target_indices - 1]
    return transitions * (
        prev_forward.T
        @ (marginals(messages)[target_indices] / (prev_forward @ transitions))
    )
