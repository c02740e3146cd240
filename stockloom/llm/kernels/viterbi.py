"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

from stockloom.llm.kernels.arrays import lengths_to_offsets, offsets_to_parent_indices


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Pick a label (column) per row of ``scores``, maximizing each sequence's total minus ``penalty`` per switch.

    Sequences are packed in time-major order, longest first, so each timestep is one operation on contiguous rows.
    Ties are broken in favor of keeping the same label, then the lowest label.
    """
    sequence_indices = offsets_to_parent_indices(offsets)
    length_ranks = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
    timesteps = np.arange(len(sequence_indices)) - offsets[sequence_indices]
    batch_sizes = np.bincount(timesteps)
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_indices = step_offsets[timesteps] + length_ranks[sequence_indices]
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores
    steps = (step_offsets[:-2], step_offsets[1:-1], batch_sizes[1:])

    for prev_start, start, batch_size in zip(*steps):
        prev_scores = path_scores[prev_start : prev_start + batch_size]
        path_scores[start : start + batch_size] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -penalty
        )

    rows = np.arange(len(path_scores))
    labels = path_scores.argmax(axis=1)
    keep_label = path_scores - path_scores[rows, labels][:, None] >= -penalty
    for prev_start, start, batch_size in zip(*(column[::-1] for column in steps)):
        next_labels = labels[start : start + batch_size]
        np.copyto(
            labels[prev_start : prev_start + batch_size],
            next_labels,
            where=keep_label[rows[prev_start : prev_start + batch_size], next_labels],
        )
    return labels[packed_indices]
