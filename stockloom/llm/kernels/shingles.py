"""Hashed word shingle sets for a batch of texts."""

from __future__ import annotations

import numpy as np

from stockloom.llm.kernels.arrays import offsets_to_parent_indices, find_run_offsets
from stockloom.llm.kernels.words import chain


def shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text as flat values and offsets.

    A text with fewer than ``width`` words produces one shingle. A text with no words produces none.
    """
    text_indices = offsets_to_parent_indices(offsets)
    # Zero-pad each text so that a short text's only shingle doesn't include words from the next text.
    positions = np.arange(len(text_indices)) + text_indices * width
    padded = np.zeros(len(text_indices) + len(offsets) * width, np.uint64)
    padded[positions] = word_hashes
    hashes = padded
    for shift in range(1, width):
        hashes = chain(hashes[:-1], padded[shift:])
    last_starts = np.maximum(offsets[1:] - width, offsets[:-1])
    is_start = np.arange(len(text_indices)) <= last_starts[text_indices]
    hashes = hashes[positions[is_start]]
    text_indices = text_indices[is_start]
    text_range = np.arange(len(offsets))
    for shingles in np.split(hashes, np.searchsorted(text_indices, text_range)):
        shingles.sort()
    unique_indices = find_run_offsets(text_indices, hashes)[:-1]
    return hashes[unique_indices], np.searchsorted(
        text_indices[unique_indices], text_range
    )
