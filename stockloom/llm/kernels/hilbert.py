"""Hilbert curve sort keys for documents, computed from their token counts."""

from __future__ import annotations

import functools

import numpy as np

from stockloom.llm.kernels.arrays import offsets_to_parent_indices, find_run_offsets

_FEATURE_BITS = 16
# 2^32 divided by the golden ratio, the usual multiplier for hashing small integers.
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B9)


def project_to_unit_cube(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Project each non-empty token sequence into the unit cube. Similar vocabularies map to nearby points.

    Token ids are feature-hashed into a vector of square-root counts. After L2 normalization its random
    projections are standard normal, and a sigmoid makes them roughly uniform between 0 and 1.
    """
    feature_keys = offsets_to_parent_indices(offsets) << _FEATURE_BITS | (
        token_ids * _FIBONACCI_MULTIPLIER
    ) >> np.uint32(32 - _FEATURE_BITS)
    feature_keys.sort()
    run_offsets = find_run_offsets(feature_keys)
    feature_ids = feature_keys[run_offsets[:-1]] & ((1 << _FEATURE_BITS) - 1)
    weights = np.sqrt(np.diff(run_offsets))
    doc_starts = np.searchsorted(run_offsets, offsets[:-1])
    projections = np.stack(
        [
            np.add.reduceat(axis[feature_ids] * weights, doc_starts)
            for axis in _random_projection_matrix(dimensions, seed)
        ],
        axis=1,
    )
    return 1 / (1 + np.exp(-1.702 * projections / np.sqrt(np.diff(offsets))[:, None]))


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point in the unit cube, on a grid with ``2 ** bits`` cells per side.

    This follows Skilling, "Programming the Hilbert curve" (2004): undo the rotation at each level, interleave
    the bits, and decode them as a Gray code.
    """
    axes = np.minimum(points.T * (1 << bits), (1 << bits) - 1).astype(np.int64)
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            keys = keys << 1 | bit ^ keys & 1
            swap_mask = np.where(bit, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(bit, low_mask, swap_mask)
            axis ^= swap_mask
    return keys


@functools.lru_cache(maxsize=2)
def _random_projection_matrix(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, 1 << _FEATURE_BITS))
