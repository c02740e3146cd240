"""Suffix array construction with the DC3 (skew) algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from stockloom.llm.kernels.arrays import stable_argsort


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of positive integers, in lexicographic order.

    Positions 1 and 2 modulo 3 form the sample. Its triples are sorted and ranked, and if there are ties, the
    rank sequence is suffix-sorted recursively. Any two suffixes both reach sample positions after a shift of
    at most two, so non-sample suffixes can be sorted and merged using a few symbols and a sample rank.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    # Column c holds the positions c modulo 3. Column 1 ends with a padded triple whose unique rank
    # acts as a sentinel, so comparisons never continue into the ranks of column 2.
    n_rows, n_mod2 = (size + 2) // 3, size // 3
    padded = np.zeros(3 * n_rows + 3, np.int64)
    padded[:size] = symbols
    mod0, mod1, mod2 = np.ascontiguousarray(padded.reshape(-1, 3).T)
    base = int(padded.max()) + 1
    pairs = np.concatenate(
        [mod1[:-1] * base + mod2[:-1], mod2[:n_mod2] * base + mod0[1 : n_mod2 + 1]]
    )
    if base**3 >= 1 << 63:
        pairs = _rank_keys(pairs)[0]
    triple_ranks, order = _rank_keys(
        pairs * base + np.concatenate([mod0[1:], mod1[1 : n_mod2 + 1]])
    )
    if triple_ranks[order[-1]] < len(triple_ranks):
        order = build_suffix_array(triple_ranks)

    ranks = np.zeros(2 * n_rows, np.int64)
    ranks[order] = np.arange(1, len(order) + 1)
    mod1_ranks = ranks[:n_rows]
    mod2_ranks = ranks[n_rows:]
    rank_base = len(order) + 1
    next_mod1_ranks = np.append(mod1_ranks[1:], 0)
    if size % 3 == 1:
        order = order[1:]
    is_mod1 = order < n_rows
    mod1_order = order.compress(is_mod1)
    mod2_order = order.compress(~is_mod1) - n_rows

    pairs = np.concatenate([mod0[:-1] * base + mod1[:-1], mod2[:-1] * base + mod0[1:]])
    if base * base * rank_base >= 1 << 63:
        pairs = _rank_keys(pairs)[0]
    mod0_keys = mod0[:-1] * rank_base + mod1_ranks
    mod0_order = stable_argsort(mod0_keys)
    n_mod1_before = np.searchsorted(
        (mod1[:-1] * rank_base + mod2_ranks)[mod1_order], mod0_keys[mod0_order]
    )
    n_mod2_before = np.searchsorted(
        (pairs[n_rows:] * rank_base + next_mod1_ranks)[mod2_order],
        (pairs[:n_rows] * rank_base + mod2_ranks)[mod0_order],
    )
    merged = np.full(size, -1)
    merged[np.arange(n_rows) + n_mod1_before + n_mod2_before] = 3 * mod0_order
    merged[np.flatnonzero(merged < 0)] = 3 * order + 1 - ~is_mod1 * (3 * n_rows - 1)
    return merged


def find_repeat_starts(
    content: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the start positions of duplicate ``length``-byte substrings that cross no segment boundary.

    Suffixes with a common prefix are adjacent in the suffix array, so only adjacent entries are compared.
    """
    in_bounds = np.arange(len(content)) + length <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    order = build_suffix_array(content.astype(np.int64) + 1)
    order = order.compress(in_bounds[order])
    prefixes = np.lib.stride_tricks.sliding_window_view(content, length)[order]
    equals_next = (prefixes[:-1] == prefixes[1:]).all(axis=1)
    is_repeated = np.zeros(len(content), bool)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True
    return is_repeated


def _rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-based dense rank of each key and the indices that sort the keys."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    is_new_key = np.ones(len(keys), np.int64)
    is_new_key[1:] = sorted_keys[1:] != sorted_keys[:-1]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = is_new_key.cumsum()
    return ranks, order
