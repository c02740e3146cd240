"""Minimizer keys (anchors) for grouping identical byte windows regardless of their position in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from stockloom.llm.kernels.arrays import find_run_offsets
from stockloom.llm.kernels.words import chain

# Windows processed per chunk. Chunking keeps the arrays in cache and caps the run length.
_CHUNK_BYTES = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray
    """Whether the anchor repeats within the run. If not, the run cannot contain duplicate windows."""


def find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> AnchorRuns:
    """Group all sliding windows of ``length`` bytes into anchor runs. At least one text must be that long.

    A window's anchor is its minimizer: the smallest hash of its substrings of ``anchor_length`` bytes.
    It depends only on the window's bytes and rarely changes between consecutive windows.
    """
    return AnchorRuns(
        *map(
            np.concatenate,
            zip(*_iter_runs_by_chunk(content, offsets, length, anchor_length)),
        )
    )


def _iter_runs_by_chunk(
    content: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> Iterator[AnchorRuns]:
    # Also split runs where windows start or stop crossing a text boundary.
    splits = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for chunk_start in range(0, len(content) - length + 1, _CHUNK_BYTES):
        hashes = _hash_substrings(
            content[chunk_start : chunk_start + _CHUNK_BYTES + length - 1],
            anchor_length,
        )
        anchors = _expand_windows(hashes, 1, length - anchor_length + 1, np.minimum)
        if anchor_length == length:
            run_offsets = np.arange(len(anchors) + 1)
        else:
            chunk_splits = splits[
                slice(
                    *np.searchsorted(splits, [chunk_start, chunk_start + len(anchors)])
                )
            ]
            run_offsets = np.union1d(
                find_run_offsets(anchors), chunk_splits - chunk_start
            )
        repeat_positions = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
        anchor_repeats = np.zeros(len(run_offsets) - 1, bool)
        anchor_repeats[
            np.searchsorted(run_offsets, repeat_positions, side="right") - 1
        ] = True
        starts = chunk_start + run_offsets[:-1]
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        columns = (
            text_indices,
            starts - offsets[text_indices],
            np.diff(run_offsets),
            anchors[run_offsets[:-1]].view(np.int64),
            anchor_repeats,
        )
        in_bounds = starts + length <= offsets[text_indices + 1]
        yield AnchorRuns(*(column[in_bounds] for column in columns))


def _hash_substrings(content: np.ndarray, length: int) -> np.ndarray:
    if length <= 8:
        return _expand_windows(content.astype(np.uint64), 1, length, chain)
    uint64_windows = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    return _expand_windows(uint64_windows.copy(), 8, length, chain)


def _expand_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Expand sliding-window aggregates from ``width`` to ``target_width`` elements by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
