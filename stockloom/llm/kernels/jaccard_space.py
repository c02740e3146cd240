"""Jaccard distances, Voronoi partitioning and exact similarity joins over the sets within one task.

Within a partition, each *probe* is matched against the *targets*. Every set is a probe in exactly one
partition, its home partition, and is replicated as a target to every partition whose probes it might match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from stockloom.llm.kernels.arrays import from_binary, find_run_offsets

# Cell id for outliers: sets that are far from every pivot.
OUTSIDE = -1

_LEAF_PROBES = 16
_PIVOT_CANDIDATES = 16
_MATRIX_CELLS = 2 << 20
# Pads replication windows so that rounding errors can add a replica but never drop one.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class HashSetBatch:
    """A batch of non-empty sets of hashes, each with a node id."""

    nodes: np.ndarray
    sizes: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> HashSetBatch:
        """Build a batch from the ``node`` and ``shingles`` columns of a table."""
        hashes, offsets = from_binary(table["shingles"], np.uint64)
        return cls(
            table["node"].to_numpy(), np.diff(offsets), np.split(hashes, offsets[1:-1])
        )

    def take(self, indices: np.ndarray | list[int]) -> HashSetBatch:
        """Select the sets at the given indices."""
        return HashSetBatch(
            self.nodes[indices],
            self.sizes[indices],
            [self.members[index] for index in indices],
        )

    def overlaps(self, other: HashSetBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute the pairwise intersection and union sizes between this batch and ``other``."""
        hashes = np.concatenate(self.members + other.members)
        sizes = np.concatenate([self.sizes, other.sizes])
        n_left = len(self.sizes)
        order = np.argsort(hashes)
        set_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        run_offsets = find_run_offsets(hashes[order])
        is_shared = (np.minimum.reduceat(set_indices, run_offsets[:-1]) < n_left) & (
            np.maximum.reduceat(set_indices, run_offsets[:-1]) >= n_left
        )
        set_indices = set_indices[np.repeat(is_shared, np.diff(run_offsets))]
        run_lengths = np.diff(run_offsets)[is_shared]
        column_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
        intersection = np.zeros((n_left, len(other.sizes)), np.int64)
        block_width = _MATRIX_CELLS // len(sizes) + 1
        for start in range(0, len(run_lengths), block_width):
            block = slice(
                *np.searchsorted(column_indices, [start, start + block_width])
            )
            incidence = np.zeros(
                (len(sizes), min(block_width, len(run_lengths) - start)), np.float32
            )
            incidence[set_indices[block], column_indices[block] - start] = 1
            intersection += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
        return intersection, self.sizes[:, None] + other.sizes - intersection

    def distances(self, other: HashSetBatch) -> np.ndarray:
        """Compute the pairwise Jaccard distances between this batch and ``other``."""
        intersection, union = self.overlaps(other)
        return 1 - intersection / union


@dataclass(frozen=True)
class JaccardSpace:
    """Metric-space partitioning for a join that matches sets with a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction

    @property
    def reach(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return float(1 - self.threshold)

    @property
    def radius(self) -> float:
        """The maximum distance from a pivot to a set assigned to its cell.

        Unrelated texts are all at distance 1. A cell and its replication window must stay below that
        distance, or every set would be replicated to every cell.
        """
        return float(self.threshold) * 2 / 3

    def pivots(self, candidates: HashSetBatch) -> HashSetBatch:
        """Select central candidates outside each other's replication windows, to avoid redundant cells."""
        distances = candidates.distances(candidates)
        selected = []
        for index in np.argsort(distances.sum(axis=1), kind="stable"):
            if (distances[index, selected] > self.radius + self.reach).all():
                selected.append(index)
        return candidates.take(selected)

    def cells(
        self, distances: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each cell's id, assignment mask and replication window mask, given set-to-pivot distances.

        If x is assigned to pivot p and matches y, then for any pivot q the triangle inequality gives
        d(y, p) <= d(x, p) + reach <= d(x, q) + reach <= d(y, q) + 2 reach. So y is in p's window.
        """
        min_distances = distances.min(axis=1)
        assignments = np.where(
            min_distances <= self.radius, distances.argmin(axis=1), OUTSIDE
        )
        window_limits = (
            np.minimum(min_distances + self.reach, self.radius)
            + self.reach
            + _FLOAT_TOLERANCE
        )
        for cell, pivot_distances in enumerate(distances.T):
            yield cell, assignments == cell, pivot_distances <= window_limits
        yield OUTSIDE, assignments == OUTSIDE, min_distances >= self.radius - self.reach - _FLOAT_TOLERANCE

    def links(
        self, sets: HashSetBatch, is_probe: np.ndarray, is_target: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split a partition until its cells are small or stop shrinking, then compare each cell's sets exactly.

        Yields the probe indices, target indices and boolean match matrix of each cell. Self-matches are included.
        """
        stack = [(np.arange(len(is_probe)), is_probe, is_target, True)]
        while stack:
            indices, is_probe, is_target, has_shrunk = stack.pop()
            probes = indices[is_probe]
            targets = indices[is_target]
            if not len(probes) or not len(targets):
                continue
            if len(probes) <= _LEAF_PROBES or not has_shrunk:
                yield probes, targets, meets_similarity_threshold(
                    *sets.take(probes).overlaps(sets.take(targets)), self.threshold
                )
                continue
            pivots = self.pivots(
                sets.take(probes[:: -(-len(probes) // _PIVOT_CANDIDATES)])
            )
            for _, is_assigned, in_window in self.cells(
                sets.take(indices).distances(pivots)
            ):
                is_assigned = is_assigned & is_probe
                in_window = in_window & is_target
                in_cell = is_assigned | in_window
                stack.append(
                    (
                        indices[in_cell],
                        is_assigned[in_cell],
                        in_window[in_cell],
                        is_assigned.sum() < len(probes),
                    )
                )


def meets_similarity_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check ``intersection / union >= threshold`` using exact integer arithmetic."""
    return intersection * threshold.denominator >= union * threshold.numerator


def label_components(
    adjacency: np.ndarray, row_labels: np.ndarray, column_labels: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in the connected component of each row, then each column, of ``adjacency``."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_labels = np.minimum(
            column_labels,
            np.where(adjacency, row_labels[:, None], sentinel).min(axis=0),
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return np.concatenate([row_labels, column_labels])
        row_labels = new_row_labels
