"""Permutation feature importance for additive tree ensembles."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.operators.leaves import Leaves, Lookup, leaf_values, lookup_of

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_permutation_importance(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    permuted_cols: Sequence[str],
    trees: Sequence[Leaves],
) -> DataFrame:
    """Compute the ``mae_increase`` per feature ``position`` when that feature's bin comes from ``permuted_cols``.

    Each task scores all variants of a batch together, one tree at a time, and emits only partial aggregates.
    """
    bins = (
        F.col(name).cast("int").alias(f"bin_{index}")
        for index, name in enumerate([*feature_cols, *permuted_cols])
    )
    scoring_input = df.filter(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("double"), *bins
    )
    score_batches = partial(
        _sum_error_increases, trees=[lookup_of(tree) for tree in trees]
    )
    batch_totals = scoring_input.mapInArrow(
        score_batches, "position bigint, size bigint, increase double"
    )
    return batch_totals.groupBy("position").agg(
        (F.sum("increase") / F.sum("size")).alias("mae_increase")
    )


def _sum_error_increases(
    batches: Iterator[pa.RecordBatch], trees: Sequence[Lookup]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        labels, *columns = (column.to_numpy() for column in batch.columns)
        features, permuted_features = np.split(
            np.array(columns, np.min_scalar_type(np.max(columns))), 2
        )
        positions = np.arange(len(features))
        # One variant per permuted feature, followed by the unpermuted baseline.
        variants = np.repeat(features[:, None], len(features) + 1, axis=1)
        variants[positions, positions] = permuted_features
        predictions = np.zeros(variants[0].size)
        for tree in trees:
            predictions += leaf_values(variants.reshape(len(features), -1), tree)
        abs_errors = abs(labels - predictions.reshape(-1, len(labels)))
        increases = (abs_errors[:-1] - abs_errors[-1]).sum(axis=1)
        yield pa.record_batch(
            {
                "position": positions,
                "size": [len(labels)] * len(features),
                "increase": increases,
            }
        )
