"""A mergeable sketch of the heavy hitters per period (Misra and Gries, 1982; Agarwal et al., 2012).

Spark's built-in frequent-items sketch counts rows and can't weight them by quantity.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_PRUNE = 32


def summarise_partition(
    batches: Iterable[pd.DataFrame], max_counters: int
) -> Iterator[pd.DataFrame]:
    """Reduce rows of ``period``, ``item`` and ``weight`` to at most ``max_counters`` items per period.

    Pruned weight is recorded under a null item, so each period's total remains exact.
    The output schema matches the input, so sketches can be merged by applying this function again.
    """
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if len(buffer) >= _BATCHES_PER_PRUNE:
            buffer = [_prune_counters(pd.concat(buffer), max_counters)]
    if buffer:
        yield _prune_counters(pd.concat(buffer), max_counters)


def _prune_counters(pdf: pd.DataFrame, max_counters: int) -> pd.DataFrame:
    """Keep the top ``max_counters`` items per period, decrementing each by the largest evicted weight."""
    items = pdf.groupby(["period", "item"], as_index=False)["weight"].sum()
    items = items.sort_values("weight", ascending=False, kind="stable")
    rank = items.groupby("period").cumcount()
    decrement = (
        items["weight"]
        .where(rank == max_counters, 0)
        .groupby(items["period"])
        .transform("max")
    )
    top_items = items.assign(weight=items["weight"] - decrement)[rank < max_counters]
    totals = pdf.groupby("period")["weight"].sum()
    pruned_weight = totals - top_items.groupby("period")["weight"].sum().reindex(
        totals.index, fill_value=0
    )
    return pd.concat(
        [top_items, pruned_weight.reset_index().assign(item=None)], ignore_index=True
    )
