"""Pandas UDFs for recurrences that window functions can't express: inventory simulation and exponential smoothing.

Each takes a column holding one array per series, with one element per recorded day. Each time
step is vectorized across the series in an Arrow batch, so Python loops over days, not rows.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POLICY_COLUMNS = (
    "demands",
    "spans",
    "initial_stock",
    "reorder_point",
    "order_qty",
    "lead_days",
)
_STATE_FIELDS = ("opening", "closing", "ordered", "due_in", "lots_short")
_TOTAL_FIELDS = ("orders_placed", "stockout_days", "units_sold", "stock_days")
# A simulation allocates about twenty arrays with one element per recorded day, so batches are chunked to limit memory.
_DAYS_PER_CHUNK = 250_000


def simulate_policy_days() -> Column:
    """Simulate a reorder policy and return each series' state on every recorded day, as a struct of arrays:

    * ``opening`` and ``closing`` stock, and ``ordered``, which is 1 if an order was placed that day;
    * ``lots_short``, the number of deliveries needed for the closing stock to reach the reorder point;
    * ``due_in``, the days until the first of those deliveries.

    Reads the columns ``demands``, ``spans`` (the days from each recorded day to the next, and 1 for the
    last), ``initial_stock``, ``reorder_point``, ``order_qty`` and ``lead_days``.
    """

    @F.pandas_udf(", ".join(f"{name} array<bigint>" for name in _STATE_FIELDS))
    def simulate_days(*policy_columns: pd.Series) -> pd.DataFrame:
        return _simulate_in_chunks(
            policy_columns,
            _STATE_FIELDS,
            lambda values, offsets: np.split(values, offsets[1:]),
        )

    return simulate_days(*_POLICY_COLUMNS)


def simulate_policy_totals() -> Column:
    """Run the same simulation as ``simulate_policy_days``, returning only totals over all calendar days."""

    @F.pandas_udf(
        "orders_placed bigint, stockout_days bigint, units_sold bigint, stock_days double"
    )
    def simulate_totals(*policy_columns: pd.Series) -> pd.DataFrame:
        return _simulate_in_chunks(policy_columns, _TOTAL_FIELDS, np.add.reduceat)

    return simulate_totals(*_POLICY_COLUMNS)


def fit_exp_smoothing(
    series: Column | str, alphas: Sequence[float], tolerance: float
) -> Column:
    """Return the first alpha whose one-step SSE is within ``tolerance`` of the minimum, and its final level."""

    @F.pandas_udf("alpha double, level double")
    def grid_search(quantities: pd.Series) -> pd.DataFrame:
        alpha_grid = np.asarray(alphas)
        sse, levels = _evaluate_alphas(quantities, alpha_grid)
        min_sse = sse.min(axis=1, keepdims=True)
        best_idx = (sse <= min_sse + tolerance * (1 + min_sse)).argmax(axis=1)
        return pd.DataFrame(
            {
                "alpha": alpha_grid[best_idx],
                "level": levels[np.arange(len(best_idx)), best_idx],
            }
        )

    return grid_search(series)


def _flatten(series: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = series.map(len).to_numpy()
    return np.concatenate(series.to_numpy()), np.cumsum(lengths) - lengths, lengths


def _iter_time_steps(
    offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each time step, the indices of the active series, and their positions in the flattened array."""
    active = np.arange(len(lengths))
    for step in range(lengths.max()):
        active = active[lengths[active] > step]
        yield step, active, offsets[active] + step


class _SimulationResult(NamedTuple):
    """Inventory state on each recorded day, plus totals over that day and the gap until the next record."""

    opening: np.ndarray
    closing: np.ndarray
    ordered: np.ndarray
    due_in: np.ndarray
    lots_short: np.ndarray
    orders_placed: np.ndarray
    stockout_days: np.ndarray
    units_sold: np.ndarray
    stock_days: np.ndarray


def _simulate_in_chunks(
    policy_columns: Sequence[pd.Series], fields: Sequence[str], aggregate: Callable
) -> pd.DataFrame:
    """Simulate in chunks, reducing each of ``fields`` to one value per series with ``aggregate(values, offsets)``."""

    def simulate_chunk(row_indices: np.ndarray) -> pd.DataFrame:
        offsets, result = _simulate_policy(
            *(column.iloc[row_indices] for column in policy_columns)
        )
        return pd.DataFrame(
            {name: aggregate(getattr(result, name), offsets) for name in fields}
        )

    chunk_ids = np.cumsum(policy_columns[0].map(len).to_numpy()) // _DAYS_PER_CHUNK
    rows_by_chunk = np.split(
        np.arange(len(chunk_ids)), np.flatnonzero(np.diff(chunk_ids)) + 1
    )
    return pd.concat(map(simulate_chunk, rows_by_chunk), ignore_index=True)


def _simulate_policy(
    demands: pd.Series,
    spans: pd.Series,
    initial_stock: pd.Series,
    reorder_point: pd.Series,
    order_qty: pd.Series,
    lead_days: pd.Series,
) -> tuple[np.ndarray, _SimulationResult]:
    """Simulate each recorded day, computing the zero-demand gaps between them in closed form.

    A day ends with an open order if and only if stock is below the reorder point. Without demand, a
    delivery therefore arrives every lead time until stock reaches that point, after which it stays constant.
    """
    (demand, offsets, lengths), span = _flatten(demands), _flatten(spans)[0].astype(
        np.int64
    )
    reorder_level = (
        np.ceil(reorder_point.fillna(0).to_numpy(float))
        .clip(0, 2.0**62)
        .astype(np.int64)
    )
    lot_size, lead_time = (
        np.repeat(column.to_numpy(np.int64), lengths)
        for column in (order_qty, lead_days)
    )
    stock = initial_stock.to_numpy(np.int64, copy=True)
    days_to_delivery = np.full(len(lengths), -1)
    opening, closing, ordered, due_in, lots_short, deliveries = (
        np.empty_like(demand) for _ in range(6)
    )
    for _, active, idx in _iter_time_steps(offsets, lengths):
        opening[idx] = stock[active]
        closing[idx] = np.maximum(opening[idx] - demand[idx], 0) + lot_size[idx] * (
            days_to_delivery[active] == 0
        )
        lots_short[idx] = np.maximum(
            -((closing[idx] - reorder_level[active]) // lot_size[idx]), 0
        )
        ordered[idx] = (lots_short[idx] > 0) & (days_to_delivery[active] <= 0)
        due_in[idx] = np.where(
            days_to_delivery[active] > 0, days_to_delivery[active], lead_time[idx]
        )
        deliveries[idx] = np.minimum(
            lots_short[idx], (span[idx] - 1 - due_in[idx]) // lead_time[idx] + 1
        )
        stock[active] = closing[idx] + lot_size[idx] * deliveries[idx]
        has_open_order = deliveries[idx] < lots_short[idx]
        days_to_delivery[active] = np.where(
            has_open_order,
            due_in[idx] + lead_time[idx] * deliveries[idx] - span[idx],
            -1,
        )
    orders_placed = ordered + np.minimum(deliveries, np.maximum(lots_short - 1, 0))
    mean_days_held = span - due_in - lead_time * (deliveries - 1) / 2
    stock_days = closing.astype(float) * span + lot_size * deliveries * mean_days_held
    totals = (
        orders_placed,
        (demand > opening).astype(np.int64),
        np.minimum(demand, opening),
        stock_days,
    )
    return offsets, _SimulationResult(
        opening, closing, ordered, due_in, lots_short, *totals
    )


def _evaluate_alphas(
    quantities: pd.Series, alphas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum sum of squared errors (SSE) and final level, with a row per series and a column per alpha.

    The level is initialized to the first observation. Shifting it by ``shift`` changes the error at step t
    by ``shift * decay**t``, so the least-squares initial level follows from sums accumulated in the same pass.
    """
    values, offsets, lengths = _flatten(quantities)
    decay = 1 - alphas
    level = np.outer(values[offsets], np.ones_like(alphas))
    sse = np.zeros_like(level)
    weighted_error_sum = np.zeros_like(level)
    squared_weight_sum = np.zeros_like(level)
    for step, active, idx in _iter_time_steps(offsets, lengths):
        error = values[idx, None] - level[active]
        sse[active] += error * error
        weighted_error_sum[active] += error * decay**step
        squared_weight_sum[active] += decay ** (2 * step)
        level[active] += error * alphas
    shift = weighted_error_sum / squared_weight_sum
    return sse - shift * weighted_error_sum, level + shift * decay ** lengths[:, None]
