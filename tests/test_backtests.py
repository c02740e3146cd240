"""Tests comparing reorder policy backtests, which skip idle days, with a day-by-day reference implementation."""

import datetime
import random
import tracemalloc

import numpy as np
import pandas as pd

from stockloom.functions import recurrences
from stockloom.operators.backtests import backtest_outcomes, backtest_reorder_policy
from tests.support import assert_same_rows

DAILY_DEMAND_SCHEMA = "store_id string, product_id string, date date, demand bigint"
POLICIES_SCHEMA = "store_id string, product_id string, initial_stock int, reorder_point double, order_qty int, lead_days int"
FIRST_DAY = datetime.date(2024, 1, 1)


def reference_backtest(demands, stock, reorder_point, order_qty, lead_days):
    """Yield (day, demand, opening stock, received, sold, closing stock, stockout flag, order flag) for each day."""
    due_day = None
    for day in range(min(demands), max(demands) + 1):
        demand, opening = demands.get(day, 0), stock
        received, due_day = (order_qty, None) if due_day == day else (0, due_day)
        stock += received - min(demand, opening)
        order_placed = stock < reorder_point and due_day is None
        due_day = day + lead_days if order_placed else due_day
        yield day, demand, opening, received, min(
            demand, opening
        ), stock, demand > opening, order_placed


def test_backtest_matches_reference_with_varying_date_gaps(spark):
    rng = random.Random(0)
    demand_rows = []
    policies = []
    expected_ledger = []
    expected_outcomes = []
    for i in range(300):
        key = ("S1", f"P{i}")
        demands = {
            rng.randrange(rng.choice([8, 90])): rng.randrange(15)
            for _ in range(rng.randint(1, 12))
        }
        reorder_point = rng.randint(-4, 80) / 2
        order_qty = rng.choice([1, 3, 20])
        policy = rng.randrange(30), reorder_point, order_qty, rng.choice([1, 2, 5, 40])
        demand_rows += [
            (*key, FIRST_DAY + datetime.timedelta(day), demand)
            for day, demand in demands.items()
        ]
        policies.append((*key, *policy))
        reference = list(reference_backtest(demands, *policy))
        expected_ledger += [
            (FIRST_DAY + datetime.timedelta(day), *key, *rest)
            for day, *rest in reference
        ]
        _, demand, _, _, sold, stock, stockouts, orders = map(sum, zip(*reference))
        fill_rate = sold / demand if demand else None
        expected_outcomes.append(
            (
                *key,
                reorder_point,
                order_qty,
                orders,
                stockouts,
                fill_rate,
                stock / len(reference),
            )
        )
    inputs = spark.createDataFrame(
        demand_rows, DAILY_DEMAND_SCHEMA
    ), spark.createDataFrame(policies, POLICIES_SCHEMA)
    assert_same_rows(backtest_reorder_policy(*inputs).collect(), expected_ledger)
    assert_same_rows(backtest_outcomes(*inputs).collect(), expected_outcomes)


def test_backtest_skips_idle_days_before_far_future_dates(spark):
    products = [f"P{i}" for i in range(1000)]
    num_days = (datetime.date.max - FIRST_DAY).days + 1
    demand_rows = [
        ("S1", product, date, 9)
        for product in products
        for date in (FIRST_DAY, datetime.date.max)
    ]
    policies = [("S1", product, 9, 6.0, 4, 2) for product in products]
    outcomes = backtest_outcomes(
        spark.createDataFrame(demand_rows, DAILY_DEMAND_SCHEMA),
        spark.createDataFrame(policies, POLICIES_SCHEMA),
    )
    # Closing stock is 0 for two days, 4 for two days, then 8 until the last day sells out and triggers a third order.
    mean_stock = (2 * 4 + (num_days - 5) * 8) / num_days
    assert_same_rows(
        outcomes.collect(),
        [("S1", product, 6.0, 4, 3, 1, 17 / 18, mean_stock) for product in products],
    )


def test_chunked_simulation_of_long_histories_uses_bounded_memory():
    rng = np.random.default_rng(0)
    num_series = 4000
    policy = (20, 15.0, 30, 3)
    demands = pd.Series(
        [rng.integers(0, 12, length) for length in rng.integers(1, 1400, num_series)]
    )
    batch = (
        demands,
        demands.map(np.ones_like),
        *(pd.Series([param] * num_series) for param in policy),
    )
    tracemalloc.start()
    try:
        totals = recurrences._simulate_in_chunks(
            batch, ["units_sold", "orders_placed"], np.add.reduceat
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 << 20
    assert len(totals) == num_series
    for i in range(0, num_series, 37):
        *_, sold, _, _, orders = map(
            sum, zip(*reference_backtest(dict(enumerate(demands[i])), *policy))
        )
        assert tuple(totals.loc[i]) == (sold, orders)
