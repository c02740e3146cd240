"""Tests for inventory policies, order allocation and decisions against formulas and a brute-force optimum."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import strategies as st
from stockloom.operators import decisions, policy, supply
from stockloom.sources import schemas
from tests.support import make_df, rows_of, make_sale

CANDIDATES_SCHEMA = "store_id string, product_id string, cost_price decimal(12,2), unit_margin decimal(13,2), max_qty double"


def best_margin_by_brute_force(offers, limits):
    """Return the optimal margin by minimizing the LP dual over all intersections of break-even lines and axes.

    Prices are integer cents over a common denominator, so an offer that breaks even has a surplus of exactly 0.
    """
    cost, margin = (
        np.array([round(offer[index] * 100) for offer in offers], dtype=object)
        for index in (0, 1)
    )
    max_qty = np.array([offer[2] for offer in offers], float)
    lines = sorted(set(zip(cost, margin)), reverse=True)
    vertices = [
        (0, 0, 1),
        *((m, 0, c) for c, m in lines),
        *((0, m, 1) for _, m in lines),
    ]
    vertices += [
        (m1 - m2, c1 * m2 - c2 * m1, c1 - c2)
        for (c1, m1), (c2, m2) in itertools.combinations(lines, 2)
    ]

    def dual_objective(budget_price, capacity_price, denominator):
        surplus = np.maximum(
            margin * denominator - budget_price * cost - capacity_price, 0
        ).astype(float)
        return (
            budget_price * 100 * limits.budget
            + capacity_price * limits.capacity
            + max_qty @ surplus
        ) / (100 * denominator)

    return min(
        dual_objective(*vertex)
        for vertex in vertices
        if min(vertex) >= 0 and vertex[2] > 0
    )


def collect_offers(plan):
    orderable = [
        row for row in plan if row.max_qty is not None and (row.unit_margin or 0) > 0
    ]
    return [
        (float(row.cost_price), float(row.unit_margin), row.max_qty)
        for row in orderable
    ]


def assert_optimal(plan, limits):
    orders = [row for row in plan if row.recommended_order_qty != 0]
    assert all(
        0 < row.recommended_order_qty <= row.max_qty and row.unit_margin > 0
        for row in orders
    )
    assert sum(
        float(row.cost_price) * row.recommended_order_qty for row in orders
    ) <= limits.budget * (1 + 1e-9)
    assert sum(row.recommended_order_qty for row in orders) <= limits.capacity * (
        1 + 1e-9
    )
    total_margin = sum(
        float(row.unit_margin) * row.recommended_order_qty for row in orders
    )
    assert total_margin == pytest.approx(
        best_margin_by_brute_force(collect_offers(plan), limits), rel=1e-7
    )


def test_policy_formulas(spark):
    sales = make_df(
        spark, schemas.RAW_SALES, [make_sale(n, quantity=n) for n in (8, 10, 12)]
    )
    products = make_df(
        spark,
        schemas.PRODUCTS,
        [{"product_id": "P1", "cost_price": 100, "primary_supplier_id": "V1"}],
    )
    result = policy.inventory_policy(
        sales, products, make_df(spark, schemas.SUPPLIERS, [("V1", "Name", None, 4)])
    ).first()
    assert (result.safety_stock, result.reorder_point, result.eoq) == pytest.approx(
        (6.5794, 46.5794, 493.2883), abs=1e-4
    )


PRICE_STRATEGY = st.one_of(st.integers(1, 8), st.integers(1, 10**7)).map(
    lambda cents: cents / 100
)


def test_recommend_actions_uses_first_matching_rule(spark):
    cases = {
        (5, 10, 7.9): "ORDER 7 UNITS",
        (5, 10, 0.4): "ORDER 0 UNITS",
        (5, 10, 1234567.0): "ORDER 1234567 UNITS",
        (0, 10, 0): "HOLD",
        (10, 10, 5): "HOLD",
        (25, 10, 0): "HOLD",
        (26, 10, 0): "REDUCE FUTURE ORDERS (overstock)",
        (5, None, 5): "HOLD",
        (None, 10, 5): "HOLD",
    }
    schema = "store_id string, product_id string, closing_stock int, reorder_point double, recommended_order_qty double"
    df = make_df(
        spark, schema, [("S1", f"P{n}", *case) for n, case in enumerate(cases)]
    )
    assert [
        row[-1] for row in rows_of(decisions.recommend_actions(df, df, df))
    ] == list(cases.values())


def test_transfer_plan_matches_surplus_to_deficit_in_priority_order(spark):
    # With a reorder point of 10, A and B each have a surplus of 7 and C has 3. X needs 10, and Y and Z need 4 each.
    stock_by_store = {
        "A": 32,
        "B": 32,
        "C": 28,
        "X": -5,
        "Y": 6,
        "Z": 6,
        "content": 25,
        "unknown": None,
    }
    inventory = [
        (2, store, "P1", 0, 0, 0, units) for store, units in stock_by_store.items()
    ]
    inventory.append((1, "stale", "P1", 0, 0, 0, 99))
    records = [
        {"store_id": row[1], "product_id": "P1", "reorder_point": 10}
        for row in inventory
    ]
    policy_df = make_df(spark, schemas.INVENTORY_POLICY, records)
    plan = supply.transfer_plan(policy_df, make_df(spark, schemas.INVENTORY, inventory))
    transfers = rows_of(plan, "from_store_id", "to_store_id", "units")
    assert transfers == [("A", "X", 7), ("B", "X", 3), ("B", "Y", 4), ("C", "Z", 3)]


@pytest.mark.parametrize(
    "change",
    [{"service_level": 1}, {"ordering_cost": 0}, {"holding_rate": float("nan")}],
)
def test_rejects_invalid_assumptions(change):
    with pytest.raises(ValueError, match="Assumptions must be"):
        policy.Assumptions(**change)
