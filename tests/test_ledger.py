"""Tests for the calendar, promotions, stock ledger and reorder policy backtests, using hand-computed cases."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from stockloom.operators import backtests, ledger, promotions
from stockloom.plans.data import RetailData
from stockloom.plans.ledger import rule_of_thumb_backtest
from stockloom.plans.sql import equivalent_sql
from stockloom.sources import schemas
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    query_tables,
    rows_of,
    make_sale,
)

MAX_DATE = datetime.date(9999, 12, 31)


def movements(spark, *quantities):
    return make_df(
        spark,
        schemas.MOVEMENTS,
        [(n, n, "S1", "P1", *pair) for n, pair in enumerate(quantities, start=1)],
    )


def test_overlapping_promotions_resolve_to_highest_id_without_join_fanout(spark):
    records = [("M1", "P1", 3, 6, 0.5), ("M2", "P1", 1, 4, None), ("M3", "P1", 7, 6, 1)]
    promos_df = make_df(spark, schemas.PROMOTIONS, records)
    df = make_df(
        spark,
        "date date, product_id string",
        [(date, "P1") for date in (None, 4, 4, 5, 7)],
    )
    actual = rows_of(promotions.attach_promotions(df, promos_df))
    assert [row[2:] for row in actual] == [
        (None, 0),
        ("M2", 0),
        ("M2", 0),
        ("M1", 0.5),
        (None, 0),
    ]


def test_open_ended_promotions_are_not_expanded_day_by_day(spark):
    open_ended = [(f"M{n}", f"P{n}", 30, MAX_DATE, 0.1, None, 0) for n in range(1000)]
    promos_df = make_df(
        spark, schemas.PROMOTIONS, [*open_ended, ("N1", "P1", 16, 30, 0.2, None, 1)]
    )
    sales_df = make_df(
        spark,
        schemas.RAW_SALES,
        [make_sale(1, date=2, profit=28), make_sale(2, date=30, profit=100)],
    )
    assert rows_of(
        promotions.attach_promotions(sales_df.select("date", "product_id"), promos_df),
        "promotion_id",
    ) == [
        (None,),
        ("N1",),
    ]
    assert rows_of(promotions.overlapping_promotions(promos_df)) == [
        ("M1", "N1", "P1", day(30), day(30), 1)
    ]
    uplift_df = promotions.incremental_profit(promos_df, sales_df).filter(
        "product_id = 'P1'"
    )
    num_days = (MAX_DATE - day(30)).days + 1
    assert rows_of(uplift_df) == [
        ("M1", "P1", num_days, 100, 14, 28, 100 - 2 * num_days),
        ("N1", "P1", 15, 100, 28, 28, 84),
    ]


def test_unmet_demand_is_lost_and_received_stock_is_available_next_day(spark):
    policies_df = make_df(spark, schemas.REORDER_POLICIES, [("S1", "P1", 5)])
    ledger_df = ledger.stock_ledger(
        movements(spark, (3, 0), (4, 10), (10, 0)), policies_df
    )
    assert [
        row[1:]
        for row in rows_of(ledger_df, "date", "sold", "closing_stock", "stockout_flag")
    ] == [
        (3, 2, False),
        (2, 10, True),
        (10, 0, False),
    ]


def test_unit_price_is_rounded_before_multiplying_by_quantity(spark):
    ledger_df = make_df(
        spark,
        "date date, store_id string, product_id string, sold bigint",
        [(1, "S1", "P1", 100)],
    )
    products_df = make_df(
        spark,
        schemas.PRODUCTS,
        [{"product_id": "P1", "cost_price": 1, "selling_price": 5.35}],
    )
    priced_df = ledger.price_sales(
        ledger_df,
        products_df,
        make_df(spark, schemas.PROMOTIONS, [("M1", "P1", 1, 1, 0.5)]),
    )
    assert rows_of(priced_df, "selling_price", "revenue", "profit") == [
        (Decimal("2.68"), 268, 168)
    ]


def test_policy_does_not_reorder_while_order_is_outstanding(spark):
    policies_df = make_df(spark, schemas.REORDER_POLICIES, [("S1", "P1", 5, 4, 10, 2)])
    backtest_df = backtests.backtest_reorder_policy(
        movements(spark, *[(3, 99)] * 4), policies_df
    )
    assert [
        row[1:]
        for row in rows_of(
            backtest_df, "date", "closing_stock", "stockout_flag", "order_placed"
        )
    ] == [
        (2, False, True),
        (0, True, False),
        (10, True, False),
        (7, False, False),
    ]


def reference_replay(demands, stock, reorder_point, order_qty, lead_days):
    due_day = None
    orders = 0
    stockouts = 0
    sold = 0
    closing_stocks = []
    for day_index, demand in enumerate(demands):
        stockouts += demand > stock
        sold += min(demand, stock)
        stock -= min(demand, stock)
        if due_day == day_index:
            stock, due_day = stock + order_qty, None
        if stock < reorder_point and due_day is None:
            orders = orders + 1
            due_day = day_index + lead_days
        closing_stocks.append(stock)
    return (
        orders,
        stockouts,
        sold / sum(demands) if sum(demands) else None,
        sum(closing_stocks) / len(closing_stocks),
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_rule_of_thumb_backtest_matches_reference(spark, data_folders, tables):
    data_dir = data_folders[tables]
    demand = defaultdict(dict)
    expected = []
    for date, store, product, units, _ in query_tables(
        data_dir, equivalent_sql("movement_days")
    ).fetchall():
        demand[store, product][date.toordinal()] = units
    for policy in (
        RetailData(spark, data_dir)
        .policies.filter("initial_stock >= 0 AND lead_days >= 1")
        .collect()
    ):
        if demand_by_day := demand[policy.store_id, policy.product_id]:
            series = [
                demand_by_day.get(date, 0)
                for date in range(min(demand_by_day), max(demand_by_day) + 1)
            ]
            reorder_params = (
                4 * sum(series) / len(series),
                max(1, 12 * sum(series) // len(series)),
            )
            outcome = reference_replay(
                series, policy.initial_stock, *reorder_params, policy.lead_days
            )
            expected.append(
                (policy.store_id, policy.product_id, *reorder_params, *outcome)
            )
    assert_same_rows(rule_of_thumb_backtest(spark, data_dir).collect(), expected)
