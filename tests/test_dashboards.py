"""Tests for executive KPIs and for publishing the dashboard tables as one set."""

import threading

import pytest
from stockloom.plans import dashboard_set, dashboards
from tests.support import (
    SimulatedCrash,
    day,
    physical_plan,
    rows_of,
    make_sale,
    write_tables,
)

TEA_PRODUCTS = [
    {"product_id": "P1", "product_name": "Tea", "category": "Food", "cost_price": 2}
]


def test_growth_is_zero_for_flat_sales_and_date_filter_is_pushed_down(spark, tmp_path):
    sales = [
        *(make_sale(date, date=date) for date in range(1, 401)),
        make_sale(500, date=-9000),
        make_sale(501, date=9000),
    ]
    data_dir = write_tables(
        tmp_path,
        dim_product=TEA_PRODUCTS,
        fact_sales_raw=sales,
        fact_inventory=[(400, "S1", "P1")],
    )
    growth = dashboards.like_for_like_growth(spark, data_dir)
    assert rows_of(growth) == [("Food", 1960, 1960, 0, 1, day(9), day(205), day(400))]
    assert "GreaterThanOrEqual(date,2024-01-09)" in physical_plan(growth)


def test_growth_is_empty_with_less_than_two_weeks_of_sales(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_product=TEA_PRODUCTS,
        fact_sales_raw=[make_sale(date, date=date) for date in range(1, 14)],
    )
    assert dashboards.like_for_like_growth(spark, data_dir).collect() == []


def test_stock_kpis_include_stores_with_stale_snapshots(spark, tmp_path):
    inventory = [(1, "S1", "P1", 0, 0, 0, 1000), (2, "S2", "P1", 0, 0, 0, 1)]
    kpis = dashboards.executive_kpis(
        spark,
        write_tables(tmp_path, dim_product=TEA_PRODUCTS, fact_inventory=inventory),
    )
    assert rows_of(kpis, "stock_units", "stock_value", "stale_stock_units") == [
        (1001, 2002, 1000)
    ]


def test_forecast_training_runs_concurrently_with_order_planning(
    spark, tmp_path, monkeypatch
):
    training_started = threading.Event()

    def fake_train(_):
        training_started.set()

    def fake_decisions_of(data, *_):
        assert "transaction_id" not in data.sales.columns
        assert training_started.wait(120)
        raise SimulatedCrash

    monkeypatch.setattr(dashboard_set.DemandModel, "saved", fake_train)
    monkeypatch.setattr(dashboard_set, "decisions_of", fake_decisions_of)
    with pytest.raises(SimulatedCrash):
        dashboard_set.dashboard_refresh(
            spark,
            write_tables(tmp_path / "data", fact_sales_raw=[make_sale(1)]),
            str(tmp_path),
        )
