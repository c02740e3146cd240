"""Edge-case tests for the business reports, with hand-calculated expected values."""

import csv
from decimal import Decimal

from stockloom.operators import promotions, sales_reports, stock_reports, suppliers
from stockloom.sources import schemas
from tests.support import make_df, rows_of, make_sale


def test_low_margin_products_excludes_revenue_equal_to_mean(spark):
    sales = make_df(
        spark,
        schemas.RAW_SALES,
        [make_sale(n, product_id=f"P{n}", revenue=100 * n) for n in (1, 2, 3)],
    )
    assert rows_of(
        sales_reports.low_margin_products(sales), "product_id", "margin_pct"
    ) == [("P3", Decimal("0.0133"))]


def test_overstock_ranks_unsold_products_first_and_weights_days_by_sale_count(spark):
    inventory = [
        (1, "S1", "P1", 0, 0, 0, 10),
        (2, "S1", "P1", 0, 0, 0, 40),
        (1, "S1", "P2", 0, 0, 0, 1),
    ]
    sales = make_df(
        spark,
        schemas.RAW_SALES,
        [make_sale(1, quantity=1), make_sale(2, quantity=3), make_sale(3, date=9)],
    )
    ranked_df = stock_reports.overstocked_products(
        make_df(spark, schemas.INVENTORY, inventory), sales
    )
    assert rows_of(ranked_df) == [("P1", 20, 4, 5, 2), ("P2", 1, None, None, 1)]


def test_zero_cost_promotion_has_null_roi_and_ranks_first(spark):
    costs = {"paid": 2, "free": 0, "unused": 1}
    promotions_df = make_df(
        spark,
        schemas.PROMOTIONS,
        [{"promotion_id": name, "marketing_cost": costs[name]} for name in costs],
    )
    sales = make_df(
        spark,
        schemas.RAW_SALES,
        [make_sale(1, promotion_id="paid"), make_sale(2, promotion_id="free")],
    )
    assert rows_of(
        promotions.promotion_roi(promotions_df, sales), "rank_no", "promotion_id", "roi"
    ) == [
        (1, "free", None),
        (2, "paid", 1),
    ]


def test_rising_demand_supports_equal_length_periods(spark):
    sales = make_df(
        spark,
        schemas.RAW_SALES,
        [make_sale(date, date=date, quantity=date) for date in range(1, 20)],
    )
    result_df = stock_reports.rising_demand(
        sales, make_df(spark, schemas.INVENTORY, []), "2024-01-05", period_days=2
    )
    assert rows_of(result_df) == [("P1", 5 + 6, 3 + 4, None, 1)]


def test_supplier_scores_skip_nulls_but_count_undated_deliveries_as_late(spark):
    arrivals = [(9, 100, 0), (10, 100, 7), (14, 80, 0), (None, None, None)]
    deliveries = [
        (f"O{n}", "V1", 10, date, 100, *units)
        for n, (date, *units) in enumerate(arrivals)
    ]
    scores = suppliers.supplier_performance(
        make_df(spark, schemas.DELIVERIES, deliveries),
        make_df(spark, schemas.SUPPLIERS, [("V1", "Name")]),
    )
    assert [str(value) for value in scores.first()[2:]] == [
        "4",
        "0.5000",
        "0.7000",
        "2.65",
        "0.0250",
    ]


def test_lead_time_variability_rounds_half_up(spark):
    deliveries = make_df(
        spark,
        schemas.DELIVERIES,
        [(f"O{n}", "V1", 1, 1 + (n == 0)) for n in range(1600)],
    )
    scores = suppliers.supplier_performance(
        deliveries, make_df(spark, schemas.SUPPLIERS, [("V1", "Name")])
    )
    assert scores.first().lead_time_variability_days == Decimal("0.03")
