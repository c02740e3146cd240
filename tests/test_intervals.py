"""Tests that open-ended intervals and far-future outlier dates do not explode into one row per calendar day."""

import datetime

from stockloom.operators import promotions, suppliers
from stockloom.operators.intervals import expand_to_observed_dates
from stockloom.sources import schemas
from tests.support import day, make_df, rows_of

# Exploding the intervals below by calendar day would produce billions of rows.
MAX_DATE = datetime.date(9999, 12, 31)
OPEN_ENDED_PROMOTIONS = [(f"M{n}", f"P{n}", 1, MAX_DATE, 0.5) for n in range(1000)]
PRODUCT_DATE_SCHEMA = "product_id string, date date"


def test_interval_expands_to_distinct_observed_dates_per_key(spark):
    observed_df = make_df(
        spark,
        PRODUCT_DATE_SCHEMA,
        [("P1", 0), ("P1", 1), ("P1", 1), ("P1", None), ("P2", MAX_DATE), (None, 5)],
    )
    promos_df = make_df(spark, schemas.PROMOTIONS, OPEN_ENDED_PROMOTIONS)
    expanded_df = expand_to_observed_dates(
        promos_df, "start_date", "end_date", observed_df, ["product_id"]
    )
    assert rows_of(expanded_df, "promotion_id", "date") == [
        ("M1", day(1)),
        ("M2", MAX_DATE),
    ]


def test_detects_overlap_for_promotion_starting_on_max_date(spark):
    promos_df = make_df(
        spark,
        schemas.PROMOTIONS,
        [*OPEN_ENDED_PROMOTIONS, ("Z", "P7", MAX_DATE, MAX_DATE)],
    )
    assert rows_of(promotions.overlapping_promotions(promos_df)) == [
        ("M7", "Z", "P7", MAX_DATE, MAX_DATE, 1)
    ]


def test_attach_promotions_handles_far_future_and_null_dates(spark):
    promos_df = make_df(spark, schemas.PROMOTIONS, OPEN_ENDED_PROMOTIONS)
    for dates, expected in (((1, MAX_DATE), "M1"), ((None, None), None)):
        result_df = promotions.attach_promotions(
            make_df(spark, PRODUCT_DATE_SCHEMA, [("P1", date) for date in dates]),
            promos_df,
        )
        assert rows_of(result_df, "promotion_id") == [(expected,)] * 2


def test_open_ended_delivery_delays_match_stockouts_by_store_and_product(spark):
    orders_df = make_df(
        spark, schemas.ORDERS, [(f"O{n}", "V1", "S1", f"P{n}") for n in range(1000)]
    )
    deliveries_df = make_df(
        spark, schemas.DELIVERIES, [(f"O{n}", "V1", 1, MAX_DATE) for n in range(1000)]
    )
    inventory_df = make_df(
        spark,
        schemas.INVENTORY,
        [(date, "S1", "P1", 0, 0, 0, 0, True) for date in (1, 2, MAX_DATE)],
    )
    stockouts_df = suppliers.late_delivery_stockouts(
        orders_df, deliveries_df, inventory_df
    )
    assert rows_of(
        stockouts_df, "late_deliveries", "deliveries_with_stockout", "stockout_days"
    ) == [(1000, 1, 2)]
