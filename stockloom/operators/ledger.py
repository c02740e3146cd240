"""Derive stock balances, sales and purchase orders from recorded demand and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.execution import broadcast_if_small
from stockloom.functions.arithmetic import clamp_non_negative
from stockloom.functions.keys import all_not_null
from stockloom.operators.ordering import number_rows
from stockloom.operators.promotions import attach_promotions
from stockloom.operators.suppliers import join_primary_suppliers, valid_lead_time
from stockloom.sources import schemas
from stockloom.sources.schemas import PAIR, PAIR_DAY

_POSTING_ORDER = ("date", "product_id", "store_id")


def clean_movements(movements: DataFrame) -> DataFrame:
    """Deduplicate movements, dropping rows without a date, store or product and zeroing null or negative quantities.

    Assumes that rows sharing a ``movement_id`` are exact duplicates.
    """
    quantities = [
        clamp_non_negative(name).alias(name) for name in ("demand", "received")
    ]
    return (
        movements.filter(all_not_null(*PAIR_DAY))
        .select("movement_id", *PAIR_DAY, *quantities)
        .distinct()
    )


def daily_totals(movements: DataFrame) -> DataFrame:
    """Sum ``demand`` and ``received`` per store-product pair and day.

    The result has at most one row per pair and calendar day, which bounds the size of per-pair windows.
    """
    return movements.groupBy(*PAIR_DAY).agg(
        F.sum("demand").alias("demand"), F.sum("received").alias("received")
    )


def compute_stock_balances(daily_movements: DataFrame) -> DataFrame:
    """Compute running stock balances from daily totals that include each pair's ``initial_stock``.

    Units sold are the lesser of the day's demand and opening stock; receipts are added afterwards.
    Unmet demand is lost. This recurrence has a closed form (Lindley, 1952): cumulative lost sales
    equal the largest stock deficit that would have occurred so far had all demand been fulfilled.
    """
    date_window = Window.partitionBy(*PAIR).orderBy("date")
    preceding_window, running_window = (
        date_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    demand = F.col("demand")
    received = F.col("received")
    opening = F.col("opening_stock")
    unconstrained_stock = (
        clamp_non_negative("initial_stock")
        + F.sum(received - demand).over(running_window)
        - received
    )
    prior_lost_sales = clamp_non_negative(-F.min("_if_all_sold").over(preceding_window))
    sold = F.least(demand, opening)
    return (
        daily_movements.withColumn("_if_all_sold", unconstrained_stock)
        .withColumn("opening_stock", F.col("_if_all_sold") + demand + prior_lost_sales)
        .select(
            *PAIR_DAY,
            demand,
            opening,
            received,
            sold.alias("sold"),
            (opening - sold + received).alias("closing_stock"),
            (demand > opening).alias("stockout_flag"),
        )
    )


def stock_ledger(movements: DataFrame, policies: DataFrame) -> DataFrame:
    """Build one stock row per pair and day with movements, starting from the policy's ``initial_stock`` or 0."""
    daily_movements = daily_totals(clean_movements(movements))
    return compute_stock_balances(
        daily_movements.join(
            policies.select(*PAIR, "initial_stock"), list(PAIR), "left"
        )
    )


def price_sales(
    ledger: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Create a sequentially numbered sale for each ledger row with a known product and units sold.

    The discounted unit price is rounded to cents before totals are computed, as at the point of sale.
    """
    daily_units = ledger.select(*PAIR_DAY, F.col("sold").alias("quantity"))
    quantity = F.col("quantity")
    price = F.col("selling_price")
    priced_sales = (
        attach_promotions(daily_units, promotions)
        .filter(quantity > 0)
        .join(
            broadcast_if_small(
                products.select("product_id", "selling_price", "cost_price")
            ),
            "product_id",
        )
        .withColumn(
            "selling_price",
            F.round(price * (1 - F.col("discount_pct")), 2).cast(schemas.AMOUNT),
        )
    )
    unit_amounts = {
        "revenue": price,
        "cost": F.col("cost_price"),
        "profit": price - F.col("cost_price"),
    }
    return (
        number_rows(priced_sales, _POSTING_ORDER, "transaction_id")
        .withColumns(
            {
                name: (amount * quantity).cast(schemas.TOTAL)
                for name, amount in unit_amounts.items()
            }
        )
        .select(*schemas.SALES.names)
    )


def orders_from_receipts(
    daily_movements: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Create a numbered purchase order with the primary supplier for each pair and day with goods ``received``.

    The order date is the receipt date minus the lead time, or null if the lead time is invalid.
    """
    sourcing = join_primary_suppliers(products, suppliers).select(
        "product_id", "supplier_id", "base_lead_time_days"
    )
    receipts = daily_movements.filter(F.col("received") > 0).select(
        *PAIR_DAY, "received"
    )
    return number_rows(
        receipts.join(broadcast_if_small(sourcing), "product_id"),
        _POSTING_ORDER,
        "order_no",
    ).select(
        F.format_string("O%06d", "order_no").alias("order_id"),
        "supplier_id",
        *PAIR,
        F.date_sub("date", valid_lead_time()).alias("order_date"),
        F.col("received").cast("long").alias("quantity_ordered"),
        F.col("date").alias("expected_delivery"),
    )
