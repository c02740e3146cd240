"""Supply planning: immediate inter-store transfers and upcoming purchase orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import clamp_non_negative, null_to_zero
from stockloom.functions.dates import latest_date
from stockloom.functions.keys import all_not_null
from stockloom.operators.decisions import OVERSTOCK_MULTIPLE, with_current_stock
from stockloom.sources.schemas import PAIR


def transfer_plan(
    policy: DataFrame,
    inventory: DataFrame,
    overstock_multiple: float = OVERSTOCK_MULTIPLE,
) -> DataFrame:
    """Plan whole-unit transfers from overstocked stores to stores below the reorder point, as of the latest date.

    For each product, surpluses and shortfalls are each sorted in descending order. Their cumulative sums
    form breakpoints, and each interval between consecutive breakpoints is one transfer. This avoids a
    cross join of stores and yields fewer transfers than stores per product.
    """
    stock = clamp_non_negative("closing_stock")
    reorder_point = F.col("reorder_point")
    amount = F.col("amount")
    current_stock = with_current_stock(
        policy, inventory.filter(F.col("date") == latest_date(inventory))
    )
    role_window = Window.partitionBy("product_id", "role").orderBy(
        amount.desc(), "store_id"
    )
    breakpoints = (
        current_stock.filter(all_not_null("closing_stock", "reorder_point"))
        .withColumns(
            {
                "giver": F.floor(stock - overstock_multiple * reorder_point),
                "taker": F.ceil(reorder_point - stock),
            }
        )
        .unpivot(list(PAIR), ["giver", "taker"], "role", "amount")
        .filter(amount > 0)
        .withColumn("cut", F.sum(amount).over(role_window))
    )
    desc_window = Window.partitionBy("product_id").orderBy(F.desc("cut"), "role")

    def get_store_at_breakpoint(role: str) -> Column:
        return F.last(
            F.when(F.col("role") == role, F.struct("store_id", amount)),
            ignorenulls=True,
        ).over(desc_window)

    units = F.col("cut") - null_to_zero(F.lead("cut").over(desc_window))
    return (
        breakpoints.withColumns(
            {
                "giver": get_store_at_breakpoint("giver"),
                "taker": get_store_at_breakpoint("taker"),
                "units": units,
            }
        )
        .filter(all_not_null("giver", "taker") & (F.col("units") > 0))
        .select(
            "product_id",
            F.col("giver.store_id").alias("from_store_id"),
            F.col("taker.store_id").alias("to_store_id"),
            "units",
            F.col("giver.amount").alias("offered_units"),
            F.col("taker.amount").alias("needed_units"),
        )
    )


def order_schedule(
    policy: DataFrame, positions: DataFrame, start_date: Column, horizon_days: int = 60
) -> DataFrame:
    """Schedule purchase orders that keep each store-product pair's stock position at or above its reorder point.

    The schedule covers ``horizon_days`` from ``start_date``. ``positions`` provides each pair's
    ``closing_stock`` and ``on_order``. The position falls by the mean demand every day, and the lot size
    is the economic order quantity in whole units. Cumulative order quantity has a closed form, so each
    day's order is its day-over-day difference and days can be computed independently.
    """
    lot_size = F.greatest(F.round("eoq").cast("long"), F.lit(1))
    day = F.col("day")
    opening_position = clamp_non_negative("closing_stock") + F.col("on_order")

    def get_cumulative_units(last_day: Column) -> Column:
        shortfall = (
            F.col("reorder_point") + last_day * F.col("d_avg") - opening_position
        )
        return F.when(
            last_day >= 0, clamp_non_negative(F.ceil(shortfall / lot_size)) * lot_size
        ).otherwise(0)

    quantity = F.col("quantity_ordered")
    return (
        policy.filter(
            all_not_null("reorder_point", "eoq") & (F.col("base_lead_time_days") >= 1)
        )
        .join(
            positions.select(*PAIR, "closing_stock", "on_order").filter(
                all_not_null("closing_stock")
            ),
            list(PAIR),
        )
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .withColumn(
            "quantity_ordered",
            get_cumulative_units(day) - get_cumulative_units(day - 1),
        )
        .filter(quantity > 0)
        .withColumn("order_date", F.date_add(start_date, day))
        .select(
            *PAIR,
            "order_date",
            "supplier_id",
            (
                opening_position + get_cumulative_units(day - 1) - day * F.col("d_avg")
            ).alias("stock_position"),
            quantity,
            (quantity * F.col("cost_price")).cast("decimal(32,2)").alias("order_cost"),
            F.date_add("order_date", F.col("base_lead_time_days")).alias(
                "expected_delivery"
            ),
        )
    )
