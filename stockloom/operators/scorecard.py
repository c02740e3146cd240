"""Top-level KPIs for the retail chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.aggregates import sum_money, fraction_of_rows
from stockloom.functions.arithmetic import null_to_zero, ratio
from stockloom.operators.sales_reports import sales_aggregates
from stockloom.operators.stock_reports import latest_stock


def chain_scorecard(
    sales: DataFrame, inventory: DataFrame, products: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row with sales totals, stock on hand valued at cost, and stockout and on-time rates.

    Stock comes from the latest row of each store-product pair. If that row predates the ledger's last
    day, its stock is also reported as stale. Negative or null stock counts as zero, and stock without
    a positive cost is excluded from the valuation.
    """
    units = F.col("closing_stock")
    cost = F.col("cost_price")
    stale_units = F.when(F.col("days_stale") > 0, units)
    stock_metrics = F.struct(
        null_to_zero(F.sum(units)).alias("stock_units"),
        sum_money(units * cost).alias("stock_value"),
        null_to_zero(F.sum(stale_units)).alias("stale_stock_units"),
        sum_money(stale_units * cost).alias("stale_stock_value"),
    )
    costs = products.filter(cost > 0).select("product_id", cost)
    on_hand = (
        latest_stock(inventory)
        .filter(units > 0)
        .join(costs, "product_id", "left")
        .agg(stock_metrics)
    )
    totals = sales.agg(*sales_aggregates())
    return totals.withColumn("on_hand", on_hand.scalar()).select(
        *totals.columns,
        ratio("profit", "revenue").alias("margin"),
        "on_hand.*",
        inventory.agg(fraction_of_rows("stockout_flag"))
        .scalar()
        .alias("stockout_rate"),
        deliveries.agg(fraction_of_rows(F.col("actual_date") <= F.col("promised_date")))
        .scalar()
        .alias("on_time_rate"),
    )
