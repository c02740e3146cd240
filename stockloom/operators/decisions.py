"""Compare current stock with the reorder policy to recommend replenishment actions and identify overstock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import (
    clamp_non_negative,
    is_true,
    null_to_zero,
    ratio,
)
from stockloom.sources.schemas import PAIR

# Stock above this multiple of the reorder point is considered overstock.
OVERSTOCK_MULTIPLE = 2.5

# Recommended actions sent to stores.
ORDER = "ORDER %d UNITS"
REDUCE = "REDUCE FUTURE ORDERS (overstock)"
HOLD = "HOLD"


def is_below_reorder_point() -> Column:
    """Return whether ``closing_stock`` is below ``reorder_point``. False if either is null."""
    return is_true(F.col("closing_stock") < F.col("reorder_point"))


def is_overstocked(multiple: float = OVERSTOCK_MULTIPLE) -> Column:
    """Return whether ``closing_stock`` exceeds ``multiple`` times ``reorder_point``. False if either column is null."""
    return is_true(F.col("closing_stock") > multiple * F.col("reorder_point"))


def with_current_stock(policy: DataFrame, latest_stock: DataFrame) -> DataFrame:
    """Add the latest ``closing_stock`` to ``policy``, dropping product-store pairs with no stock record."""
    return policy.join(latest_stock.select(*PAIR, "closing_stock"), list(PAIR))


def recommend_actions(
    policy: DataFrame,
    latest_stock: DataFrame,
    order_plan: DataFrame,
    overstock_multiple: float = OVERSTOCK_MULTIPLE,
) -> DataFrame:
    """Recommend an action per pair: order if below the reorder point and funded, reduce if overstocked, else hold."""
    order_qty = F.col("recommended_order_qty")
    decision = (
        F.when(_should_order(), F.format_string(ORDER, F.floor(order_qty)))
        .when(is_overstocked(overstock_multiple), REDUCE)
        .otherwise(HOLD)
    )
    return (
        with_current_stock(policy.select(*PAIR, "reorder_point"), latest_stock)
        .join(order_plan.select(*PAIR, order_qty), list(PAIR))
        .select(
            *PAIR,
            "closing_stock",
            "reorder_point",
            is_below_reorder_point().alias("below_reorder_point"),
            is_overstocked(overstock_multiple).alias("overstocked"),
            order_qty,
            decision.alias("decision"),
        )
    )


def inventory_risk_summary(
    kpis: DataFrame,
    decisions: DataFrame,
    group_by: Sequence[str] = ("store_id",),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate stock, mean stockout rate, understocked, overstocked and to-order pair counts, and ``extra_aggs`` per group."""
    return (
        decisions.join(kpis.select(*PAIR, "stockout_rate"), list(PAIR))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("pair_count"),
            null_to_zero(F.sum("closing_stock")).alias("current_stock"),
            ratio(F.sum("stockout_rate"), F.count("*")).alias("mean_stockout_rate"),
            F.count_if("below_reorder_point").alias("below_reorder_pairs"),
            F.count_if("overstocked").alias("overstocked_pairs"),
            F.count_if(_should_order()).alias("order_pairs"),
            *extra_aggs,
        )
    )


def product_risk(
    kpis: DataFrame,
    decisions: DataFrame,
    products: DataFrame,
    overstock_multiple: float = OVERSTOCK_MULTIPLE,
) -> DataFrame:
    """Return ``inventory_risk_summary`` by product, with units below reorder points and above overstock thresholds."""
    stock = F.col("closing_stock")
    reorder_point = F.col("reorder_point")
    extra_aggs = [
        null_to_zero(
            F.sum(F.when(is_below_reorder_point(), reorder_point - stock))
        ).alias("shortfall_units"),
        null_to_zero(
            F.sum(
                F.when(
                    is_overstocked(overstock_multiple),
                    stock - overstock_multiple * reorder_point,
                )
            )
        ).alias("excess_units"),
    ]
    risk_summary = inventory_risk_summary(kpis, decisions, ["product_id"], extra_aggs)
    return risk_summary.join(
        products.select("product_id", "category"), "product_id"
    ).select(
        "product_id",
        "category",
        "pair_count",
        "current_stock",
        "mean_stockout_rate",
        "below_reorder_pairs",
        "shortfall_units",
        "overstocked_pairs",
        "excess_units",
        "order_pairs",
    )


def excess_stock_capital(
    policy: DataFrame,
    latest_stock: DataFrame,
    products: DataFrame,
    overstock_multiple: float = OVERSTOCK_MULTIPLE,
) -> DataFrame:
    """Return the units above the overstock threshold and their value at cost, per store and category."""
    excess_units = F.col("closing_stock") - overstock_multiple * F.col("reorder_point")
    return (
        with_current_stock(policy, latest_stock)
        .filter(is_overstocked(overstock_multiple))
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("store_id", "category")
        .agg(
            F.count("*").alias("overstocked_pairs"),
            F.sum(excess_units).alias("excess_units"),
            F.sum(excess_units * clamp_non_negative("cost_price")).alias(
                "excess_capital"
            ),
        )
    )


def _should_order() -> Column:
    return is_below_reorder_point() & (F.col("recommended_order_qty") > 0)
