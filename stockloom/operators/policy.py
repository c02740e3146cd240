"""Inventory policy calculations: safety stock, reorder point and economic order quantity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.aggregates import (
    stddev_from_sums,
    sample_stddev,
    sum_of_squares,
)
from stockloom.functions.arithmetic import ratio
from stockloom.functions.keys import all_not_null
from stockloom.functions.smoothing import DEFAULT_ALPHA, smoothing_weight
from stockloom.operators.decisions import OVERSTOCK_MULTIPLE
from stockloom.operators.suppliers import join_primary_suppliers, valid_lead_time
from stockloom.sources.schemas import INVENTORY_POLICY, PAIR, PAIR_DAY

# Planning assumptions: the probability of no stockout during the lead time, the cost of placing an order,
# and the annual holding cost per unit as a fraction of its cost price.
SERVICE_LEVEL = 0.95
ORDERING_COST = 500
HOLDING_RATE = 0.15
DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class Assumptions:
    """Inventory planning assumptions for a job."""

    service_level: float = SERVICE_LEVEL
    ordering_cost: float = ORDERING_COST
    holding_rate: float = HOLDING_RATE
    overstock_multiple: float = OVERSTOCK_MULTIPLE

    def __post_init__(self) -> None:
        # Stored results are keyed by the string form of their assumptions, so 500 and 500.0 must format identically.
        for name, value in list(vars(self).items()):
            object.__setattr__(self, name, float(value))
        if not (
            self.service_level < 1
            and all(0 < value < math.inf for value in vars(self).values())
        ):
            raise ValueError(
                f"Assumptions must be positive and finite, and the service level below 1: {self}"
            )


DEFAULT_ASSUMPTIONS = Assumptions()


def demand_stats(sales: DataFrame) -> DataFrame:
    """Compute each pair's mean quantity ``d_avg`` and sample stddev ``sigma_d``, excluding days without sales."""
    sales_by_pair = sales.filter(all_not_null(*PAIR)).groupBy(*PAIR)
    return sales_by_pair.agg(
        F.avg("quantity").alias("d_avg"), sample_stddev("quantity").alias("sigma_d")
    )


def reorder_points(
    stats: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Add ``safety_stock`` and ``reorder_point`` based on the primary supplier's lead time.

    Pairs with no matching product or supplier are dropped.
    """
    product_suppliers = join_primary_suppliers(products, suppliers)
    supply_terms = product_suppliers.select(
        "product_id", "supplier_id", "cost_price", "base_lead_time_days"
    )
    lead_time = valid_lead_time()
    safety_stock = (
        NormalDist().inv_cdf(service_level) * F.col("sigma_d") * F.sqrt(lead_time)
    )
    return stats.join(supply_terms, "product_id").withColumns(
        {
            "safety_stock": safety_stock,
            "reorder_point": F.col("d_avg") * lead_time + safety_stock,
        }
    )


def economic_order_quantity(
    policy: DataFrame,
    ordering_cost: float = ORDERING_COST,
    holding_rate: float = HOLDING_RATE,
) -> DataFrame:
    """Add ``eoq``, the order size that minimizes ordering plus holding cost; null unless holding cost is positive."""
    annual_demand = DAYS_PER_YEAR * F.col("d_avg")
    holding_cost = holding_rate * F.col("cost_price").cast("double")
    eoq = F.when(
        holding_cost > 0, F.sqrt(ratio(2 * annual_demand * ordering_cost, holding_cost))
    )
    return policy.withColumns(
        {"annual_demand": annual_demand, "holding_cost": holding_cost, "eoq": eoq}
    )


def inventory_policy(
    sales: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the full inventory policy for each store-product pair."""
    return policy_from_stats(demand_stats(sales), products, suppliers, assumptions)


def policy_from_stats(
    stats: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    assumptions: Assumptions,
) -> DataFrame:
    """Compute the full policy from precomputed ``demand_stats``, which can be reused across sets of assumptions."""
    with_reorder_points = reorder_points(
        stats, products, suppliers, assumptions.service_level
    )
    policy = economic_order_quantity(
        with_reorder_points, assumptions.ordering_cost, assumptions.holding_rate
    )
    return policy.select(*INVENTORY_POLICY.names)


def forecast_reorder_points(
    sales: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    service_level: float = SERVICE_LEVEL,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Compute each pair's reorder point from both its exponentially smoothed demand and its historical mean.

    Daily aggregates are sufficient for both the smoothed level and the ``demand_stats`` metrics, so
    sales are scanned once. Sales with a null date contribute only to the latter.
    """
    daily_sales = (
        sales.filter(all_not_null(*PAIR))
        .groupBy(*PAIR_DAY)
        .agg(
            F.count("*").alias("rows"),
            F.sum("quantity").alias("units"),
            sum_of_squares("quantity").alias("squares"),
        )
    )
    date_window = Window.partitionBy(*PAIR).orderBy(F.asc_nulls_last("date"))
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = smoothing_weight(
        F.row_number().over(date_window), F.count("date").over(unbounded_window), alpha
    )
    stats = (
        daily_sales.withColumn("weight", F.when(all_not_null("date"), weight))
        .groupBy(*PAIR)
        .agg(
            ratio(F.sum("units"), F.sum("rows")).alias("d_avg"),
            stddev_from_sums(F.sum("rows"), F.sum("units"), F.sum("squares")).alias(
                "sigma_d"
            ),
            F.count("date").alias("selling_days"),
            F.sum(F.col("weight") * F.col("units")).alias("forecast_daily_demand"),
        )
        .filter(F.col("selling_days") > 0)
    )
    forecast_reorder_point = F.col("forecast_daily_demand") * F.col(
        "base_lead_time_days"
    ) + F.col("safety_stock")
    return reorder_points(stats, products, suppliers, service_level).select(
        *PAIR,
        "selling_days",
        "forecast_daily_demand",
        F.col("reorder_point").alias("static_reorder_point"),
        forecast_reorder_point.alias("forecast_reorder_point"),
    )
