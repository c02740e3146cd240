"""Jobs for inventory policy, purchasing budget allocation and store replenishment decisions."""

from __future__ import annotations

import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.execution import map_concurrently, materialize
from stockloom.functions.arithmetic import null_to_zero
from stockloom.functions.dates import latest_date
from stockloom.operators import allocation, decisions, policy, scenarios, supply
from stockloom.operators.allocation import DEFAULT_LIMITS
from stockloom.operators.policy import DEFAULT_ASSUMPTIONS, Assumptions
from stockloom.operators.price_search import Blend, Limits
from stockloom.operators.stacking import union_with_labels
from stockloom.operators.stock_reports import inventory_kpis, latest_stock
from stockloom.operators.stockouts import stockout_risk
from stockloom.plans.data import RetailData
from stockloom.sources.csv_files import export_csv, read_export
from stockloom.sources.folders import resolve_output_folder, read_marker, write_marker
from stockloom.sources.schemas import FRACTION, INVENTORY_POLICY, ORDER_PLAN, PRICE
from stockloom.sources.tables import compute_input_signature, write_table

log = logging.getLogger(__name__)

# Sensitivity analysis runs, each mapped to the planning assumptions it overrides.
ASSUMPTION_RUNS = {
    "base": {},
    "low_service": {"service_level": 0.80},
    "high_service": {"service_level": 0.99},
    "cheap_ordering": {"ordering_cost": 250},
    "dear_holding": {"holding_rate": 0.25},
    "strict_overstock": {"overstock_multiple": 2},
}
_ASSUMPTION_TYPES = {
    "service_level": "decimal(3,2)",
    "ordering_cost": PRICE,
    "holding_rate": FRACTION,
    "overstock_multiple": "decimal(4,2)",
}
_PLANNING_INPUTS = ("fact_sales_raw", "dim_product", "dim_supplier", "fact_inventory")
_POLICY_EXPORT = "inventory_policy.csv"
_PLAN_EXPORT = "order_plan.csv"


def inventory_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Export the safety stock, reorder point and economic order quantity of every store-product."""
    return export_policy(
        build_inventory_policy(RetailData(spark, data_dir), assumptions),
        resolve_output_folder(spark, output_dir),
    )


def order_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Export the order quantities that maximize margin subject to budget and warehouse capacity."""
    data = RetailData(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    export_policy(build_inventory_policy(data, assumptions), folder)
    return export_order_plan(data, folder, limits)


def replenishment_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Export the recommended action for each store-product: order, hold or reduce future orders."""
    data = RetailData(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    export_policy(build_inventory_policy(data, assumptions), folder)
    export_order_plan(data, folder, limits)
    return export_decisions(latest_stock(data.inventory), folder, assumptions)


def planning_assumption_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Run a sensitivity analysis of the full plan, using the given assumptions and five variations.

    Each run writes its policy, order plan, plan status, decisions and summary under ``assumption_runs``.
    A stored run is reused only if the input files, the limits and its own assumptions are unchanged.
    """
    data = RetailData(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/assumption_runs"
    input_signature = compute_input_signature(spark, data.folder, _PLANNING_INPUTS)
    runs = {
        name: replace(assumptions, **overrides)
        for name, overrides in ASSUMPTION_RUNS.items()
    }
    run_signatures = {name: f"{input_signature} {limits} {runs[name]}" for name in runs}
    stale_runs = [
        name
        for name in runs
        if read_marker(spark, f"{folder}/{name}/_MADE_FROM") != run_signatures[name]
    ]
    if stale_runs:
        stats_df = materialize(policy.demand_stats(data.sales))
        stock_df = materialize(latest_stock(data.inventory))

        def execute_run(name: str) -> None:
            write_marker(spark, f"{folder}/{name}/_MADE_FROM", "started")
            _write_planning_run(
                data, stats_df, stock_df, f"{folder}/{name}", limits, runs[name]
            )
            write_marker(spark, f"{folder}/{name}/_MADE_FROM", run_signatures[name])

        map_concurrently(spark, execute_run, stale_runs)
    return union_with_labels(
        {name: spark.read.parquet(f"{folder}/{name}/summary") for name in runs},
        "run_name",
    )


def replenishment_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Export the purchase order schedule for the next 60 days, based on each store-product's policy."""
    data = RetailData(spark, data_dir)
    positions_df = stockout_risk(
        data.inventory, data.orders, data.deliveries, data.products, data.suppliers
    )
    schedule_df = supply.order_schedule(
        build_inventory_policy(data, assumptions),
        positions_df,
        latest_date(data.inventory),
    )
    return export_csv(
        schedule_df,
        f"{resolve_output_folder(spark, output_dir)}/replenishment_schedule.csv",
    )


def stock_transfer_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Plan inter-store transfers that cover shortages with excess stock of the same product before purchasing."""
    data = RetailData(spark, data_dir)
    return supply.transfer_plan(
        build_inventory_policy(data, assumptions),
        data.inventory,
        assumptions.overstock_multiple,
    )


def allocation_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = DEFAULT_LIMITS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Summarize the optimal order plan's margin and its budget and warehouse utilization."""
    data = RetailData(spark, data_dir)
    plan_df, _ = _allocate(data, build_inventory_policy(data, assumptions), limits)
    return allocation.allocation_summary(plan_df, limits)


def allocation_budget_frontier(
    spark: SparkSession,
    data_dir: str,
    *,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the optimal margin for five budgets and three capacities, to show its sensitivity to each."""
    data = RetailData(spark, data_dir)
    return allocation.budget_frontier(
        allocation.order_candidates(
            build_inventory_policy(data, assumptions), data.products
        )
    )


def store_shortfall_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = DEFAULT_LIMITS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Split the budget equally between stores, and allocate it only to products below their reorder point."""
    data = RetailData(spark, data_dir)
    candidates_df = allocation.order_candidates(
        build_inventory_policy(data, assumptions), data.products
    )
    return allocation.fund_shortfalls(
        candidates_df, latest_stock(data.inventory), limits.budget
    )


def forecast_reorder_points(
    spark: SparkSession,
    data_dir: str,
    *,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare each store-product's reorder point under smoothed current demand and all-time mean demand."""
    data = RetailData(spark, data_dir)
    return policy.forecast_reorder_points(
        data.sales, data.products, data.suppliers, assumptions.service_level
    )


def excess_stock_capital(
    spark: SparkSession,
    data_dir: str,
    *,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Report the units and capital tied up in excess stock, by store and category."""
    data = RetailData(spark, data_dir)
    return decisions.excess_stock_capital(
        build_inventory_policy(data, assumptions),
        latest_stock(data.inventory),
        data.products,
        assumptions.overstock_multiple,
    )


def inventory_risk_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = DEFAULT_LIMITS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Summarize each store's stock, stockout rate and counts of understocked, overstocked and to-order products."""
    data = RetailData(spark, data_dir)
    return decisions.inventory_risk_summary(
        inventory_kpis(data.inventory), decisions_of(data, limits, assumptions)
    )


def product_inventory_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = DEFAULT_LIMITS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Report each product's chain-wide stock, shortfall and excess, with the number of stores affected."""
    data = RetailData(spark, data_dir)
    kpis_df = inventory_kpis(data.inventory)
    decisions_df = decisions_of(data, limits, assumptions)
    return decisions.product_risk(
        kpis_df, decisions_df, data.products, assumptions.overstock_multiple
    )


def whatif_scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly revenue, profit and stock requirements under each planning scenario."""
    data = RetailData(spark, data_dir)
    return scenarios.score_scenarios(data.sales, data.products, data.scenarios)


def build_inventory_policy(
    data: RetailData, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Build the inventory policy from the sales, product and supplier tables."""
    return policy.inventory_policy(
        data.sales, data.products, data.suppliers, assumptions
    )


def decisions_of(
    data: RetailData, limits: Limits, assumptions: Assumptions
) -> DataFrame:
    """Compute the replenishment decisions without exporting them."""
    policy_df = materialize(build_inventory_policy(data, assumptions))
    plan_df, _ = _allocate(data, policy_df, limits)
    return decisions.recommend_actions(
        policy_df, latest_stock(data.inventory), plan_df, assumptions.overstock_multiple
    )


def export_policy(policy_df: DataFrame, folder: str) -> DataFrame:
    """Export the inventory policy to ``folder`` as CSV."""
    return export_csv(policy_df, f"{folder}/{_POLICY_EXPORT}")


def export_order_plan(data: RetailData, folder: str, limits: Limits) -> DataFrame:
    """Allocate orders using the policy stored in ``folder``, and export the plan and its optimality status."""
    plan_df, solution = _allocate(
        data,
        read_export(data.spark, f"{folder}/{_POLICY_EXPORT}", INVENTORY_POLICY),
        limits,
    )
    export_csv(plan_df.select(*ORDER_PLAN.names), f"{folder}/{_PLAN_EXPORT}")
    export_csv(
        allocation.allocation_status(data.spark, solution),
        f"{folder}/order_plan_status.csv",
    )
    return plan_df


def export_decisions(
    stock_df: DataFrame, folder: str, assumptions: Assumptions
) -> DataFrame:
    """Export replenishment decisions based on the latest stock and the policy and order plan in ``folder``."""
    policy_df = read_export(
        stock_df.sparkSession, f"{folder}/{_POLICY_EXPORT}", INVENTORY_POLICY
    )
    plan_df = read_export(stock_df.sparkSession, f"{folder}/{_PLAN_EXPORT}", ORDER_PLAN)
    decisions_df = decisions.recommend_actions(
        policy_df, stock_df, plan_df, assumptions.overstock_multiple
    )
    return export_csv(decisions_df, f"{folder}/decisions.csv")


def _write_planning_run(
    data: RetailData,
    stats_df: DataFrame,
    stock_df: DataFrame,
    folder: str,
    limits: Limits,
    assumptions: Assumptions,
) -> None:
    policy_df = export_policy(
        policy.policy_from_stats(stats_df, data.products, data.suppliers, assumptions),
        folder,
    )
    plan_df = export_order_plan(data, folder, limits)
    decisions_df = export_decisions(stock_df, folder, assumptions)
    totals_df = policy_df.agg(
        F.count("*").alias("pair_count"),
        null_to_zero(F.sum("safety_stock")).alias("total_safety_stock"),
        null_to_zero(F.sum("eoq")).alias("total_eoq"),
    )
    summary_df = totals_df.select(
        *(
            F.lit(value).cast(_ASSUMPTION_TYPES[name]).alias(name)
            for name, value in asdict(assumptions).items()
        ),
        "*",
        allocation.allocation_summary(plan_df, limits)
        .select("total_margin")
        .scalar()
        .alias("best_margin"),
        decisions_df.agg(F.count_if("below_reorder_point"))
        .scalar()
        .alias("below_reorder_pairs"),
        decisions_df.agg(F.count_if("overstocked")).scalar().alias("overstocked_pairs"),
    )
    write_table(summary_df, f"{folder}/summary")


def _allocate(
    data: RetailData, policy_df: DataFrame, limits: Limits
) -> tuple[DataFrame, Blend]:
    plan_df, solution = allocation.allocate_orders(
        allocation.order_candidates(policy_df, data.products), limits
    )
    log.info("The order plan is optimal and earns %.2f", solution.margin)
    return plan_df, solution
