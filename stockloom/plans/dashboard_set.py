"""Job that publishes all dashboard tables as one consistent snapshot."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.execution import map_concurrently, materialize
from stockloom.functions.arithmetic import null_to_zero
from stockloom.operators import (
    boosting,
    decisions,
    promotions,
    sales_reports,
    scorecard,
    statistics,
    suppliers,
)
from stockloom.operators.allocation import DEFAULT_LIMITS
from stockloom.operators.boosting import DEFAULT_SETTINGS, BoostingSettings
from stockloom.operators.policy import DEFAULT_ASSUMPTIONS, Assumptions
from stockloom.operators.price_search import Limits
from stockloom.operators.stacking import union_with_labels
from stockloom.operators.stock_reports import inventory_kpis
from stockloom.plans.data import RetailData
from stockloom.plans.forecasting import DemandModel
from stockloom.plans.replenishment import decisions_of
from stockloom.sources.folders import (
    mark_complete,
    find_latest_complete_folder,
    resolve_output_folder,
    generate_unique_name,
)

_SALES_COLUMNS = (
    "date",
    "store_id",
    "product_id",
    "quantity",
    "revenue",
    "cost",
    "profit",
    "promotion_id",
)


class DashboardTable(NamedTuple):
    """A table's dashboard page and control total column, whose sum lets consumers reconcile their copy."""

    page: str
    control: str


DASHBOARD_TABLES = {
    "executive_kpis": DashboardTable("executive", "stock_value"),
    "sales_summary": DashboardTable("executive", "revenue"),
    "daily_units_trend": DashboardTable("demand", "units"),
    "demand_forecast": DashboardTable("demand", "actual_demand"),
    "promotion_scorecard": DashboardTable("promotion", "profit"),
    "promotion_summary": DashboardTable("promotion", "profit"),
    "inventory_risk_summary": DashboardTable("inventory", "current_stock"),
    "product_inventory_risk": DashboardTable("inventory", "current_stock"),
    "supplier_performance": DashboardTable("supplier", "total_deliveries"),
    "supplier_cost_vs_reliability": DashboardTable("supplier", "total_deliveries"),
    "supplier_category_coverage": DashboardTable("supplier", "product_count"),
}


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    limits: Limits = DEFAULT_LIMITS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Rebuild the eleven dashboard tables, publish them atomically, and return a control total for each.

    Each run writes a new snapshot under ``dashboards`` and marks it complete after the last table.
    ``read_dashboard_tables`` reads the latest complete snapshot, so it never mixes runs and is unaffected
    by an interrupted run. A demand model saved for the same sales data is reused.
    """
    raw_data = RetailData(spark, data_dir)
    data = RetailData(spark, data_dir, raw_data.reusable_sales(*_SALES_COLUMNS))
    snapshot_dir = f"{resolve_output_folder(spark, output_dir)}/dashboards/{generate_unique_name()}"

    def publish(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{snapshot_dir}/{name}")
        page, control_column = DASHBOARD_TABLES[name]
        return spark.read.parquet(f"{snapshot_dir}/{name}").agg(
            F.lit(page).alias("page"),
            F.count("*").alias("row_count"),
            null_to_zero(F.sum(control_column))
            .cast("decimal(32,2)")
            .alias("control_total"),
        )

    def publish_forecast() -> dict[str, DataFrame]:
        model = DemandModel(data, output_dir, settings)
        return {
            "demand_forecast": publish(
                "demand_forecast", boosting.forecast_boosted(model.saved(), model.test)
            )
        }

    def publish_reports() -> dict[str, DataFrame]:
        builders = _get_table_builders(
            data,
            decisions_of(data, limits, assumptions),
            assumptions.overstock_multiple,
        )
        return map_concurrently(
            spark, lambda name: publish(name, builders[name]()), builders
        )

    # Model training and the order plan search are both long sequences of short jobs, so run them concurrently.
    branch_results = map_concurrently(
        spark, lambda branch: branch(), (publish_forecast, publish_reports)
    )
    totals_by_table = branch_results[publish_forecast] | branch_results[publish_reports]
    totals = union_with_labels(
        {name: totals_by_table[name] for name in DASHBOARD_TABLES}, "table_name"
    )
    mark_complete(spark, snapshot_dir)
    return totals.select("page", "table_name", "row_count", "control_total")


def read_dashboard_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the latest complete snapshot that ``dashboard_refresh`` published in ``folder``, keyed by table name."""
    snapshot_dir = find_latest_complete_folder(spark, f"{folder}/dashboards")
    if snapshot_dir is None:
        raise FileNotFoundError(f"No dashboards have been published in {folder}")
    return {
        name: spark.read.parquet(f"{snapshot_dir}/{name}") for name in DASHBOARD_TABLES
    }


def _get_table_builders(
    data: RetailData, decisions_df: DataFrame, overstock_multiple: float
) -> dict[str, Callable[[], DataFrame]]:
    sales, products = data.sales, data.products
    decisions_df, kpis = materialize(decisions_df), materialize(
        inventory_kpis(data.inventory)
    )
    performance = suppliers.supplier_performance(data.deliveries, data.suppliers)
    return {
        "executive_kpis": lambda: scorecard.chain_scorecard(
            sales, data.inventory, products, data.deliveries
        ),
        "sales_summary": lambda: sales_reports.sales_summary(sales, products),
        "daily_units_trend": lambda: statistics.rolling_demand(
            statistics.daily_units(sales)
        ),
        "promotion_scorecard": lambda: promotions.promotion_scorecard(
            data.promotions, sales
        ),
        "promotion_summary": lambda: promotions.promotion_summary(
            data.promotions, sales
        ),
        "inventory_risk_summary": lambda: decisions.inventory_risk_summary(
            kpis, decisions_df
        ),
        "product_inventory_risk": lambda: decisions.product_risk(
            kpis, decisions_df, products, overstock_multiple
        ),
        "supplier_performance": lambda: suppliers.worst_suppliers(
            data.deliveries, data.suppliers
        ),
        "supplier_cost_vs_reliability": lambda: suppliers.cost_vs_reliability(
            performance, products
        ),
        "supplier_category_coverage": lambda: suppliers.category_coverage(products),
    }
