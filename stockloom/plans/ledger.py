"""Jobs that build the stock ledger from historical demand and receipts, and backtest reorder policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import backtests, ledger
from stockloom.plans.data import RetailData
from stockloom.sources.folders import resolve_output_folder
from stockloom.sources.tables import write_table


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily stock ledger from stock movements, treating unmet demand as lost sales."""
    data = RetailData(spark, data_dir)
    return ledger.stock_ledger(data.movements, data.policies)


def price_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger's units sold as numbered sales records, priced with the active promotions."""
    data = RetailData(spark, data_dir)
    sales = ledger.price_sales(
        ledger.stock_ledger(data.movements, data.policies),
        data.products,
        data.promotions,
    )
    return write_table(
        sales, f"{resolve_output_folder(spark, output_dir)}/priced_sales"
    )


def orders_from_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct purchase orders from recorded goods receipts."""
    data = RetailData(spark, data_dir)
    return ledger.orders_from_receipts(
        _aggregate_daily_movements(data), data.products, data.suppliers
    )


def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily stock, orders and stockouts for each planner's reorder policy on historical demand."""
    data = RetailData(spark, data_dir)
    return backtests.backtest_reorder_policy(
        _aggregate_daily_movements(data), data.policies
    )


def service_level_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four service levels on historical demand to compare availability with stock on hand."""
    data = RetailData(spark, data_dir)
    return backtests.backtest_service_levels(
        _aggregate_daily_movements(data), data.policies
    )


def rule_of_thumb_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ordering 12 days of supply whenever fewer than 4 remain, for each store-product pair."""
    data = RetailData(spark, data_dir)
    movements = _aggregate_daily_movements(data)
    return backtests.backtest_outcomes(
        movements, backtests.build_days_of_supply_policies(movements, data.policies)
    )


def _aggregate_daily_movements(data: RetailData) -> DataFrame:
    return ledger.daily_totals(ledger.clean_movements(data.movements))
