"""Jobs that report on stock positions and stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import stock_reports, stockouts
from stockloom.plans.data import RetailData


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean stock, units sold and stockout rate for each store-product."""
    return stock_reports.inventory_kpis(RetailData(spark, data_dir).inventory)


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock record for each store-product, with its age in days."""
    return stock_reports.latest_stock(RetailData(spark, data_dir).inventory)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inventory turnover by category."""
    data = RetailData(spark, data_dir)
    return stock_reports.inventory_turnover(data.inventory, data.products)


def demand_up_stock_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-products with higher sales but lower stock in the last 90 days than in the previous 90."""
    data = RetailData(spark, data_dir)
    return stock_reports.demand_up_stock_down(data.sales, data.inventory)


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether each store-product's stock and open orders cover its supplier's lead time."""
    data = RetailData(spark, data_dir)
    return stockouts.stockout_risk(
        data.inventory, data.orders, data.deliveries, data.products, data.suppliers
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive stockout days into episodes to measure stockout duration."""
    return stockouts.stockout_episodes(RetailData(spark, data_dir).inventory)


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and margin lost to stockouts for each store-product."""
    data = RetailData(spark, data_dir)
    return stockouts.lost_sales(data.inventory, data.products)
