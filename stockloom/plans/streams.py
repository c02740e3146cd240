"""Jobs that replay a stored table through a streaming query and return the contents of its sink.

Rerunning a job with the same output folder resumes from its checkpoint. To consume a live source
instead, pass its stream to the same ``stockloom.streaming`` components.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stockloom.plans.data import RetailData
from stockloom.plans.replenishment import build_inventory_policy
from stockloom.sources.folders import resolve_output_folder
from stockloom.sources.schemas import PAIR
from stockloom.sources.tables import write_once
from stockloom.streaming import sales
from stockloom.streaming.orders import OrderTracker
from stockloom.streaming.replay import Feed, replay
from stockloom.streaming.sales_store import SalesStore
from stockloom.streaming.stock import StockAlerts, StockBalances


def stream_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the point-of-sale stream, appending valid first occurrences to a stored table."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_sales"
    sales_store = SalesStore(spark, f"{folder}/sales")
    _replay(
        spark,
        data_dir,
        folder,
        partial(sales.merge_continuously, target=sales_store),
        fact_sales_raw="ingest_order",
    )
    return sales_store.read()


def stream_daily_product_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily demand per product, the forecasting input, as sales arrive."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_demand"
    demand = sales.product_demand_table(spark, folder)
    _replay(
        spark,
        data_dir,
        folder,
        partial(sales.merge_continuously, target=demand),
        fact_sales_raw="ingest_order",
    )
    return demand.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of invalid and late-arriving sales rows per store and arrival date."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_quality"
    counts = sales.fault_count_table(spark, f"{folder}/counts")
    _replay(
        spark,
        data_dir,
        folder,
        partial(sales.monitor_quality, counts=counts),
        fact_sales_raw="ingest_order",
    )
    return counts.read()


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a store-product becomes understocked or overstocked, or returns to normal."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_alerts"
    reorder_points_df = build_inventory_policy(RetailData(spark, data_dir)).select(
        *PAIR, "reorder_point"
    )
    alerts = StockAlerts(
        spark, folder, write_once(reorder_points_df, f"{folder}/reorder_points")
    )
    _replay(spark, data_dir, folder, alerts.follow, fact_inventory="date")
    return alerts.read()


def stream_stock_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running stock balance per store-product from its demand and receipts."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_balances"
    balances = StockBalances(spark, folder, RetailData(spark, data_dir).policies)
    _replay(spark, data_dir, folder, balances.follow, stock_movements="date")
    return balances.read()


def stream_order_fulfilment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether each purchase order is open, on time or late, as order and delivery records arrive."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_orders"
    tracker = OrderTracker(spark, f"{folder}/orders")
    _replay(
        spark,
        data_dir,
        folder,
        tracker.follow,
        fact_orders="order_date",
        fact_supplier_deliveries="actual_date",
    )
    return tracker.read()


def _replay(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    job: Callable[..., DataStreamWriter],
    **arrival_order: str,
) -> None:
    """Replay tables through ``job``. ``arrival_order`` maps each table name to its ordering column."""
    data = RetailData(spark, data_dir)
    feeds = [
        Feed(data.table(name), column, f"{folder}/landing/{name}")
        for name, column in arrival_order.items()
    ]
    replay(feeds, job, f"{folder}/checkpoint")
