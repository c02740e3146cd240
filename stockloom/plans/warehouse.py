"""Jobs that load, merge and export the data warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.execution import map_concurrently, small_tasks
from stockloom.functions.aggregates import fingerprint
from stockloom.operators.calendars import calendar_spanning
from stockloom.operators.cleaning import as_sales_fact
from stockloom.operators.sales_reports import sales_aggregates
from stockloom.operators.stacking import union_with_labels
from stockloom.plans.data import RetailData
from stockloom.sources.folders import resolve_output_folder
from stockloom.sources.load_register import register_loads
from stockloom.sources.schemas import INPUT_TABLES
from stockloom.sources.tables import (
    monthly_layout,
    export_table,
    has_table,
    write_table,
)
from stockloom.streaming.sales_store import DailySalesTotals


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering the inventory table's date range."""
    return calendar_spanning(RetailData(spark, data_dir).inventory)


def load_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the sales fact table with the cleaned sales, renumbered without gaps and partitioned by month."""
    data = RetailData(spark, data_dir)
    # Keep tasks small, because cleaning, numbering and writing each sort full rows.
    with small_tasks(data.raw_sales):
        return write_table(
            as_sales_fact(data.sales),
            f"{resolve_output_folder(spark, output_dir)}/fact_sales",
            monthly_layout(),
        )


def incremental_sales_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: str = "quarter",
) -> DataFrame:
    """Incrementally merge raw sales into the clean sales and daily store totals, one batch per load period.

    A rerun with the same output folder merges only new rows. If previously merged rows have been
    modified or deleted, it raises ``HistoryChangedError`` and leaves the output unchanged.
    """
    raw_sales_df = RetailData(spark, data_dir).raw_sales
    folder = f"{resolve_output_folder(spark, output_dir)}/store_totals"
    totals = DailySalesTotals(
        spark,
        folder,
        "store_id",
        sales_aggregates(),
        maxima={"last_load_date": "load_date"},
    )
    for batch_no, load in enumerate(
        register_loads(raw_sales_df, period, f"{folder}/_loads")
    ):
        totals.merge(batch_no, load.rows_of(raw_sales_df))
    return totals.read()


def export_tables_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every input table as CSV for other tools, and verify each by reading it back with the jobs' reader.

    The resulting ``tables`` folder is itself a valid data folder, on which every job gives the same result.
    """
    data = RetailData(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/tables"
    table_names = [name for name in INPUT_TABLES if has_table(spark, data.folder, name)]
    if not table_names:
        raise FileNotFoundError(f"There is no input table in {data_dir}")

    def export_and_verify(name: str) -> DataFrame:
        source_df = data.table(name)
        checksum = fingerprint(*source_df.columns)
        return export_table(source_df, folder, name).agg(
            F.count("*").alias("exported_rows"),
            (checksum == source_df.agg(checksum).scalar()).alias("is_identical"),
        )

    return union_with_labels(
        map_concurrently(spark, export_and_verify, table_names), "table_name"
    )
