"""Streaming jobs over the raw point-of-sale feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockloom.functions.keys import all_not_null
from stockloom.operators.audits import feed_fault_counts
from stockloom.sources.change_log import ChangeLog
from stockloom.sources.schemas import RAW_SALES
from stockloom.sources.tables import empty_table
from stockloom.streaming.sales_store import DailySalesTotals, SalesStore


def merge_continuously(
    raw_sales: DataFrame, target: SalesStore | DailySalesTotals
) -> DataStreamWriter:
    """Clean and merge each micro-batch into ``target``, dropping duplicates however late they arrive."""
    return raw_sales.writeStream.foreachBatch(
        lambda batch_df, batch_id: target.merge(batch_id, batch_df)
    )


def product_demand_table(spark: SparkSession, path: str) -> DailySalesTotals:
    """Open the table of ``quantity`` and ``sale_rows`` totals per date and product."""
    aggregates = [F.sum("quantity").alias("quantity"), F.count("*").alias("sale_rows")]
    return DailySalesTotals(
        spark,
        path,
        "product_id",
        aggregates,
        counted=all_not_null("date", "product_id"),
    )


def fault_count_table(spark: SparkSession, path: str) -> ChangeLog:
    """Open the table of data quality issue counts per load date and store."""
    schema = feed_fault_counts(empty_table(spark, RAW_SALES)).schema
    return ChangeLog(spark, path, schema, ["load_date", "store_id"])


def monitor_quality(raw_sales: DataFrame, counts: ChangeLog) -> DataStreamWriter:
    """Count data quality issues in Spark's state store, one small row per store and day, and upsert changed counts."""

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        if counts.is_applied(batch_id):
            # Spark commits a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            counts.upsert(batch_id, batch_df)

    return (
        feed_fault_counts(raw_sales)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_counts)
    )
