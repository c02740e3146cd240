"""Supplier delivery performance and dependency metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.execution import broadcast_if_small, materialize, force_sort_merge_join
from stockloom.functions.aggregates import (
    stddev_from_sums,
    sample_stddev,
    fraction_of_rows,
    sum_of_squares,
)
from stockloom.functions.arithmetic import ratio, rounded_ratio
from stockloom.functions.keys import all_not_null
from stockloom.operators.intervals import expand_to_observed_dates
from stockloom.operators.ordering import rank_summary
from stockloom.sources.schemas import PAIR, PAIR_DAY


def join_primary_suppliers(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Inner-join products to their primary supplier's ``supplier_id`` and ``base_lead_time_days``."""
    lead_times = broadcast_if_small(
        suppliers.select("supplier_id", "base_lead_time_days")
    )
    return products.withColumnRenamed("primary_supplier_id", "supplier_id").join(
        lead_times, "supplier_id"
    )


def valid_lead_time() -> Column:
    """Return the quoted lead time in days, or null if it is negative."""
    quoted_days = F.col("base_lead_time_days")
    return F.when(quoted_days >= 0, quoted_days)


def supplier_performance(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute on-time rate, fill rate, delay variability and defect rate for each supplier with deliveries.

    A delivery with a null date does not count as on time.
    """
    delay = F.datediff("actual_date", "promised_date").cast("long")
    units_received = F.sum("quantity_received")
    # Compute the standard deviation in hundredths of a day so that rounding ties are represented exactly.
    delay_stddev = (F.round(sample_stddev(delay * 100)) / 100).cast("decimal(12,2)")
    metrics = deliveries.groupBy("supplier_id").agg(
        F.count("*").alias("total_deliveries"),
        fraction_of_rows(delay <= 0).alias("on_time_delivery_pct"),
        rounded_ratio(units_received, F.sum("quantity_ordered"), 24, 4).alias(
            "fill_rate"
        ),
        delay_stddev.alias("lead_time_variability_days"),
        rounded_ratio(F.sum("defect_units"), units_received, 24, 4).alias(
            "defect_rate"
        ),
    )
    return suppliers.select("supplier_id", "supplier_name").join(metrics, "supplier_id")


def worst_suppliers(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rank the output of ``supplier_performance`` by on-time rate, lowest first."""
    return rank_summary(
        supplier_performance(deliveries, suppliers),
        ["on_time_delivery_pct", "supplier_id"],
    )


def cost_vs_reliability(performance: DataFrame, products: DataFrame) -> DataFrame:
    """Rank suppliers by on-time rate, highest first, and include their mean product cost."""
    costs = products.groupBy(F.col("primary_supplier_id").alias("supplier_id")).agg(
        ratio(F.sum("cost_price"), F.count("cost_price")).alias("avg_cost_price")
    )
    reliability = performance.select(
        "supplier_id", "supplier_name", "total_deliveries", "on_time_delivery_pct"
    )
    return rank_summary(
        reliability.join(costs, "supplier_id"),
        [F.desc("on_time_delivery_pct"), "supplier_id"],
    )


def category_coverage(products: DataFrame) -> DataFrame:
    """Count products per primary supplier and category, and compute their share of the category."""
    counts = products.groupBy(
        F.col("primary_supplier_id").alias("supplier_id"), "category"
    ).agg(F.count("*").alias("product_count"))
    category_total = F.sum("product_count").over(Window.partitionBy("category"))
    return counts.withColumn("category_share", ratio("product_count", category_total))


def actual_lead_times(
    orders: DataFrame, deliveries: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compare actual order-to-delivery days with the quoted lead time, per supplier and quarter.

    Deliveries are pre-aggregated by lead time, so the exact 95th percentile comes from a small
    frequency table even when orders are heavily skewed toward one supplier.
    """
    group_keys = ["supplier_id", "quarter_start"]
    lead_days = F.col("lead")
    frequencies = (
        orders.join(
            force_sort_merge_join(deliveries.select("order_id", "actual_date")),
            "order_id",
        )
        .withColumn("lead", F.datediff("actual_date", "order_date"))
        .filter(lead_days >= 0)
        .groupBy(
            "supplier_id",
            F.trunc("order_date", "quarter").alias("quarter_start"),
            lead_days,
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.sum(lead_days).alias("days"),
            sum_of_squares(lead_days).alias("squares"),
        )
        .join(suppliers.select("supplier_id", "base_lead_time_days"), "supplier_id")
    )
    delivery_count = F.sum("deliveries")
    total_days = F.sum("days")
    window = Window.partitionBy(*group_keys)
    reaches_p95 = 100 * delivery_count.over(
        window.orderBy(lead_days)
    ) >= 95 * delivery_count.over(window)
    return (
        frequencies.withColumn("reaches_95", reaches_p95)
        .groupBy(*group_keys)
        .agg(
            delivery_count.alias("deliveries"),
            ratio(total_days, delivery_count).alias("mean_lead_days"),
            stddev_from_sums(delivery_count, total_days, F.sum("squares")).alias(
                "sd_lead_days"
            ),
            F.min(F.when(F.col("reaches_95"), lead_days)).alias("p95_lead_days"),
            F.max("base_lead_time_days").alias("quoted_lead_days"),
            F.sum(
                (lead_days > F.col("base_lead_time_days")).cast("int")
                * F.col("deliveries")
            ).alias("over_quote"),
        )
    )


def late_delivery_stockouts(
    orders: DataFrame, deliveries: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Count each supplier's late deliveries and the stockout days that occurred while they were overdue.

    The overdue interval runs from the day after the promised date through the delivery date. It is expanded
    only to the store-product pair's stockout days, so an outlier date cannot cause a row explosion.
    """
    late_deliveries = deliveries.filter(F.col("actual_date") > F.col("promised_date"))
    late_orders = materialize(
        orders.select("order_id", "supplier_id", *PAIR)
        .filter(all_not_null("supplier_id", *PAIR))
        .join(
            force_sort_merge_join(
                late_deliveries.select("order_id", "promised_date", "actual_date")
            ),
            "order_id",
        )
    )
    totals = late_orders.groupBy("supplier_id").agg(
        F.count("*").alias("late_deliveries"),
        F.sum(F.datediff("actual_date", "promised_date")).alias("days_late"),
    )
    stockouts = inventory.filter(F.col("stockout_flag"))
    stockout_counts = (
        expand_to_observed_dates(
            late_orders, F.date_add("promised_date", 1), "actual_date", stockouts, PAIR
        )
        .groupBy("supplier_id")
        .agg(
            F.count_distinct("order_id").alias("deliveries_with_stockout"),
            F.count_distinct(*PAIR_DAY).alias("stockout_days"),
        )
    )
    return totals.join(stockout_counts, "supplier_id", "left").fillna(
        0, ["deliveries_with_stockout", "stockout_days"]
    )
