"""Reports on inventory levels and how they compare with sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.execution import force_sort_merge_join
from stockloom.functions.aggregates import rounded_mean, fraction_of_rows
from stockloom.functions.arithmetic import null_to_zero, ratio, rounded_ratio
from stockloom.functions.dates import before_after_conditions, latest_date
from stockloom.functions.keys import all_not_null
from stockloom.operators.ordering import rank_summary, top_n
from stockloom.sources.schemas import PAIR, PAIR_DAY

# Default start date (inclusive) of the recent demand period.
DEMAND_CUTOFF = "2024-10-01"


def inventory_kpis(inventory: DataFrame) -> DataFrame:
    """Compute mean closing stock, total units sold and stockout rate per store-product pair."""
    return inventory.groupBy(*PAIR).agg(
        rounded_mean("closing_stock").alias("avg_inventory"),
        F.sum("sold").alias("total_units_sold"),
        fraction_of_rows("stockout_flag").alias("stockout_rate"),
    )


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Return the latest record per store-product pair, with its age in days as of the table's latest date."""
    latest_values = [
        F.max_by(name, "date").alias(name)
        for name in inventory.columns
        if name not in PAIR_DAY
    ]
    latest = inventory.groupBy(*PAIR).agg(F.max("date").alias("date"), *latest_values)
    return latest.withColumn("days_stale", F.datediff(latest_date(inventory), "date"))


def overstocked_products(
    inventory: DataFrame, sales: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the products with the highest inventory-to-sales ratio. Products with no sales rank first.

    Each inventory row is weighted by its number of sales that day, or by 1 if there are none.
    """
    daily_sales = sales.groupBy(*PAIR_DAY).agg(
        F.count("*").alias("sale_rows"), F.sum("quantity").alias("units")
    )
    weight = F.coalesce("sale_rows", F.lit(1))
    closing_stock = F.col("closing_stock")
    totals = (
        inventory.join(force_sort_merge_join(daily_sales), list(PAIR_DAY), "left")
        .groupBy("product_id")
        .agg(
            F.sum(closing_stock * weight).alias("stock"),
            F.sum(F.when(closing_stock.isNotNull(), weight)).alias("counted"),
            F.sum("units").alias("units_sold"),
        )
        .withColumn(
            "counted_units",
            F.col("counted").cast("decimal(19,0)") * F.col("units_sold"),
        )
    )
    return top_n(
        totals,
        [ratio("stock", "counted_units").desc_nulls_first(), "product_id"],
        limit,
    ).select(
        "product_id",
        rounded_ratio("stock", "counted", 12, 1).alias("avg_inventory"),
        "units_sold",
        rounded_ratio("stock", "counted_units", 18, 3).alias(
            "inventory_to_sales_ratio"
        ),
        "rank_no",
    )


def rising_demand(
    sales: DataFrame,
    inventory: DataFrame,
    cutoff: str = DEMAND_CUTOFF,
    period_days: int | None = None,
    limit: int = 15,
) -> DataFrame:
    """Return the top sellers among products whose demand rose from ``cutoff`` onward, with their recent mean stock.

    By default the prior and recent periods cover all history. Set ``period_days`` to compare equal-length periods.
    """
    is_prior, is_recent = before_after_conditions(cutoff, period_days)
    order_by = [F.desc("recent_demand"), F.asc_nulls_last("product_id")]
    growing_products = (
        sales.groupBy("product_id")
        .agg(
            null_to_zero(F.sum(F.when(is_recent, F.col("quantity")))).alias(
                "recent_demand"
            ),
            null_to_zero(F.sum(F.when(is_prior, F.col("quantity")))).alias(
                "prior_demand"
            ),
        )
        .filter(F.col("recent_demand") > F.col("prior_demand"))
    )
    stock = (
        inventory.filter(is_recent)
        .groupBy("product_id")
        .agg(F.avg("closing_stock").alias("recent_avg_stock"))
    )
    return top_n(growing_products.join(stock, "product_id", "left"), order_by, limit)


def demand_up_stock_down(
    sales: DataFrame, inventory: DataFrame, period_days: int = 90
) -> DataFrame:
    """Find store-product pairs with sales up and stock down in the last ``period_days`` versus the prior period."""
    as_of_date = latest_date(inventory)
    in_date_range = F.col("date").between(
        F.date_sub(as_of_date, 2 * period_days - 1), as_of_date
    )
    is_recent = F.col("is_recent")

    def filter_and_label_periods(df: DataFrame) -> DataFrame:
        return df.filter(in_date_range).withColumn(
            "is_recent", F.datediff(as_of_date, "date") < period_days
        )

    demand = (
        filter_and_label_periods(sales)
        .groupBy(*PAIR)
        .agg(
            null_to_zero(F.sum(F.when(is_recent, F.col("quantity")))).alias(
                "recent_demand"
            ),
            null_to_zero(F.sum(F.when(~is_recent, F.col("quantity")))).alias(
                "prior_demand"
            ),
        )
    )
    stock = (
        filter_and_label_periods(inventory)
        .groupBy(*PAIR)
        .agg(
            F.avg(F.when(is_recent, F.col("closing_stock"))).alias("recent_avg_stock"),
            F.avg(F.when(~is_recent, F.col("closing_stock"))).alias("prior_avg_stock"),
        )
    )
    growing_pairs = demand.filter(F.col("recent_demand") > F.col("prior_demand"))
    return growing_pairs.join(
        stock.filter(F.col("recent_avg_stock") < F.col("prior_avg_stock")), list(PAIR)
    )


def store_inventory_vs_sales(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Rank stores with inventory by mean closing stock (descending), then by revenue (ascending)."""
    store_stock = inventory.groupBy("store_id").agg(
        rounded_mean("closing_stock").alias("avg_inventory")
    )
    store_revenue = sales.groupBy("store_id").agg(F.sum("revenue").alias("revenue"))
    order_by = [
        F.desc_nulls_first("avg_inventory"),
        F.asc_nulls_last("revenue"),
        "store_id",
    ]
    return rank_summary(store_stock.join(store_revenue, "store_id", "left"), order_by)


def inventory_turnover(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute turnover (cost of goods sold / mean daily inventory value) per category and month.

    Inventory is pre-aggregated by product and month before the join to products. Observed days of
    the month are stored as a bitmask, so counting distinct days needs no extra shuffle.
    """
    cost = F.col("cost_price")
    monthly_totals = (
        inventory.filter(all_not_null("sold", "closing_stock"))
        .groupBy("product_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.sum("sold").alias("sold"),
            F.sum("closing_stock").alias("stock"),
            F.bit_or(F.expr("shiftleft(1L, dayofmonth(date))")).alias("days_seen"),
        )
    )
    stock_days = F.bit_count(F.bit_or("days_seen"))
    stock_value = F.col("avg_stock_value")
    return (
        monthly_totals.join(
            products.filter(cost > 0).select("product_id", "category", cost),
            "product_id",
        )
        .groupBy("category", "month_start")
        .agg(
            F.sum(F.col("sold") * cost)
            .cast("decimal(32,2)")
            .alias("cost_of_goods_sold"),
            stock_days.alias("stock_days"),
            ratio(F.sum(F.col("stock") * cost), stock_days).alias("avg_stock_value"),
        )
        .withColumn(
            "turnover",
            F.when(stock_value > 0, ratio("cost_of_goods_sold", stock_value)),
        )
    )
