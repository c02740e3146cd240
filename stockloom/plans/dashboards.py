"""Jobs that compute sales dashboard metrics, either exactly or as bounded-memory approximations."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.operators import sales_reports, scorecard, sketches
from stockloom.operators.cleaning import is_valid_sale
from stockloom.plans.data import RetailData
from stockloom.sources.folders import resolve_output_folder
from stockloom.sources.tables import write_table


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of chain-wide KPIs: revenue, profit, stock on hand, stockouts and on-time delivery rate."""
    data = RetailData(spark, data_dir)
    return scorecard.chain_scorecard(
        data.sales, data.inventory, data.products, data.deliveries
    )


def like_for_like_growth(
    spark: SparkSession, data_dir: str, *, weeks: int = 52
) -> DataFrame:
    """Compare each category's revenue in the latest ``weeks`` of sales with the preceding period.

    With insufficient history, both periods shrink to the same number of whole weeks, so they contain equally
    many weekends. The result includes the period bounds, and is empty with less than two weeks of sales.
    """
    data = RetailData(spark, data_dir)
    start, end = _get_sales_date_range(data, 2 * 7 * weeks)
    period_days = ((end - start).days + 1) // 14 * 7 if end else 0
    prior_start, recent_start = (
        end and end - datetime.timedelta(periods * period_days - 1)
        for periods in (2, 1)
    )
    growth = sales_reports.category_growth(
        data.sales_between(prior_start, end), data.products, F.lit(recent_start)
    )
    bounds = {
        "prior_start": prior_start,
        "recent_start": recent_start,
        "recent_end": end,
    }
    return growth.withColumnsRenamed(
        {"h1_revenue": "prior_revenue", "h2_revenue": "recent_revenue"}
    ).withColumns({name: F.lit(bound).cast("date") for name, bound in bounds.items()})


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize units, revenue, profit and margin overall and by product, store, category and month."""
    data = RetailData(spark, data_dir)
    return sales_reports.sales_summary(data.sales, data.products)


def top_profit_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's five most profitable products, with their revenue rank."""
    data = RetailData(spark, data_dir)
    return sales_reports.top_profit_products(data.sales, data.stores)


def product_profit_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by profit for a Pareto analysis of profit concentration."""
    return sales_reports.profit_pareto(RetailData(spark, data_dir).sales)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper quantiles of revenue per sale, for each store and the whole chain."""
    return sketches.revenue_quantiles(RetailData(spark, data_dir).sales)


def approx_active_assortment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per region and month, and use them to estimate the number of distinct products with sales."""
    data = RetailData(spark, data_dir)
    sketches_df = sketches.assortment_sketches(data.inventory, data.stores)
    return sketches.active_assortment(
        write_table(
            sketches_df,
            f"{resolve_output_folder(spark, output_dir)}/assortment_sketches",
        )
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's ten best sellers without tracking a total for every product."""
    return sketches.best_sellers(RetailData(spark, data_dir).sales)


def _get_sales_date_range(
    data: RetailData, days: int
) -> tuple[datetime.date | None, datetime.date | None]:
    """Return the first and last dates with a valid raw sale within the latest ``days`` of sales.

    Sales dated after the latest inventory date are treated as outliers and ignored.
    """
    date = F.col("date")
    (max_inventory_date,) = data.inventory.agg(F.max(date)).first()
    valid_sales = data.raw_sales.filter(
        is_valid_sale() & (date <= (max_inventory_date or datetime.date.max))
    )
    (end,) = valid_sales.agg(F.max(date)).first()
    (start,) = (
        valid_sales.filter(date > F.date_sub(F.lit(end), days)).agg(F.min(date)).first()
    )
    return start, end
