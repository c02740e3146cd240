"""Revenue and profit reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.execution import broadcast_if_small, materialize
from stockloom.functions.aggregates import sum_money
from stockloom.functions.arithmetic import (
    from_cents,
    null_to_zero,
    ratio,
    rounded_ratio,
    to_cents,
)
from stockloom.functions.dates import before_after_conditions
from stockloom.functions.keys import all_not_null
from stockloom.operators.ordering import (
    rank_summary,
    running_totals,
    top_per_group,
    top_n,
)
from stockloom.sources.schemas import PAIR, TOTAL

# Default start date of the second period in growth comparisons.
GROWTH_SPLIT_DATE = "2024-07-01"


def low_margin_products(sales: DataFrame, limit: int = 15) -> DataFrame:
    """Return the lowest-margin products among those with above-average revenue."""
    totals = materialize(
        sales.groupBy("product_id").agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
        )
    )
    revenue = F.col("total_revenue")
    above_average = (
        revenue * totals.agg(F.count(revenue)).scalar()
        > totals.agg(F.sum(revenue)).scalar()
    )
    margins = totals.filter(above_average).withColumn(
        "margin_pct", rounded_ratio("total_profit", revenue, 24, 4)
    )
    return top_n(
        margins, [F.asc_nulls_last("margin_pct"), F.asc_nulls_last("product_id")], limit
    )


def category_growth(
    sales: DataFrame,
    products: DataFrame,
    split_date: Column | str = GROWTH_SPLIT_DATE,
    period_days: int | None = None,
) -> DataFrame:
    """Compare each category's revenue before ``split_date`` and from that date on, ranked by descending growth.

    By default the two periods cover all history and may differ in length. Set ``period_days``
    to compare periods of equal length.
    """
    periods = dict(
        zip(
            ("h1_revenue", "h2_revenue"),
            before_after_conditions(split_date, period_days),
        )
    )
    growth = rounded_ratio(
        F.col("h2_revenue") - F.col("h1_revenue"), "h1_revenue", 24, 4
    )
    categories = (
        sales.withColumns(
            {
                name: F.when(in_period, F.col("revenue"))
                for name, in_period in periods.items()
            }
        )
        .groupBy("product_id")
        .agg(*(F.sum(name).alias(name) for name in periods))
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(*(sum_money(name).alias(name) for name in periods))
        .withColumn("growth_pct", growth)
    )
    return rank_summary(
        categories, [F.desc_nulls_first("growth_pct"), F.asc_nulls_last("category")]
    )


def sales_aggregates() -> list[Column]:
    """Return the ``sale_rows``, ``units``, ``revenue`` and ``profit`` aggregate expressions for clean sales."""
    return [
        F.count("*").alias("sale_rows"),
        null_to_zero(F.sum("quantity")).alias("units"),
        sum_money("revenue").alias("revenue"),
        sum_money("profit").alias("profit"),
    ]


def sales_summary(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize units, revenue, profit and margin overall and by product, store, category and month.

    Grouping sets aggregate sales by product, store and month in one pass. Categories are rolled up from
    products and the grand total from months, which avoids joining the catalog to unaggregated sales.
    """
    count_cols = ("sale_rows", "units")
    amount_cols = ("revenue", "profit")
    totals = (
        sales.withColumns(
            {
                "month": F.trunc("date", "month"),
                **{name: to_cents(name) for name in amount_cols},
            }
        )
        .groupingSets(
            [["product_id"], ["store_id"], ["month"]], "product_id", "store_id", "month"
        )
        .agg(
            (F.grouping("product_id") == 0).alias("by_product"),
            (F.grouping("store_id") == 0).alias("by_store"),
            F.count("*").alias("sale_rows"),
            F.sum("quantity").alias("units"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
    )

    def build_group_keys(**groups: Column) -> Column:
        labels = (
            (F.lit(breakdown), value.cast("string"))
            for breakdown, value in groups.items()
        )
        return F.array(
            *(
                F.struct(name.alias("breakdown"), value.alias("group_value"))
                for name, value in labels
            )
        )

    group_keys = (
        F.when(
            F.col("by_product"),
            build_group_keys(product=F.col("product_id"), category=F.col("category")),
        )
        .when(F.col("by_store"), build_group_keys(store=F.col("store_id")))
        .otherwise(
            build_group_keys(month=F.date_format("month", "yyyy-MM"), total=F.lit(None))
        )
    )
    return (
        totals.join(products.select("product_id", "category"), "product_id", "left")
        .select("*", F.inline(group_keys))
        .groupBy("breakdown", "group_value")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(sum_money(from_cents(name)).alias(name) for name in amount_cols),
        )
        .withColumn("margin", ratio("profit", "revenue"))
    )


def top_profit_products(
    sales: DataFrame, stores: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each store's most profitable products with their profit and revenue ranks.

    The revenue rank is the count of the store's products that sort at or above the product by revenue.
    Counting avoids sorting the largest store's entire assortment in a single task.
    """
    totals = materialize(
        sales.filter(all_not_null(*PAIR))
        .groupBy(*PAIR)
        .agg(sum_money("profit").alias("profit"), sum_money("revenue").alias("revenue"))
    )
    top_products = top_per_group(
        totals, ["store_id"], [F.desc("profit"), "product_id"], limit, "profit_rank"
    )
    top_with_region = materialize(
        top_products.join(stores.select("store_id", "region"), "store_id")
    )
    peer_revenues = totals.select(
        "store_id",
        F.col("product_id").alias("rival_id"),
        F.col("revenue").alias("rival_revenue"),
    )
    ranks_at_or_above = (F.col("rival_revenue") > F.col("revenue")) | (
        (F.col("rival_revenue") == F.col("revenue"))
        & (F.col("rival_id") <= F.col("product_id"))
    )
    return (
        peer_revenues.join(broadcast_if_small(top_with_region), "store_id")
        .filter(ranks_at_or_above)
        .groupBy(*PAIR, "region", "profit", "revenue", "profit_rank")
        .agg(F.count("*").cast("int").alias("revenue_rank"))
    )


def profit_pareto(sales: DataFrame) -> DataFrame:
    """Rank all products by descending profit, with cumulative profit and its share of the total."""
    profits = materialize(
        sales.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(sum_money("profit").alias("profit"))
    )
    ranked = running_totals(
        profits,
        [F.desc("profit"), "product_id"],
        {"rank_no": F.lit(1), "cumulative_profit": F.col("profit")},
    )
    return ranked.withColumns(
        {
            "cumulative_profit": F.col("cumulative_profit").cast(TOTAL),
            "cumulative_share": ratio(
                "cumulative_profit", profits.agg(F.sum("profit")).scalar()
            ),
        }
    )
