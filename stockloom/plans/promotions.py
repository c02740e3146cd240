"""Jobs for the promotion calendar and promotion performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators import promotions
from stockloom.plans.data import RetailData


def promotion_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily price calendar, with the effective promotion for each promoted product and day."""
    return promotions.promotion_days(RetailData(spark, data_dir).promotions)


def attach_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stock movement with the promotion and discount in effect on its date."""
    data = RetailData(spark, data_dir)
    return promotions.attach_promotions(
        data.movements.drop("received"), data.promotions
    )


def overlapping_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions for the same product with overlapping dates, where one overrides the other."""
    return promotions.overlapping_promotions(RetailData(spark, data_dir).promotions)


def promotion_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discount, units, revenue, profit, marketing cost and ROI for each promotion."""
    data = RetailData(spark, data_dir)
    return promotions.promotion_scorecard(data.promotions, data.sales)


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, marketing cost and ROI by discount depth, campaign type and channel."""
    data = RetailData(spark, data_dir)
    return promotions.promotion_summary(data.promotions, data.sales)


def promotion_incremental_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promotion's incremental profit over the product's baseline, net of promotion cost."""
    data = RetailData(spark, data_dir)
    return promotions.incremental_profit(data.promotions, data.sales)
