"""Effective promotion lookups and promotion performance metrics.

A promotion applies to one product in all stores from its start date to its end date, inclusive. When
promotions overlap, the highest ID takes precedence. Interval lookups are equi-joins on product and
date, which limits skew from products with many promotions or sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.execution import broadcast_if_small, materialize, force_sort_merge_join
from stockloom.functions.aggregates import sum_money
from stockloom.functions.arithmetic import (
    from_cents,
    null_to_zero,
    ratio,
    rounded_ratio,
    to_cents,
)
from stockloom.functions.dates import explode_date_range
from stockloom.functions.keys import all_not_null
from stockloom.operators.intervals import expand_to_observed_dates
from stockloom.operators.ordering import top_n
from stockloom.sources.schemas import FRACTION, TOTAL

_PRODUCT_DAY = ["product_id", "date"]


def filter_valid_promotions(promotions: DataFrame) -> DataFrame:
    """Keep promotions that have a ``product_id`` and cover at least one day."""
    return promotions.filter(
        all_not_null("product_id") & (F.col("start_date") <= F.col("end_date"))
    )


def promotion_days(promotions: DataFrame) -> DataFrame:
    """Return the effective promotion, its discount and the active promotion count per promoted product and day."""
    return _select_effective_promotions(
        filter_valid_promotions(promotions).withColumn(
            "date", explode_date_range("start_date", "end_date")
        )
    )


def attach_promotions(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the effective ``promotion_id`` and ``discount_pct`` for each row's product and date, or null and 0.

    The join never fans out. Each promotion is expanded only to the dates on which its product appears
    in ``df``, so open-ended promotions add no extra cost.
    """
    daily_promotions = _select_effective_promotions(
        expand_to_observed_dates(
            promotions, "start_date", "end_date", df, ["product_id"]
        )
    )
    enriched = df.join(
        broadcast_if_small(materialize(daily_promotions)), _PRODUCT_DAY, "left"
    )
    return enriched.select(
        *df.columns,
        "promotion_id",
        null_to_zero("discount_pct").cast(FRACTION).alias("discount_pct"),
    )


def overlapping_promotions(promotions: DataFrame) -> DataFrame:
    """Find all pairs of overlapping promotions for the same product, with the date range of each overlap.

    Two promotions overlap if and only if one starts on a day that the other covers. Each promotion is
    expanded only to its product's start dates within its range, then joined to those starting on each date.
    """
    promotions = filter_valid_promotions(promotions)
    promotion_starts = promotions.select(
        "product_id",
        F.col("start_date").alias("date"),
        F.col("promotion_id").alias("joiner_id"),
        F.col("end_date").alias("joiner_end"),
    )
    active_promotions = expand_to_observed_dates(
        promotions, "start_date", "end_date", promotion_starts, ["product_id"]
    )
    is_later_promotion = (F.col("date") > F.col("start_date")) | (
        F.col("joiner_id") > F.col("promotion_id")
    )
    overlap_end = F.least("end_date", "joiner_end")
    return (
        active_promotions.join(force_sort_merge_join(promotion_starts), _PRODUCT_DAY)
        .filter(is_later_promotion)
        .select(
            F.least("promotion_id", "joiner_id").alias("overridden_id"),
            F.greatest("promotion_id", "joiner_id").alias("winning_id"),
            "product_id",
            F.col("date").alias("overlap_start"),
            overlap_end.alias("overlap_end"),
            (F.datediff(overlap_end, "date") + 1).alias("overlap_days"),
        )
    )


def promotion_roi(
    promotions: DataFrame, sales: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top promotions by ROI on marketing cost. Null ROI ranks first.

    All profit from a promoted sale is attributed to the promotion; ``incremental_profit`` estimates the uplift.
    """
    cost = F.col("marketing_cost")
    profit = F.col("profit")
    with_roi = promotions.join(
        _aggregate_sales_by_promotion(sales), "promotion_id"
    ).select(
        "promotion_id",
        "product_id",
        cost,
        profit.alias("promo_period_profit"),
        rounded_ratio(profit - cost, cost, 24, 3).alias("roi"),
    )
    return top_n(with_roi, [F.desc_nulls_first("roi"), "promotion_id"], limit)


def promotion_scorecard(promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """Return attributed sales totals and ROI for every promotion, including those without sales."""
    cost = F.col("marketing_cost")
    return promotions.join(
        _aggregate_sales_by_promotion(sales, cost_of_goods="cost"),
        "promotion_id",
        "left",
    ).select(
        *(
            "promotion_id",
            "product_id",
            "start_date",
            "end_date",
            "discount_pct",
            "campaign_type",
            "channel",
            cost,
        ),
        *(null_to_zero(name).alias(name) for name in ("sale_rows", "units")),
        *(
            null_to_zero(name).cast(TOTAL).alias(name)
            for name in ("revenue", "cost_of_goods", "profit")
        ),
        rounded_ratio(null_to_zero("profit") - cost, cost, 24, 3).alias("roi"),
    )


def promotion_summary(
    promotions: DataFrame,
    sales: DataFrame,
    group_by: Sequence[str] = ("discount_pct", "campaign_type", "channel"),
) -> DataFrame:
    """Aggregate sales, marketing cost and ROI per group. Each promotion's cost counts once, even without sales."""
    return (
        promotions.join(_aggregate_sales_by_promotion(sales), "promotion_id", "left")
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("promotions"),
            F.count("sale_rows").alias("promotions_with_sales"),
            null_to_zero(F.sum("units")).alias("units"),
            *(
                sum_money(name).alias(name)
                for name in ("revenue", "profit", "marketing_cost")
            ),
        )
        .withColumn(
            "roi", ratio(F.col("profit") - F.col("marketing_cost"), "marketing_cost")
        )
    )


def incremental_profit(
    promotions: DataFrame, sales: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Estimate each promotion's profit net of marketing cost and the product's baseline profit for its duration.

    The baseline is the mean daily profit on unpromoted days in the ``lookback_days`` before the start.
    Metrics are differences of cumulative totals at three boundary dates, so the work per promotion
    doesn't depend on its length or on how many others it overlaps.
    """
    boundary_dates = {
        "lookback": F.date_sub("start_date", lookback_days),
        "start": F.col("start_date"),
        "finish": F.date_add("end_date", 1),
    }
    id_cols = ["promotion_id", "product_id", "start_date", "end_date", "marketing_cost"]
    boundaries = (
        filter_valid_promotions(promotions)
        .withColumns(boundary_dates)
        .unpivot(id_cols, list(boundary_dates), "milestone", "date")
    )

    def sum_between(cumulative_col: str, start: str, end: str) -> Column:
        end_total, start_total = (
            F.max(F.when(F.col("milestone") == name, F.col(cumulative_col)))
            for name in (end, start)
        )
        return end_total - start_total

    metrics = (
        boundaries.join(
            force_sort_merge_join(_cumulative_totals_before(boundaries, sales)),
            _PRODUCT_DAY,
        )
        .groupBy(*id_cols)
        .agg(
            (F.datediff("end_date", "start_date") + 1).alias("promo_days"),
            from_cents(sum_between("all_profit", "start", "finish")).alias(
                "period_profit"
            ),
            sum_between("quiet_days", "lookback", "start")
            .cast("int")
            .alias("baseline_days"),
            from_cents(sum_between("quiet_profit", "lookback", "start")).alias(
                "baseline_profit"
            ),
        )
    )
    scaled_net_profit = (F.col("period_profit") - F.col("marketing_cost")) * F.col(
        "baseline_days"
    )
    uplift = ratio(
        scaled_net_profit - F.col("baseline_profit") * F.col("promo_days"),
        "baseline_days",
    )
    return metrics.withColumn("incremental_profit", uplift).drop(
        "start_date", "end_date", "marketing_cost"
    )


def _select_effective_promotions(daily_promotions: DataFrame) -> DataFrame:
    return daily_promotions.groupBy(*_PRODUCT_DAY).agg(
        F.max("promotion_id").alias("promotion_id"),
        null_to_zero(F.max_by("discount_pct", "promotion_id"))
        .cast(FRACTION)
        .alias("discount_pct"),
        F.count("*").alias("active_promotions"),
    )


def _cumulative_totals_before(boundaries: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum total and unpromoted ("quiet") profit in cents, and unpromoted days, per product before each boundary."""
    active_delta = (
        F.when(F.col("milestone") == "start", 1)
        .when(F.col("milestone") == "finish", -1)
        .otherwise(0)
    )
    events = (
        sales.filter(all_not_null(*_PRODUCT_DAY))
        .select(*_PRODUCT_DAY, to_cents("profit").alias("profit"))
        .unionByName(
            boundaries.select(*_PRODUCT_DAY, active_delta.alias("opened")),
            allowMissingColumns=True,
        )
        .groupBy(*_PRODUCT_DAY)
        .agg(F.sum("profit").alias("profit"), F.sum("opened").alias("opened"))
    )
    date_window = Window.partitionBy("product_id").orderBy("date")
    is_unpromoted = (
        null_to_zero(
            F.sum("opened").over(date_window.rowsBetween(Window.unboundedPreceding, 0))
        )
        == 0
    )
    intervals = events.withColumns(
        {
            "all_profit": F.col("profit"),
            "quiet_profit": F.when(is_unpromoted, F.col("profit")),
            "quiet_days": F.when(
                is_unpromoted, F.datediff(F.lead("date").over(date_window), "date")
            ),
        }
    )
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: null_to_zero(F.sum(name).over(preceding_window))
        for name in ("all_profit", "quiet_profit", "quiet_days")
    }
    return (
        intervals.withColumns(totals)
        .filter(all_not_null("opened"))
        .select(*_PRODUCT_DAY, *totals)
    )


def _aggregate_sales_by_promotion(sales: DataFrame, **extra_sums: str) -> DataFrame:
    return sales.groupBy("promotion_id").agg(
        F.count("*").alias("sale_rows"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        *(F.sum(column).alias(name) for name, column in extra_sums.items()),
    )
