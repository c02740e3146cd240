"""Approximate aggregations that use mergeable sketches to bound memory usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.execution import broadcast_if_small, materialize
from stockloom.functions.heavy_hitters import summarise_partition
from stockloom.functions.keys import all_not_null
from stockloom.operators.ordering import top_per_group
from stockloom.sources.schemas import PAIR

QUANTILE_PROBABILITIES = (0.25, 0.50, 0.75, 0.95, 0.99)
# Partition summaries are merged into this many hash buckets per month before the final merge.
_MERGE_BUCKETS = 128


def revenue_quantiles(
    sales: DataFrame,
    probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate quantiles of revenue per sale for each store and for the whole chain (null ``store_id``).

    The relative rank error is at most ``1 / accuracy``.
    """
    store_rollup = sales.where(all_not_null("store_id", "revenue")).rollup("store_id")
    quantiles = store_rollup.agg(
        F.count("*").alias("sale_rows"),
        F.percentile_approx("revenue", probabilities, accuracy).alias("estimates"),
    )
    probability = F.get(F.lit(list(probabilities)), "position").cast("decimal(3,2)")
    return quantiles.select(
        "*", F.posexplode("estimates").alias("position", "revenue_quantile")
    ).select(
        "store_id", probability.alias("probability"), "sale_rows", "revenue_quantile"
    )


def assortment_sketches(
    inventory: DataFrame, stores: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count rows with sales and sketch their distinct products and store-product pairs, per region and month.

    The default HyperLogLog precision gives a standard error below 1% in at most 16 KB per sketch.
    """
    monthly_counts = (
        inventory.where(F.col("sold") > 0)
        .groupBy(*PAIR, F.trunc("date", "month").alias("month_start"))
        .agg(F.count("*").alias("selling_rows"))
    )
    return (
        monthly_counts.join(
            broadcast_if_small(stores.select("store_id", "region")), "store_id"
        )
        .groupBy("region", "month_start")
        .agg(
            F.sum("selling_rows").alias("selling_rows"),
            F.hll_sketch_agg(F.xxhash64("product_id"), precision_bits).alias(
                "product_sketch"
            ),
            F.hll_sketch_agg(F.xxhash64(*PAIR), precision_bits).alias("pair_sketch"),
        )
    )


def active_assortment(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products and store-product pairs with sales, over a cube of region and month."""
    breakdown = F.get(
        F.lit(["region_month", "region", "month", "total"]), F.grouping_id().cast("int")
    )
    estimates = sketches.cube("region", "month_start").agg(
        breakdown.alias("breakdown"),
        F.sum("selling_rows").alias("selling_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("product_sketch")).alias(
            "active_products"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("pair_sketch")).alias("active_pairs"),
    )
    return estimates.select(
        "breakdown",
        "region",
        "month_start",
        "selling_rows",
        "active_products",
        "active_pairs",
    )


def monthly_heavy_hitters(sales: DataFrame, num_counters: int = 2000) -> DataFrame:
    """Estimate units sold for up to ``num_counters`` products per month.

    Remaining units are reported under a null ``product_id``. Partition summaries are merged by tree
    aggregation and pruned at every level. An estimate never exceeds the true units, and undercounts by
    at most the month's units divided by ``num_counters + 1``, regardless of the number of partitions.
    """
    summary = sales.where(
        all_not_null("date", "product_id") & (F.col("quantity") > 0)
    ).select(
        F.unix_date(F.trunc("date", "month")).alias("period"),
        F.col("product_id").alias("item"),
        F.col("quantity").cast("long").alias("weight"),
    )

    def summarize(df: DataFrame) -> DataFrame:
        return df.mapInPandas(
            lambda batches: summarise_partition(batches, num_counters),
            df.schema.toNullable(),
        )

    for partition_keys in (
        ["period", F.pmod(F.hash("item"), F.lit(_MERGE_BUCKETS))],
        ["period"],
    ):
        summary = summarize(summary).repartition(*partition_keys)
    return summarize(summary).select(
        F.date_from_unix_date("period").alias("month_start"),
        F.col("item").alias("product_id"),
        F.col("weight").alias("estimated_units"),
    )


def best_sellers(
    sales: DataFrame, limit: int = 10, num_counters: int = 2000
) -> DataFrame:
    """Return each month's top products from ``monthly_heavy_hitters``, with the month's exact total units."""
    if num_counters < limit:
        raise ValueError(f"{num_counters} counters can't hold {limit} best sellers")
    estimates = materialize(monthly_heavy_hitters(sales, num_counters))
    monthly_totals = estimates.groupBy("month_start").agg(
        F.sum("estimated_units").alias("month_units")
    )
    order_by = [F.desc("estimated_units"), "product_id"]
    ranked = top_per_group(
        estimates.where(all_not_null("product_id")),
        ["month_start"],
        order_by,
        limit,
        "rank_no",
    )
    return ranked.join(monthly_totals, "month_start").select(
        "month_start", "rank_no", "product_id", "estimated_units", "month_units"
    )
