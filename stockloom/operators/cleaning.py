"""Deduplicate and validate the raw point-of-sale (POS) feed, and report why rows are rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.execution import broadcast_if_small, materialize, force_sort_merge_join
from stockloom.functions.arithmetic import is_true, null_to_zero
from stockloom.operators.ordering import Ordering, number_rows, top_per_group
from stockloom.sieve import KeyBloomFilter
from stockloom.sources import schemas

# Deduplication key for sales. The most selective column comes first, because
# Spark's sort compares a prefix of the first column before comparing full rows.
SALE_KEY = ("transaction_id", "product_id", "store_id", "date")

# A sale's duplicates are salted into buckets of about this size for the join to its first occurrence. The
# bucket count is capped, as more buckets than cluster tasks would not help; past the cap, buckets grow instead.
_DUPLICATES_PER_BUCKET = 2_000
_MAX_BUCKETS = 100_000


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Return the first row for each key. Null keys compare equal, and heavily skewed keys are supported."""
    return top_per_group(df, keys, order_by, 1, "_copy_no").drop("_copy_no")


def is_valid_sale() -> Column:
    """Return whether a sale has a positive price and a non-negative quantity. False if either is null."""
    return is_true((F.col("selling_price") > 0) & (F.col("quantity") >= 0))


def is_promoted() -> Column:
    """Return whether a sale has a non-empty promotion id, without checking that the promotion exists."""
    return is_true(F.col("promotion_id") != "")


def fill_defaults(sales: DataFrame) -> DataFrame:
    """Replace null discounts with 0 and empty promotion ids with null."""
    return sales.withColumns(
        {
            "discount_pct": null_to_zero("discount_pct").cast(schemas.FRACTION),
            "promotion_id": F.when(is_promoted(), F.col("promotion_id")),
        }
    )


def clean_sales(raw_sales: DataFrame, *, screen: bool = False) -> DataFrame:
    """Deduplicate sales, keeping the first occurrence by ``ingest_order``, then drop invalid rows.

    Deduplication runs before validation, so a sale with an invalid first occurrence is dropped even if a
    later duplicate is valid. Amounts, ids and dates are left as received from the POS feed.

    With ``screen``, key hashes are counted first and only duplicate candidates are shuffled. The
    result is the same. This costs two extra scans, which is worthwhile when all columns are read.
    """
    candidates, unique_sales = (
        _split_duplicate_candidates(raw_sales) if screen else (raw_sales, None)
    )
    deduplicated = first_per_key(candidates, SALE_KEY, ["ingest_order"])
    return fill_defaults(
        (deduplicated.unionByName(unique_sales) if screen else deduplicated).filter(
            is_valid_sale()
        )
    )


def cluster_by_product(sales: DataFrame) -> DataFrame:
    """Cluster sales by product before writing. Heavily skewed products are still split across partitions.

    Cleaning spreads a product's rows across all partitions. Once they are co-located, partial aggregation
    by product or product-store pair does most of the work, leaving very little data to shuffle.
    """
    return sales.hint("rebalance", "product_id").sortWithinPartitions(
        "product_id", "store_id", "date"
    )


def rejected_sales(raw_sales: DataFrame) -> DataFrame:
    """Return every raw row that ``clean_sales`` drops, with its ``first_ingest_order`` and a ``reason``.

    Nearly all rows are unique and valid. Counting key hashes narrows down the candidates, and
    only those are compared in full; a hash collision only adds a row to that comparison. The
    counts also determine the number of salt buckets for heavily duplicated sales.
    """
    hashed_sales = raw_sales.withColumn("_hash", F.xxhash64(*SALE_KEY))
    duplicate_hashes = materialize(
        hashed_sales.groupBy("_hash")
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    candidates = materialize(
        hashed_sales.join(broadcast_if_small(duplicate_hashes), "_hash", "left").filter(
            F.col("_rows").isNotNull() | ~is_valid_sale()
        )
    )
    join_key = F.struct(*SALE_KEY).alias("_key")
    payload = F.struct(*schemas.SALES.names)
    num_buckets = F.least(
        F.floor(null_to_zero("_rows") / _DUPLICATES_PER_BUCKET) + 1, F.lit(_MAX_BUCKETS)
    )
    salted_candidates = candidates.select(
        "*", join_key, F.pmod(F.xxhash64("ingest_order"), num_buckets).alias("_share")
    )
    first_occurrences = first_per_key(candidates, SALE_KEY, ["ingest_order"]).select(
        join_key,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_share"),
        F.col("ingest_order").alias("first_ingest_order"),
        payload.alias("_first_content"),
    )
    is_duplicate = F.col("ingest_order") > F.col("first_ingest_order")
    reason = (
        F.when(is_duplicate & (payload == F.col("_first_content")), "duplicate")
        .when(is_duplicate, "conflicting_duplicate")
        .when(F.col("selling_price").isNull(), "missing_price")
        .when(F.col("selling_price") <= 0, "invalid_price")
        .when(F.col("quantity").isNull(), "missing_quantity")
        .when(F.col("quantity") < 0, "negative_quantity")
    )
    joined = salted_candidates.join(
        force_sort_merge_join(first_occurrences), ["_key", "_share"]
    )
    return joined.select(
        *raw_sales.columns, "first_ingest_order", reason.alias("reason")
    ).dropna(subset="reason")


def as_sales_fact(sales: DataFrame) -> DataFrame:
    """Conform sales to the fact table schema, renumbering ``transaction_id`` from 1 by ``ingest_order``."""
    fact_columns = [
        F.col(field.name).cast(field.dataType)
        for field in schemas.SALES
        if field.name != "transaction_id"
    ]
    staged = fill_defaults(sales.select("ingest_order", *fact_columns))
    return number_rows(staged, ["ingest_order"], "transaction_id").select(
        *schemas.SALES.names
    )


def _split_duplicate_candidates(raw_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales into duplicate candidates and rows that are guaranteed to be unique."""
    hashed_sales = raw_sales.withColumn("_hash", F.xxhash64(*SALE_KEY))
    duplicate_hashes = materialize(
        hashed_sales.groupBy("_hash").count().filter(F.col("count") > 1)
    )
    candidates, unique_sales = KeyBloomFilter(duplicate_hashes, ["_hash"]).split(
        hashed_sales
    )
    return candidates.drop("_hash"), unique_sales.drop("_hash")
