"""Ranks, row numbers and running totals that avoid shuffling a large table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.execution import materialize
from stockloom.functions.arithmetic import null_to_zero

Ordering = Sequence[Column | str]

# monotonically_increasing_id() stores the row position in this many low bits, and the partition ID above them.
_POSITION_BITS = 33


def rank_summary(summary: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort a summary and number its rows from 1 as ``rank_no``.

    This runs in a single task and is meant for results with one row per store, supplier or category.
    Use ``number_rows`` for anything that grows with catalog size or transaction volume.
    """
    return summary.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, order_by: Ordering, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank_no``. Each task emits only its local top rows."""
    return rank_summary(df.orderBy(*order_by).limit(limit), order_by)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in ``output_col``. Null keys compare equal.

    Spark pushes the row number limit down before the shuffle, so even a heavily skewed group
    shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def number_rows(df: DataFrame, order_by: Ordering, output_col: str) -> DataFrame:
    """Add consecutive bigint row numbers, starting from 1, as ``output_col``.

    Rows are range-partitioned and sorted, and each row's position is offset by the size of all earlier
    partitions. The partitions are materialized first, so executor loss can't change their boundaries
    between counting and numbering. ``order_by`` must have no ties for the result to be deterministic.
    """
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    ).withColumn("_slice", F.shiftright("_place", _POSITION_BITS))
    partition_stats = indexed.groupBy("_slice").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    preceding_count = F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = F.broadcast(
        partition_stats.select(
            "_slice", (preceding_count - F.col("_first") + 1).alias("_shift")
        )
    )
    numbered = indexed.join(offsets, "_slice").withColumn(
        output_col, F.col("_place") + F.col("_shift")
    )
    return numbered.drop("_slice", "_place", "_shift")


def running_totals(
    df: DataFrame,
    order_by: Ordering,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression in ``measures``.

    A plain window would process a whole group in one task. Range partitioning instead splits large
    groups across similarly sized partitions, each offset by the totals of the preceding ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumn("_piece", F.struct("_slice", *within))
    subtotals = partitioned.groupBy("_piece").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in within)).orderBy(
        "_piece._slice"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.select(
        "_piece",
        F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in measures)
        ).alias("_carried"),
        F.row_number().over(group_window).alias("_piece_no"),
    )
    # Only a partition's first group can continue from an earlier one, so at most one row per partition is broadcast.
    boundary_offsets = F.broadcast(offsets.filter(F.col("_piece_no") > 1))
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: null_to_zero(F.sum(value).over(running_window))
        + null_to_zero(f"_carried.{name}")
        for name, value in measures.items()
    }
    return (
        partitioned.join(boundary_offsets, "_piece", "left")
        .withColumns(sums)
        .drop("_piece", "_slice", "_carried", "_piece_no")
    )
