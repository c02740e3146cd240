"""Exact aggregates whose results don't depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import (
    as_column,
    is_true,
    null_to_zero,
    ratio,
    rounded_ratio,
)
from stockloom.sources.schemas import TOTAL

_INTEGRAL_DECIMAL = "decimal(19,0)"


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(amount)).cast(TOTAL)


def fraction_of_rows(condition: Column | str) -> Column:
    """Return the fraction of all rows where ``condition`` is true, rounded to 4 decimal places."""
    return rounded_ratio(F.count_if(is_true(condition)), F.count("*"), 5, 4)


def rounded_mean(column: Column | str) -> Column:
    """Return the mean of an integer column, ignoring nulls, rounded to 1 decimal place."""
    return rounded_ratio(F.sum(column), F.count(column), 12, 1)


def sum_of_squares(column: Column | str) -> Column:
    """Return the exact sum of squares of an integer column."""
    decimal_value = as_column(column).cast(_INTEGRAL_DECIMAL)
    return F.sum(decimal_value * decimal_value)


def stddev_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation of integers from exact sums; null for fewer than two values."""
    count = count.cast(_INTEGRAL_DECIMAL)
    total = total.cast(_INTEGRAL_DECIMAL)
    return F.sqrt(ratio(count * sum_squares - total * total, count * (count - 1)))


def sample_stddev(column: Column | str) -> Column:
    """Compute a deterministic sample standard deviation of an integer column.

    The built-in merges floating-point moments, so its last digits vary between runs and a constant
    series can come out just above 0. That is enough to flip a comparison with a reorder point.
    """
    return stddev_from_sums(F.count(column), F.sum(column), sum_of_squares(column))


def fingerprint(*columns: Column | str) -> Column:
    """Return a checksum of ``columns`` over all rows, independent of row order."""
    null_flags = [as_column(column).isNull() for column in columns]
    hash_sum = F.sum(F.xxhash64(*columns, *null_flags).cast("decimal(28,0)"))
    return F.md5(F.concat_ws("/", F.count("*").cast("string"), hash_sum.cast("string")))
