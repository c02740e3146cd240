"""Arithmetic helpers for safe division and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockloom.sources.schemas import TOTAL

# Wide enough for any count or monetary total, with headroom to shift it by the requested scale.
_OPERAND_TYPE = DecimalType(29, 2)
_MAX_SCALE = 5


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double; null if either operand is null or the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, precision: int, scale: int
) -> Column:
    """Divide counts or monetary amounts exactly, rounding half away from zero. Handles nulls like ``ratio``.

    Spark's decimal division already rounds, and rounding its result again can turn 0.123449 into
    0.1235. Truncating the quotient after one extra digit avoids this double rounding.
    """
    if scale > _MAX_SCALE:
        raise ValueError(
            f"At most {_MAX_SCALE} places can be kept exactly, not {scale}"
        )
    scale_factor = 10 ** (scale + 1)
    dividend = as_column(numerator).cast(_OPERAND_TYPE) * scale_factor
    divisor = as_column(denominator).cast(_OPERAND_TYPE)
    truncated = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return F.round(truncated / scale_factor, scale).cast(DecimalType(precision, scale))


def to_cents(amount: Column | str) -> Column:
    """Convert a monetary amount to integer cents, which Spark sums several times faster than a wide decimal.

    Supports totals of up to 9e16 currency units.
    """
    return (as_column(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a decimal monetary total."""
    return (as_column(cents).cast(TOTAL) / 100).cast(TOTAL)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0))


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
