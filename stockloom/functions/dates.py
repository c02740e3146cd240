"""Business calendar and date range expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import as_column

# Holidays that fall on the same (month, day) every year.
HOLIDAYS = ((1, 26), (8, 15), (10, 2), (10, 24), (11, 1), (12, 25))

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def is_holiday(
    date: Column | str, holidays: Iterable[tuple[int, int]] = HOLIDAYS
) -> Column:
    """Return whether the date is one of the annual holidays."""
    return (F.month(date) * 100 + F.dayofmonth(date)).isin(
        [month * 100 + day for month, day in holidays]
    )


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= DAY_NAMES.index("Saturday")


def day_name(date: Column | str) -> Column:
    """Return the English weekday name, regardless of the session's locale and time zone."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date))


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive; none if the range is empty or a bound is null."""
    start, end = as_column(start), as_column(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def earliest_date(df: DataFrame, column: str = "date") -> Column:
    """Return the minimum date in ``df`` as a scalar subquery."""
    return df.agg(F.min(column)).scalar()


def latest_date(df: DataFrame, column: str = "date") -> Column:
    """Return the maximum date in ``df`` as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def before_after_conditions(
    cutoff: Column | str, period_days: int | None = None
) -> tuple[Column, Column]:
    """Return predicates for ``date < cutoff`` and ``date >= cutoff``, each limited to ``period_days`` if given."""
    date = F.col("date")
    cutoff = F.lit(cutoff).cast("date")
    before, after = date < cutoff, date >= cutoff
    if period_days is None:
        return before, after
    return before & (date >= F.date_sub(cutoff, period_days)), after & (
        date < F.date_add(cutoff, period_days)
    )
