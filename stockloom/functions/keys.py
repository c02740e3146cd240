"""Filter and join conditions for nullable keys."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build an equi-join condition that treats null keys as equal."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def null_safe_isin(
    column: str, values: Collection[datetime.date | int | None]
) -> Column:
    """Build an IN predicate over dates or integers that supports pushdown. None in ``values`` matches null.

    It is built as one SQL expression, because ``isin`` makes several calls to the JVM for each value.
    """
    non_null_values = sorted(value for value in values if value is not None)
    literals = [
        f"DATE '{value}'" if isinstance(value, datetime.date) else f"{value:d}"
        for value in non_null_values
    ]
    predicate = (
        F.expr(f"`{column}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )
    return predicate | F.isnull(column) if None in values else predicate
