"""Date interval expansion for expressing range joins as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.execution import force_sort_merge_join
from stockloom.functions.arithmetic import as_column


def expand_to_observed_dates(
    intervals: DataFrame,
    start: Column | str,
    end: Column | str,
    observations: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Explode each interval into one row per ``date`` in ``[start, end]`` that ``observations`` has for its keys.

    An open-ended interval therefore costs no more than one that spans the data. The distinct dates
    of each key are collected into one array, whose size is bounded by the number of calendar days.
    """
    dates_by_key = observations.groupBy(*keys).agg(
        F.collect_set("date").alias("_dates")
    )
    dates_in_range = F.filter(
        "_dates", lambda date: date.between(as_column(start), as_column(end))
    )
    return (
        intervals.join(force_sort_merge_join(dates_by_key), list(keys))
        .withColumn("date", F.explode(dates_in_range))
        .drop("_dates")
    )
