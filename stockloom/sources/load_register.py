"""Track incremental loads of the point-of-sale feed by content fingerprint."""

from __future__ import annotations

import datetime
import itertools
import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.aggregates import fingerprint
from stockloom.sources.folders import read_marker, write_marker


class HistoryChangedError(ValueError):
    """Raised when rows have been updated, deleted or inserted within a previously registered load."""


class Load(NamedTuple):
    """A load's inclusive ``load_date`` and ``ingest_order`` bounds, and its content fingerprint."""

    first_day: str
    last_day: str
    first_order: int
    last_order: int
    content: str

    def rows_of(self, raw_sales: DataFrame) -> DataFrame:
        """Return this load's rows, using filters that support predicate pushdown."""
        date_bounds = map(datetime.date.fromisoformat, (self.first_day, self.last_day))
        in_ingest_range = F.col("ingest_order").between(
            self.first_order, self.last_order
        )
        return raw_sales.filter(
            F.col("load_date").between(*date_bounds) & in_ingest_range
        )


def register_loads(raw_sales: DataFrame, period: str, folder: str) -> list[Load]:
    """Register a load in ``folder`` for each ``period`` with new rows. Return existing loads followed by new ones.

    A single scan verifies the fingerprints of existing loads and finds unregistered rows.
    Loads are registered before they are merged, so an interrupted run resumes with exactly the same batches.
    """
    spark = raw_sales.sparkSession
    markers = itertools.takewhile(
        bool,
        (read_marker(spark, f"{folder}/{load_id}") for load_id in itertools.count()),
    )
    loads = [Load(**json.loads(marker)) for marker in markers]
    registered_loads = F.from_json(
        F.lit(json.dumps([load._asdict() for load in loads])),
        "array<struct<first_day: date, last_day: date, first_order: long, last_order: long, content: string>>",
    )
    load_date = F.col("load_date")
    ingest_order = F.col("ingest_order")

    def contains_row(load: Column) -> Column:
        return load_date.between(load.first_day, load.last_day) & ingest_order.between(
            load.first_order, load.last_order
        )

    groups = (
        raw_sales.withColumn(
            "noted", F.get(F.filter(registered_loads, contains_row), 0).content
        )
        .groupBy("noted", F.when(F.col("noted").isNull(), F.trunc(load_date, period)))
        .agg(
            *(
                F.min(load_date).cast("string"),
                F.max(load_date).cast("string"),
                F.min(ingest_order),
                F.max(ingest_order),
            ),
            fingerprint(*raw_sales.columns),
        )
        .collect()
    )
    verified_fingerprints = {
        group.noted for group in groups if group.noted == group[-1]
    }
    for load in loads:
        if load.content not in verified_fingerprints:
            raise HistoryChangedError(
                f"The sales that arrived from {load.first_day} to {load.last_day} differ from those noted in "
                f"{folder}. Merge into a new output folder."
            )
    for load in sorted(Load(*group[2:]) for group in groups if group.noted is None):
        write_marker(spark, f"{folder}/{len(loads)}", json.dumps(load._asdict()))
        loads.append(load)
    return loads
