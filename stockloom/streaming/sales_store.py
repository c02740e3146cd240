"""Incrementally maintained tables of clean sales and their daily aggregates."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.execution import broadcast_if_small
from stockloom.functions.keys import null_safe_isin, null_safe_join_condition
from stockloom.operators.cleaning import (
    SALE_KEY,
    fill_defaults,
    first_per_key,
    is_valid_sale,
)
from stockloom.sources import schemas
from stockloom.sources.batch_log import BatchLog
from stockloom.sources.change_log import ChangeLog
from stockloom.sources.folders import exists, write_marker
from stockloom.sources.tables import empty_table, read_if_exists

Dates = Collection[datetime.date | None]

_PARTITION_COLUMNS = {
    "verdict": schemas.TEXT,
    "month_start": schemas.DATE,
    "batch_no": schemas.LONG,
}
_DEDUPLICATED_SCHEMA = schemas.schema_of(*schemas.RAW_SALES, **_PARTITION_COLUMNS)
_ROW_KEY = (*SALE_KEY, "ingest_order")
_SUPERSEDED_SCHEMA = schemas.schema_of(*(schemas.RAW_SALES[name] for name in _ROW_KEY))


class SalesStore:
    """An append-only table of deduplicated sales that keeps the earliest record per sale key across batches.

    Valid records are stored under ``first_copies/verdict=clean``. Invalid ones are also retained, because
    their later duplicates must be dropped too. Stored files are never rewritten: if a batch contains an
    earlier record for a stored sale, the stored row gets a tombstone in ``superseded`` and is filtered on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.superseded = BatchLog(spark, f"{path}/superseded", _SUPERSEDED_SCHEMA)

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Return clean sales, optionally filtered to ``dates``. A None entry matches sales with a null date."""
        valid = self._first_copies(dates).filter(F.col("verdict") == "clean")
        return valid.join(self.superseded.read(), "ingest_order", "left_anti").select(
            *schemas.RAW_SALES.names
        )

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the clean sales added by the given batch."""
        is_added = (F.col("verdict") == "clean") & (F.col("batch_no") == batch_id)
        return (
            self._first_copies(None).filter(is_added).select(*schemas.RAW_SALES.names)
        )

    def merge(self, batch_id: int, raw_sales: DataFrame) -> None:
        """Deduplicate and append a batch of raw sales, unless it was already applied.

        Only stored keys for the batch's dates are read, and only those matching the batch enter deduplication.
        """
        marker = f"{self._path}/_applied/{batch_id}"
        batch_col = F.col("batch_no")
        if exists(self._spark, marker):
            return
        daily_stats = (
            raw_sales.groupBy("date").agg(F.min("ingest_order"), F.count("*")).collect()
        )
        if not daily_stats:
            return
        dates, min_ingest_orders, row_counts = zip(*daily_stats)
        existing = (
            self._first_copies(dates)
            .filter(batch_col != batch_id)
            .select(*_ROW_KEY, batch_col)
        )
        batch_keys = broadcast_if_small(raw_sales.select(*SALE_KEY), sum(row_counts))
        matched = existing.join(
            batch_keys,
            null_safe_join_condition(existing, batch_keys, SALE_KEY),
            "left_semi",
        )
        incoming = raw_sales.withColumn("batch_no", F.lit(batch_id).cast("long"))
        combined = incoming.unionByName(matched, allowMissingColumns=True)
        self._append(
            first_per_key(
                combined, SALE_KEY, ["ingest_order", batch_col == batch_id]
            ).filter(batch_col == batch_id)
        )
        # If the feed arrives in ingest_order, no stored row is later than this batch, so none can be superseded.
        candidates = existing.filter(F.col("ingest_order") > min(min_ingest_orders))
        if not candidates.isEmpty():
            appended = self._first_copies(dates).filter(batch_col == batch_id)
            is_superseded = [
                *null_safe_join_condition(candidates, appended, SALE_KEY),
                appended.ingest_order < candidates.ingest_order,
            ]
            self.superseded.append(
                batch_id, candidates.join(appended, is_superseded, "left_semi")
            )
        write_marker(self._spark, marker)

    def _first_copies(self, dates: Dates | None) -> DataFrame:
        df = read_if_exists(
            self._spark, f"{self._path}/first_copies", _DEDUPLICATED_SCHEMA
        )
        if dates is None:
            return df
        months = {date and date.replace(day=1) for date in dates}
        return df.filter(
            null_safe_isin("month_start", months) & null_safe_isin("date", dates)
        )

    def _append(self, deduplicated: DataFrame) -> None:
        """Write a batch's partitions, overwriting any partial output from an interrupted attempt."""
        validation_status = F.when(is_valid_sale(), "clean").otherwise("invalid")
        (
            fill_defaults(deduplicated)
            .withColumns(
                {"verdict": validation_status, "month_start": F.trunc("date", "month")}
            )
            .hint("rebalance", "verdict", "month_start")
            .sortWithinPartitions(*_PARTITION_COLUMNS, "date")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                f"{self._path}/first_copies",
                mode="overwrite",
                partitionBy=list(_PARTITION_COLUMNS),
            )
        )


class DailySalesTotals:
    """A ``SalesStore`` with stored aggregates per date and ``group_by``, over sales matching the ``counted`` filter.

    ``sums`` are aggregates that are additive across batches and must include the ``sale_rows`` count.
    ``maxima`` maps output names to the columns to aggregate with ``max``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_by: str,
        sums: Sequence[Column],
        maxima: Mapping[str, str] | None = None,
        counted: Column | str = "true",
    ):
        self.sales = SalesStore(spark, f"{path}/sales")
        self._keys = ["date", group_by]
        self._maxima = maxima or {}
        self._counted = counted
        self._aggregates = [
            *sums,
            *(F.max(column).alias(name) for name, column in self._maxima.items()),
        ]
        schema = self._total(empty_table(spark, schemas.RAW_SALES)).schema
        self._table = ChangeLog(spark, f"{path}/totals", schema, self._keys)

    def read(self) -> DataFrame:
        """Return the totals for each date and group with at least one clean sale."""
        return self._table.read().filter(F.col("sale_rows") > 0)

    def merge(self, batch_id: int, raw_sales: DataFrame) -> None:
        """Merge a batch into the sales table and add its new sales to the totals, however late they arrive."""
        if self._table.is_applied(batch_id):
            return
        self.sales.merge(batch_id, raw_sales)
        batch_totals = self._total(self.sales.added_by(batch_id))
        metric_columns = batch_totals.drop(*self._keys).columns
        totals = (
            batch_totals.unionByName(self._table.rows_for(batch_totals))
            .groupBy(*self._keys)
            .agg(
                *(
                    (F.max if name in self._maxima else F.sum)(name).alias(name)
                    for name in metric_columns
                )
            )
        )
        self._table.upsert(batch_id, self._without_superseded(totals, batch_id))

    def _without_superseded(self, totals: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the few groups in which the batch superseded a sale. Groups left empty get null metrics."""
        affected_keys = (
            self.sales.superseded.read_batch(batch_id).select(*self._keys).distinct()
        )
        dates = [row.date for row in affected_keys.select("date").distinct().collect()]
        if not dates:
            return totals
        group_key = F.struct(*self._keys)
        groups = affected_keys.select(group_key.alias("_group"))
        recomputed = self._total(
            self.sales.read(dates).join(
                groups, group_key == F.col("_group"), "left_semi"
            )
        )
        empty_groups = affected_keys.subtract(recomputed.select(*self._keys))
        unaffected = totals.join(groups, group_key == F.col("_group"), "left_anti")
        return unaffected.unionByName(recomputed).unionByName(
            empty_groups, allowMissingColumns=True
        )

    def _total(self, sales: DataFrame) -> DataFrame:
        return sales.filter(self._counted).groupBy(*self._keys).agg(*self._aggregates)
