"""Streaming jobs that track stock levels for each store-product pair.

Both jobs require batches in date order. Each pair's state is a row in a stored table, and each batch
is processed from that state using the same window functions as the batch operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockloom.execution import broadcast_if_small, force_sort_merge_join
from stockloom.functions.arithmetic import null_to_zero
from stockloom.functions.dates import earliest_date
from stockloom.functions.keys import all_not_null
from stockloom.operators.decisions import is_below_reorder_point, is_overstocked
from stockloom.operators.ledger import (
    daily_totals,
    compute_stock_balances,
    clean_movements,
)
from stockloom.sources.batch_log import BatchLog
from stockloom.sources.change_log import ChangeLog
from stockloom.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MOVEMENTS,
    PAIR,
    PAIR_DAY,
    TEXT,
    schema_of,
)

_NORMAL_STATUS = "normal"
_ALERTS_SCHEMA = schema_of(
    date=DATE,
    store_id=TEXT,
    product_id=TEXT,
    closing_stock=INT,
    reorder_point=DOUBLE,
    previous_status=TEXT,
    stock_status=TEXT,
)
_STATUSES_SCHEMA = schema_of(
    store_id=TEXT, product_id=TEXT, last_date=DATE, last_status=TEXT
)
_BALANCES_SCHEMA = schema_of(
    store_id=TEXT,
    product_id=TEXT,
    last_date=DATE,
    closing_stock=LONG,
    units_sold=LONG,
    units_lost=LONG,
    stockout_days=LONG,
)
# A pair's latest day may continue in the next batch, so the state also holds the inputs needed to recompute it.
_BALANCE_STATE_SCHEMA = schema_of(
    *_BALANCES_SCHEMA, last_opening=LONG, last_demand=LONG, last_received=LONG
)


class StockAlerts:
    """Emit an alert when a store-product pair falls below its reorder point, becomes overstocked or recovers."""

    def __init__(self, spark: SparkSession, path: str, policy: DataFrame):
        self._thresholds = broadcast_if_small(
            policy.select(*PAIR, "reorder_point").filter(all_not_null("reorder_point"))
        )
        self._alerts = BatchLog(spark, f"{path}/alerts", _ALERTS_SCHEMA)
        self._statuses = ChangeLog(spark, f"{path}/statuses", _STATUSES_SCHEMA, PAIR)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()

    def follow(self, inventory: DataFrame) -> DataStreamWriter:
        """Return a writer that emits alerts from a stream of daily inventory rows."""
        return inventory.writeStream.foreachBatch(self.take_in)

    def take_in(self, inventory: DataFrame, batch_id: int) -> None:
        """Append a batch's alerts, then upsert the latest status of each affected pair. Idempotent."""
        if self._statuses.is_applied(batch_id):
            return
        alerts = self._alerts.append(batch_id, self._changes(inventory))
        latest_statuses = alerts.groupBy(*PAIR).agg(
            F.max("date").alias("last_date"),
            F.max_by("stock_status", "date").alias("last_status"),
        )
        self._statuses.upsert(batch_id, latest_statuses)

    def _changes(self, inventory: DataFrame) -> DataFrame:
        status = (
            F.when(is_below_reorder_point(), "low")
            .when(is_overstocked(), "overstock")
            .otherwise(_NORMAL_STATUS)
        )
        lagged_status = F.lag(status).over(Window.partitionBy(*PAIR).orderBy("date"))
        previous_status = F.coalesce(
            lagged_status,
            _require_date_order(F.col("last_status")),
            F.lit(_NORMAL_STATUS),
        )
        stored_statuses = self._statuses.rows_for(inventory.select(*PAIR).distinct())
        return (
            inventory.filter(all_not_null("closing_stock"))
            .join(self._thresholds, list(PAIR))
            .join(force_sort_merge_join(stored_statuses), list(PAIR), "left")
            .withColumns({"stock_status": status, "previous_status": previous_status})
            .filter(F.col("stock_status") != F.col("previous_status"))
        )


class StockBalances:
    """Maintain each store-product pair's current stock and cumulative units sold and lost from stock movements."""

    def __init__(self, spark: SparkSession, path: str, policies: DataFrame):
        self._initial = policies.select(*PAIR, "initial_stock")
        self._posted = BatchLog(spark, f"{path}/posted", MOVEMENTS)
        self._balances = ChangeLog(
            spark, f"{path}/balances", _BALANCE_STATE_SCHEMA, PAIR
        )

    def read(self) -> DataFrame:
        """Return the current balance of every pair with movements."""
        return self._balances.read().select(*_BALANCES_SCHEMA.names)

    def follow(self, movements: DataFrame) -> DataStreamWriter:
        """Return a writer that applies a stream of movements. Both days and duplicate movements may span batches."""
        return movements.writeStream.foreachBatch(self.take_in)

    def take_in(self, movements: DataFrame, batch_id: int) -> None:
        """Append a batch's new movements and upsert the affected balances. Idempotent."""
        if self._balances.is_applied(batch_id):
            return
        seen = self._posted.read(before=batch_id).filter(
            F.col("date") >= earliest_date(movements)
        )
        new_movements = self._posted.append(
            batch_id, clean_movements(movements).join(seen, "movement_id", "left_anti")
        )
        self._balances.upsert(
            batch_id,
            self._advance(
                self._balances.rows_for(new_movements.select(*PAIR).distinct()),
                new_movements,
            ),
        )

    def _advance(self, balances: DataFrame, new_movements: DataFrame) -> DataFrame:
        """Compute updated balances by rolling back each pair's latest day and reapplying it with the new movements."""
        opening_stock = F.col("last_opening")
        demand = F.col("last_demand")
        last_day_movements = balances.select(
            F.col("last_date").alias("date"),
            *PAIR,
            demand.alias("demand"),
            F.col("last_received").alias("received"),
        )
        daily_movements = (
            daily_totals(
                new_movements.select(*PAIR_DAY, "demand", "received").unionByName(
                    last_day_movements
                )
            )
            .join(self._initial, list(PAIR), "left")
            .join(
                balances.select(*PAIR, "last_date", opening_stock), list(PAIR), "left"
            )
            .withColumn(
                "initial_stock",
                _require_date_order(F.coalesce(opening_stock, "initial_stock")),
            )
        )
        metrics = _daily_stock_metrics(F.col("opening_stock"), F.col("demand"))
        batch_balances = (
            compute_stock_balances(daily_movements)
            .groupBy(*PAIR)
            .agg(
                F.max("date").alias("last_date"),
                F.max_by("closing_stock", "date").alias("closing_stock"),
                F.max_by("opening_stock", "date").alias("last_opening"),
                F.max_by("demand", "date").alias("last_demand"),
                F.max_by("received", "date").alias("last_received"),
                *(F.sum(metric).alias(name) for name, metric in metrics.items()),
            )
        )
        prior_metrics = (
            (F.col(name) - metric).alias(name)
            for name, metric in _daily_stock_metrics(opening_stock, demand).items()
        )
        prior_totals = balances.select(*PAIR, F.struct(*prior_metrics).alias("settled"))
        cumulative_totals = {
            name: F.col(name) + null_to_zero(f"settled.{name}") for name in metrics
        }
        return batch_balances.join(prior_totals, list(PAIR), "left").withColumns(
            cumulative_totals
        )


def _daily_stock_metrics(opening_stock: Column, demand: Column) -> dict[str, Column]:
    sold = F.least(opening_stock, demand)
    return {
        "units_sold": sold,
        "units_lost": demand - sold,
        "stockout_days": (demand > opening_stock).cast("long"),
    }


def _require_date_order(value: Column) -> Column:
    """Return ``value``, failing the batch if a row is older than its pair's stored ``last_date``."""
    error_message = F.concat_ws(
        " ",
        F.lit("A row arrived out of date order:"),
        *PAIR,
        F.col("date").cast("string"),
    )
    return F.when(
        F.col("date") < F.col("last_date"), F.raise_error(error_message)
    ).otherwise(value)
