"""Track purchase order fulfilment from streams of orders and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockloom.sources.change_log import ChangeLog
from stockloom.sources.schemas import DATE, FLAG, INT, LONG, TEXT, schema_of

_ORDER_STATE_SCHEMA = schema_of(
    order_id=TEXT,
    supplier_id=TEXT,
    fulfilment_status=TEXT,
    delay_days=INT,
    short_units=LONG,
)
# Order and delivery attributes received so far. Each column comes from only one of the two streams.
_ORDER_FACTS_SCHEMA = schema_of(
    is_ordered=FLAG,
    ordered_from=TEXT,
    quantity_ordered=INT,
    delivered_by=TEXT,
    promised_date=DATE,
    actual_date=DATE,
    quantity_received=INT,
)


class OrderTracker:
    """Track the state of each order, regardless of whether the order or its delivery arrives first.

    A stream-stream outer join requires a time bound on how long to wait for a match. There is no
    such bound here, so each event is upserted into the order's stored row as it arrives.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._orders = ChangeLog(
            spark,
            path,
            schema_of(*_ORDER_STATE_SCHEMA, *_ORDER_FACTS_SCHEMA),
            ["order_id"],
        )

    def read(self) -> DataFrame:
        """Return the current state of every order seen in either stream."""
        return self._orders.read().select(*_ORDER_STATE_SCHEMA.names)

    def follow(self, orders: DataFrame, deliveries: DataFrame) -> DataStreamWriter:
        """Return a writer that updates order state from both streams. Events may arrive out of order."""
        order_events = orders.select(
            "order_id",
            F.lit(True).alias("is_ordered"),
            F.col("supplier_id").alias("ordered_from"),
            "quantity_ordered",
        )
        delivery_events = deliveries.select(
            "order_id",
            F.col("supplier_id").alias("delivered_by"),
            "promised_date",
            "actual_date",
            "quantity_received",
        )
        return order_events.unionByName(
            delivery_events, allowMissingColumns=True
        ).writeStream.foreachBatch(self._take_in)

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        existing = self._orders.rows_for(events).select(*events.columns)
        facts = (
            events.unionByName(existing)
            .groupBy("order_id")
            .agg(*(F.max(name).alias(name) for name in _ORDER_FACTS_SCHEMA.names))
        )
        self._orders.upsert(batch_id, _with_fulfilment_state(facts))


def _with_fulfilment_state(facts: DataFrame) -> DataFrame:
    is_unknown_order = F.col("is_ordered").isNull()
    delay_days = F.datediff("actual_date", "promised_date")
    status = (
        F.when(is_unknown_order, "unknown_order")
        .when(F.col("actual_date").isNull(), "open")
        .when(F.col("promised_date").isNull(), "no_promise")
        .when(delay_days <= 0, "on_time")
        .otherwise("late")
    )
    return facts.withColumns(
        {
            "supplier_id": F.when(is_unknown_order, F.col("delivered_by")).otherwise(
                F.col("ordered_from")
            ),
            "fulfilment_status": status,
            "delay_days": delay_days,
            "short_units": F.col("quantity_ordered").cast("long")
            - F.col("quantity_received"),
        }
    )
