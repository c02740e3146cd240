"""Backtest reorder policies against historical demand.

Each day, demand is filled from opening stock and then any order due is received. If stock is below
the reorder point and no order is open, a fixed quantity is ordered. Receipts depend on earlier stock,
so each product-store pair's history is collected into an array and simulated sequentially. Gaps between
recorded days are computed in closed form, so an outlier date costs only the rows it adds to the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.aggregates import stddev_from_sums, sum_of_squares
from stockloom.functions.arithmetic import ratio
from stockloom.functions.keys import all_not_null
from stockloom.functions.recurrences import simulate_policy_days, simulate_policy_totals
from stockloom.sources.schemas import PAIR

SERVICE_LEVELS = (0.80, 0.90, 0.95, 0.99)


def backtest_reorder_policy(daily_demand: DataFrame, policies: DataFrame) -> DataFrame:
    """Simulate stock, orders and stockouts for every calendar day from a pair's first to its last demand row.

    ``daily_demand`` must have at most one ``demand`` row per pair and date. Pairs without a valid policy are excluded.
    """
    simulated = _collect_demand_histories(daily_demand, policies).withColumn(
        "outcome", simulate_policy_days()
    )
    state_columns = [
        F.col("outcome")[name].alias(name)
        for name in simulated.schema["outcome"].dataType.names
    ]
    recorded_days = F.arrays_zip(
        *(F.col(f"{name}s").alias(name) for name in ("date", "demand", "span")),
        *state_columns,
    )
    day_offset = F.col("days_later")
    lead_days = F.col("lead_days")
    order_qty = F.col("order_qty")

    def count_deliveries_through(offset: Column) -> Column:
        return F.least(
            "lots_short",
            F.call_function("div", offset - F.col("due_in") + lead_days, lead_days),
        )

    def choose_by_day_type(recorded_value: Column, gap_value: Column | int) -> Column:
        return F.when(day_offset == 0, recorded_value).otherwise(gap_value)

    deliveries = count_deliveries_through(day_offset)
    prior_deliveries = count_deliveries_through(day_offset - 1)
    demand = choose_by_day_type(F.col("demand"), 0)
    opening_stock = choose_by_day_type(
        F.col("opening"), F.col("closing") + order_qty * prior_deliveries
    )
    closing_stock = F.col("closing") + order_qty * deliveries
    units_sold = F.least(demand, opening_stock)
    is_reorder_day = (deliveries > prior_deliveries) & (
        deliveries < F.col("lots_short")
    )
    return (
        simulated.select(*PAIR, lead_days, order_qty, F.inline(recorded_days))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            F.date_add("date", day_offset).alias("date"),
            *PAIR,
            demand.alias("demand"),
            opening_stock.alias("opening_stock"),
            (closing_stock - opening_stock + units_sold).alias("received"),
            units_sold.alias("sold"),
            closing_stock.alias("closing_stock"),
            (demand > opening_stock).alias("stockout_flag"),
            choose_by_day_type(F.col("ordered") == 1, is_reorder_day).alias(
                "order_placed"
            ),
        )
    )


def backtest_service_levels(
    daily_demand: DataFrame,
    policies: DataFrame,
    service_levels: Sequence[float] = SERVICE_LEVELS,
) -> DataFrame:
    """Return orders, stockouts, fill rate and mean stock using the reorder point derived from each service level."""
    level_z_scores = (
        (F.lit(level).cast("decimal(3,2)"), F.lit(NormalDist().inv_cdf(level)))
        for level in service_levels
    )
    level_structs = [
        F.struct(level.alias("service_level"), z.alias("z"))
        for level, z in level_z_scores
    ]
    calendar_days = F.col("calendar_days")
    total_demand = F.col("total_demand")
    lead_days = F.col("lead_days")
    demand_stddev = stddev_from_sums(
        calendar_days, total_demand, F.col("squared_demand")
    )
    return (
        _collect_demand_histories(daily_demand, policies)
        .filter(calendar_days >= 2)
        .select("*", F.inline(F.array(*level_structs)))
        .withColumn(
            "reorder_point",
            ratio(total_demand, calendar_days) * lead_days
            + F.col("z") * demand_stddev * F.sqrt(lead_days),
        )
        .withColumn("outcome", simulate_policy_totals())
        .select(*PAIR, "service_level", "reorder_point", *_outcome_columns())
    )


def build_days_of_supply_policies(
    daily_demand: DataFrame,
    policies: DataFrame,
    reorder_days: float = 4,
    order_days: float = 12,
) -> DataFrame:
    """Set each policy's reorder point to ``reorder_days`` and its order quantity to ``order_days`` of mean demand."""
    total_demand = F.sum("demand")
    calendar_days = F.datediff(F.max("date"), F.min("date")) + 1
    policy_overrides = daily_demand.groupBy(*PAIR).agg(
        ratio(reorder_days * total_demand, calendar_days).alias("reorder_point"),
        F.greatest(
            F.floor(ratio(order_days * total_demand, calendar_days)), F.lit(1)
        ).alias("order_qty"),
    )
    return policies.drop("reorder_point", "order_qty").join(
        policy_overrides, list(PAIR)
    )


def backtest_outcomes(daily_demand: DataFrame, policies: DataFrame) -> DataFrame:
    """Return orders, stockouts, fill rate and mean stock for each pair under its policy."""
    simulated = _collect_demand_histories(daily_demand, policies).withColumn(
        "outcome", simulate_policy_totals()
    )
    return simulated.select(*PAIR, "reorder_point", "order_qty", *_outcome_columns())


def _outcome_columns() -> list[Column | str]:
    fill_rate = ratio("outcome.units_sold", "total_demand").alias("fill_rate")
    avg_stock = (F.col("outcome.stock_days") / F.col("calendar_days")).alias(
        "avg_stock"
    )
    return ["outcome.orders_placed", "outcome.stockout_days", fill_rate, avg_stock]


def _collect_demand_histories(
    daily_demand: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return one row per pair with a valid policy, with its history in ``dates``, ``demands`` and ``spans`` arrays."""
    valid_policies = policies.filter(
        (F.col("initial_stock") >= 0)
        & all_not_null("reorder_point")
        & (F.col("order_qty") >= 1)
        & (F.col("lead_days") >= 1)
    ).withColumn("reorder_point", F.col("reorder_point").cast("double"))
    histories = daily_demand.groupBy(*PAIR).agg(
        F.sort_array(
            F.collect_list(
                F.struct("date", F.col("demand").cast("long").alias("demand"))
            )
        ).alias("recorded"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("calendar_days"),
        F.sum("demand").alias("total_demand"),
        sum_of_squares("demand").alias("squared_demand"),
    )
    dates = F.col("recorded.date")
    next_dates = F.slice(dates, 2, F.size(dates))
    spans = F.zip_with(
        dates,
        next_dates,
        lambda date, next_date: F.coalesce(F.datediff(next_date, date), F.lit(1)),
    )
    history_columns = {
        "dates": dates,
        "demands": F.col("recorded.demand"),
        "spans": spans,
    }
    return (
        histories.join(valid_policies, list(PAIR))
        .withColumns(history_columns)
        .drop("recorded")
    )
