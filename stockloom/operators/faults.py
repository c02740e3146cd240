"""Inject a known number of faults into a copy of real sales to test the data quality rules."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.execution import map_concurrently, materialize
from stockloom.operators.sampling import exact_draw
from stockloom.sources.schemas import PRICE

_ROW_KEY = ("ingest_order", "is_copy")


@dataclass(frozen=True)
class FaultRates:
    """The fraction of rows affected by each fault type."""

    copies: float = 0.004
    prices: float = 0.0015
    quantities: float = 0.001
    discounts: float = 0.003


DEFAULT_RATES = FaultRates()


def inject_faults(
    sales: DataFrame, rates: FaultRates = DEFAULT_RATES, seed: int = 7
) -> DataFrame:
    """Duplicate a sample of sales, then corrupt prices, quantities and discounts in three independent samples.

    Each sample size is exactly its rate times the population size, truncated. The flags ``is_copy``,
    ``price_fault``, ``quantity_fault`` and ``discount_fault`` record the faults applied to each row.
    """
    sales = materialize(sales)
    num_originals = sales.count()
    num_duplicates = _sample_size(num_originals, rates.copies)
    should_duplicate = exact_draw(
        sales, ["ingest_order"], num_duplicates, f"{seed}/is_copy"
    )
    copy_flags = F.when(should_duplicate, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    with_duplicates = sales.withColumn("is_copy", F.explode(copy_flags))
    flag_rates = {
        "price_fault": rates.prices,
        "quantity_fault": rates.quantities,
        "discount_fault": rates.discounts,
    }

    def build_fault_mask(flag: str) -> Column:
        return exact_draw(
            with_duplicates,
            _ROW_KEY,
            _sample_size(num_originals + num_duplicates, flag_rates[flag]),
            f"{seed}/{flag}",
        )

    invalid_price = (-F.pmod(F.xxhash64(F.lit(seed), *_ROW_KEY), F.lit(2))).cast(PRICE)
    return with_duplicates.withColumns(
        map_concurrently(sales.sparkSession, build_fault_mask, flag_rates)
    ).withColumns(
        {
            "selling_price": F.when(F.col("price_fault"), invalid_price).otherwise(
                F.col("selling_price")
            ),
            "quantity": F.when(F.col("quantity_fault"), -F.col("quantity")).otherwise(
                F.col("quantity")
            ),
            "discount_pct": F.when(~F.col("discount_fault"), F.col("discount_pct")),
        }
    )


def _sample_size(num_rows: int, rate: float) -> int:
    """Truncate ``num_rows * rate``, using exact arithmetic so floating-point error can't cause an off-by-one."""
    return int(num_rows * Fraction(str(rate)))
