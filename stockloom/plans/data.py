"""Data access layer for the input tables in a data directory."""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.execution import materialize
from stockloom.operators.cleaning import clean_sales, cluster_by_product
from stockloom.sources.folders import read_marker, write_marker
from stockloom.sources.schemas import RAW_SALES
from stockloom.sources.tables import (
    compute_input_signature,
    read_stored,
    read_table,
    write_table,
)

_INPUT_SIGNATURE_MARKER = "_MADE_FROM"


def _input_table_property(name: str) -> cached_property:
    return cached_property(lambda data: data.table(name))


class RetailData:
    """Lazy access to the raw tables in ``folder`` and the cleaned sales derived from them.

    Cleaning shuffles all raw sales, so it is skipped when the result is already available: either passed
    as ``stored_sales``, or written to the folder by ``keep_clean_sales`` from the same raw files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stored_sales: DataFrame | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._given_sales = stored_sales
        self._kept_sales = f"{self.folder}/clean_sales.parquet"

    suppliers = _input_table_property("dim_supplier")
    stores = _input_table_property("dim_store")
    products = _input_table_property("dim_product")
    promotions = _input_table_property("fact_promotions")
    raw_sales = _input_table_property("fact_sales_raw")
    inventory = _input_table_property("fact_inventory")
    orders = _input_table_property("fact_orders")
    deliveries = _input_table_property("fact_supplier_deliveries")
    movements = _input_table_property("stock_movements")
    policies = _input_table_property("reorder_policies")
    scenarios = _input_table_property("whatif_scenarios")
    landing_lines = _input_table_property("landing_lines")

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def sales(self) -> DataFrame:
        """The cleaned sales."""
        return (
            clean_sales(self.raw_sales)
            if self._stored_sales is None
            else self._stored_sales
        )

    def screened_sales(self) -> DataFrame:
        """Return cleaned sales for jobs that need every column. Only potential duplicates are shuffled as full rows."""
        return (
            clean_sales(self.raw_sales, screen=True)
            if self._stored_sales is None
            else self._stored_sales
        )

    def sales_between(
        self, start: datetime.date | None, end: datetime.date | None
    ) -> DataFrame:
        """Return cleaned sales in an inclusive date range. Duplicates share a date, so only that range is cleaned."""
        in_date_range = F.col("date").between(start, end)
        if self._stored_sales is None:
            return clean_sales(self.raw_sales.filter(in_date_range))
        return self._stored_sales.filter(in_date_range)

    def reusable_sales(self, *columns: str) -> DataFrame:
        """Select columns of the cleaned sales, materializing them if needed so that repeated reads clean only once."""
        sales = self.sales.select(*columns)
        return materialize(sales) if self._stored_sales is None else sales

    def keep_clean_sales(self) -> None:
        """Write the cleaned sales alongside the raw tables, for all jobs to reuse until the raw sales change."""
        signature = self._raw_signature()
        write_table(cluster_by_product(clean_sales(self.raw_sales)), self._kept_sales)
        write_marker(
            self.spark, f"{self._kept_sales}/{_INPUT_SIGNATURE_MARKER}", signature
        )

    @cached_property
    def _stored_sales(self) -> DataFrame | None:
        if self._given_sales is not None:
            return self._given_sales
        stored_signature = read_marker(
            self.spark, f"{self._kept_sales}/{_INPUT_SIGNATURE_MARKER}"
        )
        if stored_signature and stored_signature == self._raw_signature():
            return read_stored(self.spark, self._kept_sales, RAW_SALES)
        return None

    def _raw_signature(self) -> str:
        return compute_input_signature(self.spark, self.folder, ["fact_sales_raw"])
