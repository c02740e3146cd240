"""An append-only table for jobs that may retry a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom.sources.schemas import LONG, schema_of
from stockloom.sources.tables import read_if_exists, write_table


class BatchLog:
    """A Parquet table with one partition per batch, which makes batch writes idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a batch to its partition and return the rows read back from storage."""
        return write_table(
            df.select(*self._schema.names), f"{self._path}/batch_no={batch_no}"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch number less than ``before``."""
        df = read_if_exists(
            self._spark, self._path, schema_of(*self._schema, batch_no=LONG)
        )
        return (df if before is None else df.filter(F.col("batch_no") < before)).drop(
            "batch_no"
        )

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if nothing was written for it."""
        return read_if_exists(
            self._spark, f"{self._path}/batch_no={batch_no}", self._schema
        )
