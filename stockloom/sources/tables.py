"""Read input tables by name and write results as Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from stockloom.functions.aggregates import fingerprint
from stockloom.functions.keys import null_safe_isin
from stockloom.sources import schemas
from stockloom.sources.csv_files import (
    export_csv,
    has_multiline_values,
    read_csv,
    read_export,
)
from stockloom.sources.folders import (
    register_output_path,
    exists,
    is_complete,
    mark_complete,
    write_marker,
)

_EXTENSIONS = ("parquet", "csv")
# Marks a CSV table exported by this library, where a quoted empty field is an empty string rather than null.
_EXPORT_MARKER = "_EXPORTED"


class SchemaMismatchError(ValueError):
    """Raised when an input table doesn't match its declared schema."""


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named input table exists in ``folder``."""
    return any(
        exists(spark, f"{folder}/{name}.{extension}") for extension in _EXTENSIONS
    )


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve an input table's path: ``<name>.parquet`` or ``<name>.csv``, either a file or a directory."""
    for extension in _EXTENSIONS:
        path = f"{folder}/{name}.{extension}"
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"Neither {name}.parquet nor {name}.csv is in {folder}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(spark, folder, name)
    schema = schemas.TABLES[name]
    if not path.endswith(".csv"):
        return spark.read.schema(schema).parquet(path)
    if exists(spark, f"{path}/{_EXPORT_MARKER}"):
        return read_export(spark, path, schema)
    return read_csv(spark, path, schema, line_breaks=has_multiline_values(spark, path))


def export_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Losslessly export an input table to ``folder`` as CSV and read it back with ``read_table``."""
    spark = rows.sparkSession
    path = f"{folder}/{name}.csv"
    export_csv(rows, path)
    write_marker(spark, f"{path}/{_EXPORT_MARKER}")
    return read_table(spark, folder, name)


def check_schema(spark: SparkSession, folder: str, name: str) -> None:
    """Raise ``SchemaMismatchError`` unless an input table has its declared columns.

    Reading with an explicit schema fills missing columns with nulls, which would silently produce
    empty results. CSV files are untyped, so only the header is compared; values are validated on read.
    """
    path = table_path(spark, folder, name)
    expected_schema = schemas.TABLES[name]
    if path.endswith(".csv"):
        header = spark.read.csv(path, header=True).columns
        if header != expected_schema.names:
            raise SchemaMismatchError(
                f"{path} has the header {header}, not {expected_schema.names}"
            )
        return
    actual_types = {
        field.name: field.dataType for field in spark.read.parquet(path).schema
    }
    missing = [
        field.simpleString()
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType
    ]
    if missing:
        raise SchemaMismatchError(f"{path} lacks the columns {missing}")


def compute_input_signature(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> str:
    """Return a fingerprint that changes whenever a file in the named tables is added, removed or rewritten."""
    paths = [table_path(spark, folder, name) for name in names]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.agg(fingerprint("path", "length", "modificationTime")).first()[0]


@dataclass(frozen=True, eq=False)
class TableLayout:
    """A stored table's partitioning and the sort order within its files."""

    column: str
    data_type: DataType
    value: Column
    sort_by: tuple[str, ...] = ()

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so each task holds few table partitions. Large partitions are still split across tasks."""
        return (
            rows.withColumn(self.column, self.value)
            .hint("rebalance", self.column)
            .drop(self.column)
        )


def monthly_layout(date_column: str = "date") -> TableLayout:
    """Return a layout partitioned by month and sorted by date, so date filters prune partitions and row groups."""
    return TableLayout(
        "month_start", schemas.DATE, F.trunc(date_column, "month"), (date_column,)
    )


def write_table(
    rows: DataFrame,
    path: str,
    layout: TableLayout | None = None,
    *,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back.

    The write doesn't shuffle: each task writes one file per table partition it holds. Rows in ingestion
    order are already roughly sorted by date; rebalance other inputs with ``layout.gather`` first.
    """
    register_output_path(rows.sparkSession, path)
    if layout is None:
        rows.write.parquet(path, mode="overwrite")
    else:
        (
            rows.withColumn(layout.column, layout.value)
            .sortWithinPartitions(layout.column, *layout.sort_by)
            .write.option(
                "partitionOverwriteMode",
                "dynamic" if keep_other_partitions else "static",
            )
            .parquet(path, mode="overwrite", partitionBy=layout.column)
        )
    return read_stored(rows.sparkSession, path, rows.schema, layout)


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` unless an earlier write completed, and return the stored table."""
    spark = rows.sparkSession
    if not is_complete(spark, path):
        write_table(rows, path)
        mark_complete(spark, path)
    return read_stored(spark, path, rows.schema)


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType,
    layout: TableLayout | None = None,
    partitions: Collection | None = None,
) -> DataFrame:
    """Read a table written by ``write_table``, optionally limited to the given ``partitions`` of its layout."""
    if layout is None:
        return spark.read.schema(schema).parquet(path)
    rows = spark.read.schema(
        schemas.schema_of(*schema, **{layout.column: layout.data_type})
    ).parquet(path)
    if partitions is not None:
        rows = rows.filter(null_safe_isin(layout.column, partitions))
    return rows.drop(layout.column)


def read_date_range(
    spark: SparkSession, path: str, schema: StructType, start: str, end: str
) -> DataFrame:
    """Read dates from ``start`` to ``end`` inclusive from a table partitioned by month, pruning other months."""
    rows = spark.read.schema(
        schemas.schema_of(*schema, month_start=schemas.DATE)
    ).parquet(path)
    start_date = F.lit(start).cast("date")
    end_date = F.lit(end).cast("date")
    partition_filter = F.col("month_start").between(
        F.trunc(start_date, "month"), end_date
    )
    return rows.filter(
        partition_filter & F.col("date").between(start_date, end_date)
    ).drop("month_start")


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it doesn't exist yet."""
    return (
        read_stored(spark, path, schema)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).filter(F.lit(False))
