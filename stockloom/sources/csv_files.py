"""Readers and writers for CSV files with a header, the format used to exchange data with other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom.sources.folders import register_output_path

# RFC 4180: quotes are escaped by doubling, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless nullValue is set to something else. These two
# code points are Unicode noncharacters, so they should not appear in real data.
_SENTINEL_TEXT = "\ufdd0\ufdef"

# Exports may contain multiline values, so their files are not splittable. Cap file size to keep reads parallel.
_ROWS_PER_FILE = 250_000


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, line_breaks: bool = True
) -> DataFrame:
    """Read CSV files, applying ``schema`` by position. Empty fields become null; malformed values fail the read.

    ``line_breaks`` enables multiline parsing, which reads each file in a single task. Disable it for
    large files without multiline values, so that Spark can split them.
    """
    return spark.read.schema(schema).csv(
        path, mode="FAILFAST", multiLine=line_breaks, **_DIALECT
    )


def has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted CSV value spans multiple lines, detected by an odd number of quotes on a line."""
    line = F.col("value")
    return (
        not spark.read.text(path)
        .filter(line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1))
        .isEmpty()
    )


def read_csv_inferred(
    spark: SparkSession, path: str, date_columns: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files, inferring the schema from all rows and converting ``date_columns`` to dates."""
    df = spark.read.csv(path, inferSchema=True, multiLine=True, **_DIALECT)
    return df.withColumns({name: F.to_date(df[name]) for name in date_columns})


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a folder of CSV files, overwriting any previous export, and return the data read back."""
    register_output_path(rows.sparkSession, path)
    rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path, mode="overwrite", lineSep="\n", **_DIALECT
    )
    return read_export(rows.sparkSession, path, rows.schema)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv`` losslessly, keeping empty strings distinct from nulls."""
    return spark.read.schema(schema).csv(
        path,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        nullValue=_SENTINEL_TEXT,
        **_DIALECT,
    )
