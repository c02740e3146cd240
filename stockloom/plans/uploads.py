"""Jobs that ingest CSV files uploaded by stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.execution import materialize
from stockloom.functions.aggregates import fingerprint
from stockloom.operators import uploads
from stockloom.operators.ordering import number_rows, running_totals
from stockloom.plans.data import RetailData
from stockloom.sources import schemas
from stockloom.sources.csv_files import export_csv, read_csv
from stockloom.sources.folders import resolve_output_folder
from stockloom.sources.keyed_table import KeyedTable
from stockloom.sources.tables import monthly_layout, write_table

_QUARANTINE_COLUMNS = ("file_name", "line_no", "line_text", "line_status")


def sales_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the uploaded sales files that have no invalid lines, and return a load report for every file."""
    folder = resolve_output_folder(spark, output_dir)
    lines_df = RetailData(spark, data_dir).landing_lines.filter(
        F.col("feed") == "sales"
    )
    parsed_df = materialize(uploads.parse_lines(lines_df, schemas.SALES))
    _quarantine_bad_lines(parsed_df, f"{folder}/bad_sales_lines")
    valid_df = uploads.filter_valid_file_records(parsed_df).select(
        "file_name", "line_no", *schemas.SALES.names
    )
    return uploads.sales_load_report(
        parsed_df, write_table(valid_df, f"{folder}/staged_sales")
    )


def clean_uploaded_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: str | None = None,
) -> DataFrame:
    """Clean and export uploaded sales CSVs, quarantining invalid lines without rejecting the whole file.

    Reads the raw files at ``source`` if given, otherwise the data folder's landing table.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines_df = (
        read_lines(spark, source)
        if source
        else RetailData(spark, data_dir).landing_lines.filter("feed = 'sales'")
    )
    parsed_df = materialize(uploads.parse_lines(lines_df, schemas.SALES))
    _quarantine_bad_lines(parsed_df, f"{folder}/bad_sales_lines")
    return export_csv(
        uploads.clean_records(parsed_df), f"{folder}/clean_uploaded_sales.csv"
    )


def inventory_csv_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded stock recounts into a stored copy of the inventory, and label the changes.

    The first run in an output folder creates the copy. The batch ID is a fingerprint of the uploaded
    content, so a rerun applies the recounts only if they have changed.
    """
    data = RetailData(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        spark,
        f"{folder}/inventory",
        schemas.INVENTORY,
        schemas.PAIR_DAY,
        monthly_layout(),
    )
    table.start_from(data.inventory)
    parsed_df = materialize(
        uploads.parse_recounts(data.landing_lines.filter(F.col("feed") == "inventory"))
    )
    _quarantine_bad_lines(parsed_df, f"{folder}/bad_inventory_lines")
    recounts_df = materialize(uploads.latest_recounts(parsed_df))
    table.upsert(
        parsed_df.agg(fingerprint("line_id", "line_text")).first()[0], recounts_df
    )
    return uploads.label_changes(table.read(), data.inventory, recounts_df)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file to help detect schema drift."""
    return uploads.infer_column_types(RetailData(spark, data_dir).landing_lines)


def import_sales_files(spark: SparkSession, source: str, data_dir: str) -> None:
    """Create a data folder's raw sales table from sales CSV files that have no ingestion order.

    Rows are numbered by file path and then by position in the file, which determines the first
    occurrence of a duplicated sale. ``load_date`` is set to the file's modification date.
    """
    source_df = read_csv(spark, source, schemas.SALES, line_breaks=False).select(
        "*",
        F.to_date("_metadata.file_modification_time").alias("load_date"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
    )
    raw_sales_df = number_rows(
        source_df, ["file_path", "file_block_start", "place"], "ingest_order"
    )
    raw_sales_df.select(*schemas.RAW_SALES.names).write.parquet(
        f"{data_dir}/fact_sales_raw.parquet"
    )


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read text files into the ``landing_lines`` format. Large files are read and numbered in parallel."""
    # Spark URL-encodes the file name but leaves plus signs literal, so escape them before decoding.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines_df = spark.read.text(source).select(
        F.monotonically_increasing_id().alias("line_id"),
        file_name.alias("file_name"),
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    numbered_df = running_totals(
        lines_df,
        ["file_block_start", "line_id"],
        {"line_no": F.lit(1)},
        within=["file_path"],
    )
    return numbered_df.select(
        "line_id", "file_name", F.col("line_no").cast("int"), "line_text"
    )


def _quarantine_bad_lines(parsed_df: DataFrame, path: str) -> None:
    write_table(
        parsed_df.filter(~F.col("line_status").isin("header", "good")).select(
            *_QUARANTINE_COLUMNS
        ),
        path,
    )
