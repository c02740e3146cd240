"""Tests for data cleaning, audits, constraints and fault injection, using hand-computed cases."""

import math

import pytest
from pyspark.sql import functions as F

from stockloom.operators import cleaning
from stockloom.plans import uploads
from stockloom.sources import schemas
from tests.support import assert_matches_sql, make_df, rows_of, make_sale, write_tables


@pytest.fixture
def raw_sales(spark):
    records = [
        make_sale(1, selling_price=0),
        make_sale(2, transaction_id=1),
        make_sale(3, quantity=0, discount_pct=None, promotion_id=""),
        make_sale(4, selling_price=-1, quantity=-4),
        make_sale(5, transaction_id=None, store_id=None),
        make_sale(6, transaction_id=None, store_id=None, load_date=9),
        make_sale(7, selling_price=None),
        make_sale(8, quantity=None),
    ]
    return make_df(spark, schemas.RAW_SALES, reversed(records))


def test_clean_sales_deduplicates_on_null_safe_keys_before_validation(raw_sales):
    cleaned_df = cleaning.clean_sales(raw_sales)
    assert rows_of(cleaned_df, "ingest_order", "discount_pct", "promotion_id") == [
        (3, 0, None),
        (5, 0, None),
    ]
    assert rows_of(cleaning.clean_sales(cleaned_df)) == rows_of(cleaned_df)


def test_rejected_sales_reports_first_failed_check_per_row(raw_sales):
    assert rows_of(
        cleaning.rejected_sales(raw_sales),
        "ingest_order",
        "first_ingest_order",
        "reason",
    ) == [
        (1, 1, "invalid_price"),
        (2, 1, "conflicting_duplicate"),
        (4, 4, "invalid_price"),
        (6, 5, "duplicate"),
        (7, 7, "missing_price"),
        (8, 8, "missing_quantity"),
    ]


def test_csv_load_rejects_whole_file_and_quarantines_malformed_line(spark, tmp_path):
    # Synthetic uploads; the second file has an unparseable quantity.
    good = "1,2024-01-01,S1,P1,2,5,0,10,6,4.005,"
    bad = "2,2024-01-01,S1,P1,two,5,0,10,6,4,"
    lines = [
        ("a.csv", 1, "header"),
        ("a.csv", 2, good),
        ("b.csv", 1, "header"),
        ("b.csv", 2, good),
        ("b.csv", 3, bad),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        landing_lines=[(n, "sales", *line) for n, line in enumerate(lines)],
    )
    uploads.sales_csv_load(spark, data_dir, str(tmp_path))
    staged_df = spark.read.parquet(str(tmp_path / "staged_sales"))
    assert rows_of(staged_df.select("file_name", F.col("profit").cast("string"))) == [
        ("a.csv", "4.01")
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "bad_sales_lines"))) == [
        ("b.csv", 3, bad, "bad")
    ]


def test_inventory_upsert_is_idempotent(spark, data_folders, tmp_path):
    uploads.inventory_csv_upsert(spark, data_folders["odd"], str(tmp_path))
    rerun_df = uploads.inventory_csv_upsert(spark, data_folders["odd"], str(tmp_path))
    assert_matches_sql(rerun_df, data_folders["odd"], "inventory_csv_upsert")
    quarantined_df = spark.read.parquet(str(tmp_path / "bad_inventory_lines"))
    assert set(rows_of(quarantined_df, "line_status")) == {("bad",), ("no_key",)}


def test_cleaning_raw_csv_files_matches_cleaning_landing_table(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    # Synthetic uploads in which every sale has multiple duplicates and every seventh line is malformed.
    records = [
        f"{n % 40},2024-01-01,S1,P1,{n},2,,2,1,1," if n % 7 else '"broken'
        for n in range(200)
    ]
    files = {
        "b.csv": ["header", *records],
        "a +%20.csv": ["header", "", *records[:149:-1]],
    }
    (tmp_path / "files").mkdir()
    for name, lines in files.items():
        (tmp_path / "files" / name).write_text("\r\n".join(lines))
    landing_rows = [
        ("sales", name, n, text)
        for name in files
        for n, text in enumerate(files[name], start=1)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        landing_lines=[(n, *line) for n, line in enumerate(landing_rows)],
    )
    cleaned_df = uploads.clean_uploaded_sales(
        spark, "unused", str(tmp_path), source=str(tmp_path / "files")
    )
    assert_matches_sql(cleaned_df, data_dir, "clean_uploaded_sales")
    quarantined_rows = rows_of(
        spark.read.parquet(str(tmp_path / "bad_sales_lines")), "file_name", "line_no"
    )
    assert quarantined_rows == sorted(
        (name, n) for _, name, n, text in landing_rows if text in ("", '"broken')
    )
