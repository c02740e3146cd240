"""Tests for readers, writers and keyed tables with crash recovery."""

import itertools
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from stockloom.execution import materialize
from stockloom.plans.data import RetailData
from stockloom.plans.uploads import import_sales_files
from stockloom.plans.warehouse import export_tables_csv
from stockloom.sources import keyed_table, schemas
from stockloom.sources.csv_files import export_csv, read_csv_inferred
from stockloom.sources.folders import ensure_checkpoint_folder
from stockloom.sources.keyed_table import KeyedTable
from stockloom.sources.tables import (
    SchemaMismatchError,
    monthly_layout,
    check_schema,
    read_date_range,
    read_table,
    write_table,
)
from tests.support import (
    SimulatedCrash,
    day,
    make_df,
    physical_plan,
    rows_of,
    make_sale,
    stop_at_marker,
    write_tables,
)

INVENTORY_HEADER = ",".join(schemas.INVENTORY.names)
READINGS_SCHEMA = schemas.schema_of(
    date=schemas.DATE, name=schemas.TEXT, value=schemas.INT
)


def test_csv_export_round_trips_any_text_and_overwrites_previous_output(
    spark, tmp_path
):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product('a ,"\\\n\r#é', repeat=length)
    ]
    texts += [None, "NULL", "\ufeffmarked", "\x00", "\t", "x" * 20_000]
    df = make_df(
        spark,
        "first string, n int, last string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    export_csv(df.limit(5), str(tmp_path / "out"))
    assert rows_of(export_csv(df, str(tmp_path / "out"))) == rows_of(df)


def test_large_export_is_split_into_files_for_parallel_reads(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1).selectExpr("id", "'two\\nlines' AS note")
    exported_df = export_csv(df, str(tmp_path / "out")).filter("note = 'two\\nlines'")
    assert rows_of(exported_df.groupBy("_metadata.file_name").count(), "count") == [
        (100_000,),
        (250_000,),
        (250_000,),
    ]


@pytest.mark.parametrize("write", [export_csv, write_table])
@pytest.mark.parametrize("target", ["mine", "mine/notes.txt"])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write, target):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"


def test_read_table_supports_csv(spark, tmp_path):
    lines = [
        INVENTORY_HEADER,
        "2024-01-02,S1,P1 ,5,,2,3,True",
        '"2024-01-03","S1","P,2","5","","2","3","False"',
    ]
    (tmp_path / "fact_inventory.csv").write_text("\r\n".join(lines))
    check_schema(spark, str(tmp_path), "fact_inventory")
    assert rows_of(read_table(spark, str(tmp_path), "fact_inventory")) == [
        (day(2), "S1", "P1 ", 5, None, 2, 3, True),
        (day(3), "S1", "P,2", 5, None, 2, 3, False),
    ]


def test_fact_table_csv_supports_quoted_newlines(spark, tmp_path):
    (tmp_path / "fact_inventory.csv").write_text(
        f'{INVENTORY_HEADER}\n2024-01-02,S1,"P\n1",5,0,2,3,True\n'
    )
    assert rows_of(
        read_table(spark, str(tmp_path), "fact_inventory"), "product_id", "sold"
    ) == [("P\n1", 2)]


def test_exported_tables_round_trip_as_job_input(spark, tmp_path):
    near_duplicates = [
        make_sale(1, store_id=""),
        make_sale(2, transaction_id=1, store_id=None),
    ]
    folder = write_tables(
        tmp_path / "data",
        fact_sales_raw=near_duplicates,
        fact_inventory=[(1, "S1", "P\r\n1")],
    )
    assert set(
        rows_of(export_tables_csv(spark, folder, str(tmp_path)), "is_identical")
    ) == {(True,)}
    exported_data = RetailData(spark, str(tmp_path / "tables"))
    assert rows_of(exported_data.sales, "store_id") == [(None,), ("",)]
    assert rows_of(exported_data.inventory, "product_id") == [("P\r\n1",)]


def test_read_table_fails_on_malformed_csv_value(spark, tmp_path):
    (tmp_path / "fact_inventory.csv").write_text(
        f"{INVENTORY_HEADER}\n2024-01-02,S1,P1,five,0,2,3,True\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_table(spark, str(tmp_path), "fact_inventory").collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_store"):
        read_table(spark, str(tmp_path), "dim_store")


def test_infers_types_for_csv_without_schema(spark, tmp_path):
    lines = [
        "seen,n,share,flag",
        "2024-01-02 00:00:00,1,1,True",
        "2024-01-03 00:00:00,2,0.5,False",
    ]
    (tmp_path / "any.csv").write_text("\n".join(lines))
    df = read_csv_inferred(spark, str(tmp_path / "any.csv"), ["seen"])
    assert df.dtypes == [
        ("seen", "date"),
        ("n", "int"),
        ("share", "double"),
        ("flag", "boolean"),
    ]
    assert rows_of(df, "seen") == [(day(2),), (day(3),)]


def test_check_schema_reports_missing_and_mistyped_columns(spark, tmp_path):
    make_df(spark, "store_id int, city string", []).write.parquet(
        str(tmp_path / "dim_store.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="store_id:string.*region:string"):
        check_schema(spark, str(tmp_path), "dim_store")


def test_read_date_range_prunes_month_partitions(spark, tmp_path):
    path = tmp_path / "table"
    write_table(
        make_df(
            spark, READINGS_SCHEMA, [(date, "a", 1) for date in (5, 35, 50, 65, None)]
        ),
        str(path),
        monthly_layout(),
    )
    for file in (path / "month_start=2024-01-01").glob("*.parquet"):
        file.write_bytes(b"corrupted on purpose, so that opening it fails")
    assert rows_of(
        read_date_range(spark, str(path), READINGS_SCHEMA, "2024-02-10", "2024-03-31"),
        "date",
    ) == [
        (day(50),),
        (day(65),),
    ]


def test_imported_sales_are_numbered_in_file_order(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "in").mkdir()
    for file_name, transaction_ids in (
        ("b.csv", range(200, 0, -1)),
        ("a.csv", range(400, 200, -1)),
    ):
        lines = [
            ",".join(schemas.SALES.names),
            *(f"{n},2024-01-01,S1,P1,1,2.0,,2.0,1.0,1.0," for n in transaction_ids),
        ]
        (tmp_path / "in" / file_name).write_text("\n".join(lines))
    import_sales_files(spark, str(tmp_path / "in"), str(tmp_path))
    imported_df = RetailData(spark, str(tmp_path)).raw_sales
    assert rows_of(imported_df, "ingest_order", "transaction_id") == [
        (n, 401 - n) for n in range(1, 401)
    ]


def test_materialized_clean_sales_are_reused_until_raw_sales_change(spark, tmp_path):
    folder = write_tables(
        tmp_path, fact_sales_raw=[make_sale(1), make_sale(2, quantity=-1)]
    )
    RetailData(spark, folder).keep_clean_sales()
    materialized_df = RetailData(spark, folder).sales
    assert rows_of(materialized_df, "ingest_order") == [(1,)]
    assert "Exchange" not in physical_plan(materialized_df)
    write_tables(tmp_path, fact_sales_raw=[make_sale(1), make_sale(2), make_sale(3)])
    assert RetailData(spark, folder).sales.count() == 3


def test_materialize_writes_to_configured_checkpoint_folder(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def open_readings(spark, path: Path) -> KeyedTable:
    table = KeyedTable(
        spark, str(path), READINGS_SCHEMA, ["date", "name"], monthly_layout()
    )
    table.start_from(
        make_df(
            spark,
            READINGS_SCHEMA,
            [(1, "a", 1), (1, "b", 1), (40, "a", 1), (None, None, 1)],
        )
    )
    return table


CHANGES = [(1, "a", None), (70, "a", 2), (None, None, 2)]
EXPECTED_MERGED_ROWS = [
    (None, None, 2),
    (day(1), "a", None),
    (day(1), "b", 1),
    (day(40), "a", 1),
    (day(70), "a", 2),
]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent_per_batch(
    spark, tmp_path
):
    table = open_readings(spark, tmp_path)
    unaffected_files = set((tmp_path / "rows" / "month_start=2024-02-01").iterdir())
    table.upsert(1, make_df(spark, READINGS_SCHEMA, CHANGES))
    open_readings(spark, tmp_path).upsert(
        1, make_df(spark, READINGS_SCHEMA, [(1, "a", 99)])
    )
    assert rows_of(table.read()) == EXPECTED_MERGED_ROWS
    assert (
        set((tmp_path / "rows" / "month_start=2024-02-01").iterdir())
        == unaffected_files
    )


def test_upsert_crash_during_staging_leaves_table_unchanged(spark, tmp_path):
    table = open_readings(spark, tmp_path)
    original_rows = rows_of(table.read())
    with stop_at_marker(keyed_table, "_BATCH"), pytest.raises(SimulatedCrash):
        table.upsert(1, make_df(spark, READINGS_SCHEMA, CHANGES))
    reopened = open_readings(spark, tmp_path)
    assert rows_of(reopened.read()) == original_rows
    reopened.upsert(1, make_df(spark, READINGS_SCHEMA, CHANGES))
    assert rows_of(reopened.read()) == EXPECTED_MERGED_ROWS


def test_interrupted_upsert_with_missing_partition_recovers_on_open(spark, tmp_path):
    table = open_readings(spark, tmp_path)
    with stop_at_marker(keyed_table, "_applied/1"), pytest.raises(SimulatedCrash):
        table.upsert(1, make_df(spark, READINGS_SCHEMA, CHANGES))
    shutil.rmtree(tmp_path / "rows" / "month_start=2024-01-01")
    assert rows_of(open_readings(spark, tmp_path).read()) == EXPECTED_MERGED_ROWS
