"""Tests that streaming and incremental jobs match batch results across micro-batch boundaries and restarts."""

import pytest

from stockloom.operators.sales_reports import sales_aggregates
from stockloom.plans import warehouse
from stockloom.sources import change_log, schemas
from stockloom.sources.change_log import ChangeLog
from stockloom.sources.load_register import HistoryChangedError
from stockloom.streaming import sales_store
from stockloom.streaming.replay import Feed, replay
from stockloom.streaming.sales_store import DailySalesTotals
from stockloom.streaming.stock import StockBalances
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    day,
    make_df,
    rows_of,
    make_sale,
    stop_at_marker,
    write_tables,
)


def test_incremental_merge_resumes_after_crash_and_is_idempotent(
    spark, data_folders, tmp_path
):
    folder = data_folders["odd"]
    with stop_at_marker(change_log, "_applied/1"), pytest.raises(SimulatedCrash):
        warehouse.incremental_sales_merge(spark, folder, str(tmp_path))
    for _ in range(2):
        totals = warehouse.incremental_sales_merge(spark, folder, str(tmp_path))
        assert_matches_sql(totals, folder, "incremental_sales_merge")
    stored_sales = sales_store.SalesStore(
        spark, str(tmp_path / "store_totals" / "sales")
    )
    assert_matches_sql(stored_sales.read(), folder, "first_valid_sales")


def test_incremental_merge_picks_up_new_rows_for_already_merged_day(spark, tmp_path):
    for raw_sales in ([make_sale(1)], [make_sale(1), make_sale(2)]):
        folder = write_tables(tmp_path / "data", fact_sales_raw=raw_sales)
        totals = warehouse.incremental_sales_merge(spark, folder, str(tmp_path))
        assert rows_of(totals, "sale_rows") == [(len(raw_sales),)]


@pytest.mark.parametrize(
    "changed",
    [[make_sale(1, quantity=5)], [make_sale(1, load_date=200)], []],
    ids=["units", "moved", "gone"],
)
def test_incremental_merge_rejects_changes_to_already_merged_rows(
    spark, tmp_path, changed
):
    warehouse.incremental_sales_merge(
        spark,
        write_tables(tmp_path / "data", fact_sales_raw=[make_sale(1)]),
        str(tmp_path),
    )
    with pytest.raises(HistoryChangedError):
        warehouse.incremental_sales_merge(
            spark,
            write_tables(tmp_path / "data", fact_sales_raw=changed),
            str(tmp_path),
        )


def count_rows_written(spark, folder, action):
    """Run the action and return the row count of the new Parquet files it writes under the folder."""
    existing_files = set(folder.rglob("*.parquet"))
    action()
    return spark.read.parquet(
        *map(str, set(folder.rglob("*.parquet")) - existing_files)
    ).count()


def test_single_movement_on_large_state_writes_one_movement_and_one_balance(
    spark, tmp_path
):
    balances = StockBalances(
        spark, str(tmp_path), make_df(spark, schemas.REORDER_POLICIES, [])
    )
    balances.take_in(
        make_df(
            spark, schemas.MOVEMENTS, [(n, 1, "S1", f"P{n}", 0, 5) for n in range(3000)]
        ),
        0,
    )
    new_movement_df = make_df(spark, schemas.MOVEMENTS, [(9999, 2, "S1", "P7", 2, 0)])
    assert (
        count_rows_written(
            spark, tmp_path, lambda: balances.take_in(new_movement_df, 1)
        )
        == 2
    )
    assert rows_of(balances.read().groupBy("closing_stock").count()) == [
        (3, 1),
        (5, 2999),
    ]


def test_single_late_sale_writes_one_sale_and_one_total(spark, tmp_path):
    totals = DailySalesTotals(spark, str(tmp_path), "product_id", sales_aggregates())
    totals.merge(
        0,
        make_df(
            spark,
            schemas.RAW_SALES,
            [make_sale(n, product_id=f"P{n}") for n in range(3000)],
        ),
    )
    late_sale_df = make_df(
        spark, schemas.RAW_SALES, [make_sale(9999, product_id="P7", load_date=60)]
    )
    assert (
        count_rows_written(spark, tmp_path, lambda: totals.merge(1, late_sale_df)) == 2
    )
    assert rows_of(totals.read().groupBy("sale_rows").count()) == [(1, 2999), (2, 1)]


def test_change_log_compacts_small_segments_without_rewriting_large_segment(
    spark, tmp_path
):
    schema = schemas.schema_of(key=schemas.INT, value=schemas.INT)
    table = ChangeLog(spark, str(tmp_path), schema, ["key"])
    expected = {}
    batches = [
        dict.fromkeys(range(500), 0),
        {},
        *({None: n, n % 3: None, 600 + n: n} for n in range(9)),
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(batch_id, make_df(spark, schema, changes.items()))
        expected |= changes
    table.upsert(3, make_df(spark, schema, [(0, 99)]))
    (tmp_path / "_applied" / "11").touch()
    assert len(rows_of(table.read())) == len(expected)
    assert dict(rows_of(table.read())) == expected
    assert rows_of(
        table.rows_for(make_df(spark, schema, [(None,), (1,), (9999,)]))
    ) == [(None, 8), (1, None)]
    active_segments = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert "0" in active_segments
    assert len(active_segments) <= 4


def test_late_invalid_duplicate_with_earlier_ingest_order_retracts_sale_and_total(
    spark, tmp_path
):
    totals = DailySalesTotals(spark, str(tmp_path), "store_id", sales_aggregates())
    first_batch = [make_sale(5, transaction_id=1), make_sale(6, store_id="S2")]
    totals.merge(1, make_df(spark, schemas.RAW_SALES, first_batch))
    totals.merge(
        2,
        make_df(
            spark, schemas.RAW_SALES, [*first_batch, make_sale(1, selling_price=0)]
        ),
    )
    assert rows_of(totals.sales.read(), "ingest_order") == [(6,)]
    assert rows_of(totals.read(), "store_id", "sale_rows") == [("S2", 1)]


@pytest.fixture
def post(spark, tmp_path):
    balances = StockBalances(
        spark,
        str(tmp_path),
        make_df(spark, schemas.REORDER_POLICIES, [("S1", "P1", 5)]),
    )

    def process_batch(batch_id, *movements):
        records = [
            (movement_id, date, "S1", "P1", *quantities)
            for movement_id, date, *quantities in movements
        ]
        balances.take_in(make_df(spark, schemas.MOVEMENTS, records), batch_id)
        return balances.read().first()[2:]

    return process_batch


def test_movements_are_deduplicated_and_aggregated_by_day_across_batches(post):
    assert post(0, (1, 1, 3, 10)) == (day(1), 12, 3, 0, 0)
    assert post(1, (1, 1, 3, 10), (2, 1, 4, 0)) == (day(1), 10, 5, 2, 1)
    assert post(2, (1, 1, 3, 10), (3, 1, 1, 0), (4, 2, 6, 0)) == (day(2), 4, 11, 3, 1)


def test_out_of_order_movement_fails_batch(post):
    post(0, (1, 5, 1, 0))
    with pytest.raises(Exception, match="out of date order"):
        post(1, (2, 4, 1, 0))


def test_replay_delivers_rows_exactly_once_in_ordered_batches(spark, tmp_path):
    df = make_df(spark, "n int", [(None,), *((n,) for n in range(90))])
    batches = []

    def collect_batches(stream):
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(rows_of(batch_df))
        )

    replay(
        [Feed(df, "n", str(tmp_path / "feed"))],
        collect_batches,
        str(tmp_path / "checkpoint"),
    )
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == rows_of(df)
    with pytest.raises(ValueError, match="another replay"):
        Feed(df.limit(5), "n", str(tmp_path / "feed"))
    with pytest.raises(ValueError, match="another replay"):
        Feed(df.replace(7, 8), "n", str(tmp_path / "feed"))
