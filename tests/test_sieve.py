"""Tests for the key Bloom filter and the upsert that uses it to avoid shuffling the target table."""

from stockloom import execution, sieve
from stockloom.plans.uploads import inventory_csv_upsert
from tests.support import (
    assert_matches_sql,
    job_group,
    rows_of,
    get_stage_metrics,
    write_tables,
)


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id, 0) AS a", "if(id % 3 = 0, null, 'x') AS b"
    )
    keys_df = df.filter("id % 10 = 0")
    for num_blocks, max_candidates in ((1000, 2100), (2, 20_000)):
        monkeypatch.setattr(sieve, "BROADCAST_ROWS", num_blocks)
        candidates, unmatched = (
            set(rows_of(split_df))
            for split_df in sieve.KeyBloomFilter(keys_df, ["a", "b"]).split(df)
        )
        assert set(rows_of(keys_df)) <= candidates
        assert len(candidates) <= max_candidates
        assert unmatched == set(rows_of(df)) - candidates


def test_upsert_above_broadcast_threshold_does_not_shuffle_inventory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 2)
    inventory = [
        (date, "S1", f"P{n}", 5, 0, 2, 3, False)
        for date in range(1, 21)
        for n in range(500)
    ]
    upload = {"feed": "inventory", "file_name": "recount.csv"}
    lines = [
        {
            **upload,
            "line_id": n,
            "line_no": n,
            "line_text": f"2024-01-02,S1,P{n},5,0,2,{3 + n % 2},False",
        }
        for n in range(480, 510)
    ]
    folder = write_tables(
        tmp_path / "data", fact_inventory=inventory, landing_lines=lines
    )
    with job_group(spark) as group:
        assert_matches_sql(
            inventory_csv_upsert(spark, folder), folder, "inventory_csv_upsert"
        )
    assert (
        sum(stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, group))
        < len(inventory) / 10
    )
