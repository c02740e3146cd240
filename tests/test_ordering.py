"""Tests for distributed row numbering, running totals, sampling and query plans that handle key skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockloom import execution
from stockloom.operators.ordering import number_rows, running_totals, top_n
from tests.support import assert_same_rows, make_df, physical_plan, rows_of


@pytest.mark.parametrize("input_partitions", [1, 5])
def test_number_rows_is_gapless_across_partitions(
    spark, many_partitions, input_partitions
):
    keys = random.Random(0).sample(range(-5000, 5000), 1000)
    df = make_df(spark, "key bigint", [(key,) for key in keys]).repartition(
        input_partitions
    )
    numbered_df = number_rows(df, [F.desc("key")], "n")
    assert rows_of(numbered_df, "n", "key") == list(
        enumerate(sorted(keys, reverse=True), start=1)
    )


def test_running_totals_accumulate_skewed_group_across_partitions(
    spark, many_partitions
):
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    records = [
        (rng.choice(groups), position, rng.choice([None, -2, 5]))
        for position in range(800)
    ]
    sums, counts, expected = Counter(), Counter(), []
    for group, position, value in records:
        sums[group] += value or 0
        counts[group] += 1
        expected.append((group, position, value, sums[group], counts[group]))
    df = make_df(
        spark, "team string, place int, value int", rng.sample(records, len(records))
    )
    result_df = running_totals(
        df, ["place"], {"total": F.col("value"), "n": F.lit(1)}, within=["team"]
    )
    assert_same_rows(result_df.collect(), expected)


def test_top_n_applies_limit_within_each_partition(spark):
    top_df = top_n(spark.range(100), [F.desc("id")], 2)
    assert rows_of(top_df) == [(98, 2), (99, 1)]
    assert "TakeOrderedAndProject" in physical_plan(top_df)


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_count_threshold(
    spark, monkeypatch, rows, join
):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 10)
    right_df = execution.broadcast_if_small(execution.materialize(spark.range(rows)))
    assert join in physical_plan(spark.range(100).join(right_df, "id"))
