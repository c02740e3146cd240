"""Tests that jobs whose tasks buffer rows in memory scale by task count rather than task size."""

import pytest

from stockloom import execution
from tests.support import SimulatedCrash, make_sale, get_stage_metrics, write_tables


@pytest.fixture
def crowded_folder(tmp_path, configure, monkeypatch):
    """Write enough sales for many small tasks, with the session set to a single shuffle partition."""
    configure("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(execution, "_SMALL_TASK_ROWS", 100)
    sales = [
        make_sale(n, transaction_id=n % 1190, date=1 + n // 30, product_id=f"P{n % 29}")
        for n in range(1200)
    ]
    return write_tables(tmp_path / "data", fact_sales_raw=sales)


def max_shuffle_rows_per_task(spark, group):
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        for stage in get_stage_metrics(spark, group)
    )


def test_small_tasks_preserves_stricter_settings_and_restores_conf_on_error(
    spark, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedCrash), execution.small_tasks(spark.range(10_000_000)):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
            16 << 20
        )
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "20"
        )
        raise SimulatedCrash
    assert spark.conf.getAll == original_conf
