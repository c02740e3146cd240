"""Execution helpers for materialization, join strategy, partition sizing and concurrent actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.sources.folders import create_scratch_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum row count for an explicit broadcast: roughly tens of megabytes of keys.
BROADCAST_ROWS = 400_000

# Targets for small tasks: compressed input bytes per task, and rows per shuffle partition before coalescing.
_SMALL_TASK_BYTES = 16 << 20
_SMALL_TASK_ROWS = 500_000
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITION_COUNT_CONFS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# Session config is shared across threads, so jobs that override it must run one at a time.
_conf_lock = threading.RLock()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared scratch directory and read it back.

    Unlike a cache, the table survives executor loss and supports column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily override partition settings to bound task size, however large the materialized ``tables`` are.

    Spark sizes tasks by compressed bytes and uses a fixed number of shuffle partitions, but sorting or counting
    high-cardinality keys takes many times that size in memory. Settings that already give smaller tasks are kept.
    """
    spark = tables[0].sparkSession
    min_partitions = max(table.count() for table in tables) // _SMALL_TASK_ROWS
    with _conf_lock:
        original_conf = {
            name: spark.conf.get(name, None)
            for name in (*_PARTITION_SIZE_CONFS, *_PARTITION_COUNT_CONFS)
        }
        overrides = {
            name: min(
                _parse_byte_size(spark, original_conf[name] or "1g"), _SMALL_TASK_BYTES
            )
            for name in _PARTITION_SIZE_CONFS
        }
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        overrides |= {
            name: min_partitions
            for name in _PARTITION_COUNT_CONFS
            if int(original_conf[name] or shuffle_partitions) < min_partitions
        }
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(side: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join if ``side`` is within the row threshold, and a sort-merge join otherwise.

    By default Spark estimates size from compressed files, which greatly underestimates low-cardinality
    keys. ``side`` should be narrow and, unless ``row_count`` is given, cheap to count.
    """
    is_small = fits_broadcast(side.count() if row_count is None else row_count)
    return F.broadcast(side) if is_small else force_sort_merge_join(side)


def force_sort_merge_join(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use when both sides of the join grow with transaction volume."""
    return side.hint("merge")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> dict[Item, Result]:
    """Run a Spark action for each item concurrently, so that short jobs don't leave executors idle.

    The threads inherit the caller's job group and scheduler pool, so cancellation propagates to their jobs.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
