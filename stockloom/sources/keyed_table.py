"""Restartable upserts into a plain, partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom.execution import broadcast_if_small
from stockloom.functions.keys import null_safe_join_condition
from stockloom.sieve import KeyBloomFilter
from stockloom.sources.folders import exists, read_marker, write_marker
from stockloom.sources.tables import TableLayout, empty_table, read_stored, write_table


class KeyedTable:
    """A table with one row per key that applies each batch of upserts exactly once.

    ``<path>/rows`` is an ordinary Parquet table that any tool can read. An upsert rewrites only the
    partitions containing its keys, so the partition value must be derived from the key. The affected
    partitions are fully staged before the table is modified; if the overwrite is interrupted, reopening
    the table completes it from the staged data. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        layout: TableLayout,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._layout = layout
        self._rows = f"{path}/rows"
        self._changed = f"{path}/staged/changed"
        self._unchanged = f"{path}/staged/unchanged"
        self._staged_marker = f"{self._changed}/_BATCH"
        self._first_marker = f"{path}/_FIRST_BATCH"
        self._publish_staged()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        if self._is_new():
            return empty_table(self._spark, self._schema)
        return read_stored(self._spark, self._rows, self._schema, self._layout)

    def is_applied(self, batch_id: int | str) -> bool:
        """Return whether the given batch has already been applied."""
        is_first_batch = read_marker(self._spark, self._first_marker) == str(batch_id)
        return is_first_batch or exists(self._spark, self._applied_marker(batch_id))

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with a copy of ``df``. Do nothing if it is already initialized."""
        if self._is_new():
            self._write_first("copy", df)

    def upsert(self, batch_id: int | str, updates: DataFrame) -> None:
        """Upsert ``updates``, which must have one row per key. Skip batches that were already applied."""
        self._publish_staged()
        if self.is_applied(batch_id):
            return
        typed_updates = updates.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        if self._is_new():
            self._write_first(batch_id, self._layout.gather(typed_updates))
            return
        staged_updates = write_table(self._layout.gather(typed_updates), self._changed)
        write_table(self._untouched_neighbours(staged_updates), self._unchanged)
        write_marker(self._spark, self._staged_marker, str(batch_id))
        self._publish_staged()

    def _publish_staged(self) -> None:
        batch_id = read_marker(self._spark, self._staged_marker)
        if not batch_id or self.is_applied(batch_id):
            return
        staged = self._spark.read.schema(self._schema).parquet(
            self._changed, self._unchanged
        )
        write_table(staged, self._rows, self._layout, keep_other_partitions=True)
        write_marker(self._spark, self._applied_marker(batch_id))

    def _write_first(self, batch_id: int | str, df: DataFrame) -> None:
        write_table(df, self._rows, self._layout)
        write_marker(self._spark, self._first_marker, str(batch_id))

    def _untouched_neighbours(self, updates: DataFrame) -> DataFrame:
        """Return the unchanged rows in the partitions affected by ``updates``.

        A Bloom filter limits the join to candidate matches, so a batch too large to broadcast doesn't shuffle the rest.
        """
        partition_counts = dict(updates.groupBy(self._layout.value).count().collect())
        existing = read_stored(
            self._spark, self._rows, self._schema, self._layout, partition_counts.keys()
        )
        keys = broadcast_if_small(
            updates.select(*self._keys), sum(partition_counts.values())
        )
        candidates, unmatched = KeyBloomFilter(updates, self._keys).split(existing)
        return unmatched.unionByName(
            candidates.join(
                keys,
                null_safe_join_condition(candidates, keys, self._keys),
                "left_anti",
            )
        )

    def _is_new(self) -> bool:
        return not read_marker(self._spark, self._first_marker)

    def _applied_marker(self, batch_id: int | str) -> str:
        return f"{self._path}/_applied/{batch_id}"
