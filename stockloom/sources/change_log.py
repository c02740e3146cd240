"""A merge-on-read table for streaming upserts, whose cost scales with batch size rather than table size."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom.execution import broadcast_if_small
from stockloom.functions.keys import null_safe_join_condition
from stockloom.sources.folders import glob_paths, read_marker, write_marker
from stockloom.sources.schemas import LONG, schema_of
from stockloom.sources.tables import empty_table, write_table

# Compact a part with all newer parts once their total row count reaches this multiple of its own.
_MERGE_RATIO = 3


class _Part(NamedTuple):
    folder: str
    rows: int


class ChangeLog:
    """A table with one row per key, to which each batch of changes is applied exactly once, in ascending order.

    Each batch appends only its changed rows as a Parquet part, and reads return the latest version of each key.
    Small parts are compacted as they accumulate, so the part count and write amplification grow
    logarithmically with table size. A batch is committed once its marker file lists the active parts.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty until the first batch is committed."""
        return self._newest(self._versions(self._parts())).drop("batch_no")

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``.

        Parts are sorted by key, so a range filter on the first key column enables Parquet data skipping.
        """
        first_key = F.col(self._keys[0])
        row_count, min_key, max_key = lookup_df.agg(
            F.count("*"), F.min(first_key), F.max(first_key)
        ).first()
        pruned_df = self._versions(self._parts()).filter(
            first_key.between(min_key, max_key) | first_key.isNull()
        )
        keys_df = broadcast_if_small(lookup_df.select(*self._keys), row_count)
        return self._newest(
            pruned_df.join(
                keys_df,
                null_safe_join_condition(pruned_df, keys_df, self._keys),
                "left_semi",
            )
        ).drop("batch_no")

    def is_applied(self, batch_no: int) -> bool:
        """Return whether this batch has already been committed."""
        return bool(read_marker(self._spark, f"{self._path}/_applied/{batch_no}"))

    def upsert(self, batch_no: int, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, which must have one row per key. Already committed batches are skipped."""
        if self.is_applied(batch_no):
            return
        typed_df = changes_df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        parts = [
            *self._parts(),
            self._write(
                typed_df.withColumn("batch_no", F.lit(batch_no).cast(LONG)),
                f"{batch_no}",
            ),
        ]
        for index, part in enumerate(parts[:-1]):
            if _MERGE_RATIO * part.rows <= sum(
                newer_part.rows for newer_part in parts[index + 1 :]
            ):
                parts[index:] = [
                    self._write(
                        self._newest(self._versions(parts[index:])),
                        f"{batch_no}-merged",
                    )
                ]
                break
        active_parts = [part for part in parts if part.rows]
        write_marker(
            self._spark, f"{self._path}/_applied/{batch_no}", json.dumps(active_parts)
        )

    def _parts(self) -> list[_Part]:
        markers = glob_paths(self._spark, f"{self._path}/_applied/*")
        for marker in sorted(
            markers, key=lambda path: int(path.rpartition("/")[2]), reverse=True
        ):
            # Skip empty markers left by an interrupted commit.
            if manifest := read_marker(self._spark, marker):
                return [_Part(*part) for part in json.loads(manifest)]
        return []

    def _write(self, df: DataFrame, folder: str) -> _Part:
        sorted_df = df.hint("rebalance", *self._keys).sortWithinPartitions(*self._keys)
        return _Part(
            folder, write_table(sorted_df, f"{self._path}/parts/{folder}").count()
        )

    def _versions(self, parts: Sequence[_Part]) -> DataFrame:
        schema = schema_of(*self._schema, batch_no=LONG)
        paths = [f"{self._path}/parts/{part.folder}" for part in parts]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self._spark, schema)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch_no"))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
