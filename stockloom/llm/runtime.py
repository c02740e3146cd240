"""Runtime helpers for corpus operators: materialize intermediate tables and ship the package to executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from stockloom.sources.folders import (
    create_scratch_folder,
    passing_scratch_folder,
    write_bytes,
)

# Session configs applied while a scratch table is being written, unless the user has already set them.
_MATERIALIZE_CONFS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Rows can hold megabytes. Small row groups bound the memory of writers and readers, and keep files splittable.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_conf_lock = threading.Lock()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table in the shared folder and clean up its shuffle files.

    The table truncates the lineage, so those files are never read again. Deleting them immediately limits
    an operator's peak disk usage to that of its largest step rather than the sum of all steps.
    """
    return _write(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``store``, but delete the table on exit. Use for large tables that are not read after the ``with`` block."""
    with passing_scratch_folder(rows.sparkSession) as folder:
        yield _write(rows, f"{folder}/rows")


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in Python tasks, even on executors where it isn't installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("stockloom", resources.files("stockloom"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{create_scratch_folder(spark)}/stockloom-tasks.zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with _conf_lock:
        unset_confs = [
            name for name in _MATERIALIZE_CONFS if spark.conf.get(name, None) is None
        ]
        for name in unset_confs:
            spark.conf.set(name, _MATERIALIZE_CONFS[name])
    try:
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        for name in unset_confs:
            spark.conf.unset(name)
    return spark.read.schema(rows.schema).parquet(path)
