"""Utilities for shared working folders and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder. On a cluster a machine's
    own disk would lose data with the machine, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stockloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Return this library's subfolder for ``purpose`` under the shared checkpoint folder."""
    return f"{ensure_checkpoint_folder(spark)}/stockloom/{purpose}"


def generate_unique_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return a job's output folder: ``chosen`` if given, otherwise a new path under the shared folder."""
    if chosen:
        return str(chosen).rstrip("/")
    folder = f"{get_shared_folder(spark, 'runs')}/{generate_unique_name()}"
    log.info("No output folder was given; writing to %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate results under the shared folder. It is deleted on application exit."""
    path = f"{get_shared_folder(spark, 'scratch')}/{generate_unique_name()}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary scratch folder, and delete it when the ``with`` block exits."""
    path = create_scratch_folder(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def register_output_path(spark: SparkSession, path: str) -> None:
    """Write an ownership marker alongside ``path``, registering it as an output that later runs may overwrite.

    Overwriting deletes a folder's contents, so a non-empty, unregistered path raises ``FileExistsError``.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    marker_path = (
        f"{fs.makeQualified(hadoop_path).getParent()}/_outputs/{hadoop_path.getName()}"
    )
    if exists(spark, marker_path):
        return
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0:
        raise FileExistsError(
            f"{path} was not written by stockloom, so it will not be replaced"
        )
    write_marker(spark, marker_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI, using Spark's default file system and working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as a local path for Python's ``open``, or None for remote storage such as HDFS or S3."""
    uri = urlsplit(full_uri(spark, path))
    return unquote(uri.path) if uri.scheme == "file" else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a marker file that records job progress."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``. Overwriting the folder removes the marker."""
    write_marker(spark, f"{folder}/{COMPLETE_MARKER}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a completion marker."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def find_latest_complete_folder(spark: SparkSession, folder: str) -> str | None:
    """Return the latest completed subfolder, or None. Assumes subfolders are named by ``generate_unique_name``."""
    markers = glob_paths(spark, f"{folder}/*/{COMPLETE_MARKER}")
    return markers[-1].removesuffix(f"/{COMPLETE_MARKER}") if markers else None


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
