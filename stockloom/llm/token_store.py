"""Store a tokenized corpus as compact binary files with random access to any token.

A store is a folder with ``tokens/*.dac`` (see ``kernels.addressable_codes``) and a Parquet ``manifest``
that lists the files in order. Tasks open the files through ``pyarrow.fs``, so the folder may be on a
shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm.columns import select_sanitized_text
from stockloom.llm.kernels.addressable_codes import TokenFile, encode_file
from stockloom.llm.kernels.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    split_batches,
    to_binary,
)
from stockloom.llm.runtime import ship_package, store
from stockloom.llm.tokenization import ENCODING_BATCH_BYTES, Vocabulary
from stockloom.operators.ordering import running_totals
from stockloom.sources.folders import exists, full_uri

_FILE_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long, first_doc_id long, last_doc_id long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_STRIPE_BITS = 20


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_file: int = 2 << 20,
) -> DataFrame:
    """Tokenize all documents into a new store in ascending ``doc_id`` order and return its manifest.

    Documents are range-partitioned and sorted, and each task writes a file once it has buffered
    ``tokens_per_file`` tokens. File names are unique per task attempt and the manifest lists only files
    from successful attempts, so a lost executor cannot add a partially written file to the store.

    Null or empty text is encoded as just the end-of-document id. A document never spans files. Null ids
    sort first, ties are broken by text hash, and duplicate rows are preserved. Other columns are
    ignored. Empty input produces an empty manifest. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    ship_package(spark)
    sort_keys = ("doc_id", "text_hash")
    sorted_documents = (
        select_sanitized_text(documents)
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    uri = _resolve_pyarrow_uri(spark, folder)
    write_partition = partial(
        _write_files, folder=uri, vocabulary=vocabulary, tokens_per_file=tokens_per_file
    )
    files = running_totals(
        store(sorted_documents.mapInArrow(write_partition, _FILE_SCHEMA)),
        ["file"],
        {"end": F.col("n_tokens")},
    )
    files.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "end"
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store's files with their sizes and id ranges. ``start`` is each file's global token offset."""
    return spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document with its global ``start`` offset and its ``ids`` as little-endian 32-bit integers."""
    ship_package(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(num_partitions, "file")
    )
    return files.mapInArrow(
        partial(_read_files, folder=_resolve_pyarrow_uri(spark, folder)),
        _DOCUMENT_SCHEMA,
    )


def look_up_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each ``position`` in a store. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    ship_package(spark)
    position = F.col("position")
    first_position = F.col("start")
    last_position = F.col("start") + F.col("n_tokens") - 1
    stripes = F.sequence(
        F.shiftright(first_position, _STRIPE_BITS),
        F.shiftright(last_position, _STRIPE_BITS),
    )
    file_positions = (
        positions.select(position.cast("long"))
        .withColumn("stripe", F.shiftright(position, _STRIPE_BITS))
        .join(
            read_manifest(spark, folder).withColumn("stripe", F.explode(stripes)),
            "stripe",
        )
        .filter(position.between(first_position, last_position))
        .select("file", "start", "position")
        .sortWithinPartitions("position")
    )
    return file_positions.mapInArrow(
        partial(_read_positions, folder=_resolve_pyarrow_uri(spark, folder)),
        "position long, token_id long",
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_file: int,
) -> Iterator[pa.RecordBatch]:
    task_context = TaskContext.get()
    file_system, root = fs.FileSystem.from_uri(folder)
    for file_index, (doc_ids, token_ids, lengths) in enumerate(
        _group_tokens_by_file(batches, vocabulary, tokens_per_file)
    ):
        doc_ids = pa.concat_arrays(doc_ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        content = encode_file(doc_ids, np.concatenate(token_ids), offsets)
        name = f"{task_context.partitionId():08d}-{file_index:06d}-{task_context.taskAttemptId()}.dac"
        file_system.create_dir(f"{root}/tokens")
        with file_system.open_output_stream(f"{root}/tokens/{name}") as sink:
            sink.write(content)
        yield pa.record_batch(
            {
                "file": [name],
                "n_documents": [len(doc_ids)],
                "n_tokens": offsets[-1:],
                "n_bytes": [len(content)],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
            }
        )


def _group_tokens_by_file(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, tokens_per_file: int
) -> Iterator[tuple]:
    """Yield the buffered chunks of document ids, token ids and document lengths for each output file."""
    chunks, buffered_tokens = [], 0
    for batch in split_batches(
        batches, "text", min(2 * tokens_per_file, ENCODING_BATCH_BYTES)
    ):
        token_ids, offsets = vocabulary.encode(batch["text"])
        chunks.append((batch["doc_id"], token_ids, np.diff(offsets)))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= tokens_per_file:
            yield tuple(zip(*chunks))
            chunks, buffered_tokens = [], 0
    if chunks:
        yield tuple(zip(*chunks))


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            with _open_token_file(folder, entry["file"]) as file:
                (doc_ids, offsets), token_ids = file.documents(), file.tokens()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(token_ids, offsets),
                }
            )


def _read_positions(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_offsets, positions = (
            batch["start"].to_numpy(),
            batch["position"].to_numpy(),
        )
        for start, end in pairwise(find_run_offsets(file_offsets)):
            with _open_token_file(folder, batch["file"][start].as_py()) as file:
                token_ids = [
                    file.token(index)
                    for index in (positions[start:end] - file_offsets[start]).tolist()
                ]
            yield pa.record_batch(
                {"position": positions[start:end], "token_id": token_ids}
            )


@contextmanager
def _open_token_file(folder: str, name: str) -> Iterator[TokenFile]:
    file_system, root = fs.FileSystem.from_uri(folder)
    with file_system.open_input_file(f"{root}/tokens/{name}") as source:
        yield TokenFile(source)


def _resolve_pyarrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the ``pyarrow.fs`` URI for the location that Spark resolves ``folder`` to."""
    scheme, _, location = full_uri(spark, folder).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{location}"
