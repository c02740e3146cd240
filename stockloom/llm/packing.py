"""Sequence packing that groups similar documents into the same training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.columns import select_sanitized_text
from stockloom.llm.kernels.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_parent_indices,
    split_batches,
    to_binary,
)
from stockloom.llm.kernels.hilbert import hilbert_keys, project_to_unit_cube
from stockloom.llm.runtime import ship_package, store
from stockloom.llm.tokenization import ENCODING_BATCH_BYTES, Vocabulary
from stockloom.operators.ordering import running_totals

# Token ids are serialized as separate low and high 16-bit halves. The high halves are all or mostly zero and compress well.
_CURVE_KEY_SCHEMA = "doc_id long, curve_key long, doc_tokens long, low_halves binary, high_halves binary"
_CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, curve_key long"


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 4096,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split the token stream into fixed-length sequences.

    Each document's hashed token vector is projected to ``dimensions`` coordinates, and ``curve_key`` is the
    Hilbert index of that point. Only keys and lengths are range-sorted; token ids are shuffled once.
    Every sequence except the last is full.

    Returns one row per chunk: ``length`` tokens of ``doc_id`` beginning at ``start``, placed in
    ``sequence_id`` at ``offset``. ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    and ``doc_tokens`` is the document's total token count.

    Null and empty texts encode to just the end token, and long texts span multiple sequences. Ties on the
    key are broken by ``doc_id``, nulls first. Duplicate rows are packed separately. Other columns are dropped.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 16:
        raise ValueError(
            "sequence_length must be positive, and dimensions from 1 to 16"
        )
    ship_package(documents.sparkSession)
    assign_keys = partial(
        _assign_curve_keys, vocabulary=vocabulary, dimensions=dimensions, seed=seed
    )
    keyed_docs = store(
        select_sanitized_text(documents)
        .mapInArrow(assign_keys, _CURVE_KEY_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id())
    )
    sort_keys = ["curve_key", "doc_id", "doc_tokens", "row"]
    end_offsets = running_totals(
        keyed_docs.select(*sort_keys), sort_keys, {"line_end": F.col("doc_tokens")}
    ).select("row", "line_end")
    return keyed_docs.join(end_offsets, "row").mapInArrow(
        partial(_split_into_chunks, sequence_length=sequence_length), _CHUNK_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble chunks into one row per sequence, with padded ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``."""
    chunks_by_sequence = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        ),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return chunks_by_sequence.select(
        "sequence_id",
        F.rpad(
            token_ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _assign_curve_keys(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    dimensions: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", ENCODING_BATCH_BYTES):
        token_ids, offsets = vocabulary.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": hilbert_keys(
                    project_to_unit_cube(token_ids, offsets, dimensions, seed),
                    bits=min(30, 60 // dimensions),
                ),
                "doc_tokens": np.diff(offsets),
                "low_halves": to_binary(token_ids.astype("<u2"), offsets),
                "high_halves": to_binary((token_ids >> 16).astype("<u2"), offsets),
            }
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "low_halves"):
        low_halves, offsets = from_binary(batch["low_halves"], "<u2")
        token_ids = (
            from_binary(batch["high_halves"], "<u2")[0].astype("<u4") << 16 | low_halves
        )
        doc_ends = batch["line_end"].to_numpy()
        doc_starts = doc_ends - np.diff(offsets)
        chunk_offsets = lengths_to_offsets(
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        row_indices = offsets_to_parent_indices(chunk_offsets)
        sequence_ids = (
            doc_starts[row_indices] // sequence_length
            + np.arange(len(row_indices))
            - chunk_offsets[row_indices]
        )
        chunk_starts = np.maximum(
            doc_starts[row_indices], sequence_ids * sequence_length
        )
        chunk_lengths = (
            np.minimum(doc_ends[row_indices], (sequence_ids + 1) * sequence_length)
            - chunk_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": chunk_starts - doc_starts[row_indices],
                "length": chunk_lengths,
                "ids": to_binary(token_ids, lengths_to_offsets(chunk_lengths)),
                "doc_tokens": batch["doc_tokens"].take(row_indices),
                "sequence_id": sequence_ids,
                "offset": chunk_starts % sequence_length,
                "curve_key": batch["curve_key"].take(row_indices),
            }
        )
