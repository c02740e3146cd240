"""Exact substring deduplication: remove every long byte string that repeats in a corpus, using suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.llm.columns import (
    WORD_PATTERN,
    join_document_results,
    bind,
    document_key,
    text_or_empty,
)
from stockloom.llm.kernels.anchors import find_anchor_runs
from stockloom.llm.kernels.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_parent_indices,
    split_batches,
)
from stockloom.llm.kernels.suffix_array import find_repeat_starts
from stockloom.llm.runtime import ship_package, store

# Each recursive pass over skewed segments shrinks the part of a window outside its anchor by this factor.
_NARROWING = 8


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and suffix partitioning settings. Only ``min_bytes`` affects the result."""

    min_bytes: int = 200
    bucket_bytes: int = 64 << 10
    """Approximate bytes of text sorted at a time, chosen to keep the sort in the CPU cache."""
    crowded_bytes: int = 256 << 10
    """Skew threshold: an anchor with more bytes of text than this is split further."""

    def __post_init__(self) -> None:
        if self.min_bytes < 3:
            raise ValueError("min_bytes must be at least 3")


def find_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Mark every UTF-8 byte covered by a substring of ``min_bytes`` that also occurs at another position.

    Suffixes are partitioned by an anchor from their first ``min_bytes``, so those with the same prefix
    reach the same task and consecutive ones are shuffled as one segment. A segment with a unique anchor
    cannot match and is not shuffled. Each task sorts its suffixes with the difference-cover algorithm and
    compares adjacent prefixes byte by byte; hashes are used only for partitioning. All occurrences are
    marked, including those within one document, and matches never cross document boundaries.

    Adds ``n_bytes``; ``spans``, the maximal marked ranges as zero-based, end-exclusive byte offsets;
    ``n_removed`` and ``n_spans``; ``kept_bytes``, the unmarked bytes; and ``kept_text``, the same bytes
    without partial characters at span boundaries. Null text is treated as empty. Duplicate rows match
    each other, so they are marked in full if they are long enough.
    """
    ship_package(documents.sparkSession)
    content = text_or_empty().cast("binary")
    texts = documents.select(document_key().alias("key"), content.alias("content"))
    spans = store(
        _merge_spans(_find_repeated_spans(texts, config, config.min_bytes // 3))
    )
    annotated = join_document_results(documents, spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    kept_parts = bind(
        content,
        lambda bound_content: _slice_outside_spans(bound_content, F.col("spans")),
    )
    return annotated.withColumns(
        {
            "n_bytes": F.length(content).cast("long"),
            "n_removed": F.aggregate(
                "spans",
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
            "n_spans": F.size("spans").cast("long"),
            "kept_bytes": F.concat_ws("", kept_parts).cast("binary"),
            "kept_text": F.concat_ws("", F.transform(kept_parts, _trim_partial_utf8)),
        }
    )


def remove_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving the other columns.

    Modified documents with no words left are dropped. Those without repeats are unchanged, even if the text is null.
    """
    annotated = find_repeats(
        documents.select("doc_id", "text", F.struct("*").alias("original")), config
    )
    is_unchanged = F.col("n_spans") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    retained = annotated.filter(is_unchanged | F.col("kept_text").rlike(WORD_PATTERN))
    return retained.select(
        F.col("original").withField("text", text).alias("cut")
    ).select("cut.*")


def _find_repeated_spans(
    texts: DataFrame, config: RepeatSearchConfig, anchor_length: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` rows that together cover the repeated windows in ``texts``.

    A passage shared by many documents skews its anchors. Identical segments under those anchors are counted
    instead of sorted, and the distinct ones are searched recursively with longer, more selective anchors.
    The final anchor is the whole window, where only identical segments can cause skew. That costs one row
    per byte, so it is reached gradually, and only for the few bytes that are skewed at every shorter length.
    """
    segments, total_bytes = _find_shared_segments(texts, config, anchor_length)
    length = config.min_bytes

    def find_bucket_spans(bucket: pa.Table) -> pa.Table:
        return _compare_suffixes(bucket, length)

    unskewed_spans = store(
        segments.filter("NOT is_crowded")
        .withColumn(
            "bucket",
            F.pmod(F.xxhash64("anchor"), F.lit(total_bytes // config.bucket_bytes + 1)),
        )
        .select("bucket", "key", "start", "content")
        .groupBy("bucket")
        .applyInArrow(find_bucket_spans, "key binary, start long, end long")
    )
    skewed = segments.filter("is_crowded").withColumn(
        "digest", F.unhex(F.substring(F.sha2("content", 256), 1, 32))
    )
    if skewed.isEmpty():
        return unskewed_spans
    segment_counts = store(
        skewed.groupBy(F.col("digest").alias("key"), "content").count()
    )
    relative_spans = segment_counts.filter(F.col("count") > 1).select(
        "key", F.lit(0).alias("start"), F.length("content").alias("end")
    )
    if anchor_length < length:
        next_anchor_length = length - (length - anchor_length) // _NARROWING
        relative_spans = relative_spans.unionByName(
            _find_repeated_spans(
                segment_counts.drop("count"), config, next_anchor_length
            )
        )
    spans_by_digest = store(
        _merge_spans(relative_spans).withColumnRenamed("key", "digest")
    )
    skewed_spans = skewed.join(spans_by_digest, "digest").select(
        "key", "start", F.explode("spans").alias("span")
    )
    absolute_offsets = (
        F.col("start") + F.col("span")[field] for field in ("start", "end")
    )
    return unskewed_spans.union(skewed_spans.select("key", *absolute_offsets))


def _find_shared_segments(
    texts: DataFrame, config: RepeatSearchConfig, anchor_length: int
) -> tuple[DataFrame, int]:
    """Return the segments whose anchor occurs more than once, and the total bytes of those that are not skewed."""
    texts = texts.filter(F.length("content") >= config.min_bytes)
    find_runs = partial(
        _find_runs, length=config.min_bytes, anchor_length=anchor_length
    )
    runs = store(
        texts.mapInArrow(
            find_runs, "key binary, start int, size int, anchor long, recurs boolean"
        )
    )
    shared_anchors = store(
        runs.groupBy("anchor")
        .agg(
            F.sum("size").alias("bytes"),
            (F.count("*") + F.count_if("recurs")).alias("uses"),
        )
        .filter(F.col("uses") > 1)
        .select(
            "anchor",
            "bytes",
            (F.col("bytes") > config.crowded_bytes).alias("is_crowded"),
        )
    )
    # Duplicate rows produce the same ranges under one key. Deduplicate them here; the join applies them to each row.
    ranges_by_key = store(
        runs.join(shared_anchors, "anchor")
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "size", "anchor", "is_crowded"))
            ).alias("cuts")
        )
    )

    def extract_segments(content: Column) -> Column:
        return F.transform(
            "cuts",
            lambda run: run.withField(
                "content", F.substring(content, run.start + 1, run.size)
            ),
        )

    segments = store(
        texts.join(ranges_by_key, "key").select(
            "key", F.inline(bind(F.col("content"), extract_segments))
        )
    )
    return (
        segments,
        shared_anchors.filter("NOT is_crowded").agg(F.sum("bytes")).first()[0] or 0,
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    # Longer anchors produce more runs per text, so use smaller batches for them.
    batch_bytes = min(4 << 20, (length - anchor_length + 1) << 18)
    for batch in split_batches(batches, "content", batch_bytes):
        runs = find_anchor_runs(
            *from_binary(batch["content"], np.uint8), length, anchor_length
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(runs.texts),
                "start": runs.starts.astype(np.int32),
                "size": (runs.windows + length - 1).astype(np.int32),
                "anchor": runs.anchors,
                "recurs": runs.recurs,
            }
        )


def _compare_suffixes(bucket: pa.Table, length: int) -> pa.Table:
    """Find the repeated spans in a bucket's segments. Duplicate segments are sorted once and marked in full."""
    encoded = bucket["content"].combine_chunks().dictionary_encode()
    (content, offsets), segment_ids = (
        from_binary(encoded.dictionary, np.uint8),
        encoded.indices.to_numpy(),
    )
    parent_indices = offsets_to_parent_indices(offsets)
    in_duplicate = (np.bincount(segment_ids) > 1)[parent_indices] & (
        np.arange(len(content)) + length <= offsets[1:][parent_indices]
    )
    is_repeated = find_repeat_starts(content, offsets, length) | in_duplicate
    starts, ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    span_offsets = np.searchsorted(starts, offsets)
    row_offsets = lengths_to_offsets(np.diff(span_offsets)[segment_ids])
    row_ids = offsets_to_parent_indices(row_offsets)
    span_ids = (
        span_offsets[segment_ids[row_ids]]
        + np.arange(len(row_ids))
        - row_offsets[row_ids]
    )
    shifts = (bucket["start"].to_numpy() - offsets[segment_ids])[row_ids]
    return pa.table(
        {
            "key": bucket["key"].take(row_ids),
            "start": starts[span_ids] + shifts,
            "end": ends[span_ids] + length - 1 + shifts,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "is_first", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("island", F.count_if("is_first").over(window))
        .groupBy("key", "island")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _slice_outside_spans(content: Column, spans: Column) -> Column:
    """Return the bytes before, between and after the spans, as strings that may start or end mid-character."""
    starts = F.array_prepend(spans.end.cast("array<int>"), 0)
    ends = F.array_append(spans.start.cast("array<int>"), F.length(content))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )


def _trim_partial_utf8(part: Column) -> Column:
    return F.coalesce(
        F.try_validate_utf8(part),
        F.btrim(F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}")),
    )
