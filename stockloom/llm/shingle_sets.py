"""Build the distinct shingle sets that are near-duplicate candidates, and their blocking keys.

Nearly all pairs of texts have a Jaccard distance of 1, so pivots cannot separate them. Prefix filtering
prunes those pairs before the metric join, with no false negatives: with all shingles ordered by
ascending frequency, two matching sets share a shingle that has at least the threshold fraction of each
set at or after it. Boilerplate sorts last in that order, so it rarely produces candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.kernels.arrays import (
    lengths_to_offsets,
    from_binary,
    stable_argsort,
    offsets_to_parent_indices,
    split_batches,
    to_binary,
)
from stockloom.llm.kernels.shingles import shingle_sets
from stockloom.llm.runtime import store, stored_for_now
from stockloom.llm.word_blocks import (
    WORDS_PER_BUCKET,
    resolve_ngram_counts,
    look_up_counts,
    count_total_words,
    build_word_blocks,
    decode_block_words,
)


def profile_documents(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and a ``digest`` of its shingle set.

    ``prefix`` holds the rare shingles that also occur in another document. Only rows with a non-empty
    prefix can have a near duplicate, so ``shingles`` is populated only for those rows.
    """

    def extract_shingles(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return shingle_sets(words, offsets, width)[0]

    def build_profiles(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _profile_block(block, block_counts, width, threshold)

    schema = "key binary, doc_id long, n_shingles long, digest binary, prefix binary, shingles binary"
    with stored_for_now(build_word_blocks(documents)) as blocks:
        with stored_for_now(
            look_up_counts(
                blocks,
                extract_shingles,
                count_total_words(blocks) // WORDS_PER_BUCKET + 1,
            )
        ) as counts:
            return store(
                blocks.groupBy("block")
                .cogroup(counts.groupBy("block"))
                .applyInArrow(build_profiles, schema)
            )


def select_candidate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set that may have a near duplicate, with its document count in ``copies``."""
    return (
        profiles.filter(F.length("prefix") > 0)
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_doc_id"),
            *(F.first(name).alias(name) for name in ("prefix", "shingles")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def generate_blocking_keys(candidate_sets: DataFrame) -> DataFrame:
    """Return rows of ``node`` and blocking key (``point``), such that any two matching sets share a key.

    For each of a set's prefix shingles, the key is the lowest node id whose prefix contains that shingle.
    """
    with stored_for_now(
        candidate_sets.select("node", "prefix").mapInArrow(
            _explode_prefixes, "node long, shingle long"
        )
    ) as postings:
        shingle_keys = postings.groupBy("shingle").agg(
            F.min("node").alias("point"), F.max("node").alias("last")
        )
        shared_shingles = store(shingle_keys.filter("point < last").drop("last"))
        return store(
            postings.join(shared_shingles, "shingle").select("node", "point").distinct()
        )


def _profile_block(
    block: pa.Table, block_counts: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    hashes, offsets = shingle_sets(*decode_block_words(block), width)
    doc_indices = offsets_to_parent_indices(offsets)
    sizes = np.diff(offsets)
    shingle_ids, external_counts = resolve_ngram_counts(hashes, block_counts)
    doc_freqs = external_counts + np.bincount(shingle_ids)
    freq_ranks = np.empty(len(doc_freqs), np.int64)
    freq_ranks[stable_argsort(doc_freqs)] = np.arange(len(doc_freqs))
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    freq_order = stable_argsort(doc_indices * len(doc_freqs) + freq_ranks[shingle_ids])
    prefix_indices = freq_order[
        np.arange(len(doc_indices)) <= (offsets[1:] - min_overlaps)[doc_indices]
    ]
    shared_indices = prefix_indices[doc_freqs[shingle_ids[prefix_indices]] > 1]
    shared_counts = np.bincount(doc_indices[shared_indices], minlength=len(sizes))
    is_candidate = shared_counts > 0
    return pa.table(
        {
            "key": block["keys"][0].values,
            "doc_id": block["doc_ids"][0].values,
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ],
            "prefix": to_binary(
                hashes[shared_indices], lengths_to_offsets(shared_counts)
            ),
            "shingles": to_binary(
                hashes[is_candidate[doc_indices]],
                lengths_to_offsets(sizes * is_candidate),
            ),
        }
    )


def _explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "prefix"):
        hashes, offsets = from_binary(batch["prefix"], np.int64)
        yield pa.record_batch(
            {
                "node": batch["node"].take(offsets_to_parent_indices(offsets)),
                "shingle": hashes,
            }
        )
