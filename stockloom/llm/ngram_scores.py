"""Document scoring with a stupid-backoff language model (Brants et al., 2007), computed directly from count tables."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.llm.kernels.arrays import (
    dense_ranks,
    stable_argsort,
    offsets_to_parent_indices,
    to_lists,
)
from stockloom.llm.kernels.words import chain
from stockloom.llm.runtime import ship_package, store
from stockloom.llm.word_blocks import (
    WORDS_PER_BUCKET,
    resolve_ngram_counts,
    look_up_counts,
    count_total_words,
    build_word_blocks,
    decode_block_words,
)

_SCORE_SCHEMA = "doc_id long, n_words long, log_score double, n_matched array<long>"


def score_documents(
    documents: DataFrame,
    reference: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    words_per_bucket: int = WORDS_PER_BUCKET,
) -> DataFrame:
    """Score each word using n-gram counts from ``reference``, and sum the log scores per document.

    A word scores ``count(context, word) / count(context)`` for its longest matching context of up to
    ``order - 1`` words, times ``backoff`` for each context word dropped. The unigram fallback is
    ``(count(word) + 1) / (total words + 1)``. Text is split on ASCII whitespace, and only A-Z are lowercased.
    If ``reference`` is omitted, each document is scored against all other documents (leave-one-out).

    For each n-gram length, the exploded n-grams are hash-partitioned. Each partition aggregates its part of
    the count table and joins the n-grams to it (see the ``word_blocks`` module). Counts are not pruned.

    Returns one row per input row with ``doc_id``, ``n_words``, ``log_score`` (natural log), ``perplexity``
    and ``n_matched``, whose element ``n`` counts the words whose longest matching n-gram has length ``n``.
    Null and empty texts have a log score of 0 and a null perplexity. Duplicate rows count as separate
    documents, so they inflate each other's scores. Other columns are dropped.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    ship_package(documents.sparkSession)
    blocks = store(build_word_blocks(documents))
    leave_one_out = reference is None
    reference_blocks = None if leave_one_out else store(build_word_blocks(reference))
    n_input_words = count_total_words(blocks)
    n_reference_words = (
        n_input_words if leave_one_out else count_total_words(reference_blocks)
    )
    n_buckets = max(n_reference_words, n_input_words) // words_per_bucket + 1
    lookups = []
    for length in range(1, order + 1):
        counts = look_up_counts(
            blocks, partial(_hash_ngrams, length=length), n_buckets, reference_blocks
        )
        lookups.append(store(counts).withColumn("length", F.lit(length)))

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _score_block(
            block, lookup_results, order, backoff, n_reference_words, leave_one_out
        )

    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, lookups).groupBy("block")
    )
    perplexity = F.exp(-F.try_divide("log_score", "n_words")).alias("perplexity")
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA).select(
        "doc_id", "n_words", "log_score", perplexity, "n_matched"
    )


def _ngram_end_positions(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the index of the last word of each n-gram that does not cross a document boundary."""
    return np.flatnonzero(
        np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds)) >= length - 1
    )


def _hash_ngrams(words: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    hashes = words
    for shift in range(1, length):
        hashes = chain(hashes[:-1], words[shift:])
    return hashes[_ngram_end_positions(bounds, length) - (length - 1)]


def _score_block(
    block: pa.Table,
    lookup_results: pa.Table,
    order: int,
    backoff: float,
    n_reference_words: int,
    leave_one_out: bool,
) -> pa.Table:
    words, bounds = decode_block_words(block)
    parent_indices = offsets_to_parent_indices(bounds)
    n_words = np.diff(bounds)

    def get_counts_by_end_position(length: int) -> np.ndarray:
        results_for_length = lookup_results.filter(
            pc.equal(lookup_results["length"], length)
        )
        ngram_ids, external_counts = resolve_ngram_counts(
            _hash_ngrams(words, bounds, length), results_for_length
        )
        end_positions = _ngram_end_positions(bounds, length)
        reference_counts = external_counts[ngram_ids]
        if leave_one_out:
            ngram_doc_keys = ngram_ids * len(n_words) + parent_indices[end_positions]
            ngram_doc_keys = dense_ranks(ngram_doc_keys, stable_argsort(ngram_doc_keys))
            reference_counts += (
                np.bincount(ngram_ids)[ngram_ids]
                - np.bincount(ngram_doc_keys)[ngram_doc_keys]
            )
        counts = np.zeros(len(words))
        counts[end_positions] = reference_counts
        return counts

    counts, context_lengths = (
        get_counts_by_end_position(1),
        np.arange(len(words)) - bounds[parent_indices],
    )
    scores = (counts + 1) / (
        n_reference_words - leave_one_out * n_words[parent_indices] + 1
    )
    match_lengths = (counts > 0).astype(np.int64)
    for length in range(2, order + 1):
        context_counts, counts = counts, get_counts_by_end_position(length)
        matches = np.flatnonzero(counts)
        scores[context_lengths >= length - 1] *= backoff
        scores[matches], match_lengths[matches] = (
            counts[matches] / np.maximum(context_counts[matches - 1], counts[matches]),
            length,
        )
    n_matched = np.bincount(
        parent_indices * (order + 1) + match_lengths,
        minlength=len(n_words) * (order + 1),
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": n_words,
            "log_score": np.bincount(
                parent_indices, np.log(scores), len(n_words)
            ).astype(float),
            "n_matched": to_lists(n_matched, np.arange(len(bounds)) * (order + 1)),
        }
    )
