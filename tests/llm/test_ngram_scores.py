"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import string
from collections import Counter

import pytest

from stockloom.llm import queries
from stockloom.llm.ngram_scores import score_documents
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, sample_folder

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_ngram_scores(rows, reference=None, order=3):
    def tokenize(text):
        return tuple(words((text or "").translate(LOWER_CASE)))

    def iter_ngrams(tokens):
        return (
            tokens[end - n : end]
            for end in range(1, len(tokens) + 1)
            for n in range(min(order, end) + 1)
        )

    def score_ngram(ngram, held_out_counts):
        count = counts[ngram] - held_out_counts[ngram]
        if len(ngram) == 1:
            return (count + 1) / (counts[()] - held_out_counts[()] + 1), min(count, 1)
        if count:
            return count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]]), len(
                ngram
            )
        backoff_score, length = score_ngram(ngram[1:], held_out_counts)
        return 0.4 * backoff_score, length

    counts = Counter(
        ngram
        for row in (rows if reference is None else reference)
        for ngram in iter_ngrams(tokenize(row[1]))
    )
    for doc_id, text, *_ in rows:
        tokens = tokenize(text)
        held_out_counts = Counter(iter_ngrams(tokens) if reference is None else ())
        scores = [
            score_ngram(tokens[max(end - order, 0) : end], held_out_counts)
            for end in range(1, len(tokens) + 1)
        ]
        log_score, match_counts = math.fsum(
            math.log(value) for value, _ in scores
        ), Counter(length for _, length in scores)
        perplexity = math.exp(-log_score / len(tokens)) if tokens else None
        yield doc_id, len(tokens), log_score, perplexity, [
            match_counts[length] for length in range(order + 1)
        ]


def test_sample_corpus_matches_leave_one_out_scores(spark):
    assert_same_rows(
        queries.backoff_scores(spark, sample_folder("sf0.001")).collect(),
        reference_ngram_scores(read_sample_rows()),
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_edge_cases_across_many_blocks_and_buckets(spark, order):
    scored_df = score_documents(
        make_documents_df(spark, edge_case_rows(), partitions=12),
        order=order,
        words_per_bucket=5000,
    )
    assert_same_rows(
        scored_df.collect(), reference_ngram_scores(edge_case_rows(), order=order)
    )


@pytest.mark.parametrize(
    "reference",
    [[(n, generate_text(n, 900)) for n in range(9)], []],
    ids=["some", "empty"],
)
def test_counts_come_only_from_reference_corpus_when_provided(spark, reference):
    scored_df = score_documents(
        make_documents_df(spark, edge_case_rows()),
        make_documents_df(spark, reference),
        words_per_bucket=20_000,
    )
    assert_same_rows(
        scored_df.collect(), reference_ngram_scores(edge_case_rows(), reference)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_scores_empty_null_and_single_word_inputs(spark, rows):
    assert_same_rows(
        score_documents(make_documents_df(spark, rows)).collect(),
        reference_ngram_scores(rows),
    )
