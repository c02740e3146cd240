"""Test two-stage (relayed) n-gram count aggregation against reference implementations of the operators that use it."""

import pytest

from stockloom.llm import word_blocks
from stockloom.llm.near_duplicates import jaccard_join
from stockloom.llm.ngram_scores import score_documents
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_ngram_scores import reference_ngram_scores
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def always_relay(monkeypatch):
    monkeypatch.setattr(word_blocks, "DIRECT_BUCKETS", 0)


@pytest.mark.parametrize(
    "reference",
    [None, [(n, generate_text(n, 900)) for n in range(9)]],
    ids=["itself", "other texts"],
)
def test_two_stage_aggregation_matches_reference_scores(spark, reference):
    documents_df = make_documents_df(spark, edge_case_rows(), partitions=12)
    scored_df = score_documents(
        documents_df,
        reference and make_documents_df(spark, reference),
        order=2,
        words_per_bucket=8000,
    )
    assert_same_rows(
        scored_df.collect(),
        reference_ngram_scores(edge_case_rows(), reference, order=2),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "alone")]])
def test_two_stage_aggregation_handles_empty_null_and_single_word_inputs(spark, rows):
    assert_same_rows(
        score_documents(make_documents_df(spark, rows), order=2).collect(),
        reference_ngram_scores(rows, order=2),
    )


def test_hot_key_reaches_its_bucket_once_per_block_group(spark, monkeypatch):
    original_join_to_counts = word_blocks._join_to_counts
    max_bucket_sizes = []

    def spy_join_to_counts(packets_df, *args, **kwargs):
        max_bucket_sizes.append(
            packets_df.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return original_join_to_counts(packets_df, *args, **kwargs)

    monkeypatch.setattr(word_blocks, "_join_to_counts", spy_join_to_counts)
    rows = [(n, f"the w{n}") for n in range(80)]
    # 160 words give nine buckets, so the blocks are pre-aggregated in three groups.
    scored_df = score_documents(
        make_documents_df(spark, rows, partitions=20), order=1, words_per_bucket=20
    )
    assert_same_rows(scored_df.collect(), reference_ngram_scores(rows, order=1))
    assert max_bucket_sizes == [3]


def test_two_stage_aggregation_preserves_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr("stockloom.llm.shingle_sets.WORDS_PER_BUCKET", 500)
    rows = [
        (n, replace_random_words(generate_text(n % 5, 200), n, n % 7))
        for n in range(40)
    ]
    assert_same_rows(
        jaccard_join(make_documents_df(spark, rows, partitions=8)).collect(),
        brute_force_near_duplicates(rows),
    )
