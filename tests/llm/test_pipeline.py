"""Test each pipeline stage against expected results derived from the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from stockloom.llm.runtime import store
from stockloom.llm.tables import read_documents
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    reference_token_ids,
    read_sample_rows,
    words,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_quality import reference_base_metrics
from tests.llm.test_repeats import brute_force_repeats
from tests.support import sample_folder


@pytest.fixture(scope="module")
def outputs(spark):
    """Return the sample documents followed by the output rows of each stage."""
    data_dir = sample_folder("sf0.001")
    dfs = [read_documents(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(store(stage(spark, dfs[-1], data_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


def test_quality_filter_drops_failing_documents_and_keeps_those_labelled_good(outputs):
    passing_ids = {
        row.doc_id for row in outputs[0] if not reference_base_metrics(*row)[-1]
    }
    retained_ids = {row.doc_id for row in outputs[1]}
    labelled_good_ids = {
        doc_id
        for doc_id, quality, toxic in read_sample_rows(table="labels")
        if quality and not toxic
    }
    assert set(outputs[1]) <= set(outputs[0])
    assert labelled_good_ids & passing_ids <= retained_ids < passing_ids


def test_deduplication_keeps_lowest_id_per_group(outputs):
    canonical_ids = {row[2] for row in brute_force_near_duplicates(outputs[1])}
    assert (
        sorted(outputs[2])
        == sorted(row for row in outputs[1] if row.doc_id in canonical_ids)
        != sorted(outputs[1])
    )


def test_removes_repeated_passages(outputs):
    expected = {
        row[0]: row[4].decode(errors="ignore")
        for row in brute_force_repeats(outputs[2])
        if row[4].strip()
    }
    assert {row.doc_id: row.text for row in outputs[3]} == expected
    assert all(row.n_chars == len(row.text) for row in outputs[3] + outputs[4])


def test_mixing_meets_per_source_word_targets(outputs):
    sampled_words = Counter(row.source for row in outputs[4] for _ in words(row.text))
    assert all(
        abs(sampled_words[source] - target) <= 0.5
        for source, (_, target) in reference_targets(outputs[3]).items()
    )
    assert max(Counter(row.doc_id for row in outputs[4]).values()) == 2


def test_packing_includes_every_token_of_the_mix(outputs):
    total_tokens = sum(
        len(ids) // 4 for ids in reference_token_ids(row.text for row in outputs[4])
    )
    assert sum(piece.length for piece in outputs[5]) == total_tokens
    assert (
        max(
            piece.sequence_id * 4096 + piece.offset + piece.length
            for piece in outputs[5]
        )
        == total_tokens
    )


@pytest.mark.parametrize(
    ("rows", "packed_ids"),
    [([], set()), (edge_case_rows(), {None, 7, 8, 2**63 - 1})],
    ids=["empty", "odd"],
)
def test_end_to_end_on_empty_and_edge_case_inputs(spark, tmp_path, rows, packed_ids):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.sql(
        "SELECT bigint(NULL) AS doc_id, 1 AS quality, int(NULL) AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == packed_ids
