"""Test text metrics against a pure-Python reference, and quality predictions against held-out labels."""

import math
from collections import Counter

import pytest

from stockloom.llm import queries
from stockloom.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality_documents,
    select_trusted_documents,
)
from stockloom.llm.tables import read_documents, read_labels
from tests.llm.support import (
    assert_no_python_udf_or_cross_join,
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, rows_of, sample_folder

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(doc_id, text, *_):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    has_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        has_failed,
    )


def test_sample_corpus_metrics_match_reference(spark):
    result_df = queries.quality_rules(spark, sample_folder("sf0.01"))
    assert_no_python_udf_or_cross_join(result_df)
    assert_same_rows(
        result_df.select(*BASE_COLUMNS).collect(),
        [reference_base_metrics(*row) for row in read_sample_rows("sf0.01")],
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_edge_case_and_boundary_metrics_match_reference(spark):
    repeated_phrase = "a b c d e f g h i"
    filler_words = [f"w{n}" for n in range(42)]
    rows = [
        *edge_case_rows(),
        (20, "x\n \n \nx\nx\r\ny\nx"),
        (21, " ".join([repeated_phrase, *filler_words, repeated_phrase])),
        (22, " ".join([repeated_phrase, *filler_words[1:], repeated_phrase])),
        *((length, " ".join(filler_words[: length - 10])) for length in (29, 30)),
        *((40 + length, "a " * length) for length in (8, 9)),
    ]
    documents_df = make_documents_df(spark, rows)
    assessed_df = assess_quality(documents_df, documents_df)
    assert_same_rows(
        assessed_df.select(*BASE_COLUMNS).collect(),
        [reference_base_metrics(*row) for row in rows],
    )
    assert len(assessed_df.columns) == len(set(assessed_df.columns))


def test_predictions_match_held_out_labels(spark):
    data_dir = sample_folder("sf0.1")
    documents_df = read_documents(spark, data_dir)
    labels_df = read_labels(spark, data_dir)
    assessed_df = assess_quality(
        documents_df.repartition(4),
        select_trusted_documents(documents_df, labels_df.filter("doc_id % 2 = 0")),
    )
    held_out_df = assessed_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    pass_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99
    assert pass_rate_by_label[0] < 0.05


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    documents_df = make_documents_df(spark, [(1, "a b"), (2, "a c"), (3, None)])
    trusted_df = make_documents_df(spark, [(1, "a b")])
    # There are half as many trusted n-grams as raw ones. "a" is in both texts; "b" and "a b" are trusted; "c" and "a c" are not.
    shared_log_ratio = math.log(2 / 1.5)
    trusted_log_ratio = math.log(2 / 1)
    untrusted_log_ratio = math.log(1 / 1)
    scores = rows_of(
        assess_quality(documents_df, trusted_df, QualityRules(smoothing=1)),
        "doc_id",
        "score",
    )
    expected = [
        (shared_log_ratio + 2 * trusted_log_ratio) / 3,
        (shared_log_ratio + 2 * untrusted_log_ratio) / 3,
        None,
    ]
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("copied", "copies", "are_trusted"),
    [(1, 5, False), (1, 30, False), (59, 30, False), (0, 30, True)],
    ids=["a few clean", "a third clean", "a third junk", "a third trusted"],
)
def test_duplicates_are_all_scored_without_changing_scores_or_predictions(
    spark, copied, copies, are_trusted
):
    # The last ten texts are synthetic low-quality documents.
    rows = [
        (n, generate_text(n, 200, ("ka", "lo", "mi") if n < 50 else "#*$"))
        for n in range(60)
    ]
    trusted = rows[:50:2]
    duplicates = [(100 + n, rows[copied][1]) for n in range(copies)]

    def collect_predictions(all_rows, trusted_rows):
        return rows_of(
            assess_quality(
                make_documents_df(spark, all_rows),
                make_documents_df(spark, trusted_rows),
            ),
            "doc_id",
            "kept",
            "score",
        )

    baseline = collect_predictions(rows, trusted)
    assert [is_kept for _, is_kept, _ in baseline] == [True] * 50 + [False] * 10
    expected = baseline + [(doc_id, *baseline[copied][1:]) for doc_id, _ in duplicates]
    assert (
        collect_predictions(
            rows + duplicates, trusted + duplicates if are_trusted else trusted
        )
        == expected
    )


def test_falls_back_to_base_rules_without_trusted_text_and_preserves_columns(spark):
    rows = [*edge_case_rows(), (30, generate_text(0, 50))]
    documents_df = make_documents_df(spark, rows)
    filtered_df = drop_low_quality_documents(documents_df, make_documents_df(spark, []))
    assert filtered_df.dtypes == documents_df.dtypes
    assert_same_rows(
        rows_of(filtered_df, "doc_id", "score"),
        [(row[0], "own") for row in rows if not reference_base_metrics(*row)[-1]],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assess_quality(
            make_documents_df(spark, []), make_documents_df(spark, [(1, "word")])
        ).collect()
        == []
    )
