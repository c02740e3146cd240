"""Test repeated byte string detection against brute-force window counts, and the suffix array against a naive sort."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import queries, repeats
from stockloom.llm.kernels.suffix_array import build_suffix_array
from stockloom.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeats
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows_of, sample_folder

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")


def brute_force_repeats(rows, length=200):
    contents = [(row[1] or "").encode() for row in rows]
    windows = [
        [content[n : n + length] for n in range(len(content) - length + 1)]
        for content in contents
    ]
    window_counts = Counter(itertools.chain(*windows))
    results = []
    for row, content, doc_windows in zip(rows, contents, windows):
        is_removed = np.zeros(len(content), bool)
        for start, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                is_removed[start : start + length] = True
        n_spans = (
            np.count_nonzero(np.diff(is_removed, prepend=False, append=False)) // 2
        )
        kept_bytes = np.frombuffer(content, np.uint8)[~is_removed].tobytes()
        results.append(
            (row[0], len(content), int(is_removed.sum()), n_spans, kept_bytes)
        )
    return results


def test_sample_corpus_matches_brute_force(spark):
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_repeats(read_sample_rows())
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(
        queries.repeated_passages(spark, sample_folder("sf0.001")).collect(), expected
    )


def test_edge_cases_and_boundary_lengths_match_brute_force(spark):
    passage = generate_text("passage", 99).encode("ascii", "ignore").decode()
    digits = "".join(map(str, range(1000, 1080)))
    texts = [
        *(f"{n}{passage[:199]}{n}" for n in (1, 2)),
        *(f"{n}{passage[250:450]}{n}" for n in (3, 4)),
        *("q" * 200, "z" * 201, "k" * 100_000),
        *(digits[:160], digits[160:], digits),
        *(f"{char}{generate_text('cut', 60)}{char}" for char in "éèĩ"),
    ]
    rows = [*edge_case_rows(), *enumerate(texts, start=20)]
    assert_same_rows(
        rows_of(find_repeats(make_documents_df(spark, rows, 1)), *RESULT_COLUMNS),
        brute_force_repeats(rows),
    )


@pytest.mark.parametrize("length", [12, 200])
def test_splitting_skewed_anchors_does_not_change_result(spark, length):
    rng = random.Random(length)
    passage = generate_text("passage", 70)
    texts = [
        *(
            generate_text(n, 20) + passage[rng.randrange(30) :] + generate_text(-n, 25)
            for n in range(1, 60)
        ),
        *(replace_random_words(generate_text("base", 200), n, 4) for n in range(30)),
        *[generate_text("copied", 90)] * 50,
        *("".join(rng.choices("abc", k=300)) for _ in range(10)),
    ]
    rows = list(enumerate(texts))
    config = RepeatSearchConfig(length, bucket_bytes=20_000, crowded_bytes=8 * length)
    assert_same_rows(
        rows_of(find_repeats(make_documents_df(spark, rows), config), *RESULT_COLUMNS),
        brute_force_repeats(rows, length),
    )


def test_near_duplicates_are_not_searched_byte_by_byte(spark, monkeypatch):
    base_text = generate_text("base", 200)
    original_store = repeats.store
    run_counts = []
    rows = [(n, replace_random_words(base_text, n, 2)) for n in range(300)]

    def store_and_count_runs(df):
        stored_df = original_store(df)
        run_counts.append(stored_df.count() if "recurs" in stored_df.columns else 0)
        return stored_df

    monkeypatch.setattr(repeats, "store", store_and_count_runs)
    result_df = find_repeats(
        make_documents_df(spark, rows), RepeatSearchConfig(crowded_bytes=16_000)
    )
    assert_same_rows(rows_of(result_df, *RESULT_COLUMNS), brute_force_repeats(rows))
    assert sum(run_counts) < len(rows) * len(base_text) / 8


def test_removal_leaves_valid_utf8_and_drops_only_emptied_documents(spark):
    passage = generate_text("passage", 60)
    # The characters before the passage share their last byte and those after it their first, so both span boundaries fall mid-character.
    documents_df = make_documents_df(
        spark,
        enumerate([f"one é{passage}é two", f"six ĩ{passage}è ten", None, "", passage]),
    )
    cleaned_df = remove_repeats(documents_df)
    assert cleaned_df.dtypes == documents_df.dtypes
    assert rows_of(cleaned_df.filter("spans = 'own'"), "doc_id", "text") == [
        *enumerate(["one  two", "six  ten", None, ""])
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.integers(1, 5),
    st.sampled_from([1, 10**9]),
)
def test_difference_cover_suffix_array_matches_naive_sort(pattern, num_repeats, scale):
    symbols = [symbol * scale for symbol in pattern] * num_repeats
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda n: symbols[n:]
    )
