"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import string
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import queries
from stockloom.llm.components import connected_components
from stockloom.llm.kernels.jaccard_space import JaccardSpace, HashSetBatch
from stockloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, make_df, rows_of, sample_folder

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(rows, width=5, threshold=Fraction(3, 4)):
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = words((text or "").translate(LOWER_CASE))
        shingle_sets.append(
            {
                tuple(tokens[n : n + width])
                for n in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
            }
        )
    groups, degrees = list(range(len(rows))), [0] * len(rows)
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees[i] += 1
            degrees[j] += 1
            if groups[i] != groups[j]:
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    member_ids = [
        [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    ]
    return [
        (row[0], len(shingle_sets[n]), min(member_ids[n], default=None), degrees[n])
        for n, row in enumerate(rows)
    ]


def duplicate_heavy_rows():
    """Return large groups of near duplicates (at varying distances) and exact duplicates, a long chain, and a pair at the threshold."""
    base_text = generate_text("base", 120)
    chain_words = [f"w{n}" for n in range(700)]
    texts = [
        *(replace_random_words(base_text, n, n % 6) for n in range(150)),
        *[generate_text("copied", 40)] * 100,
        *(
            " ".join(chain_words[start : start + 60])
            for start in range(0, 640, 6)
            if start != 300
        ),
        *(generate_text("shared", 30) + " " + generate_text(n, n) for n in range(40)),
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g x y",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force_near_duplicates(read_sample_rows("sf0.01"))
    assert sum(row[0] != row[2] for row in expected) > 50
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_folder("sf0.01")).collect(),
        expected,
    )


def test_splits_oversized_regions_without_dropping_or_duplicating_pairs(spark):
    rows = duplicate_heavy_rows()
    assert_same_rows(
        jaccard_join(
            make_documents_df(spark, rows), SimilarityConfig(task_load=45_000)
        ).collect(),
        brute_force_near_duplicates(rows),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *edge_case_rows(),
        *((100 + doc_id, text) for doc_id, text in duplicate_heavy_rows()),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(
        documents_df, SimilarityConfig(task_load=70_000)
    )
    assert deduplicated_df.schema.names == documents_df.schema.names
    expected = {
        row[:2]
        for row, reference_row in zip(rows, brute_force_near_duplicates(rows))
        if reference_row[0] == reference_row[2]
    }
    assert_same_rows(
        deduplicated_df.filter("key = 'own'").select("doc_id", "text").collect(),
        expected,
    )


def test_edge_cases_match_brute_force_with_custom_config(spark):
    rows = [
        *edge_case_rows(),
        (None, replace_random_words(generate_text("twice", 80), 0, 9)),
        (None, "one"),
    ]
    joined_df = jaccard_join(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=2, threshold=0.6)
    )
    assert_same_rows(
        joined_df.collect(), brute_force_near_duplicates(rows, 2, Fraction(3, 5))
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 999),
    st.integers(4, 14),
    st.sampled_from(["1/2", "3/4", "9/10", "1"]),
)
def test_pivots_and_windows_find_each_similar_pair_once(seed, universe_size, threshold):
    rng, threshold = random.Random(seed), Fraction(threshold)
    sets = [
        set(rng.sample(range(universe_size), rng.randint(1, universe_size)))
        for _ in range(90)
    ]
    members = [np.array(sorted(values), np.uint64) for values in sets]
    batch = HashSetBatch(np.arange(90), np.array(list(map(len, sets))), members)
    all_rows_mask = np.ones(90, bool)
    cells = list(JaccardSpace(threshold).links(batch, all_rows_mask, all_rows_mask))
    actual = [
        (probes[row], targets[column])
        for probes, targets, match_mask in cells
        for row, column in np.argwhere(match_mask)
    ]
    pairs = itertools.product(range(90), repeat=2)
    assert len(cells) > 1
    expected = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert sorted(actual) == expected


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 130), 999]),
    ]
    assert (
        rows_of(connected_components(make_df(spark, "node long, other long", edges)))
        == expected
    )
