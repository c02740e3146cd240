"""Test decoded sketch differences against exact set differences."""

from pyspark.sql import functions as F

from stockloom.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    add_fingerprints,
    compare_versions,
    decode,
    paragraph_digest,
    parse_fingerprint,
)
from tests.llm.support import (
    assert_no_python_udf_or_cross_join,
    make_documents_df,
    edge_case_rows,
    words,
)
from tests.support import make_df, rows_of


def make_paragraph_text(start, end):
    return "\n".join(f"paragraph {n}" for n in range(start, end))


def extract_paragraphs(text):
    return {line for line in (text or "").split("\n") if words(line)}


def test_compare_versions_recovers_exact_diffs_of_any_size(spark):
    versions = [
        (None, ""),
        (None, "new"),
        ("a\n\n \nb\na", "b\na"),
        (make_paragraph_text(0, 20_000), make_paragraph_text(3, 20_002)),
        (make_paragraph_text(0, 3000), make_paragraph_text(2000, 4000)),
        *(
            (make_paragraph_text(0, size), make_paragraph_text(size // 3, 2 * size))
            for size in range(1, 70)
        ),
    ]
    records = [
        (
            n,
            old,
            new,
            [*extract_paragraphs(old) - extract_paragraphs(new)],
            [*extract_paragraphs(new) - extract_paragraphs(old)],
            "own",
        )
        for n, (old, new) in enumerate(versions)
    ]
    pairs_df = make_df(
        spark,
        "n int, old string, new string, gone array<string>, come array<string>, added string",
        records,
    )
    diff_df = compare_versions(pairs_df.repartition(2), "old", "new")
    assert_no_python_udf_or_cross_join(diff_df)
    digests = {
        name: F.sort_array(F.transform(name, paragraph_digest))
        for name in ("gone", "come")
    }
    results = sorted(diff_df.withColumns(digests).collect())
    for row, (old, new) in zip(results, versions, strict=True):
        union = extract_paragraphs(old) | extract_paragraphs(new)
        assert (row.removed, row.added) == (row.gone, row.come)
        assert row.likeness == (
            len(extract_paragraphs(old) & extract_paragraphs(new)) / len(union)
            if union
            else 1
        )
    assert results[3].retries == 0
    assert results[4].retries >= 3


def test_stored_fingerprints_decode_small_diff_and_return_null_for_large_diff(spark):
    documents_df = make_documents_df(
        spark,
        enumerate(
            [
                make_paragraph_text(0, 500),
                make_paragraph_text(1, 502),
                make_paragraph_text(300, 900),
            ]
        ),
    )
    fingerprint_rows = rows_of(add_fingerprints(documents_df), "doc_id", "fingerprint")
    base, similar, dissimilar = (
        parse_fingerprint(F.lit(text)) for _, text in fingerprint_rows
    )
    signs = {"paragraph 0": 1, "paragraph 500": -1, "paragraph 501": -1}
    expected = [
        F.struct(paragraph_digest(F.lit(text)), F.lit(sign))
        for text, sign in signs.items()
    ]
    small_diff, large_diff, *expected_diff = (
        spark.range(1)
        .select(decode(base, similar), decode(base, dissimilar), *expected)
        .first()
    )
    assert sorted(small_diff) == sorted(expected_diff)
    assert large_diff is None


def test_edge_case_fingerprints_are_bounded_and_equal_iff_paragraphs_match(spark):
    result = add_fingerprints(
        make_documents_df(spark, edge_case_rows()).withColumn("fingerprint", F.lit(0))
    ).collect()
    pairs = {
        (frozenset(extract_paragraphs(row.text)), row.fingerprint) for row in result
    }
    assert len(result) == len(edge_case_rows())
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )
    assert (
        max(len(row.fingerprint.split()) for row in result)
        == 1 + 3 * DEFAULT_SKETCH_WIDTH
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_versions(
            add_fingerprints(make_documents_df(spark, [])), "text", "lang"
        ).collect()
        == []
    )
