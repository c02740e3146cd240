"""Test that shards stay balanced and contiguously numbered while label propagation reduces the cut weight."""

import random
import zlib
from collections import Counter, defaultdict

from stockloom.llm import queries
from stockloom.llm.sharding import (
    assign_shards,
    build_content_links,
    cut_weight,
    write_shards,
)
from tests.llm.support import (
    assert_no_python_udf_or_cross_join,
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df, rows_of, sample_folder

LINKS_SCHEMA = "doc_id long, other_id long, weight int"


def assert_balanced_and_numbered(assignments, rows, num_shards, slack=0.02):
    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_same_rows([row[:3] for row in assignments], expected)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert shard_sizes.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = shard_sizes.total() / num_shards
    assert max(
        abs(shard_sizes[shard] - mean_size) for shard in range(num_shards)
    ) <= max(slack * mean_size, *(row.size for row in assignments))


def test_sample_corpus_shards_are_balanced_and_colocate_most_duplicates(spark):
    result_df = queries.balanced_shards(spark, sample_folder("sf0.01"))
    assert_no_python_udf_or_cross_join(result_df)
    assignments = result_df.collect()
    assert_balanced_and_numbered(assignments, read_sample_rows("sf0.01"), 40)
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
    assert (
        len({(row.text_crc32, row.shard) for row in assignments})
        - len({row.text_crc32 for row in assignments})
        < 10
    )


def test_label_propagation_colocates_communities_within_quotas_for_any_partitioning(
    spark,
):
    rows = [(n, generate_text(n, 10)) for n in range(600)]
    rng = random.Random(0)
    edges = [
        (n, n // 6 * 6 + offset, 1)
        for n in range(600)
        for offset in rng.sample(range(6), 3)
    ]
    links_df = make_df(
        spark, LINKS_SCHEMA, [*edges, (1, None, 1), (1, 9999, 1), (2, 3, None)]
    )
    initial_df = assign_shards(
        make_documents_df(spark, rows), links_df, shards=5, passes=0
    )
    assignments_df, repartitioned_df = (
        assign_shards(
            make_documents_df(spark, rows, partitions), links_df, shards=5, slack=0.2
        )
        for partitions in (1, 7)
    )
    assert_balanced_and_numbered(assignments_df.collect(), rows, 5, slack=0.2)
    assert cut_weight(assignments_df, links_df) < 0.45 * cut_weight(
        initial_df, links_df
    )
    assert rows_of(assignments_df) == rows_of(repartitioned_df)


def test_splits_duplicate_group_larger_than_a_shard(spark, many_partitions):
    rows = [(n, generate_text(n if n % 3 else "copied", 20)) for n in range(900)]
    documents_df = make_documents_df(spark, rows)
    assert_balanced_and_numbered(
        assign_shards(
            documents_df, build_content_links(documents_df), shards=10
        ).collect(),
        rows,
        10,
    )


def test_links_duplicates_to_canonical_document_and_canonical_documents_by_longest_line(
    spark,
):
    texts = [
        "the longest line\na",
        "b\nthe longest line",
        "b\nthe longest line",
        "other\na",
    ]
    assert rows_of(
        build_content_links(
            make_documents_df(spark, [*enumerate(texts), (None, texts[0])])
        )
    ) == [(1, 0, 1), (2, 1, 4)]


def test_near_duplicates_with_different_longest_lines_are_linked_and_colocated(spark):
    def make_near_duplicate(text):
        longest = max(text.split("\n"), key=lambda line: len(line.encode()))
        return text.replace(longest, f"{longest} more")

    originals = [(n, generate_text(n, 120)) for n in range(300)]
    rows = originals + [
        (1000 + n, make_near_duplicate(text)) for n, text in originals[:30]
    ]
    documents_df = make_documents_df(spark, rows)
    links_df = build_content_links(documents_df)
    assert_same_rows(
        rows_of(links_df, "doc_id", "other_id"), [(1000 + n, n) for n in range(30)]
    )
    assignments = assign_shards(documents_df, links_df, shards=5, slack=0.2).collect()
    assert_balanced_and_numbered(assignments, rows, 5, slack=0.2)
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert all(shard_by_doc_id[n] == shard_by_doc_id[1000 + n] for n in range(30))


def test_all_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    documents_df = make_documents_df(spark, edge_case_rows())
    assignments_df = assign_shards(documents_df, build_content_links(documents_df))
    assert_balanced_and_numbered(assignments_df.collect(), edge_case_rows(), 40)
    write_shards(documents_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(written_df, "doc_id", "shard", "slot") == rows_of(
        assignments_df, "doc_id", "shard", "slot"
    )
    assert rows_of(written_df, "doc_id", "text", "size") == rows_of(
        documents_df, "doc_id", "text", "size"
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = make_documents_df(spark, [])
    assert (
        assign_shards(documents_df, build_content_links(documents_df)).collect() == []
    )
