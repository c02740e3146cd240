"""Test source targets against an iterative redistribution reference, and check the invariants of sampled blocks."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockloom.llm import queries
from stockloom.llm.mixing import (
    MixSettings,
    mix_sources,
    permute_index,
    assign_weights_round_robin,
)
from tests.llm.support import (
    assert_no_python_udf_or_cross_join,
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import make_df, rows_of, sample_folder

SMALL_BLOCKS = MixSettings(block_words=16, blocks_per_shard=50)


def reference_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(words(row[1]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sources if source not in capped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in sources
            if source not in capped
            and words_per_weight * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return {
                source: (
                    sizes[source],
                    capped.get(source, words_per_weight * weights[source]),
                )
                for source in sources
            }
        capped |= newly_capped


def assert_meets_targets(result, rows):
    targets = reference_targets(rows)
    sampled_words = Counter()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for row in result:
        assert (row.source_size, row.target) == pytest.approx(targets[row.source])
        assert (
            row.target // max(row.source_size, 1) * row.size
            <= row.taken
            <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5
        for source, (_, target) in targets.items()
    )


def test_sample_corpus_meets_targets_to_nearest_word(spark):
    result_df = queries.source_mix(spark, sample_folder("sf0.01"))
    assert_no_python_udf_or_cross_join(result_df)
    assert_meets_targets(result_df.collect(), read_sample_rows("sf0.01"))


def test_edge_cases_meet_targets_and_excerpts_match_sampled_word_counts(spark):
    documents_df = make_documents_df(spark, edge_case_rows())
    mix = mix_sources(documents_df, assign_weights_round_robin(documents_df))
    sampled_rows = mix.taken().collect()
    excerpts_df = mix.excerpts(documents_df)
    assert_meets_targets(sampled_rows, edge_case_rows())
    assert excerpts_df.dtypes == documents_df.dtypes
    expected = Counter()
    for row in sampled_rows:
        expected[row.doc_id] += row.taken
    assert (
        Counter(row.doc_id for row in excerpts_df.collect() for _ in words(row.text))
        == +expected
    )


def test_shards_are_full_mixed_and_independent_of_partitioning(spark, many_partitions):
    rows = [
        (
            n,
            " ".join(f"{n}.{k}" for k in range(n % 70)),
            None,
            "hot" if n % 3 else "cold",
        )
        for n in range(300)
    ]
    weights_df = make_df(spark, "source string, weight int", [("hot", 3), ("cold", 1)])
    mix, repartitioned_mix = (
        mix_sources(
            make_documents_df(spark, rows[::step], 4 + 3 * step),
            weights_df,
            SMALL_BLOCKS,
        )
        for step in (1, -1)
    )
    assert rows_of(mix.pieces.drop("row")) == rows_of(
        repartitioned_mix.pieces.drop("row")
    )

    blocks = defaultdict(list)
    epoch_word_counts = Counter()
    for piece in sorted(mix.pieces.collect()):
        assert piece.offset == sum(
            previous.n_words for previous in blocks[piece.shard, piece.slot]
        )
        blocks[piece.shard, piece.slot].append(piece)
        epoch_word_counts.update(
            (piece.epoch, f"{piece.doc_id}.{piece.first_word + k}")
            for k in range(piece.n_words)
        )
    assert list(blocks) == [divmod(index, 50) for index in range(len(blocks))]
    assert (
        sum(sum(piece.n_words for piece in block) != 16 for block in blocks.values())
        <= 4
    )
    assert set(epoch_word_counts.values()) == {1}
    hot_slots = Counter(
        shard for (shard, _), block in blocks.items() if block[0].source == "hot"
    )
    hot_slots_per_full_shard = [hot_slots[shard] for shard in range(len(blocks) // 50)]
    assert 27 <= min(hot_slots_per_full_shard) < max(hot_slots_per_full_shard) <= 47
    for block in mix.blocks(make_documents_df(spark, rows)).collect():
        block_pieces = blocks.pop((block.shard, block.slot))
        assert block.words == [
            f"{piece.doc_id}.{piece.first_word + k}"
            for piece in block_pieces
            for k in range(piece.n_words)
        ]
    assert not blocks
    excerpts = mix.excerpts(make_documents_df(spark, rows)).collect()
    assert Counter(word for row in excerpts for word in words(row.text)) == Counter(
        word for _, word in epoch_word_counts
    )


def test_skips_sources_without_weight_and_caps_the_rest(spark):
    documents_df = make_documents_df(
        spark,
        [(n, generate_text(n, 40), None, source) for n, source in enumerate("abc")],
    )
    weights_df = make_df(
        spark, "source string, weight double", [("a", 0.1), ("b", 0), ("absent", 5)]
    )
    assert rows_of(
        mix_sources(documents_df, weights_df).taken(), "source", "taken"
    ) == [("a", 80), ("b", 0), ("c", 0)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_returns_empty_mix(spark, rows):
    documents_df = make_documents_df(spark, rows)
    mix = mix_sources(documents_df, assign_weights_round_robin(documents_df))
    assert rows_of(mix.taken(), "target", "taken") == [(0, 0)] * len(rows)
    assert mix.excerpts(documents_df).collect() == []


def test_permute_index_is_bijective_for_every_size_and_varies_by_key(spark):
    cases_df = (
        spark.range(1, 60)
        .toDF("size")
        .selectExpr("size", "explode(sequence(0, size - 1)) AS index")
    )
    first, second = (
        permute_index(F.col("index"), F.col("size"), F.lit(key)) for key in (1, 2)
    )
    rows = cases_df.select("size", "index", first, second).collect()
    assert sorted((row[0], row[2]) for row in rows) == sorted(row[:2] for row in rows)
    assert sum(len(set(row[1:])) < 3 for row in rows) < len(rows) / 5
