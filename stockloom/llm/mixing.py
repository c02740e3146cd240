"""Weighted mixing of corpus sources into shuffled shards of fixed-length word blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.execution import broadcast_if_small, force_sort_merge_join
from stockloom.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind,
    document_key,
    text_or_empty,
    extract_words,
)
from stockloom.llm.runtime import store
from stockloom.operators.ordering import number_rows, running_totals

_SHUFFLE_ROUNDS = 24
_TICKETS_PER_ROW = 1024


@dataclass(frozen=True)
class MixSettings:
    """Word budget, per-source epoch limit and shard layout for a data mix."""

    budget: float = 1.5
    """Target word count of the mix, as a multiple of the corpus word count."""
    max_epochs: float = 2.0
    block_words: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled data mix."""

    documents: DataFrame
    """Per-document metadata: ``row`` id, ``key``, ``doc_id``, ``source`` and ``size``."""
    sources: DataFrame
    """The ``source_size``, ``weight`` and ``target`` of every ``source``."""
    pieces: DataFrame
    """Chunks per ``shard`` and ``slot``: ``n_words`` of document ``row`` from ``first_word``, at block ``offset``."""

    def taken(self) -> DataFrame:
        """Return each document with its source's size and target, and its sampled word count (``taken``), including repeats."""
        word_counts = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        sources = broadcast_if_small(
            self.sources.withColumnRenamed("source", "own_source")
        )
        return (
            self.documents.join(force_sort_merge_join(word_counts), "row", "left")
            .join(sources, F.col("source").eqNullSafe(F.col("own_source")))
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                F.coalesce("taken", F.lit(0)).alias("taken"),
                "source",
            )
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Build one training block per ``shard`` and ``slot``, with its ``words`` and ``doc_ids``."""
        chunks_by_doc = self.pieces.groupBy("key", "doc_id", "source").agg(
            F.collect_list(
                F.struct("shard", "slot", "offset", "first_word", "n_words")
            ).alias("pieces")
        )

        def add_chunk_words(words: Column) -> Column:
            return F.transform(
                "pieces",
                lambda chunk: chunk.withField(
                    "words", F.slice(words, chunk.first_word + 1, chunk.n_words)
                ),
            )

        texts = documents.select(
            document_key("source").alias("key"), "text"
        ).dropDuplicates(["key"])
        sorted_chunks = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "words"))
        )
        return (
            texts.join(store(chunks_by_doc), "key")
            .select(
                "doc_id",
                "source",
                F.inline(bind(extract_words(F.col("text")), add_chunk_words)),
            )
            .groupBy("shard", "slot", "source")
            .agg(
                sorted_chunks.doc_id.alias("doc_ids"),
                F.flatten(sorted_chunks.words).alias("words"),
            )
        )

    def excerpts(self, documents: DataFrame) -> DataFrame:
        """Return the sampled ``documents`` with their original columns, one row per epoch in which each is sampled.

        Fully sampled documents keep their text; partially sampled ones contain only the sampled ranges.
        Rows with the same id, text and source take their remaining columns from an arbitrary duplicate.
        """
        sampled_ranges = self.pieces.groupBy("key", "row", "size", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "ranges"
            ),
            F.sum("n_words").alias("taken"),
        )

        def build_excerpt(words: Column) -> Column:
            slices = F.transform(
                "ranges", lambda span: F.slice(words, span.first_word + 1, span.n_words)
            )
            return F.concat_ws("", F.flatten(slices))

        full_text = F.col("original.text")
        words_with_whitespace = F.regexp_extract_all(
            full_text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        text = F.when(F.col("taken") == F.col("size"), full_text).otherwise(
            bind(words_with_whitespace, build_excerpt)
        )
        keyed_docs = documents.select(
            document_key("source").alias("key"), F.struct("*").alias("original")
        )
        sampled_docs = keyed_docs.dropDuplicates(["key"]).join(
            store(sampled_ranges), "key"
        )
        return sampled_docs.select(
            F.col("original").withField("text", text).alias("excerpt")
        ).select("excerpt.*")


def mix_sources(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample ``documents`` in proportion to the ``weight`` of each ``source``, capped at ``max_epochs``.

    Each source's words are concatenated and split into blocks, and shard slots are randomly allocated to
    sources. A source's samples are numbered across shards, mapped to block indices by a pseudorandom
    permutation per source and epoch, and joined to the blocks on that index. As a result, each epoch samples
    without replacement, each source meets its target word count exactly, and no step groups by source alone.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and
    duplicate weight entries are summed. Null and empty texts have size 0 and are never sampled. Duplicate
    rows count as separate documents. The mix depends on the rows and seed, not on row order or partitioning.
    """
    doc_sizes = store(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            document_key("source").alias("key"),
            "doc_id",
            "source",
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = _allocate_source_budgets(doc_sizes, weights, settings)
    samples = _sample_blocks(sources, settings).withColumnsRenamed(
        {"source": "drawn_source", "block": "drawn_block"}
    )
    join_condition = F.col("source").eqNullSafe(F.col("drawn_source")) & (
        F.col("block") == F.col("drawn_block")
    )
    chunks = (
        _split_into_blocks(doc_sizes, settings)
        .join(force_sort_merge_join(samples), join_condition)
        .withColumn(
            "n_words",
            F.least("n_words", F.col("wanted_words") - F.col("offset")).cast("int"),
        )
        .filter(F.col("n_words") > 0)
        .select(
            "shard",
            "slot",
            "offset",
            "epoch",
            *doc_sizes.columns,
            "first_word",
            "n_words",
        )
    )
    return Mix(doc_sizes, sources, chunks)


def assign_weights_round_robin(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, with sources in code point order and nulls last."""
    sources = number_rows(
        store(documents.select("source").distinct()),
        [F.asc_nulls_last("source")],
        "number",
    )
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return sources.select("source", F.lit(list(weights))[weight_index].alias("weight"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each round pairs up the indices and
    swaps each pair based on one pseudorandom bit, so it works for any size without a lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _allocate_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, capping each source and redistributing the excess (water-filling).

    Each target is ``min(cap, level * weight)`` for a common level. Sources are sorted by ``cap / weight``, and
    a candidate level is computed for each, assuming only the preceding sources are capped. The common level
    is the maximum of these candidates.
    """
    sources = store(
        doc_sizes.select("source", "size")
        .unionByName(
            weights.select("source", F.col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("source_size").isNotNull())
    )
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    cap = F.col("source_size") * settings.max_epochs
    weight = F.col("weight")
    cumulative_totals = running_totals(
        sources.filter(weight > 0),
        [cap / weight, "source"],
        {"caps": cap, "weights": weight},
    )
    candidate_levels = F.try_divide(
        settings.budget * total_words - F.col("caps") + cap,
        total_weight - F.col("weights") + weight,
    )
    level = cumulative_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn("target", F.least(cap, weight * level))


def _split_into_blocks(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Split each source's documents at block boundaries, returning one chunk per document and ``block``."""
    block_size = settings.block_words
    sort_keys = [F.xxhash64(F.lit(settings.seed), "key"), "key", "row"]
    doc_offsets = running_totals(
        doc_sizes.filter(F.col("size") > 0),
        sort_keys,
        {"end": F.col("size")},
        within=["source"],
    )
    start = F.col("end") - F.col("size")
    end = F.col("end")
    block_start = F.col("block") * block_size
    block_ids = F.sequence(
        _integer_divide(start, block_size), _integer_divide(end - 1, block_size)
    )
    chunk_start = F.greatest(start, block_start)
    return doc_offsets.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "first_word": (chunk_start - start).cast("int"),
            "offset": chunk_start - block_start,
            "n_words": F.least(end, block_start + block_size) - chunk_start,
        }
    )


def _sample_blocks(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the sampled ``source``, ``epoch``, ``block`` and remaining word budget per ``shard`` and ``slot``."""
    block_size = settings.block_words
    source_size = F.col("source_size")
    target_words = F.round("target").cast("long")
    n_blocks = _integer_divide(source_size + block_size - 1, block_size)
    n_full_blocks = _integer_divide(source_size, block_size)
    quota = _integer_divide(target_words, source_size) * n_blocks + _integer_divide(
        target_words % source_size + block_size - 1, block_size
    )
    allocations = _allocate_slots(
        sources.filter(target_words > 0).withColumn("quota", quota), settings
    )
    numbered_slots = running_totals(
        allocations, ["shard"], {"drawn": F.size("slots")}, within=["source"]
    ).select(
        "shard",
        "source",
        "source_size",
        "target",
        (F.col("drawn") - F.size("slots")).alias("earlier"),
        F.posexplode("slots").alias("place", "slot"),
    )
    sample_index = F.col("earlier") + F.col("place")
    epoch, epoch_step = F.col("epoch"), F.col("turn")
    # A source's partial block comes last in every epoch, so the word count preceding a sample needs no lookup.
    shuffled_index = permute_index(
        epoch_step, F.col("full_blocks"), F.col("shuffle_key")
    )
    return (
        numbered_slots.withColumns(
            {
                "epoch": _integer_divide(sample_index, n_blocks),
                "turn": sample_index % n_blocks,
                "full_blocks": n_full_blocks,
            }
        )
        .withColumn("shuffle_key", F.xxhash64(F.lit(settings.seed), "source", epoch))
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            F.when(epoch_step < F.col("full_blocks"), shuffled_index)
            .otherwise(epoch_step)
            .alias("block"),
            (target_words - epoch * source_size - epoch_step * block_size).alias(
                "wanted_words"
            ),
        )
    )


def _allocate_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the ``slots`` of each ``shard`` to sources.

    Each source gets ``quota`` consecutive indices (``ticket``), and one global permutation maps them to slots.
    Per-shard counts are therefore multinomial, conditioned on each source's total matching its quota.
    """
    total_slots = sources.agg(F.sum("quota")).first()[0] or 0
    end, start = F.col("end"), F.col("first_ticket")
    global_slot = permute_index(
        F.col("ticket"), F.lit(total_slots), F.lit(settings.seed)
    )
    source_columns = ("source", "source_size", "target")
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return store(
        running_totals(sources, ["source"], {"end": F.col("quota")})
        .withColumn(
            "first_ticket",
            F.explode(
                F.sequence(end - F.col("quota"), end - 1, F.lit(_TICKETS_PER_ROW))
            ),
        )
        .repartition(n_partitions, start)
        .withColumn(
            "ticket",
            F.explode(F.sequence(start, F.least(end, start + _TICKETS_PER_ROW) - 1)),
        )
        .select(*source_columns, global_slot.alias("place"))
        .groupBy(
            _integer_divide(F.col("place"), settings.blocks_per_shard).alias("shard"),
            *source_columns,
        )
        .agg(
            F.sort_array(
                F.collect_list(F.col("place") % settings.blocks_per_shard)
            ).alias("slots")
        )
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
