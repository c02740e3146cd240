"""Partition documents into size-balanced shards while co-locating linked documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.llm.columns import text_or_empty, extract_words
from stockloom.llm.runtime import store
from stockloom.operators.ordering import running_totals

# Per-record overhead in a shard, in addition to the text.
RECORD_BYTES = 16

# Moves with similar gain per byte are hashed into this many buckets, each accepted or rejected as a whole.
_PRIORITY_BUCKETS = 64
_LEAVING, _ENTERING = -1, 1

# Texts whose shingles have a Jaccard similarity of 0.75 share a band with probability 1 - (1 - 0.75^2)^8, or 99.9%.
_SHINGLE_WORDS = 5
_BANDS, _HASHES_PER_BAND = 8, 2


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    shards: int = 40,
    slack: float = 0.02,
    passes: int = 4,
) -> DataFrame:
    """Assign documents to shards by balanced label propagation over ``links`` (``doc_id``, ``other_id``, ``weight``).

    Documents are first ordered by text hash and split into ranges of equal byte size, so every shard
    starts within one document of the mean. In each pass, a document proposes a move to the shard where it
    has the most link weight. Moves are accepted in descending order of gain per byte, as long as the target
    shard stays below ``mean * (1 + slack)`` and the source shard above ``mean * (1 - slack)``. A group too
    large for one shard is therefore split.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus ``RECORD_BYTES``),
    ``text_crc32``, ``shard`` and ``slot``, the zero-based row index within the shard. Null text is treated
    as empty. Links with a null or unknown endpoint are ignored, and links to a duplicate id apply to only
    one of its rows. Ties go to the lower shard. With fewer documents than shards, some shards stay empty.
    """
    if shards < 1 or slack < 0:
        raise ValueError("shards must be positive, and slack not negative")
    size = F.col("size")
    doc_stats = store(
        documents.select(
            "doc_id",
            *_size_and_checksum(),
            F.xxhash64(text_or_empty()).alias("content"),
        )
    )
    mean_bytes = (doc_stats.agg(F.sum(size)).first()[0] or 1) / shards
    # A row's end offset in hash order is unique and deterministic, so it serves as the node id.
    nodes = running_totals(doc_stats, ["content", "doc_id"], {"node": size}).drop(
        "content"
    )
    assignments = store(
        nodes.withColumn(
            "shard", F.floor((F.col("node") - size / 2) / mean_bytes).cast("int")
        )
    )
    edges = _build_bidirectional_edges(assignments, links)
    for pass_index in range(passes):
        moves = store(
            _propose_moves(assignments, edges).withColumn(
                "priority", F.when(_is_eligible_to_move(pass_index), _move_priority())
            )
        )
        if moves.filter("gain > 0").isEmpty():
            break
        new_shard = F.when(
            _is_within_quota(moves, shards, mean_bytes, slack), F.col("wanted")
        ).otherwise(F.col("shard"))
        assignments = moves.withColumn("shard", new_shard).select(*assignments.columns)
    numbered = running_totals(
        assignments, ["node"], {"count": F.lit(1)}, within=["shard"]
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("count") - 1).alias("slot")
    )


def build_content_links(documents: DataFrame, duplicate_weight: int = 4) -> DataFrame:
    """Link each document to the lowest id with the same text, and that id to the lowest id sharing each of its keys.

    A text has nine similarity keys: its longest line and eight MinHash bands over all its word shingles.
    A link's weight is a third of the number of keys that produced it, rounded up, so more similar texts get
    higher weights, though by default lower than exact duplicates. Linking to a group's lowest id creates at
    most one link per document and key, regardless of group size. Documents with a null id get no links.
    """
    valid_docs = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", text_or_empty().alias("text")
    )
    content_hashes = store(
        valid_docs.select("doc_id", F.xxhash64("text").alias("content"))
    )
    distinct_texts = store(_compute_similarity_keys(valid_docs))
    members = distinct_texts.select("doc_id", F.explode("keys").alias("key"))
    groups = members.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    shared_keys = store(groups.filter("doc_id < last").drop("last"))

    def link_to_canonical(
        df: DataFrame, canonical_docs: DataFrame, join_key: str
    ) -> DataFrame:
        joined = df.join(
            canonical_docs.select(join_key, F.col("doc_id").alias("other_id")), join_key
        )
        return joined.filter("doc_id != other_id").select("doc_id", "other_id")

    duplicate_links = link_to_canonical(
        content_hashes, distinct_texts, "content"
    ).withColumn("weight", F.lit(duplicate_weight))
    weight = F.ceil(F.count("*") / 3).cast("int").alias("weight")
    return duplicate_links.union(
        link_to_canonical(members, shared_keys, "key")
        .groupBy("doc_id", "other_id")
        .agg(weight)
    )


def cut_weight(assignments: DataFrame, links: DataFrame) -> float:
    """Return the total weight of the links whose endpoints are in different shards."""
    src_shards = assignments.select("doc_id", "shard")
    dst_shards = src_shards.toDF("other_id", "other_shard")
    joined = (
        links.select("doc_id", "other_id", "weight")
        .join(src_shards, "doc_id")
        .join(dst_shards, "other_id")
    )
    return joined.filter("shard != other_shard").agg(F.sum("weight")).first()[0] or 0


def write_shards(documents: DataFrame, assignments: DataFrame, folder: str) -> None:
    """Write documents to a new Parquet folder, partitioned by ``shard`` and ordered by ``slot``."""
    join_keys = ["doc_id", "size", "text_crc32"]
    records = documents.select(
        F.struct("doc_id", *_size_and_checksum()).alias("key"),
        F.struct(*documents.drop("shard", "slot")).alias("record"),
    )
    slots = assignments.select(F.struct(*join_keys).alias("key"), "shard", "slot")
    (
        slots.join(records.dropDuplicates(["key"]), "key")
        .select("record.*", "shard", "slot")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.parquet(folder, partitionBy="shard")
    )


def _size_and_checksum() -> tuple[Column, Column]:
    content = text_or_empty().cast("binary")
    return (F.length(content).cast("long") + RECORD_BYTES).alias("size"), F.crc32(
        content
    ).alias("text_crc32")


def _compute_similarity_keys(documents: DataFrame) -> DataFrame:
    """Return each distinct text's ``content`` hash, lowest ``doc_id``, and ``keys`` that near duplicates tend to share.

    Shingles are case-insensitive, and a text shorter than one shingle is treated as a single shingle.
    """
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.struct(F.octet_length(line), line)
    )
    tokenized = documents.select(
        "doc_id",
        F.xxhash64("text").alias("content"),
        F.xxhash64(F.array_max(lines)).alias("line"),
        extract_words(F.lower("text")).alias("words"),
    )
    n_shingles = F.greatest(F.size("words") - _SHINGLE_WORDS + 1, F.lit(1))
    word_cols = [f"word{position}" for position in range(_SHINGLE_WORDS)]
    shifted = [
        F.slice("words", position + 1, n_shingles).alias(name)
        for position, name in enumerate(word_cols)
    ]
    windows = tokenized.select(
        "doc_id", "content", "line", F.inline_outer(F.arrays_zip(*shifted))
    )
    min_hashes = [
        F.min(F.xxhash64(F.lit(seed), "shingle"))
        for seed in range(_BANDS * _HASHES_PER_BAND)
    ]
    bands = [F.xxhash64(*min_hashes[band::_BANDS]) for band in range(_BANDS)]
    return (
        windows.withColumn("shingle", F.xxhash64(*word_cols))
        .groupBy("content", "line")
        .agg(F.min("doc_id").alias("doc_id"), F.array("line", *bands).alias("keys"))
        .drop("line")
    )


def _build_bidirectional_edges(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Convert each link to two directed edges between nodes. ``is_senior`` marks the one toward the lower doc id."""
    node_ids = store(assignments.groupBy("doc_id").agg(F.min("node").alias("one")))
    joined = (
        links.select("doc_id", "other_id", "weight")
        .filter("doc_id != other_id AND weight > 0")
        .join(node_ids, "doc_id")
        .join(node_ids.toDF("other_id", "other"), "other_id")
    )

    def build_edge(src_col: str, dst_col: str, dst_has_lower_id: Column) -> Column:
        return F.struct(
            F.col(src_col).alias("node"),
            F.col(dst_col).alias("neighbour"),
            dst_has_lower_id.alias("is_senior"),
        )

    other_has_lower_id = F.col("other_id") < F.col("doc_id")
    edge_pair = F.array(
        build_edge("one", "other", other_has_lower_id),
        build_edge("other", "one", ~other_has_lower_id),
    )
    return store(joined.select(F.inline(edge_pair), "weight"))


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``wanted`` shard, where it has the most link weight, and the ``gain`` over its current shard."""
    shard_weights = (
        edges.join(
            assignments.select(
                F.col("node").alias("neighbour"), F.col("shard").alias("wanted")
            ),
            "neighbour",
        )
        .groupBy("node", "wanted")
        .agg(F.sum("weight").alias("pull"), F.max("is_senior").alias("follows_senior"))
    )
    current_weight = F.sum(
        F.when(F.col("wanted") == F.col("shard"), F.col("pull")).otherwise(0)
    )
    best_candidate = F.max(
        F.struct("pull", "follows_senior", -F.col("wanted"), "wanted")
    )
    return (
        assignments.join(shard_weights, "node", "left")
        .groupBy("node", *assignments.drop("node").columns)
        .agg(
            best_candidate.alias("best"), (F.max("pull") - current_weight).alias("gain")
        )
        .select(*assignments.columns, "gain", "best.wanted", "best.follows_senior")
    )


def _is_eligible_to_move(pass_index: int) -> Column:
    """Return whether a node may move in this pass. If all moved at once, two neighbours would just swap shards.

    Normally a node may only move toward a neighbour with a lower doc id. In every third pass, a pseudorandom
    half of the nodes may move to any shard.
    """
    return (
        F.xxhash64("node", F.lit(pass_index)) < 0
        if pass_index % 3 == 2
        else F.col("follows_senior")
    )


def _move_priority() -> Column:
    """Return a move's priority bucket: lower for fewer bytes per unit of gain, and null if there is no gain."""
    cost_class = F.floor(F.log2(F.col("size") / F.col("gain")))
    return F.when(
        F.col("gain") > 0,
        cost_class * _PRIORITY_BUCKETS
        + F.pmod(F.xxhash64("node"), F.lit(_PRIORITY_BUCKETS)),
    )


def _is_within_quota(
    moves: DataFrame, shards: int, mean_bytes: float, slack: float
) -> Column:
    """Return whether a move fits its current shard's outbound quota and the ``wanted`` shard's inbound quota.

    Moves are aggregated by priority bucket, which bounds the size of each window partition. Only two values
    per shard are collected to the driver: the last bucket that fits in each direction.
    """

    def build_entry(shard_col: str, direction: int, load: Column) -> Column:
        return F.struct(
            F.col(shard_col).alias("gate"),
            F.lit(direction).alias("direction"),
            load.alias("load"),
        )

    size = F.col("size")
    direction = F.col("direction")
    priority = F.col("priority")
    inbound_entry = F.when(
        priority.isNotNull(), build_entry("wanted", _ENTERING, F.lit(0))
    )
    entries = F.array(build_entry("shard", _LEAVING, size), inbound_entry)
    bucket_totals = (
        moves.select("size", "priority", F.inline(F.array_compact(entries)))
        .groupBy("gate", "direction", "priority")
        .agg(F.sum("size").alias("bytes"), F.sum("load").alias("load"))
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("gate", "direction").orderBy(priority.asc_nulls_last())
    )
    quota = slack * mean_bytes + direction * (
        mean_bytes - F.sum("load").over(Window.partitionBy("gate"))
    )
    within_quota = (
        bucket_totals.withColumn("quota", quota)
        .withColumn("queued", cumulative_bytes)
        .filter("queued <= quota")
    )
    cutoffs = {
        tuple(key): cutoff
        for *key, cutoff in within_quota.groupBy("gate", "direction")
        .max("priority")
        .collect()
    }

    def meets_cutoff(shard_col: str, move_direction: int) -> Column:
        return priority <= F.get(
            F.lit([cutoffs.get((shard, move_direction)) for shard in range(shards)]),
            shard_col,
        )

    return meets_cutoff("shard", _LEAVING) & meets_cutoff("wanted", _ENTERING)
