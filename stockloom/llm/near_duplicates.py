"""Near-duplicate detection using an exact metric-space self-join on the Jaccard similarity of word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.columns import document_key
from stockloom.llm.components import connected_components
from stockloom.llm.kernels.jaccard_space import (
    OUTSIDE,
    JaccardSpace,
    HashSetBatch,
    meets_similarity_threshold,
    label_components,
)
from stockloom.llm.runtime import ship_package, store, stored_for_now
from stockloom.llm.shingle_sets import (
    generate_blocking_keys,
    profile_documents,
    select_candidate_sets,
)
from stockloom.operators.ordering import top_per_group

# A set's load is its shingle count plus this overhead, which also bounds the number of sets per task.
_SET_OVERHEAD = 1000
_PIVOT_CANDIDATES = 64
# Stop pivot partitioning when a cell retains more than this fraction of its parent region's probes.
_STALL_THRESHOLD = 0.75

_SET_COLUMNS = ("node", "size", "copies", "shingles")
_MEMBER_SCHEMA = (
    "region string, node long, size long, copies long, shingles binary, "
    "is_probe boolean, core_pivot long, parent_probes long"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and per-task load limit for the similarity join. ``task_load`` never affects the result."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    task_load: int = 1 << 20

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )


def jaccard_join(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Match documents with similar shingle sets and cluster them into connected components.

    Identical sets are deduplicated, and blocking splits the corpus into regions with no matches between them
    (see ``shingle_sets``). Pivots partition each region into Voronoi cells, and a set is replicated to another
    cell's window unless the triangle inequality rules out a match there. Cells are split recursively, by
    Spark until they fit in a task and then within the task, before being compared exactly.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    component, including its own) and ``n_links`` (the number of other rows it matches). Null texts and texts
    without words match nothing; texts shorter than a shingle form a single shingle. Duplicate rows match each
    other. ``component_id`` is null only if every id in the component is null. Other columns are dropped.
    """
    return _cluster_documents(documents, config, counts_links=True).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, with its columns unchanged.

    Texts without words are not clustered and are kept. Rows with the same id and text are deduplicated.
    """
    representatives = (
        _cluster_documents(documents, config, counts_links=False)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component", F.when(F.col("component").isNull(), F.col("key")))
        .agg(F.min("key").alias("key"))
    )
    keyed_docs = documents.select(
        document_key().alias("key"), F.struct("*").alias("original")
    )
    return (
        keyed_docs.join(store(representatives.select("key")), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("original.*")
    )


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig, counts_links: bool
) -> DataFrame:
    """Return each row's profile, component and match count. ``n_links`` may overcount unless ``counts_links`` is set."""
    ship_package(documents.sparkSession)
    profiles = profile_documents(documents, config.shingle_words, config.threshold)
    with stored_for_now(select_candidate_sets(profiles)) as sets:
        edges = _MetricJoin(
            generate_blocking_keys(sets), config, counts_links
        ).findings(sets)
        clustered_sets = store(
            _with_components(
                sets.select("node", "digest", "copies", "first_doc_id"), edges
            )
            .join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .withColumn(
                "n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
            )
        )
    component_ids = store(
        clustered_sets.groupBy("component").agg(
            F.min("first_doc_id").alias("component_id")
        )
    )
    return profiles.join(
        clustered_sets.join(component_ids, "component"), "digest", "left"
    ).withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    return labelled_nodes.withColumn("component", F.coalesce("component", "node"))


class _MetricJoin:
    """Similarity join by recursive partitioning. A *member* is a set in a region; ``is_probe`` is false for replicas."""

    def __init__(
        self, blocking_keys: DataFrame, config: SimilarityConfig, counts_links: bool
    ) -> None:
        self._points = blocking_keys
        self._space = JaccardSpace(config.threshold)
        self._task_load = config.task_load
        # Sets in a cell's core need no pairwise comparison. Within half the distance threshold of the pivot
        # they all match each other; within the full threshold they are at least connected through the pivot.
        self._core_similarity = (
            (1 + config.threshold) / 2 if counts_links else config.threshold
        )

    def findings(self, sets: DataFrame) -> DataFrame:
        """Return ``(node, other)`` edges whose ``n_links`` sum to each node's number of matches with other sets."""
        initial_members = _with_components(
            sets, self._points.withColumnRenamed("point", "other")
        ).select(
            F.col("component").cast("string").alias("region"),
            *_SET_COLUMNS,
            F.lit(True).alias("is_probe"),
            F.lit(None).cast("long").alias("core_pivot"),
            F.lit(None).cast("long").alias("parent_probes"),
        )
        with stored_for_now(initial_members) as members:
            return store(self._join(members))

    def _join(self, members: DataFrame) -> DataFrame:
        tasks, core_edges = [], []
        while True:
            oversized = self._oversized(members)
            small_region_members = members.join(
                oversized, "region", "left_anti"
            ).select("region", *_SET_COLUMNS, "is_probe")
            tasks.append(
                small_region_members.withColumns(
                    {"tile": F.lit(0), "is_target": F.lit(True)}
                )
            )
            stalled = oversized.filter("is_stalled AND probes > 0")
            splittable = oversized.filter("NOT is_stalled")
            if not stalled.isEmpty():
                stalled_members = store(members.join(stalled, "region"))
                tasks.append(self._tiles(stalled_members))
                core_edges.append(self._core_links(stalled_members))
            if splittable.isEmpty():
                return reduce(
                    DataFrame.unionByName,
                    core_edges,
                    self._compare(reduce(DataFrame.unionByName, tasks)),
                )
            members = self._divide(store(members.join(splittable, "region")))

    def _oversized(self, members: DataFrame) -> DataFrame:
        """Return regions over the task load limit, with the number of partitions needed for their members and probes.

        Each partition targets half a task's load. A region is marked as stalled if the last split barely
        shrank it, or if its probes fit in one partition, which makes further splitting unnecessary.
        """
        load = F.col("size") + _SET_OVERHEAD
        n_probes = F.count_if("is_probe")
        region_stats = members.groupBy("region").agg(
            F.ceil(2 * F.sum(load) / self._task_load).alias("parts"),
            F.ceil(
                2 * F.sum(load * F.col("is_probe").cast("int")) / self._task_load
            ).alias("probe_parts"),
            n_probes.alias("probes"),
            (n_probes > _STALL_THRESHOLD * F.max("parent_probes"))
            .eqNullSafe(True)
            .alias("is_stalled"),
        )
        return store(
            region_stats.filter("parts > 2").withColumn(
                "is_stalled", F.expr("is_stalled OR probe_parts <= 1")
            )
        )

    def _divide(self, members: DataFrame) -> DataFrame:
        """Split regions into cells. Each region is hash-partitioned, with its pivot candidates replicated to every partition."""
        space = self._space
        core_similarity = self._core_similarity

        def assign_cells(partition: pa.Table, candidates: pa.Table) -> pa.Table:
            return _assign_to_cells(partition, candidates, space, core_similarity)

        partitioned_members = members.select(
            "region",
            _hash_partition_id(F.col("parts")).alias("part"),
            *_SET_COLUMNS,
            "is_probe",
            "probes",
        )
        sample_order = [F.xxhash64("node", "region"), "node"]
        candidates = store(
            top_per_group(
                members.filter("is_probe"),
                ["region"],
                sample_order,
                _PIVOT_CANDIDATES,
                "draw",
            ).select("region", "parts", "node", "shingles")
        )
        replicated_candidates = candidates.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        cogrouped = partitioned_members.groupBy("region", "part").cogroup(
            replicated_candidates.groupBy("region", "part")
        )
        return store(cogrouped.applyInArrow(assign_cells, _MEMBER_SCHEMA))

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Tile cells that pivots cannot split, so each task compares one partition's probes with one partition's targets.

        A set is replicated only to partitions that share a blocking key with it. Core-to-core pairs are skipped.
        """
        n_partitions = F.col("parts")
        partition_id = F.col("part")
        other_id = F.col("other")
        # Core sets get separate partitions, numbered after the non-core ones.
        base_partition_id = _hash_partition_id(
            F.when(F.col("is_probe"), F.col("probe_parts")).otherwise(n_partitions)
        )
        partitioned_members = members.withColumn(
            "part",
            base_partition_id
            + F.when(F.col("core_pivot").isNull(), 0).otherwise(n_partitions),
        )
        member_keys = store(
            partitioned_members.select(
                "region", "node", "is_probe", "parts", "part"
            ).join(self._points, "node")
        )
        grouped_keys = member_keys.groupBy(
            "region",
            "point",
            partition_id.alias("other"),
            (partition_id >= n_partitions).alias("other_is_core"),
        )
        partitions_by_key = store(
            grouped_keys.agg(F.max("is_probe").alias("has_probes"))
        )
        tile_ids_by_role = F.array(
            F.when(F.col("is_probe"), 2 * n_partitions * partition_id + other_id),
            F.when(F.col("has_probes"), 2 * n_partitions * other_id + partition_id),
        )
        allowed_core_flags = F.when(
            partition_id < n_partitions, F.lit([False, True])
        ).otherwise(F.lit([False]))
        return (
            member_keys.withColumn("other_is_core", F.explode(allowed_core_flags))
            .join(partitions_by_key, ["region", "point", "other_is_core"])
            .select(
                "region", "node", F.posexplode(tile_ids_by_role).alias("role", "tile")
            )
            .dropna()
            .groupBy("region", "tile", "node")
            .agg(
                (F.min("role") == 0).alias("is_probe"),
                (F.max("role") == 1).alias("is_target"),
            )
            .join(members.select("region", *_SET_COLUMNS), ["region", "node"])
        )

    def _core_links(self, members: DataFrame) -> DataFrame:
        """Infer edges and match counts from the triangle inequality for the core pairs that ``_tiles`` skips."""
        core_members = members.filter(F.col("core_pivot").isNotNull())
        totals = store(
            core_members.groupBy("region").agg(F.sum("copies").alias("core_copies"))
        )
        n_links = F.when(
            F.col("is_probe"), F.col("core_copies") - F.col("copies")
        ).otherwise(0)
        return core_members.join(totals, "region").select(
            "node", F.col("core_pivot").alias("other"), n_links.alias("n_links")
        )

    def _compare(self, tasks: DataFrame) -> DataFrame:
        space = self._space

        def join_region(region: pa.Table) -> pa.Table:
            return _join_region(region, space)

        # A region's tiles are equally sized, so assign them to partitions round-robin rather than by hash.
        n_partitions = int(tasks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        assigned_tasks = tasks.withColumn(
            "lane",
            F.pmod(F.hash("region") + F.col("tile"), F.lit(n_partitions)).cast("int"),
        )
        grouped_tiles = assigned_tasks.repartitionById(n_partitions, "lane").groupBy(
            "lane", "region", "tile"
        )
        return grouped_tiles.applyInArrow(
            join_region, "node long, other long, n_links long"
        )


def _hash_partition_id(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("region", "node"), n_partitions)


def _assign_to_cells(
    partition: pa.Table,
    candidates: pa.Table,
    space: JaccardSpace,
    core_similarity: Fraction,
) -> pa.Table:
    sets = HashSetBatch.of(partition)
    pivots = space.pivots(HashSetBatch.of(candidates.sort_by("node")))
    intersection, union = sets.overlaps(pivots)
    is_core = meets_similarity_threshold(intersection, union, core_similarity)
    is_probe = partition["is_probe"].to_numpy()
    cells = []
    for cell, in_cell, in_window in space.cells(1 - intersection / union):
        in_core = is_core[:, cell] & (cell != OUTSIDE)
        columns = {
            "region": pa.repeat(
                f"{candidates['region'][0].as_py()}/{cell}", len(partition)
            ),
            **{name: partition[name] for name in _SET_COLUMNS},
            "is_probe": is_probe & in_cell,
            "core_pivot": pa.array(
                np.full(len(partition), pivots.nodes[cell]), mask=~in_core
            ),
            "parent_probes": partition["probes"],
        }
        cells.append(pa.table(columns).filter(in_window))
    return pa.concat_tables(cells)


def _join_region(region: pa.Table, space: JaccardSpace) -> pa.Table:
    """Count each probe's matches, and reduce the match graph to one edge per set while preserving connectivity."""
    sets = HashSetBatch.of(region)
    copies = region["copies"].to_numpy()
    edge_batches = [np.zeros((3, 0), np.int64)]
    for probes, targets, is_match in space.links(
        sets, region["is_probe"].to_numpy(), region["is_target"].to_numpy()
    ):
        nodes = sets.nodes[np.concatenate([probes, targets])]
        components = label_components(is_match, sets.nodes[probes], sets.nodes[targets])
        n_links = np.zeros(len(nodes), np.int64)
        n_links[: len(probes)] = (is_match & (probes[:, None] != targets)) @ copies[
            targets
        ]
        edge_batches.append(
            np.stack([nodes, components, n_links])[
                :, (nodes != components) | (n_links > 0)
            ]
        )
    return pa.table(
        dict(zip(("node", "other", "n_links"), np.concatenate(edge_batches, axis=1)))
    )
