"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.runtime import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root ``node`` in ``edges`` (``node``, ``other``) with its root as ``component``.

    A component's root is its smallest node, and edges are directed from larger to smaller. In each iteration
    a node keeps only its smallest parent, jumps to that parent's own, and links its other parents to it.
    This pointer jumping halves path lengths, so the iteration count is logarithmic in the longest path.
    The loop converges when every component is a star. The edges of a high-degree node are only
    aggregated or joined, never collected. ``edges`` is read twice.
    """
    directed_edges = _orient_edges(edges, F.col("node"), F.col("other"))
    while True:
        parents = store(
            directed_edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("lowest").alias("onward")
        )
        joined_edges = store(
            directed_edges.join(parents, "node").join(grandparents, "parent", "left")
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        if joined_edges.filter(~is_min_parent | F.col("onward").isNotNull()).isEmpty():
            return parents.withColumnRenamed("lowest", "component")
        src = F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest"))
        directed_edges = _orient_edges(
            joined_edges, src, F.coalesce("onward", "parent")
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return edges.filter(src != dst).select(*endpoints)
