"""Union multiple results into a single labeled DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames by column name, prepending a label column and filling missing columns with null."""
    labeled_dfs = (
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
