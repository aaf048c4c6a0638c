"""Tiled pairwise comparison within groups, and connected components to avoid listing all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence


def by_tile(members_df: DataFrame, group_col: str) -> GroupedData:
    """Replicate rows into tiles, pairing each `part` once with every part from 0 to `parts - 1`.

    The grouping keys are `group_col`, the lower part and the higher part.
    """
    return (
        members_df.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .groupBy(group_col, "low", "high")
    )


def least_reachable(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `num_nodes - 1` with the smallest node in their connected component.

    Linking each node to its label gives the same components as the full edge list.
    """
    roots = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
