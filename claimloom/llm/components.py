"""Compute connected components: first within each task, reducing dense subgraphs to trees, then across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from claimloom.operators.graph import connected_components
from claimloom.operators.joins import null_safe_join
from claimloom.sources.scratch import ScratchSpace


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find array `roots`, which maps each index to the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def with_component_ids(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add the minimum `node` (as `root`) and `first_id` (as `component_id`) of each node's connected component.

    Edges are (`one`, `other`) pairs. `nodes_df` is read twice, so pass a staged table.
    """
    normalized_edges_df = edges_df.filter("one <> other").selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    )
    roots_df = connected_components(
        scratch.stage(normalized_edges_df.distinct()), scratch
    )
    connected_df = scratch.stage(
        nodes_df.select("node", "first_id").join(roots_df, "node")
    )
    component_ids_df = connected_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = null_safe_join(connected_df, component_ids_df, ["root"]).drop(
        "first_id"
    )
    component_cols = {
        "root": coalesce("root", "node"),
        "component_id": coalesce("component_id", "first_id"),
    }
    return nodes_df.join(labeled_df, "node", "left").withColumns(component_cols)
