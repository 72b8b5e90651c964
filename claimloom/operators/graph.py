"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if

from claimloom.operators.joins import null_safe_join
from claimloom.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each `node` with its `root`, the smallest node in its connected component.

    Edges must be (`low`, `high`) pairs with low < high.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. Long chains converge in a logarithmic number of
    iterations, and the edge count never grows.
    """
    has_changes = True
    while has_changes:
        edges, metrics = scratch.stage_and_measure(
            _small_star(_large_star(edges)), moved=count_if("moved")
        )
        has_changes = metrics["moved"] > 0
    roots = edges.selectExpr("low AS node", "low AS root").distinct()
    return edges.selectExpr("high AS node", "low AS root").unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr(
        "coalesce(lowest, low) AS low", "high", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        null_safe_join(edges, _min_neighbours(edges), ["high"])
        .selectExpr(
            "lowest AS low",
            "IF(low = lowest, high, low) AS high",
            "moved OR low <> lowest AS moved",
        )
        .groupBy("low", "high")
        .agg(bool_or("moved").alias("moved"))
    )
