"""Propagate risk from providers with billing bursts to providers who serve the same members."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from claimloom.operators.fraud_rules import FEED_RULE_SET
from claimloom.operators.joins import null_safe_join
from claimloom.session import map_concurrently
from claimloom.sources.scratch import ScratchSpace, stage

EDGES_PER_SLICE = 100_000


def propagate_risk(
    claims: DataFrame,
    min_burst_claims: int = FEED_RULE_SET.bursts.min_claims,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute a risk score between 0 and 1 for each provider in the cleaned claims.

    A member's risk is the mean score of their providers. A provider's score is the average of its share of claims
    on burst days and the mean risk of its members. The two updates alternate over the bipartite provider-member
    graph, so provider pairs are never generated. The edges are partitioned once per direction, and each iteration
    shuffles only the scores.

    `tolerance` bounds the *relative* error of every score, including very small scores far from any burst: once
    the largest relative change in iteration k is at most e, the relative error is at most (k + 1) e.
    """
    with ScratchSpace(claims.sparkSession) as scratch, ExitStack() as stack:
        inputs = [
            claims.select("provider_id", "member_id").distinct(),
            _compute_burst_shares(claims, min_burst_claims),
        ]
        edges, burst_shares = map_concurrently(
            claims.sparkSession, scratch.stage, inputs
        )
        by_provider, by_member = (
            stack.enter_context(_partition_edges(edges, key)) for key in edges.columns
        )
        scores = burst_shares.join(
            _compute_degrees(edges, "provider_id"), "provider_id"
        ).withColumn("risk", col("burst_share"))
        for iteration in count(1):
            delta = F.abs(col("risk") - col("previous_score"))
            unconverged_count = count_if(
                delta > col("previous_score") * (tolerance / (iteration + 1))
            )
            scores, metrics = scratch.stage_and_measure(
                _next_scores(by_provider, by_member, scores),
                unsettled=unconverged_count,
            )
            if not metrics["unsettled"]:
                return stage(
                    scores.selectExpr(
                        "provider_id",
                        "degree member_count",
                        "burst_share",
                        "risk risk_score",
                    )
                )


def _compute_burst_shares(claims: DataFrame, min_burst_claims: int) -> DataFrame:
    is_burst = isnotnull("service_date") & (col("count") >= min_burst_claims)
    burst_share = F.sum(when(is_burst, col("count")).otherwise(0)) / F.sum("count")
    daily_counts = claims.groupBy("provider_id", "service_date").count()
    return daily_counts.groupBy("provider_id").agg(burst_share.alias("burst_share"))


def _compute_degrees(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(key).agg(F.count("*").alias("degree"))


def _salt_bucket_count() -> Column:
    return ceil(col("degree") / EDGES_PER_SLICE)


@contextmanager
def _partition_edges(edges: DataFrame, key: str) -> Iterator[DataFrame]:
    """Partition the edges by `key` and cache them, salting hot keys. Lost cache partitions are recomputed."""
    salted = null_safe_join(edges, _compute_degrees(edges, key), [key])
    salted = salted.select(
        *edges.columns,
        pmod(xxhash64(*edges.columns), _salt_bucket_count()).alias("slice"),
    )
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = (
        salted.repartition(num_partitions, key, "slice")
        .sortWithinPartitions(key, "slice")
        .persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _next_scores(
    by_provider: DataFrame, by_member: DataFrame, scores: DataFrame
) -> DataFrame:
    member_risks = _mean_risk(by_provider, scores, "provider_id", "member_id")
    neighbor_risks = _mean_risk(by_member, member_risks, "member_id", "provider_id")
    previous_scores = scores.selectExpr(
        "provider_id", "burst_share", "risk AS previous_score"
    )
    return neighbor_risks.join(previous_scores, "provider_id").withColumn(
        "risk", expr("(burst_share + risk) / 2")
    )


def _mean_risk(
    edges: DataFrame, risks: DataFrame, source: str, target: str
) -> DataFrame:
    """Average the risk of each `target` node's neighbors.

    Every edge has a match. The left join only prevents the edges from becoming the build side of a hash join.
    """
    salted_risks = risks.select(
        source,
        "risk",
        explode(sequence(lit(0), _salt_bucket_count() - 1)).alias("slice"),
    )
    by_target = edges.join(salted_risks, [source, "slice"], "left").groupBy(target)
    return by_target.agg(F.count("*").alias("degree"), avg("risk").alias("risk"))
