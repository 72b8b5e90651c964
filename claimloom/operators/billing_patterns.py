"""Detect patterns across a member's claims: episodes of repeated procedures, and procedures billed together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    lag,
    lead,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from claimloom.functions import money
from claimloom.operators.enrich import is_denied
from claimloom.operators.joins import null_safe_join
from claimloom.sources.scratch import ScratchSpace, stage


def repeat_episodes(claims: DataFrame, max_gap_days: int = 6) -> DataFrame:
    """Sessionize cleaned claims into repeat episodes per member and procedure, with gaps of at most `max_gap_days`.

    Denied claims are excluded. Windows run on one row per day, so the date range bounds each window partition's size.
    """
    keys = ["member_id", "procedure_code"]
    eligible_claims = claims.filter(~is_denied()).dropna(
        subset=["service_date", "procedure_code"]
    )

    day = col("service_date")
    window = Window.partitionBy(*keys).orderBy(day)
    has_previous = coalesce(
        datediff(day, lag(day).over(window)) <= max_gap_days, lit(False)
    )
    has_next = datediff(lead(day).over(window), day) <= max_gap_days
    episode_days = (
        eligible_claims.groupBy(*keys, day)
        .count()
        .withColumns(
            {
                "start": when(~has_previous, day),
                "repeats": has_previous | has_next | (col("count") > 1),
            }
        )
        .filter("repeats")
        .select(*keys, day, F.max("start").over(window).alias("first_date"))
    )
    return (
        null_safe_join(eligible_claims, stage(episode_days), [*keys, "service_date"])
        .groupBy(*keys, "first_date")
        .agg(
            F.max(day).alias("last_date"),
            count("*").alias("claim_count"),
            count_distinct("provider_id").alias("distinct_providers"),
            money.total("paid_amount").alias("total_paid"),
            money.sum_dollars_or_zero(
                when(day > col("first_date"), col("paid_amount"))
            ).alias("repeat_paid"),
        )
    )


def co_billed_procedures(
    claims: DataFrame, min_visits: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Find frequent itemsets of two or more procedures billed in the same visit, as candidates for unbundling review.

    A visit groups cleaned claims by member, provider and service date. FP-growth finds itemsets of any size
    without enumerating each visit's subsets.
    """
    visits = (
        claims.dropna(subset=["service_date", "procedure_code"])
        .groupBy("member_id", "provider_id", "service_date")
        .agg(collect_set("procedure_code").alias("items"))
    )
    has_multiple_items = size("items") > 1
    with ScratchSpace(claims.sparkSession) as scratch:
        staged, metrics = scratch.stage_and_measure(
            visits.select(when(has_multiple_items, col("items")).alias("items")),
            visits=count("*"),
            baskets=count("items"),
        )
        min_count = max(
            min_visits, math.ceil(Fraction(str(min_support)) * metrics["visits"])
        )
        # Spark rounds minSupport * basket count up, so subtract 0.5 to guard against floating-point error.
        basket_support = (min_count - 0.5) / max(metrics["baskets"], min_count)
        num_partitions = int(
            claims.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        model = FPGrowth(minSupport=basket_support, numPartitions=num_partitions).fit(
            staged.dropna()
        )
        itemsets = model.freqItemsets.filter(
            has_multiple_items & (col("freq") >= min_count)
        ).select(
            array_join(sort_array("items"), "+").alias("procedure_codes"),
            size("items").alias("set_size"),
            col("freq").alias("visit_count"),
            try_divide("freq", lit(metrics["visits"])).alias("support"),
        )
        return stage(itemsets)
