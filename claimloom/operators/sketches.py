"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    floor,
    inline,
    json_tuple,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    xxhash64,
)

from claimloom.sources.scratch import stage

# Theta sketches of 2**14 entries are exact up to that count and have a standard error of 0.8% beyond it.
SKETCH_LOG_SIZE = 14
# Quantile rank error is at most 1 / QUANTILE_ACCURACY + 1 / QUANTILE_STEPS, as a fraction of the row count.
QUANTILE_ACCURACY = 10_000
QUANTILE_STEPS = 2_000
QUANTILE_PERCENTS = (25, 50, 75, 99)

_TASKS_PER_SKETCH = 256


def monthly_sketches(member_claims: DataFrame) -> DataFrame:
    """Compute the claim count and mergeable member and provider sketches for each plan and month.

    Unlike HyperLogLog, a union of theta sketches depends only on the set of IDs, not on their order or duplicates.
    """
    return (
        member_claims.dropna(subset=["claim_month"])
        .groupBy("plan_id", "claim_month")
        .agg(
            count("*").alias("total_claims"),
            # Hash the IDs because sketches ignore empty strings.
            theta_sketch_agg(xxhash64("member_id"), SKETCH_LOG_SIZE).alias("members"),
            theta_sketch_agg(xxhash64("provider_id"), SKETCH_LOG_SIZE).alias(
                "providers"
            ),
        )
    )


def estimate_distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members and providers per plan by month, by year and overall, using only the sketches."""
    periods = array(
        date_format("claim_month", "yyyy-MM"),
        date_format("claim_month", "yyyy"),
        lit("all"),
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(column, SKETCH_LOG_SIZE)).alias(
            f"approx_{column}"
        )
        for column in ("members", "providers")
    ]
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("plan_id", "period")
        .agg(F.sum("total_claims").alias("total_claims"), *estimates)
    )


def approximate_quantiles(
    df: DataFrame, key: str, value_column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the non-null `count` and one column per named percentile for each key.

    Each percentile is an actual input value. Sketches are merged per batch of tasks, so no single task has to merge
    them all. Each batch is then represented by evenly spaced quantiles, weighted by its count.
    """
    probabilities = expr(
        f"array({', '.join(f'{step / QUANTILE_STEPS}D' for step in range(1, QUANTILE_STEPS + 1))})"
    )
    weighted_points = (
        df.withColumn("batch", floor(spark_partition_id() / _TASKS_PER_SKETCH))
        .groupBy(key, "batch")
        .agg(
            count(value_column).alias("weight"),
            percentile_approx(value_column, probabilities, QUANTILE_ACCURACY).alias(
                "points"
            ),
        )
        .select(key, "weight", explode("points").alias("point"))
        .groupBy(key, "point")
        .agg(F.sum("weight").alias("weight"))
    )
    key_window = Window.partitionBy(key)
    cumulative_weight, total_weight = (
        F.sum("weight").over(window)
        for window in (key_window.orderBy("point"), key_window)
    )
    ranked = weighted_points.withColumn(
        "percent", 100 * cumulative_weight / total_weight
    )
    quantiles = (
        expr(f"min(IF(percent >= {percentile}, point, NULL)) AS {name}")
        for name, percentile in percentiles.items()
    )
    return ranked.groupBy(key).agg(
        expr(f"sum(weight) DIV {QUANTILE_STEPS} AS count"), *quantiles
    )


def estimate_billed_quantiles(member_claims: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of positive billed amounts for each specialty."""
    billed_claims = member_claims.filter("billed_amount > 0")
    percentiles = {f"p{p}_billed": p for p in QUANTILE_PERCENTS}
    quantiles = approximate_quantiles(
        billed_claims, "provider_specialty", "billed_amount", percentiles
    )
    return quantiles.withColumnRenamed("count", "claim_count")


def find_heavy_billers(claims: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find provider-procedure pairs that account for at least `min_share` of the cleaned claims with a procedure.

    Every such pair is reported, no pair below `min_share / 2` is reported, and the count error is less than
    `min_share / 4` of the total. Tasks shuffle a frequent-items sketch instead of all their pairs. Sketches are
    merged per batch of tasks and the batch counts are summed, so no single task has to merge them all.
    """
    top_k = math.ceil(10 / min_share)
    pair_columns = ["provider_id", "procedure_code"]
    batches = stage(
        claims.dropna(subset=["procedure_code"])
        .select(
            to_json(struct(*pair_columns)).alias("pair"),
            spark_partition_id().alias("task"),
        )
        .groupBy(floor(col("task") / _TASKS_PER_SKETCH).alias("batch"))
        .agg(
            count("*").alias("claims"),
            expr(f"approx_top_k(pair, {top_k}, {2 * top_k})").alias("frequent"),
        )
    )
    return (
        batches.select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("approx_claims"))
        .withColumn("total_claims", batches.agg(F.sum("claims")).scalar())
        .filter(col("approx_claims") >= col("total_claims") * (0.75 * min_share))
        .select(
            json_tuple("item", *pair_columns).alias(*pair_columns),
            "approx_claims",
            "total_claims",
        )
    )
