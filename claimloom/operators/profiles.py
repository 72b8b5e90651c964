"""Profile raw feeds without cleaning or deduplicating them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    when,
    zeroifnull,
)

from claimloom.functions.moments import Moments, approx_mean_and_stddev
from claimloom.functions.money import (
    cents_to_dollars,
    is_extreme_amount,
    divide_and_round,
    to_cents_double,
)
from claimloom.functions.text import is_blank
from claimloom.operators.joins import union_all
from claimloom.operators.ordering import with_running_totals


def profile_claims(claims: DataFrame) -> DataFrame:
    """Count missing IDs and negative payments by raw claim status."""
    return claims.groupBy("claim_status").agg(
        count("*").alias("claim_count"),
        _count_nulls("claim_id"),
        _count_nulls("member_id"),
        _count_nulls("provider_id"),
        count_if(col("paid_amount") < 0).alias("negative_paid_amount_count"),
    )


def profile_members(members: DataFrame) -> DataFrame:
    """Count missing IDs, names, birth dates and states by raw plan ID."""
    return members.groupBy("plan_id").agg(
        count("*").alias("member_count"),
        _count_nulls("member_id"),
        _count_blanks("full_name"),
        _count_nulls("date_of_birth"),
        _count_blanks("state"),
    )


def profile_providers(providers: DataFrame) -> DataFrame:
    """Count missing IDs, names, NPIs and states by raw specialty."""
    return providers.groupBy("specialty").agg(
        count("*").alias("provider_count"),
        _count_nulls("provider_id"),
        _count_blanks("provider_name"),
        _count_blanks("npi"),
        _count_blanks("state"),
    )


def count_value_frequencies(**dfs_by_column: DataFrame) -> DataFrame:
    """Count occurrences of each non-null value, most frequent first. Each keyword names a column of its DataFrame."""
    values = union_all(
        df.select(lit(column).alias("column_name"), col(column).alias("column_value"))
        for column, df in dfs_by_column.items()
    )
    return (
        values.dropna()
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
        .orderBy("column_name", desc("row_count"), "column_value")
    )


def summarize_billed_amounts(claims: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact quartiles of billed amounts.

    Spark's exact `percentile` collects all values in one task, so quartiles are derived from the cumulative
    counts of a histogram instead. The mean and standard deviation fall back to floating point if any amount
    is extreme.
    """
    histogram = (
        claims.select(to_cents_double("billed_amount").alias("cents"))
        .dropna()
        .groupBy("cents")
        .count()
    )
    moments = Moments.aggregate(
        when(~is_extreme_amount("cents"), col("cents")).cast("long"), col("count")
    )
    approx_mean, approx_stddev = approx_mean_and_stddev(
        col("cents"), col("count"), sample=True
    )
    use_approx = bool_or(is_extreme_amount("cents"))
    exact_mean = cents_to_dollars(divide_and_round(moments.total, moments.count))
    return with_running_totals(histogram, "cents", ["count"]).agg(
        zeroifnull(F.sum("count")).alias("value_count"),
        when(use_approx, F.round(approx_mean, 2))
        .otherwise(exact_mean)
        .alias("mean_billed"),
        F.round(
            when(use_approx, approx_stddev).otherwise(moments.stddev(sample=True)), 2
        ).alias("stddev_billed"),
        cents_to_dollars(F.min("cents")).alias("min_billed"),
        *(_percentile(percent).alias(f"p{percent}_billed") for percent in (25, 50, 75)),
        cents_to_dollars(F.max("cents")).alias("max_billed"),
    )


def _count_nulls(column: str) -> Column:
    return count_if(isnull(column)).alias(f"missing_{column}_count")


def _count_blanks(column: str) -> Column:
    return count_if(is_blank(column)).alias(f"missing_{column}_count")


def _percentile(percent: int) -> Column:
    """Aggregate cumulative counts into a percentile, using linear interpolation in integer arithmetic."""
    scaled_index = (col("count_overall") - 1) * percent
    first_index = col("count_before")
    last_index = col("count_before") + col("count") - 1
    lower = F.max(when(first_index * 100 <= scaled_index, col("cents")))
    upper = F.min(when(last_index * 100 >= scaled_index, col("cents")))
    return cents_to_dollars(
        divide_and_round(
            lower * 100 + (upper - lower) * F.max(scaled_index % 100), lit(100)
        )
    )
