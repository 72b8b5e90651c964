"""Cluster providers by billing behavior, regardless of their declared specialty."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, lit, log

from claimloom.functions import money
from claimloom.models.training import fit_to_tolerance
from claimloom.operators.enrich import is_denied
from claimloom.sources.scratch import stage

FEATURES = ["log_claims", "log_billed", "denial_rate", "members_per_claim"]


def build_billing_profiles(claims: DataFrame) -> DataFrame:
    """Aggregate cleaned claims by provider: claim count, average billed amount, denial rate and members per claim."""
    claim_count = count("*")
    return (
        claims.filter("billed_amount > 0")
        .groupBy("provider_id")
        .agg(
            claim_count.alias("total_claims"),
            money.cents_to_dollars(
                money.sum_cents("billed_amount") / claim_count
            ).alias("avg_billed"),
            (count_if(is_denied()) / claim_count).alias("denial_rate"),
            (count_distinct("member_id") / claim_count).alias("members_per_claim"),
        )
    )


def segment_providers(
    profiles: DataFrame, num_segments: int = 6, seed: int = 7
) -> DataFrame:
    """Assign each provider a `segment` by running k-means on the standardized profiles."""
    profiles = stage(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumns(
        {"log_claims": log("total_claims"), "log_billed": log("avg_billed")}
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The default solver fails when there are fewer distinct points than segments.
        KMeans(
            k=num_segments, seed=seed, tol=1e-4, solver="row", predictionCol="segment"
        ),
    ]
    return (
        fit_to_tolerance(stages, features_df)
        .transform(features_df)
        .select(*profiles.columns, "segment")
    )
