"""Predict a claim's payment as its billed amount times a rate that depends on plan, specialty and procedure."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from claimloom.models.training import HASHED_FEATURES, fit_ridge

FEATURES = ["plan_id", "provider_specialty", "procedure_code"]

# Rates outside this range are data errors or write-offs, and are clipped for training.
_LOWEST_RATE, _HIGHEST_RATE = 0.05, 1.0


def train(paid_claims: DataFrame, folder: str) -> PipelineModel:
    """Fit the log of the paid-to-billed ratio, so plan coverage and procedure discounts are multiplicative.

    Member claims are pre-aggregated by feature combination, which gives the same least-squares fit.
    The optimizer then iterates over a table whose size depends only on feature cardinality.
    """
    rate = greatest(
        least(try_divide("paid_amount", "billed_amount"), lit(_HIGHEST_RATE)),
        lit(_LOWEST_RATE),
    )
    examples = (
        paid_claims.filter("billed_amount > 0")
        .groupBy(FEATURES)
        .agg(avg(log(rate)).alias("label"), count("*").alias("weight"))
    )
    return fit_ridge(
        examples,
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LinearRegression(standardization=False, tol=1e-4),
        penalty=0.2,
        neutral_examples=[{"label": 0.0, "weight": 1}],
        folder=folder,
    )


def score(model: PipelineModel, member_claims: DataFrame) -> DataFrame:
    """Add `expected_paid`, clipped between zero and the billed amount."""
    rate = least(exp("prediction"), lit(_HIGHEST_RATE))
    expected = greatest(col("billed_amount") * rate, lit(0.0))
    return model.transform(member_claims).select(
        *member_claims.columns, expected.alias("expected_paid")
    )
