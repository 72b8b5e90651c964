"""Predict claim denials with a logistic regression on features available when a claim is received."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, floor, least, lit, when

from claimloom.functions.dates import utc_date
from claimloom.models.training import HASHED_FEATURES, fit_ridge, positive_probability
from claimloom.operators.enrich import is_denied

FEATURES = ["procedure_code", "diagnosis_code", "provider_id", "filing_delay"]

_MAX_DELAY_MONTHS = 4


def settled(claims: DataFrame) -> DataFrame:
    """Filter cleaned claims to those paid or denied, and add the `is_denied` label."""
    return claims.filter("claim_status IN ('PAID', 'DENIED')").withColumn(
        "is_denied", is_denied()
    )


def train(settled_claims: DataFrame, folder: str) -> PipelineModel:
    """Fit a coefficient for each procedure, diagnosis, provider and filing delay."""
    label = col("is_denied").cast("double").alias("label")
    examples = (
        _with_features(settled_claims)
        .groupBy(*FEATURES, label)
        .agg(count("*").alias("weight"))
    )
    return fit_ridge(
        examples,
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(family="binomial", standardization=False, tol=1e-4),
        penalty=5,
        neutral_examples=[{"label": 0.0, "weight": 1}, {"label": 1.0, "weight": 1}],
        folder=folder,
    )


def score(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """Add `denial_probability` to cleaned claims. Claim status and payment are not used as features."""
    scored = model.transform(_with_features(claims))
    return scored.select(
        *claims.columns, positive_probability().alias("denial_probability")
    )


def _with_features(claims: DataFrame) -> DataFrame:
    delay_months = floor(datediff(utc_date("received_at"), "service_date") / 30)
    delay_bucket = (
        when(delay_months.isNull(), "undated")
        .when(delay_months < 0, "before service")
        .otherwise(least(delay_months, lit(_MAX_DELAY_MONTHS)).cast("string"))
    )
    return claims.withColumn("filing_delay", delay_bucket)
