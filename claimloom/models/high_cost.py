"""Predict which members will have a high-cost claim next year, using logistic regression on this year's utilization."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, zeroifnull

from claimloom.models.training import fit_ridge, positive_probability

# Prior-year cost is excluded because it is always zero in the first year of data, which is the training year.
MEASURES = (
    "total_claims",
    "denied_claims",
    "high_cost_claims",
    "active_months",
    "distinct_providers",
    "distinct_procedures",
    "total_paid",
    "total_billed",
)
FEATURES = [f"log_{measure}" for measure in MEASURES]


def with_outcome(member_years: DataFrame) -> DataFrame:
    """Add the `high_cost_next_year` label to yearly member features, based on the data observed so far."""
    next_year = (
        Window.partitionBy("member_id").orderBy("service_year").rangeBetween(1, 1)
    )
    return member_years.withColumn(
        "high_cost_next_year", zeroifnull(F.max("high_cost_claims").over(next_year)) > 0
    )


def train(labelled_years: DataFrame, folder: str) -> PipelineModel:
    """Fit the model on labelled member years. Data for each row's following year must be complete."""
    label = col("high_cost_next_year").cast("double").alias("label")
    zero_features = dict.fromkeys(FEATURES, 0.0)
    return fit_ridge(
        _with_features(labelled_years).select(*FEATURES, label, lit(1).alias("weight")),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(family="binomial", tol=1e-4),
        penalty=10,
        neutral_examples=[
            {**zero_features, "label": outcome, "weight": 1} for outcome in (0.0, 1.0)
        ],
        folder=folder,
    )


def score(model: PipelineModel, member_years: DataFrame) -> DataFrame:
    """Add `risk_score`, the probability of a high-cost claim in the following year."""
    scored = model.transform(_with_features(member_years))
    return scored.select(
        *member_years.columns, positive_probability().alias("risk_score")
    )


def _with_features(member_years: DataFrame) -> DataFrame:
    log_features = (log1p(greatest(measure, lit(0))) for measure in MEASURES)
    return member_years.withColumns(dict(zip(FEATURES, log_features)))
