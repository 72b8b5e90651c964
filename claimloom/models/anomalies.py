"""Detect claims that are anomalous overall, even if they trigger no fraud rule.

The model has three conditional factors: procedure given specialty, diagnosis given procedure, and amount given
procedure. Each is scored as surprisal in nats minus the baseline surprisal for its context, so a specialty is not
penalized just for billing a wide range of procedures. All learned parameters are count-based lookup tables, each
built with one aggregation and applied with one join.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from claimloom.operators.joins import null_safe_join
from claimloom.operators.sketches import approximate_quantiles
from claimloom.session import map_concurrently

# Log amounts are scored with a Student's t-distribution, whose heavy tails keep one factor from dominating the score.
_DEGREES_OF_FREEDOM = 4
_QUARTILES = {"low": 25, "middle": 50, "high": 75}
_IQR_PER_STDDEV = 1.349
# A prior (pseudo-count and standard deviation) smooths rare procedures; the minimum deviation handles flat fees.
_PRIOR_CLAIMS = 2
_PRIOR_DEVIATION = 0.5
_LEAST_DEVIATION = 0.05


@dataclass(frozen=True)
class AnomalyModel:
    """Baseline distributions of procedures by specialty, diagnoses by procedure, and amounts by procedure."""

    procedures: DataFrame
    diagnoses: DataFrame
    amounts: DataFrame

    @classmethod
    def train(cls, member_claims: DataFrame) -> Self:
        """Fit the model on member claims, assuming most are legitimate."""
        return cls(
            _compute_surprisal(member_claims, "provider_specialty", "procedure_code"),
            _compute_surprisal(member_claims, "procedure_code", "diagnosis_code"),
            _compute_amount_baselines(member_claims),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        return cls(
            *(spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls))
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        spark = self.amounts.sparkSession
        table_names = [field.name for field in fields(self)]
        map_concurrently(
            spark,
            lambda name: getattr(self, name).write.parquet(f"{folder}/{name}"),
            table_names,
        )

    def score(self, member_claims: DataFrame) -> DataFrame:
        """Add the three surprisal scores, their sum as `anomaly_score`, and the name of the largest as `main_reason`.

        Null values score zero. Combinations unseen in training get the maximum learned surprisal.
        """
        scored = _with_surprisal(member_claims, self.procedures, "procedure_surprise")
        scored = _with_surprisal(scored, self.diagnoses, "diagnosis_surprise")
        scored = null_safe_join(scored, self.amounts, ["procedure_code"], "left")
        scored = scored.withColumn("amount_surprise", _amount_surprisal())
        surprisals = {
            reason: F.col(f"{reason}_surprise")
            for reason in ("procedure", "diagnosis", "amount")
        }
        reasons = [
            struct(col.alias("size"), lit(reason).alias("name"))
            for reason, col in surprisals.items()
        ]
        return scored.select(
            *member_claims.columns,
            *surprisals.values(),
            sum(surprisals.values()).alias("anomaly_score"),
            greatest(*reasons)["name"].alias("main_reason"),
        )


def _compute_surprisal(claims: DataFrame, context: str, value: str) -> DataFrame:
    """Compute -log P(value | context) minus the context's entropy for each observed pair, floored at 0."""
    pairs = claims.dropna(subset=[context, value]).groupBy(context, value).count()
    baselines = pairs.groupBy(context).agg(
        (F.sum(F.col("count") * log("count")) / F.sum("count")).alias("usual")
    )
    surprisal = greatest(F.col("usual") - log("count"), lit(0.0))
    return null_safe_join(pairs, baselines, [context]).select(
        context, value, surprisal.alias("surprise")
    )


def _with_surprisal(
    claims: DataFrame, surprisals: DataFrame, output_col: str
) -> DataFrame:
    context, value, _ = surprisals.columns
    unseen_score = when(
        isnotnull(context) & isnotnull(value),
        surprisals.agg(F.max("surprise")).scalar(),
    )
    joined = null_safe_join(claims, surprisals, [context, value], "left")
    return joined.withColumn(
        output_col, coalesce("surprise", unseen_score, lit(0.0))
    ).drop("surprise")


def _compute_amount_baselines(claims: DataFrame) -> DataFrame:
    """Estimate the location and scale of each procedure's log amounts, using quartiles for robustness to outliers."""
    q1, median, q3 = (log(name) for name in _QUARTILES)
    variance = F.pow((q3 - q1) / _IQR_PER_STDDEV, 2)
    pooled = (F.col("claims") * variance + _PRIOR_CLAIMS * _PRIOR_DEVIATION**2) / (
        F.col("claims") + _PRIOR_CLAIMS
    )
    stddev = greatest(sqrt(pooled), lit(_LEAST_DEVIATION))
    billed_claims = claims.filter("billed_amount > 0 AND procedure_code IS NOT NULL")
    return (
        approximate_quantiles(
            billed_claims, "procedure_code", "billed_amount", _QUARTILES
        )
        .withColumnRenamed("count", "claims")
        .select(
            "procedure_code",
            median.alias("usual_log_amount"),
            stddev.alias("log_deviation"),
        )
    )


def _amount_surprisal() -> Column:
    z_score = (log("billed_amount") - F.col("usual_log_amount")) / F.col(
        "log_deviation"
    )
    return zeroifnull(
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_score * z_score / _DEGREES_OF_FREEDOM)
    )
