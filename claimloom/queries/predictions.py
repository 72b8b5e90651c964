"""Train models on historical data, save them for reuse, and score later data."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimloom.models import denials, high_cost, payments
from claimloom.models.anomalies import AnomalyModel
from claimloom.models.forecast import forecast_paid
from claimloom.models.segments import build_billing_profiles, segment_providers
from claimloom.operators.aggregates import monthly_cost_by_plan_state
from claimloom.operators.costs import member_year_features
from claimloom.operators.fraud_flags import is_flagged, with_evidence
from claimloom.operators.fraud_rules import REPORT_RULE_SET
from claimloom.operators.ordering import rank_by_amount
from claimloom.queries.shared import (
    load_initial_member_claims,
    new_output_folder,
    load_claims_for_screening,
    load_valid_claims,
)
from claimloom.sources.scratch import stage

TRAINING_ENDS = datetime(2026, 1, 1, tzinfo=UTC)


def denial_risk_model(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_ENDS
) -> DataFrame:
    """Train on settled claims received before the cutoff and return denial probabilities and labels for later ones."""
    claims = denials.settled(load_valid_claims(spark, data_dir))
    is_training = col("received_at") < training_ends
    model = denials.train(
        claims.filter(is_training), new_output_folder(spark, "denial-model")
    )
    scored = denials.score(model, claims.filter(~is_training))
    return scored.select("claim_id", "received_at", "is_denied", "denial_probability")


def expected_payment_model(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_ENDS
) -> DataFrame:
    """Train on paid claims ingested before the cutoff and predict payments for pending and later paid claims."""
    claims = load_initial_member_claims(spark, data_dir).filter(
        "billed_amount > 0 AND claim_status IN ('PAID', 'PENDING')"
    )
    is_training = (col("claim_status") == "PAID") & (col("ingested_at") < training_ends)
    model = payments.train(
        claims.filter(is_training), new_output_folder(spark, "payment-model")
    )
    scored = payments.score(model, claims.filter(~is_training))
    return scored.select(
        "claim_id", "claim_status", "billed_amount", "paid_amount", "expected_paid"
    )


def high_cost_member_model(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Train on ``year - 1`` and score members in ``year`` for the risk of a high-cost claim the following year."""
    member_years = stage(
        high_cost.with_outcome(member_year_features(load_valid_claims(spark, data_dir)))
    )
    model = high_cost.train(
        member_years.filter(col("service_year") == year - 1),
        new_output_folder(spark, "member-model"),
    )
    scored = high_cost.score(model, member_years.filter(col("service_year") == year))
    return scored.select("member_id", "high_cost_next_year", "risk_score")


def provider_billing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into six segments and return each provider's billing profile and segment."""
    return segment_providers(build_billing_profiles(load_valid_claims(spark, data_dir)))


def monthly_paid_forecast(
    spark: SparkSession, data_dir: str, budget_year: int = 2026
) -> DataFrame:
    """Forecast the budget year's monthly payments by plan and state from the previous two years' linear trend."""
    costs = monthly_cost_by_plan_state(load_initial_member_claims(spark, data_dir))
    return forecast_paid(costs, first_month=date(budget_year - 2, 1, 1))


def claim_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claims not flagged by the three report rules by anomaly score, with the reason for each score."""
    claims = load_claims_for_screening(spark, data_dir, "diagnosis_code")
    model_dir = new_output_folder(spark, "anomaly-model")
    AnomalyModel.train(claims).save(model_dir)
    unflagged_claims = (
        with_evidence(claims, REPORT_RULE_SET)
        .filter(~is_flagged(REPORT_RULE_SET))
        .select(claims.columns)
    )
    scored = (
        AnomalyModel.load(spark, model_dir)
        .score(unflagged_claims)
        .withColumn("anomaly_score", F.round("anomaly_score", 2))
    )
    return rank_by_amount(stage(scored), "anomaly_score", "anomaly_rank")
