"""Tests that compare models with baselines on held-out data and check for target leakage."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from claimloom.models import denials, payments, training
from claimloom.models.segments import build_billing_profiles, segment_providers
from claimloom.queries import predictions, predictions_sql
from tests.comparing import (
    assert_matches_sql,
    fetch_arrow_table,
    to_sorted_tuples,
    values,
)
from tests.rows import (
    claim,
    create_cleaned_claims,
    create_enriched_claims,
    provider,
    write_inputs,
)

pytestmark = pytest.mark.filterwarnings(
    "error::claimloom.models.training.ConvergenceWarning"
)


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_model_and_baseline_rows(tables, result_df, baseline_sql):
    """Return model and baseline results as pandas DataFrames, asserting that all but the last column match."""
    shared_columns = result_df.columns[:-1]
    assert_matches_sql(
        result_df.select(shared_columns),
        tables.duck,
        f"SELECT {', '.join(shared_columns)} FROM ({baseline_sql})",
    )
    return (
        result_df.toArrow().to_pandas(),
        fetch_arrow_table(tables.duck, baseline_sql).to_pandas(),
    )


def test_denial_model_outperforms_procedure_rate_baseline(spark, generated):
    result_df = predictions.denial_risk_model(spark, generated.folder)
    scored_pdf, baseline_pdf = get_model_and_baseline_rows(
        generated, result_df, predictions_sql.DENIAL_RATE_OF_PROCEDURE
    )
    assert scored_pdf.denial_probability.between(0, 1).all()
    assert scored_pdf.denial_probability.mean() == pytest.approx(
        scored_pdf.is_denied.mean(), abs=0.03
    )
    baseline_auc = area_under_roc(baseline_pdf.is_denied, baseline_pdf.denial_rate)
    assert (
        area_under_roc(scored_pdf.is_denied, scored_pdf.denial_probability)
        > baseline_auc
    )


def test_payment_model_outperforms_overall_rate_baseline(spark, generated):
    result_df = predictions.expected_payment_model(spark, generated.folder)
    scored_pdf, baseline_pdf = get_model_and_baseline_rows(
        generated, result_df, predictions_sql.PAYMENT_AT_OVERALL_RATE
    )
    assert scored_pdf.expected_paid.between(0, scored_pdf.billed_amount).all()
    scored_pdf, baseline_pdf = (
        pdf[pdf.claim_status == "PAID"] for pdf in (scored_pdf, baseline_pdf)
    )
    baseline_mae = (baseline_pdf.estimate - baseline_pdf.paid_amount).abs().mean()
    assert (
        scored_pdf.expected_paid - scored_pdf.paid_amount
    ).abs().mean() < 0.8 * baseline_mae


def test_member_model_auc_is_comparable_to_cost_ranking_baseline(spark, generated):
    result_df = predictions.high_cost_member_model(spark, generated.folder)
    scored_pdf, baseline_pdf = get_model_and_baseline_rows(
        generated, result_df, predictions_sql.HIGH_COST_OUTCOMES
    )
    assert scored_pdf.risk_score.between(0, 1).all()
    baseline_auc = area_under_roc(
        baseline_pdf.high_cost_next_year, baseline_pdf.total_paid
    )
    assert (
        area_under_roc(scored_pdf.high_cost_next_year, scored_pdf.risk_score)
        > baseline_auc - 0.03
    )


def test_segments_are_compact_clusters_of_exact_profiles(spark, generated):
    result_df = predictions.provider_billing_segments(spark, generated.folder)
    pdf, _ = get_model_and_baseline_rows(
        generated, result_df, predictions_sql.PROVIDER_BILLING_PROFILES
    )
    features = np.c_[
        np.log(pdf.total_claims),
        np.log(pdf.avg_billed),
        pdf.denial_rate,
        pdf.members_per_claim,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(6))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == pdf.segment).mean() >= 0.95
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= (features**2).sum() / 2


def test_fewer_providers_than_segments(spark):
    assert values(
        segment_providers(
            build_billing_profiles(create_cleaned_claims(spark, [claim()]))
        ),
        "segment",
    ) == [0]
    assert (
        values(
            segment_providers(build_billing_profiles(create_cleaned_claims(spark, []))),
            "segment",
        )
        == []
    )


def test_saved_denial_model_scores_unseen_codes_without_target_leakage(spark, tmp_path):
    train_rows = [
        claim(procedure_code="often", claim_status="DENIED"),
        claim(procedure_code="never"),
    ] * 40
    denials.train(
        denials.settled(create_cleaned_claims(spark, train_rows)),
        str(tmp_path / "model"),
    )
    test_rows = [
        claim(
            "often, denied",
            procedure_code="often",
            claim_status="DENIED",
            paid_amount=0.0,
        ),
        claim("often, paid", procedure_code="often"),
        claim("unseen", procedure_code=None, provider_id="new", service_date=None),
        claim("never", procedure_code="never"),
    ]
    scored_df = denials.score(
        PipelineModel.load(str(tmp_path / "model")),
        create_cleaned_claims(spark, test_rows),
    )
    risk = dict(to_sorted_tuples(scored_df, "claim_id", "denial_probability"))
    assert risk["often, denied"] == risk["often, paid"] > risk["unseen"] > risk["never"]


def test_payment_model_falls_back_to_billed_amount_without_paid_claims(spark, tmp_path):
    model = payments.train(create_enriched_claims(spark, []), str(tmp_path / "model"))
    assert values(
        payments.score(
            model, create_enriched_claims(spark, [claim(billed_amount=70.0)])
        ),
        "expected_paid",
    ) == [70.0]


def test_injected_anomalies_missed_by_rules_rank_first(spark, tmp_path):
    rng = random.Random(6)
    services = [
        ("heart", "echo", "H1", 900),
        ("heart", "pulse", "H2", 30),
        ("skin", "biopsy", "S1", 200),
    ]

    def create_service_claim(claim_id, service, **overrides):
        specialty, procedure, diagnosis, price = service
        defaults = {
            "member_id": claim_id,
            "provider_id": specialty,
            "service_date": f"2025-{rng.randint(1, 12)}-{rng.randint(1, 28)}",
            "procedure_code": procedure,
            "diagnosis_code": diagnosis,
            "billed_amount": round(price * rng.uniform(0.9, 1.1), 2),
        }
        return claim(claim_id, **defaults | overrides)

    claims = [
        create_service_claim(f"usual {i}", rng.choice(services)) for i in range(600)
    ]
    claims += [
        create_service_claim("procedure", services[2], provider_id="heart"),
        create_service_claim("diagnosis", services[0], diagnosis_code="S1"),
        create_service_claim("amount", services[1], billed_amount=300.0),
        create_service_claim("caught by a rule", services[2], billed_amount=90_000.0),
        create_service_claim(
            "blank",
            services[0],
            procedure_code=None,
            diagnosis_code=None,
            billed_amount=None,
        ),
    ]
    providers = [provider(name, specialty=name) for name in ("heart", "skin")]
    ranked_df = predictions.claim_anomaly_model(
        spark, write_inputs(tmp_path, claims=claims, providers=providers)
    )
    assert ranked_df.count() == len(claims) - 1
    top_anomalies = to_sorted_tuples(
        ranked_df.where("anomaly_rank <= 3"), "claim_id", "main_reason"
    )
    assert top_anomalies == [
        (reason, reason) for reason in ("amount", "diagnosis", "procedure")
    ]


def test_warns_when_training_does_not_converge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "MAX_ITERATIONS", 1)
    rows = [
        claim(
            provider_id=f"P{n % 7}", claim_status="DENIED" if n % 7 < n % 5 else "PAID"
        )
        for n in range(200)
    ]
    with pytest.warns(training.ConvergenceWarning, match="LogisticRegression"):
        denials.train(
            denials.settled(create_cleaned_claims(spark, rows)), str(tmp_path / "model")
        )
