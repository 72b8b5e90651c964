"""Tests for cleaning claims and joining them to members and providers."""

from __future__ import annotations

from datetime import date

from claimloom.operators.enrich import get_invalid_claims
from tests.comparing import to_sorted_tuples, values
from tests.rows import (
    claim,
    create_cleaned_claims,
    day,
    create_enriched_claims,
    create_df,
    member,
    provider,
)


def test_splits_claims_into_valid_and_quarantined(spark):
    claims = [
        claim("lower case", claim_status=" paid "),
        claim("unpaid", paid_amount=0.0, billed_amount=None, service_date="2026-02-30"),
        claim("no member", member_id=None),
        claim("refund", paid_amount=-0.01),
        claim(None, provider_id=None, paid_amount=None),
    ]
    assert to_sorted_tuples(
        create_cleaned_claims(spark, claims), "claim_id", "claim_status", "claim_month"
    ) == [
        ("lower case", "PAID", date(2025, 3, 1)),
        ("unpaid", "PAID", None),
    ]
    assert to_sorted_tuples(
        get_invalid_claims(create_df(spark, "claims", claims)), "claim_id", "reasons"
    ) == [
        (None, "missing_claim_id,missing_provider_id,missing_paid_amount"),
        ("no member", "missing_member_id"),
        ("refund", "negative_paid_amount"),
    ]


def test_enriches_claim_with_member_provider_and_latest_timestamp(spark):
    enriched_df = create_enriched_claims(
        spark,
        [claim(billed_amount=300.1, paid_amount=240.0)],
        [member(city=" east  LAKE ", received_at=day(2))],
        [provider(specialty="primary care", received_at=day(1))],
    )
    assert to_sorted_tuples(
        enriched_df,
        "member_city",
        "provider_specialty",
        "patient_responsibility",
        "last_touched_at",
    ) == [("East  Lake", "Primary Care", 60.1, day(2))]


def test_high_cost_threshold_is_inclusive(spark):
    enriched_df = create_enriched_claims(
        spark,
        [claim(billed_amount=900.0, paid_amount=paid) for paid in (199.99, 200.0)],
    )
    assert to_sorted_tuples(enriched_df, "is_high_cost_claim", "paid_amount") == [
        (False, 199.99),
        (True, 200.0),
    ]


def test_join_keeps_unmatched_claims_and_fans_out_on_duplicate_keys(spark):
    members = [member(), member(plan_id="PLAN_SILVER"), member(None, plan_id="NOBODY")]
    enriched_df = create_enriched_claims(
        spark, [claim(), claim("orphan", member_id="m1")], members
    )
    assert values(enriched_df, "plan_id") == [None, "PLAN_GOLD", "PLAN_SILVER"]
