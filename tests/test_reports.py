"""Tests for reports: a report built from a store must match the query of the same name on the same inputs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from claimloom.operators.costs import attribute_cost_to_plans, estimate_ibnr_reserve
from claimloom.operators.history import build_scd2_versions
from claimloom.plans.reports import REPORTS, store_status
from claimloom.queries.shared import load_valid_claims
from tests.comparing import QUERIES_WITH_SQL, to_sorted_tuples, values
from tests.rows import claim, create_cleaned_claims, day, create_df, member

FIRST_LOAD_REPORTS = sorted(
    REPORTS.keys() & QUERIES_WITH_SQL.keys() - {"rejected_delivery_rows"}
)


def test_store_status_is_not_run_before_first_run(store):
    assert to_sorted_tuples(store_status(store)) == [(0, 0.0, "0/0", None, "not_run")]


def test_ibnr_reserve_applies_historical_development_factors_to_recent_months(spark):
    april, may, june = day(-61), day(-31), day(0)
    payments = [
        ("2025-04", april, 100),
        ("2025-04", may, 100),
        ("2025-04", june, 50),
        ("2025-05", may, 60),
    ]
    payments += [("2025-05", june, 60), ("2025-06", june, 40), ("1970-01", june, 999)]
    rows = [
        claim(service_date=month, received_at=ts, paid_amount=float(amount))
        for month, ts, amount in payments
    ]
    assert to_sorted_tuples(
        estimate_ibnr_reserve(create_cleaned_claims(spark, rows))
    ) == [
        (date(1970, 1, 1), 665, 999.0, 1.0, 0.0),
        (date(2025, 4, 1), 2, 250.0, 1.0, 0.0),
        (date(2025, 5, 1), 1, 120.0, 1.25, 30.0),
        (date(2025, 6, 1), 0, 40.0, 2.5, 60.0),
    ]


@pytest.mark.parametrize("cut", ["2025-07-01", "2025-07-03", "2025-07-16"])
def test_ibnr_reserve_predicts_late_arriving_payments_for_any_cutoff_day(
    spark, generated, cut
):
    claims_df = load_valid_claims(spark, str(Path(generated.folder).with_name("sf0.1")))
    reserve = sum(
        values(
            estimate_ibnr_reserve(claims_df.filter(f"received_at < '{cut}'")), "reserve"
        )
    )
    late_claims_df = claims_df.filter(
        f"received_at >= '{cut}' AND service_date < '{cut}' AND year(service_date) > 1970"
    )
    assert reserve == pytest.approx(
        sum(values(late_claims_df, "paid_amount")), rel=0.15
    )


def test_plan_is_effective_from_received_date_and_first_version_is_backdated(spark):
    history = [member(plan_id="first"), member(plan_id=None, received_at=day(30))]
    history.append(member(plan_id="last", received_at=day(61)))
    rows = [
        claim(service_date=date_str)
        for date_str in ("2025-05-31", "2025-06-30", "2025-07-01", "2025-08-01")
    ]
    rows.append(claim(member_id="unknown", service_date="2025-09-01"))
    costs_df = attribute_cost_to_plans(
        create_cleaned_claims(spark, rows),
        build_scd2_versions(create_df(spark, "members", history), "members"),
    )
    assert to_sorted_tuples(
        costs_df.selectExpr("month(claim_month)", "plan_at_service", "current_plan")
    ) == [
        (5, "first", "last"),
        (6, "first", "last"),
        (7, None, "last"),
        (8, "last", "last"),
        (9, None, None),
    ]
