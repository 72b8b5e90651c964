"""Test that amounts that overflow integer cents neither fail a report nor affect other groups' results."""

from __future__ import annotations

import statistics
from datetime import date

import pytest
from claimloom.operators import costs
from claimloom.operators.aggregates import (
    monthly_cost_by_plan_state,
    provider_specialty_summary,
)
from claimloom.operators.changes import find_restated_groups
from claimloom.operators.clipping import compute_clipped_baselines
from claimloom.operators.history import summarize_status_transitions
from claimloom.operators.ordering import rank_by_amount
from claimloom.operators.profiles import summarize_billed_amounts
from claimloom.sources.scratch import stage
from tests.comparing import to_sorted_tuples, values
from tests.rows import (
    claim,
    create_cleaned_claims,
    day,
    create_enriched_claims,
    create_df,
    landed,
    member,
    provider,
)

EXTREME_AMOUNT = 1e17
MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
CLAIMS = [
    claim("C1", billed_amount=2 * EXTREME_AMOUNT, paid_amount=EXTREME_AMOUNT),
    claim(
        "C2",
        member_id="M2",
        service_date="2025-04-10",
        billed_amount=0.3,
        paid_amount=0.1,
    ),
    claim(
        "C3",
        member_id="M2",
        service_date="2025-04-11",
        billed_amount=0.6,
        paid_amount=0.2,
    ),
]


@pytest.fixture(scope="module")
def silver(spark):
    return stage(create_enriched_claims(spark, CLAIMS, [member(), member("M2")]))


@pytest.fixture(scope="module")
def gold(silver):
    return stage(monthly_cost_by_plan_state(silver))


def test_ranking_handles_extreme_amounts(spark):
    amounts = [
        3e30,
        1e30,
        EXTREME_AMOUNT,
        EXTREME_AMOUNT,
        0.02,
        0.01,
        -0.01,
        -EXTREME_AMOUNT,
    ]
    claims_df = create_df(
        spark, "claims", [claim(paid_amount=amount) for amount in amounts]
    )
    ranked = to_sorted_tuples(
        rank_by_amount(claims_df, "paid_amount", "rank"), "rank", "paid_amount"
    )
    assert ranked == list(zip([1, 2, 3, 3, 5, 6, 7, 8], amounts))


def test_cost_reports_handle_extreme_amounts(spark, silver):
    quarterly_df = costs.quarterly_costs(silver).filter("report_level = 'quarter'")
    assert to_sorted_tuples(
        quarterly_df, "total_billed_amount", "total_paid_amount"
    ) == [(0.9, 0.3), (2 * EXTREME_AMOUNT, EXTREME_AMOUNT)]
    assert values(
        costs.build_lag_triangle(create_cleaned_claims(spark, CLAIMS)),
        "cumulative_paid",
    ) == [0.3, EXTREME_AMOUNT]
    concentration_df = costs.compute_cost_concentration(
        create_cleaned_claims(spark, CLAIMS), [50, 100]
    )
    assert to_sorted_tuples(
        concentration_df, "top_percent", "lowest_member_paid", "paid_share"
    ) == [(50, EXTREME_AMOUNT, 1), (100, 0.3, 1)]
    assert values(costs.compare_providers_to_peers(silver), "total_billed") == [
        2 * EXTREME_AMOUNT
    ]


def test_status_transitions_handle_extreme_payment_reversal(spark):
    versions = [
        claim(paid_amount=EXTREME_AMOUNT),
        claim(paid_amount=0.0, claim_status="DENIED", received_at=day(1)),
    ]
    assert values(
        summarize_status_transitions(create_df(spark, "claims", versions)),
        "paid_change",
    ) == [-EXTREME_AMOUNT]


def test_quartiles_stay_exact(spark):
    amounts = [0.01, 0.02, 0.03, 0.04, EXTREME_AMOUNT]
    summary = summarize_billed_amounts(
        create_df(spark, "claims", [claim(billed_amount=amount) for amount in amounts])
    ).first()
    assert [
        summary[f"{name}_billed"] for name in ("min", "p25", "p50", "p75", "max")
    ] == amounts
    expected = [statistics.mean(amounts), statistics.stdev(amounts)]
    assert [summary.mean_billed, summary.stddev_billed] == pytest.approx(expected)


def reference_iterative_clipping(amounts):
    inliers, iterations = amounts, 0
    while max(inliers) > (
        threshold := statistics.mean(inliers) + 3 * statistics.pstdev(inliers)
    ):
        inliers, iterations = [
            amount for amount in inliers if amount <= threshold
        ], iterations + 1
    return (
        iterations,
        len(inliers),
        len(amounts) - len(inliers),
        pytest.approx(threshold),
    )


def test_sigma_clipping_matches_reference_implementation(spark):
    typical_amounts = [100.0 + number for number in range(40)]
    billed_by_specialty = {
        "alone": [EXTREME_AMOUNT],
        "clipped": [*typical_amounts, 900.0, 1e12, EXTREME_AMOUNT, 1e30],
        "ordinary": [*typical_amounts, 900.0],
        "too few to clip": [100.0, 200.0, EXTREME_AMOUNT],
    }
    claims = [
        claim(provider_id=name, billed_amount=amount)
        for name, amounts in billed_by_specialty.items()
        for amount in amounts
    ]
    baselines_df = compute_clipped_baselines(
        create_enriched_claims(
            spark,
            claims,
            providers=[provider(name, specialty=name) for name in billed_by_specialty],
        )
    )
    rows = to_sorted_tuples(
        baselines_df,
        "provider_specialty",
        "rounds",
        "kept_claims",
        "removed_claims",
        "threshold_3sigma",
    )
    assert [row[1:] for row in rows] == [
        reference_iterative_clipping(amounts)
        for amounts in billed_by_specialty.values()
    ]
