"""Tests for the thresholds of the three fraud rules and the differences between the report and feed rule sets."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest

from claimloom.operators.clipping import compute_clipped_baselines
from claimloom.operators.fraud_flags import (
    build_flag_feed,
    flag_distribution,
    get_flag_page,
    build_flags,
)
from claimloom.operators.fraud_rules import FEED_RULE_SET, REPORT_RULE_SET
from claimloom.streaming.alerts import SCREENING_RULE
from tests.comparing import to_sorted_tuples, values
from tests.rows import claim, create_enriched_claims, provider


def flagged(claims_df, rule):
    return Counter(
        to_sorted_tuples(build_flags(claims_df, [rule]), "claim_id", "severity")
    )


def test_duplicate_claim_rule(spark):
    def create_claim_pair(case, first_date, second_date, **first_overrides):
        return [
            claim(case, member_id=case, service_date=first_date, **first_overrides),
            claim(case, member_id=case, service_date=second_date),
        ]

    gap_rows = [
        row
        for gap in (0, 6, 7, 8)
        for row in create_claim_pair(f"gap {gap}", "2025-03-01", f"2025-03-{1 + gap}")
    ]
    claims_df = create_enriched_claims(
        spark,
        [
            *gap_rows,
            *create_claim_pair(
                "denied", "2025-03-01", "2025-03-01", claim_status="denied"
            ),
            *create_claim_pair(
                "no status", "2025-03-01", "2025-03-02", claim_status=None
            ),
            *create_claim_pair("undated", None, "unreadable"),
            *create_claim_pair(
                "other procedure", "2025-03-01", "2025-03-01", procedure_code=None
            ),
        ],
    )
    assert flagged(claims_df, REPORT_RULE_SET.repeats) == {
        (case, "high"): count
        for case, count in {"gap 0": 2, "gap 6": 1, "undated": 2}.items()
    }
    feed_counts = {"gap 0": 2, "gap 6": 1, "gap 7": 1, "denied": 2, "no status": 1}
    assert flagged(claims_df, FEED_RULE_SET.repeats) == {
        (case, "HIGH"): count for case, count in feed_counts.items()
    }


def test_billing_burst_rule(spark):
    rows = [
        claim(str(size), provider_id=str(size))
        for size in (9, 10, 19, 20)
        for _ in range(size)
    ]
    claims_df = create_enriched_claims(
        spark, rows + [claim("undated", service_date=None)] * 10
    )
    dated_flags = {("10", "high"): 10, ("19", "high"): 19, ("20", "critical"): 20}
    assert flagged(claims_df, REPORT_RULE_SET.bursts) == dated_flags | {
        ("undated", "high"): 10
    }
    assert flagged(claims_df, FEED_RULE_SET.bursts) == {
        (case, severity.upper()): n for (case, severity), n in dated_flags.items()
    }


def test_amount_outlier_rule(spark):
    def create_claims_with_outlier(case, baseline_count):
        """Return n claims of equal amount plus one outlier, whose population z-score is exactly sqrt(n)."""
        baseline_rows = [
            claim("usual", provider_id=case, billed_amount=100.0)
        ] * baseline_count
        return [*baseline_rows, claim(case, provider_id=case, billed_amount=360.0)]

    cases = {
        "below three": 8,
        "exactly three": 9,
        "below five": 24,
        "exactly five": 25,
        "no specialty": 25,
    }
    rows = [
        row
        for case, count in cases.items()
        for row in create_claims_with_outlier(case, count)
    ]
    rows += [claim("flat fee", provider_id="flat fee", billed_amount=49.99)] * 3
    providers = [
        provider(case, specialty=case)
        for case in [*cases, "flat fee"]
        if case != "no specialty"
    ]
    claims_df = create_enriched_claims(spark, rows, providers=providers).repartition(5)

    outlier_flags = {
        ("exactly three", "high"): 1,
        ("below five", "high"): 1,
        ("exactly five", "critical"): 1,
    }
    assert flagged(claims_df, REPORT_RULE_SET.amounts) == outlier_flags | {
        ("flat fee", "critical"): 3
    }
    assert (
        flagged(claims_df, replace(REPORT_RULE_SET.amounts, needs_spread=True))
        == outlier_flags
    )
    feed_cases = ["below five", "exactly five", "no specialty"]
    assert flagged(claims_df, FEED_RULE_SET.amounts) == {
        (case, "MEDIUM"): 1 for case in feed_cases
    }


def generate_exact_ties(spark, *steps):
    """Generate amounts at the given steps for 200 specialties, randomly shifted and scaled. Label the last step `tie`."""
    rng, rows = random.Random(len(steps)), []
    for specialty in range(200):
        base, step_size = rng.randrange(1, 10**5), rng.randrange(
            1, 10 ** rng.randint(1, 8)
        )
        rows += [
            (
                "tie" * (step == steps[-1]),
                str(specialty),
                (base + step * step_size) / 100,
            )
            for step in steps
        ]
    return spark.createDataFrame(
        rows, "claim_id string, provider_specialty string, billed_amount double"
    )


def test_z_score_threshold_boundaries_are_exact(spark):
    three_sigma_df = generate_exact_ties(spark, *[0] * 9, 1)
    five_sigma_df = generate_exact_ties(spark, *[0] * 25, 1)
    assert flagged(three_sigma_df, REPORT_RULE_SET.amounts) == {("tie", "high"): 200}
    assert flagged(five_sigma_df, REPORT_RULE_SET.amounts) == {("tie", "critical"): 200}
    assert (
        values(compute_clipped_baselines(three_sigma_df), "removed_claims") == [0] * 200
    )
    screened_df = build_flags(five_sigma_df, [SCREENING_RULE]).select(
        SCREENING_RULE.z_score(), "severity"
    )
    assert to_sorted_tuples(screened_df) == [(5.0, "critical")] * 200

    three_sample_sigma_df = generate_exact_ties(spark, *[0] * 3, *[1] * 9, 4)
    assert flagged(three_sample_sigma_df, FEED_RULE_SET.amounts) == {}
    assert flagged(
        three_sample_sigma_df, replace(FEED_RULE_SET.amounts, strictly_above=False)
    ) == {("tie", "MEDIUM"): 200}


def test_flags_extreme_amount(spark):
    claims_df = create_enriched_claims(
        spark, [*[claim()] * 30, claim("absurd", billed_amount=1e17)]
    )
    assert flagged(claims_df, REPORT_RULE_SET.amounts) == {("absurd", "critical"): 1}


def test_distribution_includes_fraud_types_without_flags(spark):
    distribution_df = flag_distribution(
        build_flag_feed(create_enriched_claims(spark, [claim()]))
    )
    assert to_sorted_tuples(distribution_df) == [
        (name, 0, 0, None) for name in sorted(rule.name for rule in FEED_RULE_SET)
    ]


@pytest.mark.parametrize("rows_in_one_task", [1, 100])
def test_pagination_returns_each_flag_once(spark, monkeypatch, rows_in_one_task):
    monkeypatch.setattr(
        "claimloom.operators.ordering.TOP_ROWS_IN_ONE_TASK", rows_in_one_task
    )
    claims_df = create_enriched_claims(spark, [claim(f"C{i // 2}") for i in range(5)])
    pages = [
        get_flag_page(claims_df, "DUPLICATE_CLAIM", page, size=3) for page in range(3)
    ]
    assert [
        to_sorted_tuples(page_df, "flag_position", "claim_id") for page_df in pages
    ] == [
        [(1, "C0"), (2, "C0"), (3, "C1")],
        [(4, "C1"), (5, "C2")],
        [],
    ]
    with pytest.raises(ValueError, match="Unknown fraud type"):
        get_flag_page(claims_df, "UPCODING", 0)
