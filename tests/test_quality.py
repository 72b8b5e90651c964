"""Tests for data quality checks, quality reports and the quality gate."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from claimloom.operators import checks
from claimloom.operators.lineage import with_lineage_by_feed
from claimloom.operators.profiles import summarize_billed_amounts
from claimloom.operators.suites import quality_score
from claimloom.schemas import NUMBER, TEXT, schema
from claimloom.session import create_small_df
from claimloom.sources.store import Store
from tests.comparing import to_sorted_tuples, values
from tests.rows import claim, create_df, landed, member, provider

CHECKS = [
    checks.has_columns(["share", "code"]),
    checks.not_null("code"),
    checks.in_set("code", ["TX"]),
    checks.matches("code", "[A-Z]{2}"),
    checks.between("share", 0, 1),
    checks.contains("code", "TX", "CA"),
    checks.not_null("absent"),
]


def with_gate_mode(store, mode):
    return Store(store.spark, replace(store.settings, gate=mode))


@pytest.fixture
def bronze(spark):
    members = [member(gender="?", full_name=None)]
    providers = [provider(npi="too short")]
    return with_lineage_by_feed(
        landed(
            spark,
            claims=[claim(claim_status="paid")],
            members=members,
            providers=providers,
        )
    )


@pytest.mark.parametrize(
    ("rows", "violations"),
    [
        (
            [("TX", 0.0), ("tx", 1.0), ("TX\n", 1.01), ("NY", -0.01), (None, None)],
            [1, 1, 3, 2, 2, 1, 1],
        ),
        ([(None, None)], [1, 1, 0, 0, 0, 2, 1]),
        ([], [1, 0, 0, 0, 0, 2, 1]),
    ],
)
def test_each_check_type_counts_violations(spark, rows, violations):
    df = create_small_df(
        spark,
        [{"code": c, "share": s} for c, s in rows],
        schema(code=TEXT, share=NUMBER),
    )
    results = checks.run_checks(df, CHECKS)
    assert [result.unexpected_count for result in results] == violations
    assert {result.element_count for result in results} == {len(rows)}


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([None], (0, None, None, None, None, None, None, None)),
        ([5.0], (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)),
        ([-0.01, -0.02], (2, -0.02, 0.01, -0.02, -0.02, -0.02, -0.01, -0.01)),
        ([1.0, 1.0, 1.0, 4001.0], (4, 1001.0, 2000.0, 1.0, 1.0, 1.0, 1001.0, 4001.0)),
    ],
)
def test_billed_amount_summary_handles_small_samples(spark, amounts, expected):
    claims_df = create_df(
        spark, "claims", [claim(billed_amount=amount) for amount in amounts]
    )
    assert to_sorted_tuples(summarize_billed_amounts(claims_df)) == [expected]
