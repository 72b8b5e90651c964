"""Tests for the layer jobs: an incremental refresh must always match a full rebuild from bronze."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace
from datetime import date

import pytest

from claimloom.operators.aggregates import GOLD_AGGREGATES, claim_quality_metrics
from claimloom.operators.enrich import member_claims
from claimloom.operators.runs import recent_runs
from claimloom.plans import silver
from claimloom.settings import Settings
from claimloom.sources.store import Store
from tests.comparing import assert_same_rows, values
from tests.rows import claim, day, landed, member, provider

BACKLOG = {
    "claims": [
        claim("untouched", service_date="2025-01-10", member_id="M2"),
        claim("moves", service_date="2025-02-10", member_id="M2"),
        claim("turns invalid", service_date="2025-03-10", member_id="M2"),
        claim("member changes", service_date="2025-04-10"),
        claim("neighbour", service_date="2025-04-11", member_id="M2"),
        claim(
            "provider comes late",
            service_date="unknown",
            member_id="M2",
            provider_id="P2",
        ),
    ],
    "members": [member("M1"), member("M2")],
    "providers": [provider("P1")],
}
# Timestamped before the backlog, so a refresh that used received_at as a high-water mark would miss these rows.
DELIVERY = {
    "claims": [
        claim("moves", service_date="2025-05-10", member_id="M2", received_at=day(-1)),
        claim(
            "turns invalid",
            service_date="2025-03-10",
            paid_amount=-1.0,
            received_at=day(-1),
        ),
    ],
    "members": [member("M1", plan_id="PLAN_SILVER", received_at=day(-1))],
    "providers": [provider("P2", received_at=day(-1))],
}
CHANGED_MONTHS = {None, *(date(2025, month, 1) for month in (2, 3, 4, 5))}
CLEAN_DELIVERY = {"claims": [claim()], "members": [member()], "providers": [provider()]}


def copy_store(store, root, exclude_patterns=()):
    shutil.copytree(
        store.settings.root, root, ignore=shutil.ignore_patterns(*exclude_patterns)
    )
    return Store(store.spark, replace(store.settings, root=str(root)))


def assert_consistent(store):
    expected_df = member_claims(**store.read("bronze"))
    assert_same_rows(store.member_claims.read(), expected_df)
    assert_same_rows(
        store.table("silver", "claim_quality_metrics").read(),
        claim_quality_metrics(expected_df),
    )
    for name, gold_df in store.read("gold").items():
        assert_same_rows(gold_df, GOLD_AGGREGATES[name](expected_df))
    assert store.pending_months.read() == set()


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"write_mode": "merge"}, "Unknown"),
        ({"write_mode": "append"}, "incremental"),
        ({"hold_back": True}, "strict"),
    ],
)
def test_rejects_invalid_settings(settings, message):
    with pytest.raises(ValueError, match=message):
        Settings("store", **settings)
