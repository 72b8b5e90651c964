"""Tests for withholding claims from the gold layer, compared with a full revalidation after each load."""

from __future__ import annotations

from collections import Counter, defaultdict
from claimloom.queries import refreshes
from claimloom.queries.shared_sql import (
    FEED_UPDATES,
    member_claims_sql,
    merged_bronze_sql,
)
from tests.comparing import to_sorted_tuples, values
from tests.rows import claim, day, landed

FAILURE_PREDICATE = """
    member_name IS NULL OR provider_name IS NULL OR plan_id IS NULL OR claim_month IS NULL
    OR claim_status NOT IN ('PAID', 'DENIED', 'PENDING') OR patient_responsibility < 0 OR npi NOT SIMILAR TO '[0-9]{10}'
    OR member_state NOT SIMILAR TO '[A-Z]{2}' OR provider_state NOT SIMILAR TO '[A-Z]{2}'"""


def reference_balances(duckdb_conn):
    load_times_sql = " UNION ".join(
        f"SELECT epoch_us(received_at) FROM {table}" for table in FEED_UPDATES.values()
    )
    was_held = {}
    for load_number, (cutoff_us,) in enumerate(
        [(0,), *sorted(duckdb_conn.sql(load_times_sql).fetchall())]
    ):
        cutoff_predicate = f"epoch_us(received_at) <= {cutoff_us}"
        updates_by_feed = {
            feed: f"(FROM {table} WHERE {cutoff_predicate})"
            for feed, table in FEED_UPDATES.items()
        }
        claims_sql = member_claims_sql(
            {
                feed: merged_bronze_sql(feed, subquery)
                for feed, subquery in updates_by_feed.items()
            }
        )
        rows = duckdb_conn.sql(
            f"SELECT claim_id, claim_month, paid_amount, {FAILURE_PREDICATE} FROM ({claims_sql})"
        ).fetchall()
        invalid_ids, monthly_totals = {
            claim_id for claim_id, *_, is_invalid in rows if is_invalid
        }, defaultdict(Counter)
        for claim_id, month, paid, _ in rows:
            is_held = claim_id in invalid_ids
            hold_changed = was_held.get(claim_id, is_held) != is_held
            monthly_totals[month].update(
                {
                    ("rows", is_held): 1,
                    ("cents", is_held): round(100 * paid),
                    ("turned", is_held): int(hold_changed),
                }
            )
        for month, totals in monthly_totals.items():
            balances = (
                metric
                for is_held in (False, True)
                for metric in (totals["rows", is_held], totals["cents", is_held] / 100)
            )
            yield load_number, month, *balances, totals["turned", False], totals[
                "turned", True
            ]
        was_held = {claim_id: claim_id in invalid_ids for claim_id, *_ in rows}


def test_hold_balances_match_reference_after_each_load(spark, tables):
    actual = to_sorted_tuples(refreshes.hold_and_release_refresh(spark, tables.folder))
    assert Counter(actual) == Counter(reference_balances(tables.duck))
