"""Reports computed from an up-to-date store, without rereading the source feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from claimloom.operators import costs, dashboard, findings, fraud_flags, profiles, runs
from claimloom.operators.billing_patterns import co_billed_procedures, repeat_episodes
from claimloom.operators.clipping import compute_clipped_baselines
from claimloom.operators.enrich import clean_claims, get_invalid_claims
from claimloom.operators.integrity import key_issues, reconcile_layers
from claimloom.operators.lineage import union_lineage
from claimloom.operators.propagation import propagate_risk
from claimloom.operators.rings import find_billing_rings
from claimloom.operators.suites import quality_score
from claimloom.plans.gate import stored_reports
from claimloom.schemas import FEED_SCHEMAS
from claimloom.sources.store import Store


def store_status(store: Store) -> DataFrame:
    """Return one row for a status page: claim totals, quality score, and the last run's start time and status."""
    last_run = runs.run_summary(store.latest_run.read())
    return dashboard.claim_totals(_read_member_claims(store)).withColumns(
        {
            "quality_score": quality_score(stored_reports(store))
            .select("quality_score")
            .scalar(),
            "last_run_at": last_run.select("started_at").scalar(),
            "last_run_status": coalesce(
                last_run.select("status").scalar(), lit("not_run")
            ),
        }
    )


def _read_bronze(store: Store, feed: str) -> DataFrame:
    return store.table("bronze", feed).read()


def _read_rejected_rows(store: Store) -> dict[str, DataFrame]:
    return {feed: store.rejected_rows(feed).read() for feed in FEED_SCHEMAS}


def _read_landed_claims(store: Store) -> DataFrame:
    return _read_bronze(store, "claims").selectExpr(
        *FEED_SCHEMAS["claims"].names, "source_file", "ingested_at AS received_at"
    )


def _read_valid_claims(store: Store) -> DataFrame:
    """Return one row per cleaned claim, even if its member or provider has duplicate records."""
    return clean_claims(_read_landed_claims(store))


def _read_member_claims(store: Store) -> DataFrame:
    return store.member_claims.read()


def _read_monthly_costs(store: Store) -> DataFrame:
    return store.table("gold", "monthly_cost_by_plan_state").read()


def _read_specialty_summary(store: Store) -> DataFrame:
    return store.table("gold", "provider_specialty_summary").read()


# Each report returns the same columns as the built-in query with the same name.
REPORTS: dict[str, Callable[[Store], DataFrame]] = {
    # Costs
    "claim_totals": lambda store: dashboard.claim_totals(_read_member_claims(store)),
    "portfolio_kpis": lambda store: dashboard.portfolio_kpis(
        _read_monthly_costs(store), _read_specialty_summary(store)
    ),
    "monthly_trend": lambda store: dashboard.monthly_trend(_read_monthly_costs(store)),
    "billed_by_plan": lambda store: dashboard.billed_by_plan(
        _read_monthly_costs(store)
    ),
    "specialty_scorecard": lambda store: dashboard.specialty_scorecard(
        _read_specialty_summary(store)
    ),
    "top_specialties_by_paid": lambda store: dashboard.top_specialties_by_paid(
        _read_specialty_summary(store)
    ),
    "quarterly_cost_report": lambda store: costs.quarterly_costs(
        _read_member_claims(store)
    ),
    "provider_peer_performance": lambda store: costs.compare_providers_to_peers(
        _read_member_claims(store)
    ),
    "member_year_features": lambda store: costs.member_year_features(
        _read_valid_claims(store)
    ),
    "member_cost_concentration": lambda store: costs.compute_cost_concentration(
        _read_valid_claims(store)
    ),
    "claim_lag_triangle": lambda store: costs.build_lag_triangle(
        _read_valid_claims(store)
    ),
    "unreported_claims_reserve": lambda store: costs.estimate_ibnr_reserve(
        _read_valid_claims(store)
    ),
    # Fraud
    "fraud_flags_report": lambda store: fraud_flags.build_flag_report(
        _read_member_claims(store)
    ),
    "fraud_summary": lambda store: fraud_flags.summarize_flags(
        fraud_flags.build_flag_report(_read_member_claims(store))
    ),
    "fraud_flags_feed": lambda store: fraud_flags.build_flag_feed(
        _read_member_claims(store)
    ),
    "flag_distribution": lambda store: fraud_flags.flag_distribution(
        fraud_flags.build_flag_feed(_read_member_claims(store))
    ),
    "provider_risk_ranking": lambda store: fraud_flags.provider_risk_ranking(
        _read_member_claims(store)
    ),
    "clipped_specialty_baselines": lambda store: compute_clipped_baselines(
        _read_member_claims(store)
    ),
    "repeat_claim_episodes": lambda store: repeat_episodes(_read_valid_claims(store)),
    "co_billed_procedure_sets": lambda store: co_billed_procedures(
        _read_valid_claims(store)
    ),
    "duplicate_billing_rings": lambda store: find_billing_rings(
        _read_valid_claims(store)
    ),
    "provider_risk_propagation": lambda store: propagate_risk(
        _read_valid_claims(store)
    ),
    # Quality
    "profile_claims": lambda store: profiles.profile_claims(
        _read_bronze(store, "claims")
    ),
    "profile_members": lambda store: profiles.profile_members(
        _read_bronze(store, "members")
    ),
    "profile_providers": lambda store: profiles.profile_providers(
        _read_bronze(store, "providers")
    ),
    "unexpected_values": lambda store: findings.unexpected_values(store.read("bronze")),
    "source_file_failures": lambda store: findings.summarize_failures_by_file(
        store.read("bronze")
    ),
    "quarantine_invalid_claims": lambda store: get_invalid_claims(
        _read_landed_claims(store)
    ),
    "rejected_delivery_rows": lambda store: union_lineage(_read_rejected_rows(store)),
    "key_integrity_audit": lambda store: key_issues(store.read("bronze")),
    "layer_reconciliation": lambda store: reconcile_layers(
        store.read("bronze"), _read_monthly_costs(store)
    ),
    "quality_score": lambda store: quality_score(stored_reports(store)),
    # Runs
    "store_status": store_status,
    "run_summary": lambda store: runs.run_summary(store.run_history.read()),
    "recent_runs": lambda store: runs.recent_runs(store.run_history.read()),
    "stage_throughput": lambda store: runs.stage_throughput(store.run_history.read()),
    "gold_refresh_delays": lambda store: runs.compute_gold_delays(
        store.run_history.read()
    ),
    "daily_stage_trend": lambda store: runs.daily_stage_trend(store.run_history.read()),
}
