"""Data quality gates, profiling and integrity audits for the initial load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from claimloom.operators import findings, integrity, profiles, suites
from claimloom.operators.aggregates import (
    GOLD_AGGREGATES,
    GOLD_INPUTS,
    claim_quality_metrics,
    monthly_cost_by_plan_state,
)
from claimloom.operators.enrich import get_invalid_claims
from claimloom.plans.gate import run_gate, stored_reports
from claimloom.queries.shared import (
    load_initial_bronze,
    load_initial_member_claims,
    new_store,
    write_and_read_back,
)
from claimloom.session import run_concurrently, map_concurrently
from claimloom.sources.inputs import Inputs
from claimloom.sources.scratch import ScratchSpace
from claimloom.sources.store import Store


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three bronze tables, write their reports, and return one row per check."""
    return _read_check_results(
        _validate(new_store(spark), bronze=load_initial_bronze(spark, data_dir))
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate member claims and their metrics, write their reports, and return one row per check."""
    with ScratchSpace(spark) as scratch:
        claims = scratch.stage(load_initial_member_claims(spark, data_dir))
        return _read_check_results(
            _validate(new_store(spark), silver=_build_silver_tables(claims))
        )


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both gold tables, write their reports, and return one row per check."""
    with ScratchSpace(spark) as scratch:
        claims = scratch.stage(
            load_initial_member_claims(spark, data_dir).select(*GOLD_INPUTS)
        )
        return _read_check_results(
            _validate(new_store(spark), gold=_build_gold_tables(claims))
        )


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all seven tables and count the passing checks in the stored reports."""
    store = new_store(spark)

    def validate_silver_and_gold() -> None:
        with ScratchSpace(spark) as scratch:
            claims = scratch.stage(load_initial_member_claims(spark, data_dir))
            _validate(
                store,
                silver=_build_silver_tables(claims),
                gold=_build_gold_tables(claims),
            )

    run_concurrently(
        spark,
        validate_silver_and_gold,
        lambda: run_gate(store, "bronze", load_initial_bronze(spark, data_dir)),
    )
    return suites.quality_score(stored_reports(store))


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that fail the bronze checks, with their occurrence counts and first-seen times."""
    return findings.unexpected_values(load_initial_bronze(spark, data_dir))


def source_file_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail a bronze check in each source file."""
    return findings.summarize_failures_by_file(load_initial_bronze(spark, data_dir))


def profile_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs and negative payments in raw claims, grouped by status."""
    return profiles.profile_claims(Inputs(spark, data_dir).read("claims"))


def profile_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, names, birth dates and states in raw member records, grouped by plan."""
    return profiles.profile_members(Inputs(spark, data_dir).read("members"))


def profile_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, names, NPIs and states in raw provider records, grouped by specialty."""
    return profiles.profile_providers(Inputs(spark, data_dir).read("providers"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each claim status and plan ID in the raw feeds."""
    reader = Inputs(spark, data_dir)
    return profiles.count_value_frequencies(
        claim_status=reader.read("claims"), plan_id=reader.read("members")
    )


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of all billed amounts."""
    return profiles.summarize_billed_amounts(Inputs(spark, data_dir).read("claims"))


def quarantine_invalid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid claims with their rejection reasons so that submitters can correct them."""
    return write_and_read_back(
        get_invalid_claims(Inputs(spark, data_dir).read("claims")), "quarantine"
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and conflicting business keys, and orphaned member and provider references in claims."""
    return integrity.key_issues(Inputs(spark, data_dir).feeds())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly claim counts and paid amounts between the raw feed and the stored gold table."""
    gold = write_and_read_back(
        monthly_cost_by_plan_state(load_initial_member_claims(spark, data_dir)),
        "monthly-cost",
    )
    return integrity.reconcile_layers(Inputs(spark, data_dir).feeds(), gold)


def _build_silver_tables(member_claims: DataFrame) -> dict[str, DataFrame]:
    return {
        "member_claims": member_claims,
        "claim_quality_metrics": claim_quality_metrics(member_claims),
    }


def _build_gold_tables(member_claims: DataFrame) -> dict[str, DataFrame]:
    return {
        name: aggregate(member_claims) for name, aggregate in GOLD_AGGREGATES.items()
    }


def _validate(store: Store, **layers: Mapping[str, DataFrame]) -> Store:
    map_concurrently(
        store.spark, lambda layer: run_gate(store, layer, layers[layer]), layers
    )
    return store


def _read_check_results(store: Store) -> DataFrame:
    return stored_reports(store).select("dataset_name", inline("checks"))
