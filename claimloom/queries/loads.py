"""Initial load of the raw feeds into the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import aggregates, enrich
from claimloom.operators.lineage import union_lineage
from claimloom.plans.aggregate import refresh_aggregate
from claimloom.plans.bronze import refresh_bronze
from claimloom.plans.silver import refresh_silver
from claimloom.queries.shared import (
    load_initial_member_claims,
    new_store,
    new_store_with_table,
)
from claimloom.sources.feeds import parse_feed_lines
from claimloom.sources.inputs import Inputs


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw claim CSV lines into a typed bronze table, retaining malformed records."""
    parsed_claims = parse_feed_lines(
        Inputs(spark, data_dir).read("claim_file_lines"), "claims"
    )
    return refresh_bronze(new_store(spark), {"claims": parsed_claims})["claims"].rows


def bronze_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three feeds into bronze and return each row's business key, record hash and source metadata."""
    store = new_store(spark)
    refresh_bronze(store, Inputs(spark, data_dir).feeds())
    return union_lineage(store.read("bronze"))


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid claims with a parsed service date, claim month and normalized status."""
    return enrich.clean_claims(Inputs(spark, data_dir).read("claims"))


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birth dates and normalize addresses for all members, including those without claims."""
    return enrich.clean_members(Inputs(spark, data_dir).read("members"))


def clean_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize specialties and addresses for all providers, including those without claims."""
    return enrich.clean_providers(Inputs(spark, data_dir).read("providers"))


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, build silver from it, and return the stored member claims."""
    store = new_store(spark)
    refresh_bronze(store, Inputs(spark, data_dir).feeds())
    return refresh_silver(store)["member_claims"].rows


def claim_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return claim counts and amounts by month, plan and status."""
    metrics = aggregates.claim_quality_metrics(
        load_initial_member_claims(spark, data_dir)
    )
    return (
        new_store_with_table("silver", "claim_quality_metrics", metrics)
        .table("silver", "claim_quality_metrics")
        .read()
    )


def monthly_cost_by_plan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return billed and paid amounts by month, plan and member state."""
    return _build_gold_table(spark, data_dir, "monthly_cost_by_plan_state")


def provider_specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return claim volume, cost and high-cost claim counts by month, specialty and provider state."""
    return _build_gold_table(spark, data_dir, "provider_specialty_summary")


def _build_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = new_store_with_table(
        "silver", "member_claims", load_initial_member_claims(spark, data_dir)
    )
    table = store.table("gold", name)
    aggregate = aggregates.GOLD_AGGREGATES[name]
    return refresh_aggregate(store.member_claims, table, aggregate).rows
