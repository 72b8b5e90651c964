"""Dashboard metrics, analytical queries on gold, and run history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import dashboard, runs
from claimloom.operators.aggregates import (
    GOLD_AGGREGATES,
    GOLD_INPUTS,
    monthly_cost_by_plan_state,
    provider_specialty_summary,
)
from claimloom.queries.shared import load_initial_member_claims, new_store_with_table
from claimloom.session import repartition_by_input_size
from claimloom.sources.inputs import Inputs
from claimloom.sources.scratch import ScratchSpace, stage


def claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total claim count and paid amount from the member claims table."""
    store = new_store_with_table(
        "silver", "member_claims", load_initial_member_claims(spark, data_dir)
    )
    return dashboard.claim_totals(store.member_claims.read())


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed amount, paid amount and claim volume for the earliest twenty months."""
    return dashboard.monthly_trend(
        monthly_cost_by_plan_state(load_initial_member_claims(spark, data_dir))
    )


def billed_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's billed amount and its share of the total."""
    return dashboard.billed_by_plan(
        monthly_cost_by_plan_state(load_initial_member_claims(spark, data_dir))
    )


def specialty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, average amounts and paid-to-billed ratio for the top ten specialties by claim count."""
    return dashboard.specialty_scorecard(
        provider_specialty_summary(load_initial_member_claims(spark, data_dir))
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio KPIs from both gold tables."""
    with ScratchSpace(spark) as scratch:
        claims = scratch.stage(
            load_initial_member_claims(spark, data_dir).select(*GOLD_INPUTS)
        )
        return stage(
            dashboard.portfolio_kpis(
                monthly_cost_by_plan_state(claims), provider_specialty_summary(claims)
            )
        )


def cost_ranking_since(
    spark: SparkSession, data_dir: str, start_month: date = date(2026, 1, 1)
) -> DataFrame:
    """Plan and state costs from a month onward, ranked, read from `gold_monthly_cost_by_plan_state`."""
    return dashboard.rank_costs_since(
        _read_gold_view(spark, data_dir, "monthly_cost_by_plan_state"), start_month
    )


def top_specialties_by_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten specialties by paid amount from `gold_provider_specialty_summary`."""
    return dashboard.top_specialties_by_paid(
        _read_gold_view(spark, data_dir, "provider_specialty_summary")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output row count, error count, duration and status of each logged run."""
    return runs.run_summary(Inputs(spark, data_dir).read("run_records"))


def stage_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, output and dropped row counts for each stage of each logged run."""
    return runs.stage_throughput(Inputs(spark, data_dir).read("run_records"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten logged runs, newest first."""
    return runs.recent_runs(Inputs(spark, data_dir).read("run_records"))


def gold_refresh_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver-to-gold latency of each logged silver refresh and flag delays over one day."""
    return runs.compute_gold_delays(Inputs(spark, data_dir).read("run_records"))


def daily_stage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily attempts, failures and rows per second for each stage, to detect performance regressions."""
    return runs.daily_stage_trend(Inputs(spark, data_dir).read("run_records"))


def _read_gold_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    claims = repartition_by_input_size(
        load_initial_member_claims(spark, data_dir), "member_id", "provider_id"
    )
    new_store_with_table("gold", name, GOLD_AGGREGATES[name](claims)).register_views()
    return spark.table(f"gold_{name}")
