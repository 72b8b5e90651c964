"""Run each streaming job until it has processed all available input, and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.lineage import with_lineage
from claimloom.queries.shared import (
    load_initial_member_claims,
    new_store,
    new_output_folder,
    write_and_read_back,
)
from claimloom.sources.feeds import parse_feed_lines
from claimloom.sources.inputs import Inputs
from claimloom.sources.tables import MonthlyTable, Table, is_bulk, unsorted_writes
from claimloom.streaming import alerts, layers, monitor
from claimloom.streaming.sinks import run_available_now


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest claim CSV lines into bronze as they arrive, with exactly-once semantics."""
    store = new_store(spark)
    lines = Inputs(spark, data_dir).stream("claim_file_lines")
    run_available_now(
        layers.ingest_bronze(store, "claims", parse_feed_lines(lines, "claims"))
    )
    return store.table("bronze", "claims").read()


def stream_claim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each claim from a combined stream of claims and corrections."""
    claims = Inputs(spark, data_dir).stream("claims", "claim_updates")
    output_dir = new_output_folder(spark, "latest-claims")
    table = MonthlyTable.by_arrival(
        spark, f"{output_dir}/rows", claims.schema, "received_at"
    )
    run_available_now(
        layers.upsert_latest_records(
            claims, "claim_id", table, f"{output_dir}/checkpoint"
        )
    )
    return table.read()


def stream_member_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich claims as they arrive."""
    store = new_store(spark)
    inputs = Inputs(spark, data_dir)
    bulk = is_bulk(inputs.read("claims"))
    with unsorted_writes(spark):
        run_available_now(
            layers.enrich_claims(
                store, inputs.stream("claims"), *_read_dimensions(inputs), bulk=bulk
            )
        )
    return store.member_claims.read()


def stream_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly cost by plan and state, with no cutoff for late-arriving claims."""
    store = new_store(spark)
    inputs = Inputs(spark, data_dir)
    run_available_now(
        layers.track_monthly_cost(
            store, inputs.stream("claims"), *_read_dimensions(inputs)
        )
    )
    return store.table("gold", "monthly_cost_by_plan_state").read()


def stream_repeat_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and update repeat-claim alerts, even when claims arrive out of order."""
    output_dir = new_output_folder(spark, "repeat-alerts")
    table = MonthlyTable(spark, f"{output_dir}/rows", alerts.REPEAT_ALERTS)
    run_available_now(
        alerts.monitor_repeat_claims(
            Inputs(spark, data_dir).stream("claims"), table, f"{output_dir}/checkpoint"
        )
    )
    return table.read().drop("claim_month")


def stream_provider_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a provider's daily claim count reaches 10, and escalate it at 20."""
    output_dir = new_output_folder(spark, "burst-alerts")
    table = MonthlyTable(spark, f"{output_dir}/rows", alerts.BURST_ALERTS)
    run_available_now(
        alerts.monitor_provider_bursts(
            Inputs(spark, data_dir).stream("claims"), table, f"{output_dir}/checkpoint"
        )
    )
    return table.read().drop("claim_month")


def stream_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store specialty baselines from the initial load, then use them to detect outliers in incoming claims."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_output_folder(spark, "amount-alerts")
    baselines = write_and_read_back(
        alerts.SCREENING_RULE.baselines(load_initial_member_claims(spark, data_dir)),
        "baselines",
    )
    table = Table(spark, f"{output_dir}/rows", alerts.AMOUNT_ALERTS)
    claims = inputs.stream("claim_updates")
    providers = inputs.read("providers")
    run_available_now(
        alerts.monitor_amount_outliers(
            claims, providers, baselines, table, f"{output_dir}/checkpoint"
        )
    )
    return table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming claims that fail data quality checks, by arrival date."""
    output_dir = new_output_folder(spark, "daily-faults")
    table = Table(spark, f"{output_dir}/rows", monitor.DAILY_QUALITY_COUNTS)
    run_available_now(
        monitor.monitor_quality(
            Inputs(spark, data_dir).stream("claims"), table, f"{output_dir}/checkpoint"
        )
    )
    return table.read()


def _read_dimensions(inputs: Inputs) -> list[DataFrame]:
    return [with_lineage(inputs.read(feed), feed) for feed in ("members", "providers")]
