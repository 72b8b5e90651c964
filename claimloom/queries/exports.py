"""Convert an electronic health record (EHR) export into feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.operators.conversion import aggregate_ledger, compute_open_balances
from claimloom.plans.export import (
    SAMPLE_SEED,
    SAMPLE_SIZE,
    convert_export,
    write_feed_summary,
    write_feeds,
)
from claimloom.plans.refresh import run_layers
from claimloom.queries.shared import new_store, new_output_folder
from claimloom.session import run_concurrently
from claimloom.sources.feeds import write_feed
from claimloom.sources.inputs import Inputs


def claim_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger to billed amount, paid amount and first procedure per claim."""
    totals = aggregate_ledger(Inputs(spark, data_dir).read("export_transactions"))
    return totals.withColumns(
        {name: col(name).cast("double") for name in ("billed_amount", "paid_amount")}
    )


def status_from_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported claim's open balance and the status derived from it."""
    return compute_open_balances(Inputs(spark, data_dir).read("export_claims"))


def convert_export_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert claim headers and their ledger into the claims feed, write it as CSV and return it."""
    return _convert_and_write_feed(spark, data_dir, "claims")


def convert_export_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the patients with claims into the members feed, write it as CSV and return it."""
    return _convert_and_write_feed(spark, data_dir, "members")


def convert_export_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the providers with claims into the providers feed, write it as CSV and return it."""
    return _convert_and_write_feed(spark, data_dir, "providers")


def sample_claims(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Write a deterministic sample of converted claims with their members and providers; return the claims."""
    feeds = convert_export(Inputs(spark, data_dir), size, seed)
    write_feeds(feeds, new_output_folder(spark, "feeds"))
    return feeds["claims"]


def export_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export to CSV feeds, load them through all layers, and return the gold cost table."""
    feeds = convert_export(Inputs(spark, data_dir))
    output_dir = new_output_folder(spark, "feeds")
    store = new_store(spark, write_feeds(feeds, output_dir))
    run_concurrently(
        spark,
        lambda: write_feed_summary(feeds, output_dir),
        lambda: run_layers(spark, store.settings),
    )
    return store.table("gold", "monthly_cost_by_plan_state").read()


def _convert_and_write_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    feed = convert_export(Inputs(spark, data_dir))[name]
    write_feed(feed, name, new_output_folder(spark, "feeds"))
    return feed
