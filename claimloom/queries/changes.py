"""Changes introduced by deliveries after the initial load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import changes, history
from claimloom.operators.aggregates import monthly_cost_by_plan_state
from claimloom.operators.enrich import member_claims
from claimloom.operators.joins import union_all
from claimloom.operators.lineage import with_lineage_by_feed, union_lineage
from claimloom.operators.merge import DeliveryBatch
from claimloom.queries.shared import (
    load_initial_member_claims,
    load_latest_bronze,
    load_latest_member_claims,
    new_store,
)
from claimloom.schemas import FEED_SCHEMAS
from claimloom.sources.inputs import Inputs
from claimloom.sources.scratch import stage
from claimloom.sources.tables import get_distinct_months


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member claims change feed since the initial load: rows to upsert and claim IDs to delete."""
    return changes.build_change_feed(
        load_initial_member_claims(spark, data_dir),
        load_latest_member_claims(spark, data_dir),
    )


def impacted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims to re-enrich because the claim, member or provider changed after the initial load."""
    return _find_impacted_since_watermark(
        load_initial_member_claims(spark, data_dir), load_latest_bronze(spark, data_dir)
    )


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the months that gold must recompute and return their impacted claim counts before and after."""
    initial_claims = load_initial_member_claims(spark, data_dir)
    bronze = load_latest_bronze(spark, data_dir)
    claim_ids = stage(
        _find_impacted_since_watermark(initial_claims, bronze).select("claim_id")
    )
    months = stage(
        changes.find_impacted_months(initial_claims, member_claims(**bronze), claim_ids)
    )
    new_store(spark).pending_months.add(get_distinct_months(months))
    return months.dropna(subset=["claim_month"])


def stale_gold_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months where the initial gold load lags the latest silver, based on timestamps only."""
    gold = monthly_cost_by_plan_state(load_initial_member_claims(spark, data_dir))
    return changes.find_stale_months(
        load_latest_member_claims(spark, data_dir), gold
    ).dropna(subset=["claim_month"])


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for published monthly costs restated by later deliveries."""
    initial_costs = monthly_cost_by_plan_state(
        load_initial_member_claims(spark, data_dir)
    )
    return changes.find_restated_groups(
        initial_costs,
        monthly_cost_by_plan_state(load_latest_member_claims(spark, data_dir)),
    )


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated, unchanged and rejected keys per feed and delivery."""
    reader = Inputs(spark, data_dir)
    initial_feeds = reader.feeds()
    updates = reader.updates()
    return union_all(
        history.count_delivery_outcomes(initial_feeds[feed], updates[feed], feed)
        for feed in FEED_SCHEMAS
    )


def rejected_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, source file and timestamp of rows that conflict within a delivery, for senders to resolve."""
    updates = with_lineage_by_feed(Inputs(spark, data_dir).updates())
    return union_lineage(
        {
            feed: DeliveryBatch.of_bronze(updates[feed], feed).rejected()
            for feed in FEED_SCHEMAS
        }
    )


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim status transitions across corrections, with average duration and change in paid amount."""
    reader = Inputs(spark, data_dir)
    return history.summarize_status_transitions(
        reader.read("claims").unionByName(reader.read("claim_updates"))
    )


def _find_impacted_since_watermark(
    silver: DataFrame, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    watermark = changes.high_watermark(silver, "last_touched_at")
    return changes.find_impacted_claims(bronze, watermark).withColumn(
        "watermark", watermark
    )
