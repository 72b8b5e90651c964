"""Incrementally update bronze, silver and gold tables from streams of raw claims.

A stream must be the only writer of its target table. Use a separate store for streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from claimloom.operators.aggregates import (
    COST_GROUP_KEYS,
    cost_subtotals,
    monthly_cost_from_subtotals,
)
from claimloom.operators.enrich import member_claims
from claimloom.operators.lineage import with_lineage
from claimloom.operators.merge import if_greater, get_latest_versions
from claimloom.plans.upsert import merge_into
from claimloom.sources.store import Store
from claimloom.sources.tables import MonthlyTable
from claimloom.streaming.sinks import RestatedTable, append_to_table, for_each_batch


def ingest_bronze(store: Store, feed: str, raw_stream: DataFrame) -> DataStreamWriter:
    """Append incoming rows to a bronze table with lineage columns."""
    return append_to_table(
        with_lineage(raw_stream, feed),
        store.table("bronze", feed),
        store.checkpoint(feed),
    )


def enrich_claims(
    store: Store,
    claims: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    bulk: bool = False,
) -> DataStreamWriter:
    """Clean incoming claims, join them to static bronze members and providers, and append them to silver.

    Batches are rebalanced by month to avoid small files. Set `bulk` to skip that shuffle, e.g. for a large backlog.
    """
    enriched = member_claims(with_lineage(claims, "claims"), members, providers)
    return append_to_table(
        enriched, store.member_claims, store.checkpoint("member_claims"), clustered=bulk
    )


def track_monthly_cost(
    store: Store, claims: DataFrame, members: DataFrame, providers: DataFrame
) -> DataStreamWriter:
    """Maintain the gold cost table with exact distinct counts. A late claim causes its month to be recomputed."""
    name = "monthly_cost_by_plan_state"
    cost_table = RestatedTable(
        store.table("gold", name),
        COST_GROUP_KEYS,
        cost_subtotals,
        monthly_cost_from_subtotals,
    )
    enriched = member_claims(with_lineage(claims, "claims"), members, providers)
    return cost_table.writer(
        enriched.selectExpr("*", "1 AS claims"), store.checkpoint(name)
    )


def upsert_latest_records(
    raw_stream: DataFrame, key: str, table: MonthlyTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the latest row per key by `received_at`, regardless of processing order. Ties go to the greatest row."""
    order_by = [
        "received_at",
        *(name for name in raw_stream.columns if name not in (key, "received_at")),
    ]

    def is_not_older(existing: Column, incoming: Column) -> Column:
        return incoming["received_at"] >= existing["received_at"]

    def upsert_batch(df: DataFrame, _: int) -> None:
        merge_into(
            table,
            get_latest_versions(df, [key], order_by),
            [key],
            if_greater(order_by),
            may_replace=is_not_older,
        )

    return for_each_batch(raw_stream, upsert_batch, checkpoint)
