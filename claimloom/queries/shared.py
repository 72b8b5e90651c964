"""Data loading and storage helpers shared across queries."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.enrich import clean_claims, member_claims
from claimloom.operators.fraud_flags import SCREENED_COLUMNS
from claimloom.operators.joins import prefilter_for_join
from claimloom.operators.lineage import with_lineage_by_feed
from claimloom.operators.merge import (
    DeliveryBatch,
    if_values_differ,
    flag_new_rows,
    compute_net_changes,
    upsert,
)
from claimloom.plans.upsert import split_deliveries
from claimloom.session import map_concurrently
from claimloom.settings import QualityGateMode, Settings
from claimloom.sources.feeds import FeedSource
from claimloom.sources.inputs import Inputs
from claimloom.sources.scratch import ScratchSpace, new_scratch_path, stage
from claimloom.sources.store import Store
from claimloom.sources.tables import MonthlyTable, Table

log = logging.getLogger(__name__)


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Log and return a new path for query output under the shared scratch directory."""
    folder = new_scratch_path(spark, label)
    log.info("Writing %s to %s", label, folder)
    return folder


def new_store(
    spark: SparkSession, feeds: Mapping[str, FeedSource] | None = None, **settings: Any
) -> Store:
    """Create an empty store in the shared scratch directory. Quality gates only report unless overridden in `settings`."""
    return Store(
        spark,
        Settings(
            new_output_folder(spark, "store"),
            feeds or {},
            **{"gate": QualityGateMode.REPORT} | settings,
        ),
    )


def new_store_with_table(layer: str, table_name: str, df: DataFrame) -> Store:
    """Create a store and write `df` to the given table."""
    store = new_store(df.sparkSession)
    store.table(layer, table_name).overwrite(df)
    return store


def write_and_read_back(
    df: DataFrame, table_name: str, clustered: bool = False
) -> DataFrame:
    """Write `df` to a standalone table, partitioned by `claim_month` if present, and read it back."""
    table_cls, write_options = (
        (MonthlyTable, {"clustered": clustered})
        if "claim_month" in df.columns
        else (Table, {})
    )
    table = table_cls(
        df.sparkSession, new_output_folder(df.sparkSession, table_name), df.schema
    )
    table.append(df, **write_options)
    return table.read()


def load_valid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned claims from the initial load, without joining members or providers."""
    return clean_claims(Inputs(spark, data_dir).read("claims"))


def load_initial_bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the three bronze DataFrames after the initial load, keyed by feed."""
    return with_lineage_by_feed(Inputs(spark, data_dir).feeds())


def load_initial_member_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member claims after the initial load."""
    return member_claims(**load_initial_bronze(spark, data_dir))


def load_claims_for_screening(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Stage the initial member claim columns used by the fraud rules, so the joins run once rather than per rule."""
    return stage(
        load_initial_member_claims(spark, data_dir).select(
            *SCREENED_COLUMNS, *extra_columns
        )
    )


def iter_deliveries(
    spark: SparkSession, data_dir: str
) -> Iterator[dict[str, DataFrame]]:
    """Iterate over the landed feeds of each incremental delivery, oldest first."""
    return split_deliveries(Inputs(spark, data_dir).updates())


def load_latest_bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the bronze DataFrames after all deliveries, without `record_hash`.

    Only the net changes and the providers are staged. The providers table is small, but Spark needs an accurate
    size estimate to broadcast it.
    """
    initial_bronze = load_initial_bronze(spark, data_dir)
    updates = with_lineage_by_feed(Inputs(spark, data_dir).updates())

    def merge_feed(feed: str) -> DataFrame:
        target = initial_bronze[feed].drop("record_hash")
        batch = DeliveryBatch.of_bronze(updates[feed], feed)
        with ScratchSpace(spark) as scratch:
            net_changes = scratch.stage(compute_net_changes(batch).drop("record_hash"))
            flagged_changes = stage(
                flag_new_rows(
                    prefilter_for_join(target, net_changes, batch.keys),
                    net_changes,
                    batch.keys,
                )
            )
        merged_df = upsert(
            target, flagged_changes, batch.keys, if_values_differ(batch.content)
        )
        return stage(merged_df) if feed == "providers" else merged_df

    return dict(zip(updates, map_concurrently(spark, merge_feed, updates)))


def load_latest_member_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member claims after all deliveries."""
    return member_claims(**load_latest_bronze(spark, data_dir))
