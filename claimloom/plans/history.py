"""SCD Type 2 feed history, which preserves the previous plans and addresses that a merge overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.history import build_scd2_versions
from claimloom.operators.joins import null_safe_join
from claimloom.plans.upsert import replace_keys
from claimloom.schemas import (
    FEED_ID_COLUMNS,
    FLAG,
    LANDING_METADATA,
    TIME,
    get_feed_schema,
    schema,
)
from claimloom.sources.scratch import ScratchSpace
from claimloom.sources.tables import MonthlyTable, collect_months, to_month_set


class FeedHistory:
    """Effective-dated versions of each key in a feed (a Type 2 slowly changing dimension).

    All delivered rows are stored alongside the versions, and the versions of each key in a new delivery are
    recomputed from those rows. This makes duplicate, partial and out-of-order deliveries safe to load.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: str) -> None:
        self._feed = feed
        landed_schema = schema(get_feed_schema(feed), LANDING_METADATA)
        scd2_schema = schema(
            get_feed_schema(feed), valid_from=TIME, valid_to=TIME, is_current=FLAG
        )
        self._delivered = MonthlyTable.by_arrival(
            spark, f"{folder}/delivered", landed_schema, "received_at"
        )
        self.versions = MonthlyTable.by_arrival(
            spark, f"{folder}/versions", scd2_schema, "valid_from"
        )

    def add(self, landed_df: DataFrame) -> None:
        """Ingest landed rows, closing superseded versions and inserting new ones."""
        self._delivered.append(landed_df)
        if not self.versions.exists():
            self.versions.append(
                build_scd2_versions(self._delivered.read(), self._feed)
            )
            return
        with ScratchSpace(self.versions.spark) as scratch:
            keys = scratch.stage(
                landed_df.select(FEED_ID_COLUMNS[self._feed]).dropna().distinct()
            )
            affected_df, metrics = scratch.stage_and_measure(
                null_safe_join(
                    self._delivered.read_with_month(), keys, keys.columns, "left_semi"
                ),
                months=collect_months(self._delivered.month_column),
            )
            replace_keys(
                self.versions,
                keys,
                build_scd2_versions(affected_df, self._feed),
                to_month_set(metrics["months"]),
            )
