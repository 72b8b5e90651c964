"""Upserts as DataFrame transformations.

A *delivery* is the set of rows that share an arrival time. Keys are compared exactly, and a key containing a
null never matches, so such rows are always inserted. Rows are never deleted, and duplicate keys in the target
are preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from claimloom.functions.hashing import concat_row_values
from claimloom.operators.joins import (
    transform_matching_rows,
    filter_by_keys,
    null_safe_join,
)
from claimloom.schemas import FEED_ID_COLUMNS, get_feed_schema

# Update condition: whether to replace a stored row with the matching incoming row. Both are passed as structs.
ReplaceIf = Callable[[Column, Column], Column]


def always(stored: Column, incoming: Column) -> Column:
    """Replace every matched row."""
    return lit(True)


def if_content_changed(stored: Column, incoming: Column) -> Column:
    """Replace a row if its content changed. Expects incoming rows from `compute_net_changes`.

    A row that was only redelivered keeps its original source file and ingestion time.
    """
    return incoming["follows_a_change"] | (
        stored["record_hash"] != incoming["record_hash"]
    )


def if_values_differ(columns: Sequence[str]) -> ReplaceIf:
    """Return an equivalent of `if_content_changed` for rows without a record hash that compares the hash inputs."""

    def is_changed(stored: Column, incoming: Column) -> Column:
        old, new = (
            concat_row_values(row[name] for name in columns)
            for row in (stored, incoming)
        )
        return incoming["follows_a_change"] | (old != new)

    return is_changed


@dataclass(frozen=True)
class DeliveryBatch:
    """A batch of deliveries, split into accepted and rejected rows.

    Within a delivery, rows with the same key are deduplicated if their `content` columns match. If they
    conflict, all are rejected because there is no way to determine which is correct.
    """

    rows: DataFrame
    keys: Sequence[str]
    content: Sequence[str]
    arrival: str = "received_at"

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("A merge needs at least one key column")

    @classmethod
    def of_bronze(
        cls, df: DataFrame, feed: str, keys: Sequence[str] | None = None
    ) -> DeliveryBatch:
        """Create a batch from a feed's bronze rows, which already have lineage columns."""
        return cls(
            df,
            keys or [FEED_ID_COLUMNS[feed]],
            get_feed_schema(feed).names,
            "ingested_at",
        )

    @cached_property
    def versions(self) -> DataFrame:
        """One row per key and delivery, with `copies` and `conflicting`. Deduplication keeps the smallest row."""
        grain = [*self.keys, self.arrival]
        content_columns = [name for name in self.content if name not in grain]
        other_columns = [
            name for name in self.rows.columns if name not in (*grain, *content_columns)
        ]
        min_content_sql = ", ".join(f"kept.`{name}`" for name in content_columns)
        return (
            self.rows.dropna(subset=list(self.keys))
            .groupBy(*grain)
            .agg(
                F.min(struct(*content_columns, *other_columns)).alias("kept"),
                F.max(struct(*content_columns)).alias("greatest"),
                count("*").alias("copies"),
            )
            .selectExpr(
                *grain,
                "kept.*",
                "copies",
                f"greatest <> struct({min_content_sql}) AS conflicting",
            )
        )

    def accepted(self) -> DataFrame:
        """Return one row per key and delivery, excluding conflicts."""
        return self.versions.filter("NOT conflicting").selectExpr(self.rows.columns)

    def rejected(self) -> DataFrame:
        """Return all rows whose key has conflicting content within the same delivery."""
        return null_safe_join(
            self.rows,
            self.versions.filter("conflicting"),
            [*self.keys, self.arrival],
            "left_semi",
        )

    def keyless(self) -> DataFrame:
        """Return the rows with a null in any key column."""
        return self.rows.filter(" OR ".join(f"`{key}` IS NULL" for key in self.keys))


def compute_net_changes(batch: DeliveryBatch) -> DataFrame:
    """Collapse any number of bronze deliveries into one row per key, plus all rows with null keys.

    Merging the result with `if_content_changed` is equivalent to merging the deliveries sequentially, so a
    multi-day catch-up needs only one rewrite. For each key, the row that introduced the final content is kept.
    If an earlier delivery had different content, `follows_a_change` is set and the row replaces the stored
    row even if their content matches.
    """
    arrival_window = Window.partitionBy(*batch.keys).orderBy(batch.arrival)
    latest_changes = (
        batch.accepted()
        # The concatenated text is as large as the row itself, so compute it after the shuffle.
        .repartition(*batch.keys)
        .withColumn("text", concat_row_values(batch.content))
        .withColumn("previous_text", lag("text").over(arrival_window))
        .filter("previous_text IS DISTINCT FROM text")
        .withColumn("next_change", lead(batch.arrival).over(arrival_window))
        .filter("next_change IS NULL")
        .selectExpr(
            *batch.rows.columns, "previous_text IS NOT NULL AS follows_a_change"
        )
    )
    return latest_changes.unionByName(batch.keyless(), allowMissingColumns=True)


def match(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    replace_if: ReplaceIf,
    how: str,
) -> DataFrame:
    """Join target rows to incoming rows by key, adding an `incoming` struct and a `replaces` flag."""
    incoming_structs = incoming.dropna(subset=list(keys)).select(
        *keys, struct("*").alias("incoming")
    )
    incoming_row = col("incoming")
    should_replace = incoming_row.isNotNull() & replace_if(
        struct(*target.columns), incoming_row
    )
    return null_safe_join(target, incoming_structs, keys, how).withColumn(
        "replaces", should_replace
    )


def replace_matches(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    replace_if: ReplaceIf = always,
) -> DataFrame:
    """Update matched target rows that satisfy `replace_if`. Columns missing from `incoming` keep their values."""
    new_row = struct(
        *(
            f"incoming.{name}" if name in incoming.columns else name
            for name in target.columns
        )
    )
    merged_row = when(col("replaces"), new_row).otherwise(struct(*target.columns))
    # Unlike a projection, a generator prevents Spark from inlining the comparison into every downstream filter.
    return match(target, incoming, keys, replace_if, "left").select(
        inline(array(merged_row))
    )


def flag_new_rows(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an `is_new` flag to the incoming rows that is true if the key has no match in the target."""
    matched_keys = (
        filter_by_keys(target.select(*keys), incoming, keys)
        .distinct()
        .withColumn("is_new", lit(False))
    )
    return null_safe_join(incoming, matched_keys, keys, "left").fillna({"is_new": True})


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    replace_if: ReplaceIf = always,
) -> DataFrame:
    """Update matched rows and insert new ones. `incoming` must have `is_new` and at most one row per non-null key."""
    inserts = incoming.filter("is_new").select(target.columns)
    updates = incoming.filter("NOT is_new")
    merged = transform_matching_rows(
        target, updates, keys, lambda df: replace_matches(df, updates, keys, replace_if)
    )
    return merged.unionByName(inserts)


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per non-null key according to `order_by`, which must list all non-key columns."""
    # Most keys have one row, so map-side aggregation would sort entire input splits for no benefit.
    partitioned = df.dropna(subset=list(keys)).repartition(*keys)
    latest = partitioned.groupBy(*keys).agg(F.max(struct(*order_by)).alias("latest"))
    return latest.select(*keys, "latest.*").select(df.columns)


def if_greater(order_by: Sequence[str]) -> ReplaceIf:
    """Replace a stored row only with one that sorts higher on `order_by`, so arrival order does not matter."""

    def is_greater(stored: Column, incoming: Column) -> Column:
        old, new = (
            struct(*(row[name].alias(name) for name in order_by))
            for row in (stored, incoming)
        )
        return new > old

    return is_greater
