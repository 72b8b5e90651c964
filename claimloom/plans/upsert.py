"""Upsert or replace rows by key, rewriting only the affected month partitions.

Change sets measured to be small are broadcast, so existing rows are rewritten without a shuffle. For larger ones,
only a fixed-size key filter is broadcast. Existing rows that pass the filter are shuffle-joined with the changes,
and all other rows bypass the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    zeroifnull,
)

from claimloom.operators.joins import (
    likely_having_keys,
    null_safe_join,
    prefilter_for_join,
    surely_lacking_keys,
    union_all,
)
from claimloom.operators.merge import (
    DeliveryBatch,
    ReplaceIf,
    always,
    get_latest_versions,
    match,
    replace_matches,
)
from claimloom.session import run_concurrently
from claimloom.sources.scratch import ScratchSpace
from claimloom.sources.tables import (
    Month,
    MonthlyTable,
    Table,
    collect_months,
    to_month_set,
    get_distinct_months,
    not_in_months,
)

BROADCAST_LIMIT_BYTES = 32 * 2**20
MAX_DELIVERIES = 32


@dataclass(frozen=True)
class MergeCounts:
    """Number of rows inserted and keys updated by a merge."""

    inserted: int
    updated: int


def total_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the columns' uncompressed size from their JSON length."""
    return zeroifnull(F.sum(octet_length(to_json(struct(*columns)))))


def split_deliveries(
    updates: Mapping[str, DataFrame], most: int | None = MAX_DELIVERIES
) -> Iterator[dict[str, DataFrame]]:
    """Split landed rows into deliveries by `received_at`, oldest first, each with the feeds received at that time.

    Yields up to `most` batches, combining any remaining deliveries into the last one. Merging them together gives
    the same result as merging them sequentially.
    """
    arrivals = union_all(
        df.select(unix_micros("received_at").alias("micros"), lit(feed).alias("feed"))
        for feed, df in updates.items()
    )
    delivery_times = (
        arrivals.groupBy("micros").agg(collect_set("feed")).orderBy("micros")
    )
    for batch_number, (micros, feeds) in enumerate(
        delivery_times.take(most) if most else delivery_times.collect(), start=1
    ):
        received_at = timestamp_micros(lit(micros))
        if batch_number == most:
            yield {
                feed: df.filter(col("received_at") >= received_at)
                for feed, df in updates.items()
            }
        else:
            yield {
                feed: updates[feed].filter(col("received_at") == received_at)
                for feed in updates
                if feed in feeds
            }


def merge_into(
    table: MonthlyTable,
    incoming: DataFrame,
    keys: Sequence[str],
    replace_if: ReplaceIf = always,
    before_write: Callable[[DataFrame, DataFrame], None] | None = None,
    may_replace: ReplaceIf | None = None,
) -> MergeCounts:
    """Upsert rows, at most one per non-null key, into a table partitioned by month of first arrival.

    A column-pruned scan finds the inserts and updates and their partitions. Those partitions are replaced
    atomically, so after a failure readers see either the original or the merged table. An updated row stays
    in its partition. The table is created if it does not exist.

    `before_write` is called before the table changes, with the new and previous rows of the changed keys, each
    including its partition month. If `replace_if` reads many columns, pass a looser predicate on fewer columns as
    `may_replace`; the scan, and therefore the update count, then uses that predicate instead.
    """
    if not keys:
        raise ValueError("A merge needs at least one key column")
    if not table.exists():
        if before_write:
            before_write(
                table.with_month(incoming.selectExpr(table.schema.names)),
                table.read_with_month(),
            )
        table.append(incoming)
        return MergeCounts(inserted=table.read().count(), updated=0)

    table.finish_swap()
    with ScratchSpace(table.spark) as scratch:
        changes_by_month, stats = scratch.stage_and_measure(
            _find_merge_changes(table, incoming, keys, may_replace or replace_if),
            months=collect_months("key_month", where=col("is_affected")),
            key_months=collect_months("key_month"),
            inserted=count_if("is_new"),
            updated=expr("count_if(NOT is_new AND month_no = 0)"),
            size=total_bytes(incoming.columns),
        )
        counts = MergeCounts(stats["inserted"], stats["updated"])
        months = to_month_set(stats["months"])
        changes = changes_by_month.filter("month_no = 0")
        if before_write and months:
            existing = table.read_with_month(to_month_set(stats["key_months"]))
            new_rows = changes_by_month.filter("is_affected").selectExpr(
                *table.schema.names, f"key_month AS {table.month_column}"
            )
            before_write(
                new_rows,
                null_safe_join(
                    existing,
                    changes.filter("NOT is_new").select(*keys),
                    keys,
                    "left_semi",
                ),
            )

        inserts = changes.filter("is_new").selectExpr(table.schema.names)
        updates = changes.filter("NOT is_new")
        if counts.updated:
            can_broadcast = stats["size"] <= BROADCAST_LIMIT_BYTES
            shuffled_keys = None if can_broadcast else updates.select(*keys)

            def apply_updates(existing: DataFrame) -> DataFrame:
                return replace_matches(
                    existing,
                    broadcast(updates) if can_broadcast else updates,
                    keys,
                    replace_if,
                )

            _rewrite_month_partitions(
                table,
                months,
                table.read_with_month(months),
                apply_updates,
                inserts,
                shuffled_keys,
            )
        elif counts.inserted:
            table.append(inserts)
    return counts


def upsert_delivery(
    table: MonthlyTable, delivery: DeliveryBatch, rejected_table: Table
) -> MergeCounts:
    """Upsert the latest delivered row for each key and append conflicting rows to `rejected_table`."""
    tiebreakers = [
        name
        for name in delivery.rows.columns
        if name not in (*delivery.keys, delivery.arrival)
    ]
    latest = get_latest_versions(
        delivery.accepted(), delivery.keys, [delivery.arrival, *tiebreakers]
    )
    counts, _ = run_concurrently(
        table.spark,
        lambda: merge_into(
            table, latest.unionByName(delivery.keyless()), delivery.keys
        ),
        lambda: append_rejected_rows(
            rejected_table, delivery.rejected(), delivery.rows.columns
        ),
    )
    return counts


def append_rejected_rows(
    table: Table, rejected: DataFrame, dedup_columns: Sequence[str]
) -> None:
    """Append rejected rows, skipping any that a previous attempt already wrote, matched on `dedup_columns`."""
    table.append(
        null_safe_join(
            rejected,
            table.read().select(*dedup_columns).distinct(),
            dedup_columns,
            "left_anti",
        )
    )


def find_months_with_keys(table: MonthlyTable, keys: DataFrame) -> set[Month]:
    """Return the month partitions that contain the given keys, scanning only the key columns."""
    candidates = prefilter_for_join(table.read_with_month(), keys, keys.columns)
    return get_distinct_months(
        null_safe_join(candidates, keys, keys.columns, "left_semi"), table.month_column
    )


def replace_keys(
    table: MonthlyTable,
    keys: DataFrame,
    replacements: DataFrame,
    months: Collection[Month],
    key_bytes: int | None = None,
    rebuilt_months: Collection[Month] = (),
) -> None:
    """Within `months`, delete all rows matching `keys` and insert `replacements` (zero or more rows per key).

    `key_bytes` is the `total_bytes` of the keys, if known. For months that are also in `rebuilt_months`, all
    existing rows are dropped regardless of key.
    """
    if not months:
        return
    table.finish_swap()
    can_broadcast = key_bytes is not None and key_bytes <= BROADCAST_LIMIT_BYTES

    def drop_matching_rows(existing: DataFrame) -> DataFrame:
        return null_safe_join(
            existing,
            broadcast(keys) if can_broadcast else keys,
            keys.columns,
            "left_anti",
        )

    existing_rows = table.read_with_month(months).filter(
        not_in_months(table.month_column, rebuilt_months)
    )
    _rewrite_month_partitions(
        table,
        months,
        existing_rows,
        drop_matching_rows,
        replacements,
        None if can_broadcast else keys,
    )


def _rewrite_month_partitions(
    table: MonthlyTable,
    months: Collection[Month],
    existing: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    inserts: DataFrame,
    shuffled_keys: DataFrame | None,
) -> None:
    """Overwrite the month partitions with the transformed existing rows plus `inserts`.

    If `transform` needs a shuffle, pass the affected keys as `shuffled_keys` so it only receives rows that may match.
    """
    if shuffled_keys is None:
        unshuffled = transform(existing)
        shuffled = inserts
    else:
        key_columns = shuffled_keys.columns
        unshuffled = surely_lacking_keys(existing, shuffled_keys, key_columns)
        shuffled = transform(
            likely_having_keys(existing, shuffled_keys, key_columns)
        ).unionByName(table.with_month(inserts))
    table.replace_months(
        unshuffled.unionByName(table.arranged(shuffled)), months, clustered=True
    )


def _find_merge_changes(
    table: MonthlyTable, incoming: DataFrame, keys: Sequence[str], replace_if: ReplaceIf
) -> DataFrame:
    """Return each incoming insert or update once per month partition of its key, indexed by `month_no`."""
    existing = prefilter_for_join(table.read_with_month(), incoming, keys)
    month = col(table.month_column)
    months_by_key = (
        match(existing, incoming, keys, replace_if, "inner")
        .groupBy(*keys)
        .agg(
            collect_set(month).alias("holding"),
            collect_set(when(col("replaces"), month)).alias("outdated"),
        )
    )
    return (
        null_safe_join(table.with_month(incoming), months_by_key, keys, "left")
        .filter("holding IS NULL OR size(outdated) > 0")
        .select(
            "*",
            posexplode(coalesce("holding", array(month))).alias(
                "month_no", "key_month"
            ),
        )
        .withColumn("is_new", isnull("holding"))
        .withColumn(
            "is_affected", expr("is_new OR array_contains(outdated, key_month)")
        )
        .select(*incoming.columns, "is_new", "is_affected", "month_no", "key_month")
    )
