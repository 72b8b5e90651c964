"""Derive change history from record versions: SCD Type 2 history, status transitions and delivery outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from claimloom.functions.dates import SECONDS_PER_DAY, seconds_between
from claimloom.functions.money import cents_to_dollars, to_cents_double
from claimloom.functions.text import normalize_code
from claimloom.operators.joins import filter_by_keys, null_safe_join
from claimloom.operators.merge import DeliveryBatch
from claimloom.operators.ordering import with_next, with_previous
from claimloom.schemas import FEED_ID_COLUMNS, get_feed_schema

_KEY_OUTCOMES = ("rejected", "inserted", "updated", "unchanged")


def build_scd2_versions(landed: DataFrame, feed: str) -> DataFrame:
    """Return one row per version of each key, valid from its arrival until the next version arrives.

    Unchanged rows do not create a new version. Conflicting rows for a key within one delivery are ignored.
    """
    key = FEED_ID_COLUMNS[feed]
    columns = get_feed_schema(feed).names
    content = struct(*columns[1:])
    accepted = DeliveryBatch(landed, [key], columns).accepted()
    lagged = with_previous(accepted, key, "received_at", content, "previous")
    changes = lagged.filter(~content.eqNullSafe(col("previous")))
    changes = changes.selectExpr(*columns, "received_at AS valid_from")
    versions = with_next(changes, key, "valid_from", col("valid_from"), "valid_to")
    return versions.withColumn("is_current", col("valid_to").isNull())


def summarize_status_transitions(claims: DataFrame) -> DataFrame:
    """Return the count, net payment change and average duration of each claim status transition.

    If a claim has multiple rows with the same arrival time, the greatest by status, then payment, is used.
    """
    state = struct(
        normalize_code("claim_status").alias("status"),
        zeroifnull(to_cents_double("paid_amount")).alias("paid"),
        col("received_at"),
    )
    versions = (
        claims.filter("claim_id IS NOT NULL")
        .groupBy("claim_id", "received_at")
        .agg(F.max(state).alias("later"))
    )
    return (
        with_previous(versions, "claim_id", "received_at", col("later"), "earlier")
        .filter("earlier IS NOT NULL AND earlier.status IS DISTINCT FROM later.status")
        .groupBy(
            col("earlier.status").alias("from_status"),
            col("later.status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            cents_to_dollars(F.sum(col("later.paid") - col("earlier.paid"))).alias(
                "paid_change"
            ),
            (
                avg(seconds_between("earlier.received_at", "received_at"))
                / SECONDS_PER_DAY
            ).alias("avg_days"),
        )
    )


def count_delivery_outcomes(
    backlog: DataFrame, updates: DataFrame, feed: str
) -> DataFrame:
    """Count the keys that merging each delivery would reject, insert, update or leave unchanged.

    No table is rewritten. Once a delivery is accepted for a key, all stored rows for that key have its
    content, so only the first accepted delivery per key is compared with the backlog.
    """
    key = FEED_ID_COLUMNS[feed]
    columns = get_feed_schema(feed).names
    content = struct(*columns[1:])
    batch = DeliveryBatch(updates, [key], columns)
    stored_bounds = (
        filter_by_keys(backlog, updates, [key])
        .groupBy(key)
        .agg(F.min(content).alias("lowest"), F.max(content).alias("highest"))
    )
    previous_content = lag(content).over(
        Window.partitionBy(key, "conflicting").orderBy("received_at")
    )
    min_content = coalesce(previous_content, "lowest")
    max_content = coalesce(previous_content, "highest")
    outcome = (
        when(col("conflicting"), "rejected")
        .when(min_content.isNull(), "inserted")
        .when((min_content != content) | (max_content != content), "updated")
        .otherwise("unchanged")
    )
    key_outcomes = null_safe_join(
        batch.versions, stored_bounds, [key], "left"
    ).withColumn("outcome", outcome)
    null_key_outcomes = batch.keyless().selectExpr(
        "received_at", "1 AS copies", "'keyless' AS outcome"
    )
    return (
        key_outcomes.select(null_key_outcomes.columns)
        .unionByName(null_key_outcomes)
        .groupBy(lit(feed).alias("record_source"), "received_at")
        .agg(
            F.sum("copies").alias("rows_received"),
            count_if(col("outcome") == "keyless").alias("null_key_rows"),
            *(
                count_if(col("outcome") == name).alias(f"{name}_keys")
                for name in _KEY_OUTCOMES
            ),
        )
    )
