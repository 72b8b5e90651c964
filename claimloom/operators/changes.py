"""Identify the claims, months and published metrics affected by late-arriving and corrected records.

A *watermark* here is the latest arrival time reflected in a table. It is never used to drop late rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from claimloom.functions.dates import truncate_to_month, parse_date
from claimloom.functions.money import cents_to_dollars, to_cents_double
from claimloom.operators.aggregates import COST_GROUP_KEYS
from claimloom.operators.enrich import is_valid_claim
from claimloom.operators.joins import null_safe_join, prefilter_for_join
from claimloom.schemas import FEED_ID_COLUMNS

_CHANGE_FLAGS = {
    "claims": "claim_changed",
    "members": "member_changed",
    "providers": "provider_changed",
}


def high_watermark(df: DataFrame, timestamp_col: str) -> Column:
    """Return the maximum of `timestamp_col` as a literal to allow predicate pushdown, or null for an empty table."""
    return timestamp_micros(
        lit(df.agg(unix_micros(F.max(timestamp_col))).first()[0]).cast("long")
    )


def is_after_watermark(timestamp_col: str, watermark: Column) -> Column:
    """Return whether `timestamp_col` is strictly after the watermark. A null watermark means no lower bound."""
    min_timestamp = expr("TIMESTAMP '0001-01-01 00:00:00Z'")
    return col(timestamp_col) > coalesce(watermark, min_timestamp)


def with_claim_partition(claims: DataFrame) -> DataFrame:
    """Add the silver partition key `claim_month` and `is_valid` to bronze claims. Only valid claims reach silver."""
    return claims.withColumns(
        {
            "claim_month": truncate_to_month(parse_date("service_date")),
            "is_valid": is_valid_claim(),
        }
    )


def with_change_flag(claims: DataFrame, changes: Mapping[str, DataFrame]) -> DataFrame:
    """Add `is_changed`, true if any of a claim's ids appears in `changes`, a mapping of feed to changed rows."""
    flags = [_CHANGE_FLAGS[feed] for feed in changes]
    return (
        _flag_changed_ids(claims, changes)
        .withColumn("is_changed", coalesce(*flags, lit(False)))
        .drop(*flags)
    )


def build_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the upserts and deletes needed to update the member claims snapshot `before` to `after`.

    Deletes have `is_removed` set and nulls in every other column except `claim_id`.
    """
    upserts = after.filter(
        is_after_watermark("last_touched_at", high_watermark(before, "last_touched_at"))
    )
    deletes = (
        before.select("claim_id")
        .subtract(after.select("claim_id").distinct())
        .withColumn("is_removed", lit(True))
    )
    return upserts.withColumn("is_removed", lit(False)).unionByName(
        deletes, allowMissingColumns=True
    )


def find_impacted_claims(
    bronze: Mapping[str, DataFrame], watermark: Column
) -> DataFrame:
    """Return the claim ids affected by rows ingested after the watermark, with a change flag for each feed."""
    is_changed = is_after_watermark("ingested_at", watermark)
    claims = bronze["claims"].withColumn(
        _CHANGE_FLAGS["claims"], when(is_changed, True)
    )
    changes = {
        feed: bronze[feed].filter(is_changed) for feed in ("members", "providers")
    }
    return _aggregate_flags_by_claim(_flag_changed_ids(claims, changes))


def find_impacted_months(
    before: DataFrame, after: DataFrame, claim_ids: DataFrame
) -> DataFrame:
    """Count the given claims per month, before and after a change. A claim that changes month impacts both months."""
    combined = before.selectExpr(
        "claim_id", "claim_month", "true AS is_before"
    ).unionByName(after.selectExpr("claim_id", "claim_month", "false AS is_before"))
    return (
        null_safe_join(
            prefilter_for_join(combined, claim_ids, ["claim_id"]),
            claim_ids,
            ["claim_id"],
            "left_semi",
        )
        .groupBy("claim_month")
        .agg(
            count_if("is_before").alias("claims_before"),
            count_if(~col("is_before")).alias("claims_after"),
        )
    )


def find_stale_months(member_claims: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Return the months containing member claims updated after the aggregate's watermark.

    Months that only had claims removed are not detected, which is why refreshes pass on a set of pending months.
    """
    watermark = high_watermark(aggregate, "source_max_last_touched_at")
    return (
        member_claims.filter(col("last_touched_at") > watermark)
        .groupBy("claim_month")
        .agg(
            count("*").alias("touched_claims"),
            F.max("last_touched_at").alias("latest_touched_at"),
        )
        .withColumn("watermark", watermark)
    )


def find_restated_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the cost table groups that were added or removed, or whose claim count or paid total changed."""
    metrics = struct(
        col("total_claims").alias("claims"),
        to_cents_double("total_paid_amount").alias("paid"),
    )
    combined = before.select(*COST_GROUP_KEYS, metrics.alias("old")).unionByName(
        after.select(*COST_GROUP_KEYS, metrics.alias("new")), allowMissingColumns=True
    )
    old, new = col("old"), col("new")
    paid_before = zeroifnull(old["paid"])
    paid_after = zeroifnull(new["paid"])
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        combined.groupBy(*COST_GROUP_KEYS)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            *COST_GROUP_KEYS,
            change_type.alias("change_type"),
            zeroifnull(old["claims"]).alias("claims_before"),
            zeroifnull(new["claims"]).alias("claims_after"),
            cents_to_dollars(paid_before).alias("paid_before"),
            cents_to_dollars(paid_after).alias("paid_after"),
            cents_to_dollars(paid_after - paid_before).alias("paid_change"),
        )
    )


def _flag_changed_ids(claims: DataFrame, changes: Mapping[str, DataFrame]) -> DataFrame:
    for feed, changed_df in changes.items():
        ids = changed_df.select(FEED_ID_COLUMNS[feed]).dropna().distinct()
        claims = null_safe_join(
            claims,
            ids.withColumn(_CHANGE_FLAGS[feed], lit(True)),
            [FEED_ID_COLUMNS[feed]],
            "left",
        )
    return claims


def _aggregate_flags_by_claim(flagged_claims: DataFrame) -> DataFrame:
    flags = _CHANGE_FLAGS.values()
    return (
        flagged_claims.filter(isnotnull("claim_id") & coalesce(*flags))
        .groupBy("claim_id")
        .agg(*((count(flag) > 0).alias(flag) for flag in flags))
    )
