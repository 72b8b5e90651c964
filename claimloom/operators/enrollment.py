"""Per member per month (PMPM) rates over all covered members, including those with no claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    max_by,
    sequence,
)

from claimloom.functions import money
from claimloom.functions.dates import truncate_to_month, utc_date
from claimloom.operators.joins import null_safe_join
from claimloom.sources.scratch import stage

_GROUP_KEYS = ("coverage_month", "plan_id")


def compute_member_month_rates(
    claims: DataFrame, member_versions: DataFrame, last_month: Column
) -> DataFrame:
    """Compute enrollment, cleaned claim totals and per-member rates by month and plan.

    A member is covered from the month of their first version through `last_month`. Each whole month is attributed to
    the plan of the latest version starting in or before it. To avoid exploding every member into one row per month,
    members are counted per coverage span and only the distinct spans are exploded.
    """
    spans = stage(_build_plan_spans(member_versions, last_month))
    months = explode(sequence("first_month", "last_month", expr("INTERVAL 1 MONTH")))
    enrollment = (
        spans.groupBy("plan_id", "first_month", "last_month")
        .count()
        .withColumn("coverage_month", months)
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("covered_members"))
    )
    member_month_totals = claims.groupBy(
        "member_id", col("claim_month").alias("coverage_month")
    ).agg(count("*").alias("claims"), money.total("paid_amount").alias("paid"))
    utilization = (
        null_safe_join(member_month_totals, spans, ["member_id"])
        .filter("coverage_month BETWEEN first_month AND last_month")
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("members_with_claims"),
            F.sum("claims").alias("total_claims"),
            money.total("paid").alias("total_paid"),
        )
    )
    rates = {
        "paid_per_member": expr("total_paid / covered_members"),
        "claims_per_1000": expr("1000 * total_claims / covered_members"),
    }
    return (
        null_safe_join(enrollment, utilization, _GROUP_KEYS, "left")
        .fillna(0)
        .withColumns(rates)
    )


def _build_plan_spans(member_versions: DataFrame, last_month: Column) -> DataFrame:
    next_start = lead("first_month").over(
        Window.partitionBy("member_id").orderBy("first_month")
    )
    return (
        member_versions.groupBy(
            "member_id", truncate_to_month(utc_date("valid_from")).alias("first_month")
        )
        .agg(max_by("plan_id", "valid_from").alias("plan_id"))
        .filter(col("first_month") <= last_month)
        .withColumn("last_month", coalesce(add_months(next_start, -1), last_month))
    )
