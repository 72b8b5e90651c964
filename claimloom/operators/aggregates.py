"""The three monthly aggregates of member claims.

Null grouping keys form their own groups. Distinct counts are exact; Spark shuffles them by group *and* id, so a
skewed plan or specialty is spread across all tasks. Results are left unsorted because they are written to storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    when,
)

from claimloom.functions import money

COST_GROUP_KEYS = ("claim_month", "plan_id", "member_state")
# Member claim columns required to build the gold tables.
GOLD_INPUTS = (
    *COST_GROUP_KEYS,
    *(
        "member_id",
        "provider_id",
        "provider_specialty",
        "provider_state",
        "last_touched_at",
    ),
    *("billed_amount", "paid_amount", "patient_responsibility", "is_high_cost_claim"),
)


def claim_quality_metrics(member_claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts by month, plan and status."""
    return member_claims.groupBy("claim_month", "plan_id", "claim_status").agg(
        count("*").alias("claim_count"),
        money.total("billed_amount").alias("total_billed_amount"),
        money.total("paid_amount").alias("total_paid_amount"),
        money.mean("patient_responsibility").alias("average_patient_responsibility"),
        F.max("last_touched_at").alias("source_max_last_touched_at"),
    )


def monthly_cost_by_plan_state(member_claims: DataFrame) -> DataFrame:
    """Aggregate billed and paid amounts by month, plan and member state."""
    return monthly_cost_from_subtotals(member_claims.withColumn("claims", lit(1)))


def cost_subtotals(rows: DataFrame) -> DataFrame:
    """Compute partial aggregates for the cost table from rows with a `claims` count.

    Each group gets one totals row, plus one row with null totals per distinct member and per distinct provider.
    """
    totals = {
        "claims": F.sum("claims"),
        "billed_amount": money.total("billed_amount"),
        "paid_amount": money.total("paid_amount"),
        "last_touched_at": F.max("last_touched_at"),
    }
    grouping_sets = [
        [*COST_GROUP_KEYS, *id_cols]
        for id_cols in ((), ("member_id",), ("provider_id",))
    ]
    return (
        rows.groupingSets(grouping_sets, *COST_GROUP_KEYS, "member_id", "provider_id")
        .agg(
            *(
                when(grouping_id() == 0b11, total).alias(name)
                for name, total in totals.items()
            )
        )
        .dropna("all", subset=["claims", "member_id", "provider_id"])
    )


def monthly_cost_from_subtotals(subtotals: DataFrame) -> DataFrame:
    """Build the monthly cost table from rows with a `claims` count."""
    ratio = money.paid_to_billed_ratio("total_paid_amount", "total_billed_amount")
    return (
        subtotals.groupBy(*COST_GROUP_KEYS)
        .agg(
            F.sum("claims").alias("total_claims"),
            count_distinct("member_id").alias("distinct_members"),
            count_distinct("provider_id").alias("distinct_providers"),
            money.total("billed_amount").alias("total_billed_amount"),
            money.total("paid_amount").alias("total_paid_amount"),
            money.mean("paid_amount", F.sum("claims")).alias("average_paid_amount"),
            F.max("last_touched_at").alias("source_max_last_touched_at"),
        )
        .withColumn("paid_to_billed_ratio", ratio)
    )


def provider_specialty_summary(member_claims: DataFrame) -> DataFrame:
    """Aggregate claim volume, cost and high-cost claim counts by month, specialty and provider state."""
    return member_claims.groupBy(
        "claim_month", "provider_specialty", "provider_state"
    ).agg(
        count("*").alias("total_claims"),
        count_distinct("provider_id").alias("distinct_providers"),
        count_distinct("member_id").alias("distinct_members"),
        money.total("paid_amount").alias("total_paid_amount"),
        money.mean("patient_responsibility").alias("average_patient_responsibility"),
        count_if("is_high_cost_claim").alias("high_cost_claim_count"),
        F.max("last_touched_at").alias("source_max_last_touched_at"),
    )


GOLD_AGGREGATES = {
    "monthly_cost_by_plan_state": monthly_cost_by_plan_state,
    "provider_specialty_summary": provider_specialty_summary,
}
