"""Dashboard KPIs and chart data, aggregated from the two gold tables and member claims."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_format,
    desc,
    try_divide,
    when,
    zeroifnull,
)

from claimloom.functions import money
from claimloom.functions.text import default_if_empty
from claimloom.operators.aggregates import COST_GROUP_KEYS
from claimloom.operators.ordering import rank_by_amount

UNKNOWN = "Unknown"


def claim_totals(member_claims: DataFrame) -> DataFrame:
    """Return a single row with the claim count and total paid amount."""
    return member_claims.agg(
        count("*").alias("total_claims_processed"),
        money.sum_dollars_or_zero("paid_amount").alias("total_paid_amount"),
    )


def monthly_trend(monthly_cost: DataFrame, num_months: int = 20) -> DataFrame:
    """Return billed and paid totals and claim volume for the *earliest* months that have claims."""
    return (
        monthly_cost.dropna(subset=["claim_month"])
        .groupBy(date_format("claim_month", "yyyy-MM").alias("month"))
        .agg(
            money.sum_dollars_or_zero("total_billed_amount").alias("billed"),
            money.sum_dollars_or_zero("total_paid_amount").alias("paid"),
            F.sum("total_claims").alias("claims"),
        )
        .orderBy("month")
        .limit(num_months)
    )


def billed_by_plan(monthly_cost: DataFrame) -> DataFrame:
    """Return each plan's billed total and its share of the grand total, in descending order."""
    plan_totals = monthly_cost.groupBy(
        default_if_empty("plan_id", UNKNOWN).alias("plan_id")
    ).agg(money.sum_dollars_or_zero("total_billed_amount").alias("billed"))
    total = plan_totals.agg(money.total("billed")).scalar()
    return plan_totals.withColumn("billed_share", try_divide("billed", total)).orderBy(
        desc("billed"), "plan_id"
    )


def specialty_scorecard(specialty_summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return volume, average amounts and paid-to-billed ratio for the top specialties by claim count.

    Distinct counts in the gold table are not additive, so `providers` is the maximum across months and states.
    The gold table has no billed total per specialty, so `billed` is derived from the mean patient responsibility.
    `approval_rate` is the ratio of paid to billed amounts.
    """
    patient_cents = zeroifnull(
        money.to_cents_double("average_patient_responsibility")
    ) * col("total_claims")
    return (
        specialty_summary.groupBy(
            default_if_empty("provider_specialty", UNKNOWN).alias("specialty")
        )
        .agg(
            F.max("distinct_providers").alias("providers"),
            F.sum("total_claims").alias("claims"),
            money.sum_dollars_or_zero("total_paid_amount").alias("paid"),
            money.cents_to_dollars(
                money.sum_cents("total_paid_amount") + F.sum(patient_cents)
            ).alias("billed"),
        )
        .withColumns(
            {
                "avg_paid": _divide_or_zero("paid", "claims"),
                "avg_billed": _divide_or_zero("billed", "claims"),
                "approval_rate": _divide_or_zero("paid", "billed"),
            }
        )
        .orderBy(desc("claims"), "specialty")
        .limit(top_n)
    )


def portfolio_kpis(monthly_cost: DataFrame, specialty_summary: DataFrame) -> DataFrame:
    """Return a single row of portfolio KPIs. Null counts as one distinct specialty."""
    specialty_count = (
        specialty_summary.select("provider_specialty")
        .distinct()
        .agg(count("*"))
        .scalar()
    )
    totals = monthly_cost.agg(
        money.sum_dollars_or_zero("total_billed_amount").alias("total_billed"),
        money.sum_dollars_or_zero("total_paid_amount").alias("total_paid"),
        zeroifnull(F.sum("total_claims")).alias("total_claims"),
    )
    return totals.withColumns(
        {
            "approval_rate": _divide_or_zero("total_paid", "total_billed"),
            "specialty_count": specialty_count,
        }
    )


def rank_costs_since(monthly_cost: DataFrame, start_month: date) -> DataFrame:
    """Rank monthly cost rows from `start_month` onward by paid amount. Ties share a rank."""
    recent = monthly_cost.filter(col("claim_month") >= start_month)
    costs = recent.select(
        *COST_GROUP_KEYS, "total_claims", "total_paid_amount", "paid_to_billed_ratio"
    )
    return rank_by_amount(costs, "total_paid_amount", "paid_rank").orderBy(
        "paid_rank", *COST_GROUP_KEYS
    )


def top_specialties_by_paid(specialty_summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top specialties by total paid amount."""
    return (
        specialty_summary.groupBy("provider_specialty")
        .agg(
            money.total("total_paid_amount").alias("total_paid"),
            F.sum("high_cost_claim_count").alias("high_cost_claims"),
            F.sum("total_claims").alias("volume"),
        )
        .orderBy(desc("total_paid"), asc_nulls_last("provider_specialty"))
        .limit(top_n)
    )


def _divide_or_zero(numerator: str, denominator: str) -> Column:
    return when(col(denominator) > 0, try_divide(numerator, denominator)).otherwise(0.0)
