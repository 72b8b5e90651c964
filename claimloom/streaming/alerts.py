"""Generate fraud alerts from a stream of raw claims, regardless of arrival order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions import money
from claimloom.operators.enrich import clean_claims, clean_providers
from claimloom.operators.fraud_rules import (
    FEED_RULE_SET,
    REPORT_RULE_SET,
    AmountRule,
    BurstRule,
    RepeatBillingRule,
)
from claimloom.operators.joins import null_safe_join
from claimloom.schemas import COUNT, DATE, NUMBER, TEXT, TIME, schema
from claimloom.sources.tables import MonthlyTable, Table
from claimloom.streaming.sinks import RestatedTable, append_to_table

REPEAT_ALERTS = schema(
    member_id=TEXT,
    procedure_code=TEXT,
    service_date=DATE,
    claims_on_day=COUNT,
    claims_in_7d_window=COUNT,
    billed_on_day=NUMBER,
    claim_month=DATE,
)
BURST_ALERTS = schema(
    provider_id=TEXT,
    service_date=DATE,
    claims_on_day=COUNT,
    total_billed=NUMBER,
    severity=TEXT,
    reached_at=TIME,
    claim_month=DATE,
)
AMOUNT_ALERTS = schema(
    claim_id=TEXT,
    provider_id=TEXT,
    provider_specialty=TEXT,
    received_at=TIME,
    billed_amount=NUMBER,
    z_score=NUMBER,
    severity=TEXT,
)

# A flat fee has zero variance and equals its own threshold, so it would otherwise trigger an alert on every claim.
SCREENING_RULE = replace(REPORT_RULE_SET.amounts, needs_spread=True)

_SHORTEST_MONTH_DAYS = 28


def monitor_repeat_claims(
    claims: DataFrame,
    alerts: MonthlyTable,
    checkpoint: str,
    rule: RepeatBillingRule = REPORT_RULE_SET.repeats,
) -> DataStreamWriter:
    """Maintain one alert per member, procedure and day with repeat billing, even if claims arrive out of order."""
    if rule.lookback_days > _SHORTEST_MONTH_DAYS:
        raise ValueError(f"A stream looks back {_SHORTEST_MONTH_DAYS} days at most")
    group_keys = [*rule.keys, "claim_month"]

    def compute_subtotals(df: DataFrame) -> DataFrame:
        return _aggregate_claim_totals(df, group_keys)

    def detect_repeats(df: DataFrame) -> DataFrame:
        return rule.repeated_days(compute_subtotals(df)).withColumnRenamed(
            "billed_amount", "billed_on_day"
        )

    table = RestatedTable(
        alerts,
        ["member_id", "procedure_code"],
        compute_subtotals,
        detect_repeats,
        looks_back=True,
    )
    return table.writer(
        _prepare_dated_claims(claims).filter(rule.applies()), checkpoint
    )


def monitor_provider_bursts(
    claims: DataFrame,
    alerts: MonthlyTable,
    checkpoint: str,
    rule: BurstRule = FEED_RULE_SET.bursts,
) -> DataStreamWriter:
    """Maintain one alert per provider and day with a burst, with the arrival time at which it met the threshold."""
    group_keys = [*rule.keys, "claim_month"]

    def compute_subtotals(df: DataFrame) -> DataFrame:
        return _aggregate_claim_totals(df, [*group_keys, "received_at"])

    def detect_bursts(df: DataFrame) -> DataFrame:
        totals = _aggregate_claim_totals(df, group_keys).withColumnRenamed(
            "billed_amount", "total_billed"
        )
        flagged = totals.withColumn("severity", rule.severity()).filter(
            "severity IS NOT NULL"
        )
        return flagged.join(_get_burst_threshold_times(df, rule), list(rule.keys))

    return RestatedTable(alerts, rule.keys, compute_subtotals, detect_bursts).writer(
        _prepare_dated_claims(claims), checkpoint
    )


def monitor_amount_outliers(
    claims: DataFrame,
    providers: DataFrame,
    baselines: DataFrame,
    alerts: Table,
    checkpoint: str,
    rule: AmountRule = SCREENING_RULE,
) -> DataStreamWriter:
    """Append one alert per incoming claim and provider specialty whose static baseline the claim exceeds."""
    specialties = clean_providers(providers).selectExpr(
        "provider_id", "specialty AS provider_specialty"
    )
    provider_baselines = null_safe_join(
        specialties.distinct(), rule.usable(baselines), rule.keys
    )
    scored_claims = null_safe_join(
        clean_claims(claims), provider_baselines, ["provider_id"]
    )
    scored_claims = scored_claims.withColumns(
        {"z_score": rule.z_score(), "severity": rule.severity()}
    )
    return append_to_table(
        scored_claims.filter("severity IS NOT NULL"), alerts, checkpoint
    )


def _prepare_dated_claims(raw_claims: DataFrame) -> DataFrame:
    return (
        clean_claims(raw_claims)
        .dropna(subset=["service_date"])
        .withColumn("claims_on_day", lit(1))
    )


def _aggregate_claim_totals(df: DataFrame, group_keys: list[str]) -> DataFrame:
    return df.groupBy(group_keys).agg(
        F.sum("claims_on_day").alias("claims_on_day"),
        money.sum_dollars_or_zero("billed_amount").alias("billed_amount"),
    )


def _get_burst_threshold_times(arrivals: DataFrame, rule: BurstRule) -> DataFrame:
    window = Window.partitionBy(*rule.keys).orderBy("received_at")
    # Only a day's earliest arrivals matter, and Spark pushes the row number limit below the shuffle.
    earliest = arrivals.withColumn("number", row_number().over(window)).filter(
        f"number <= {rule.min_claims}"
    )
    return (
        earliest.withColumn("claims_so_far", F.sum("claims_on_day").over(window))
        .filter(col("claims_so_far") >= rule.min_claims)
        .groupBy(*rule.keys)
        .agg(F.min("received_at").alias("reached_at"))
    )
