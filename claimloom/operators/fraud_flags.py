"""Apply fraud rules to member claims and build the flag outputs for investigators and the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from claimloom.functions import money
from claimloom.operators.fraud_rules import (
    FEED_RULE_SET,
    REPORT_RULE_SET,
    FraudRule,
    RuleSet,
)
from claimloom.operators.joins import null_safe_join
from claimloom.operators.ordering import top_n_with_row_number, rank_by_amount
from claimloom.session import map_concurrently
from claimloom.sources.scratch import stage

FEED_CLAIM_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "service_date",
    "procedure_code",
    "billed_amount",
)
SCREENED_COLUMNS = (*FEED_CLAIM_COLUMNS, "claim_status", "provider_specialty")
PAGE_SIZE = 25


def with_evidence(claims: DataFrame, rules: Sequence[FraudRule]) -> DataFrame:
    """Left join each rule's evidence to the claims, preserving one row per claim.

    The evidence is staged first so that Spark has size statistics and can broadcast small tables, such as
    the specialty baselines, instead of shuffling all claims.
    """
    evidence_dfs = map_concurrently(
        claims.sparkSession, lambda rule: stage(rule.evidence(claims)), rules
    )
    for rule, evidence_df in zip(rules, evidence_dfs):
        claims = null_safe_join(claims, evidence_df, rule.keys, "left")
    return claims


def is_flagged(rules: Sequence[FraudRule]) -> Column:
    """Return whether any rule flags the claim. Requires the evidence columns."""
    return coalesce(*(rule.severity() for rule in rules)).isNotNull()


def build_flags(
    claims: DataFrame, rules: Sequence[FraudRule], label_col: str = "fraud_pattern"
) -> DataFrame:
    """Return one row per claim and triggered rule, with the evidence, rule name and `severity`."""
    rule_results = [
        struct(lit(rule.name).alias(label_col), rule.severity().alias("severity"))
        for rule in rules
    ]
    flagged = with_evidence(claims, rules).filter(is_flagged(rules))
    return flagged.select("*", inline(array(*rule_results))).filter(
        "severity IS NOT NULL"
    )


def build_flag_report(
    claims: DataFrame,
    rules: RuleSet = REPORT_RULE_SET,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Build the investigator report. Repeat billing flags identify the member; other flags identify the provider."""
    is_member_flag = col("fraud_pattern") == rules.repeats.name
    provider_columns = ("provider_id", "provider_name", "provider_specialty")
    return build_flags(claims, rules).select(
        "claim_id",
        *(when(~is_member_flag, col(name)).alias(name) for name in provider_columns),
        when(is_member_flag, col("member_id")).alias("member_id"),
        "service_date",
        "billed_amount",
        "fraud_pattern",
        "severity",
        lit(flagged_at or datetime.now(UTC)).alias("flagged_at"),
    )


def build_flag_feed(
    claims: DataFrame, rules: Sequence[FraudRule] = FEED_RULE_SET
) -> DataFrame:
    """Build the full, unsorted flag feed for the dashboard."""
    return build_flags(claims, rules, "fraud_type").select(
        *FEED_CLAIM_COLUMNS, "fraud_type", "severity"
    )


def summarize_flags(report: DataFrame) -> DataFrame:
    """Aggregate flag counts and billed amounts at risk by pattern and severity, with critical flags first."""
    return (
        report.groupBy("fraud_pattern", "severity")
        .agg(
            count("*").alias("flagged_claims"),
            count_distinct("claim_id").alias("distinct_claims"),
            money.total("billed_amount").alias("total_billed_at_risk"),
            money.mean("billed_amount").alias("avg_billed_per_flag"),
            F.min("service_date").alias("earliest_flag_date"),
            F.max("service_date").alias("latest_flag_date"),
        )
        .orderBy(col("severity") != "critical", desc("flagged_claims"), "fraud_pattern")
    )


def flag_distribution(
    feed: DataFrame, rules: Sequence[FraudRule] = FEED_RULE_SET
) -> DataFrame:
    """Return the count and percentage of flags per rule, including rules with no flags."""
    fraud_type = col("fraud_type")
    counts = [
        struct(
            lit(rule.name).alias("fraud_type"),
            count_if(fraud_type == rule.name).alias("flag_count"),
        )
        for rule in rules
    ]
    return (
        feed.agg(array(*counts).alias("counts"), count("*").alias("total_flags"))
        .select(inline("counts"), "total_flags")
        .withColumn("share_percent", try_divide(col("flag_count") * 100, "total_flags"))
    )


def get_flag_page(
    claims: DataFrame, fraud_type: str | None, page: int, size: int = PAGE_SIZE
) -> DataFrame:
    """Return a zero-based page of the feed in a stable order. If `fraud_type` is set, evaluate only that rule."""
    rules = [rule for rule in FEED_RULE_SET if fraud_type in (None, rule.name)]
    if not rules:
        raise ValueError(
            f"Unknown fraud type {fraud_type!r}; choose from {[rule.name for rule in FEED_RULE_SET]}"
        )
    if page < 0 or size < 1:
        raise ValueError("Pages count from 0 and hold at least one flag")
    feed = build_flag_feed(claims, rules)
    position = col("flag_position")
    top_flags = top_n_with_row_number(
        feed, feed.columns, (page + 1) * size, "flag_position"
    )
    return top_flags.filter(position > page * size).withColumn(
        "flag_position", position.cast("long")
    )


def provider_risk_ranking(
    claims: DataFrame, rules: RuleSet = FEED_RULE_SET
) -> DataFrame:
    """Rank providers with flagged claims by the total billed on those claims, counting each claim once."""
    has_flag = is_flagged(rules)
    providers = (
        with_evidence(claims, rules)
        .groupBy("provider_id")
        .agg(
            count("*").alias("total_claims"),
            count(rules.repeats.severity()).alias("duplicate_flags"),
            count(rules.bursts.severity()).alias("volume_flags"),
            count(rules.amounts.severity()).alias("amount_flags"),
            count_if(has_flag).alias("flagged_claims"),
            money.sum_dollars_or_zero(when(has_flag, col("billed_amount"))).alias(
                "billed_at_risk"
            ),
        )
        .filter("flagged_claims > 0")
    )
    return rank_by_amount(stage(providers), "billed_at_risk", "risk_rank")
