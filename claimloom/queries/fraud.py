"""Fraud flag queries for investigators and the dashboard, plus cross-claim pattern analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators import fraud_flags
from claimloom.operators.billing_patterns import co_billed_procedures, repeat_episodes
from claimloom.operators.clipping import compute_clipped_baselines
from claimloom.operators.fraud_rules import FEED_RULE_SET, REPORT_RULE_SET
from claimloom.operators.propagation import propagate_risk
from claimloom.operators.rings import find_billing_rings
from claimloom.queries.shared import (
    load_initial_member_claims,
    load_claims_for_screening,
    load_valid_claims,
)

_ABOUT_MEMBER = (
    "claim_id",
    "member_id",
    "procedure_code",
    "service_date",
    "billed_amount",
)
_ABOUT_PROVIDER = (
    "claim_id",
    "provider_id",
    "provider_name",
    "provider_specialty",
    "service_date",
    "billed_amount",
)
_VERDICT = ("fraud_pattern", "severity")


def repeat_claims_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that repeat a member's procedure within seven calendar days, with the window's claim count."""
    flags = fraud_flags.build_flags(
        load_initial_member_claims(spark, data_dir), [REPORT_RULE_SET.repeats]
    )
    return flags.select(*_ABOUT_MEMBER, "claims_in_7d_window", *_VERDICT)


def provider_bursts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose provider billed ten or more claims for the same service date."""
    flags = fraud_flags.build_flags(
        load_initial_member_claims(spark, data_dir), [REPORT_RULE_SET.bursts]
    )
    return flags.select(*_ABOUT_PROVIDER, "claims_on_day", *_VERDICT)


def amount_outliers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims billed at least three standard deviations above their specialty's mean."""
    flags = fraud_flags.build_flags(
        load_initial_member_claims(spark, data_dir), [REPORT_RULE_SET.amounts]
    )
    z_score = F.round(REPORT_RULE_SET.amounts.z_score(), 2).alias("z_score")
    return flags.select(
        *_ABOUT_PROVIDER, "specialty_avg", "threshold_3sigma", z_score, *_VERDICT
    )


def specialty_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the billing baseline and outlier threshold for each specialty."""
    return REPORT_RULE_SET.amounts.baselines(
        load_initial_member_claims(spark, data_dir)
    ).drop("critical_threshold")


def fraud_flags_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags from all three report rules in one DataFrame."""
    return fraud_flags.build_flag_report(
        load_claims_for_screening(spark, data_dir, "provider_name")
    )


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report flag counts and billed amounts at risk by pattern and severity."""
    return fraud_flags.summarize_flags(
        fraud_flags.build_flags(
            load_claims_for_screening(spark, data_dir), REPORT_RULE_SET
        )
    )


def fraud_flags_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags from all three dashboard rules."""
    return fraud_flags.build_flag_feed(load_claims_for_screening(spark, data_dir))


def repeat_claims_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard flags for dated claims of any status that repeat a member's procedure up to seven days later."""
    return fraud_flags.build_flag_feed(
        load_initial_member_claims(spark, data_dir), [FEED_RULE_SET.repeats]
    )


def provider_bursts_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard flags for claims whose provider billed ten or more for the same non-null service date."""
    return fraud_flags.build_flag_feed(
        load_initial_member_claims(spark, data_dir), [FEED_RULE_SET.bursts]
    )


def amount_outliers_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard flags for claims billed more than three sample standard deviations above the mean.

    Each specialty's baseline includes all billed amounts, even zero and negative ones.
    """
    return fraud_flags.build_flag_feed(
        load_initial_member_claims(spark, data_dir), [FEED_RULE_SET.amounts]
    )


def flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of dashboard flags for each fraud type."""
    return fraud_flags.flag_distribution(fraud_flags_feed(spark, data_dir))


def flag_page(
    spark: SparkSession,
    data_dir: str,
    fraud_type: str | None = FEED_RULE_SET.repeats.name,
    page: int = 1,
) -> DataFrame:
    """Return a page of 25 dashboard flags. Pages are zero-based; ``fraud_type=None`` includes all types."""
    return fraud_flags.get_flag_page(
        load_initial_member_claims(spark, data_dir), fraud_type, page
    )


def provider_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers for investigation by the total billed amount of their flagged claims."""
    return fraud_flags.provider_risk_ranking(load_claims_for_screening(spark, data_dir))


def clipped_specialty_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute specialty baselines with iterative three-sigma clipping until no outliers remain."""
    return compute_clipped_baselines(load_initial_member_claims(spark, data_dir))


def repeat_claim_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated claims into episodes and total the amount paid for services after each episode's first day."""
    return repeat_episodes(load_valid_claims(spark, data_dir))


def co_billed_procedure_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of procedures billed in the same visit."""
    return co_billed_procedures(load_valid_claims(spark, data_dir))


def duplicate_billing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of providers who bill the same members for the same procedures within a week."""
    return find_billing_rings(load_valid_claims(spark, data_dir))


def provider_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers by propagating risk from high-volume billing days through shared members."""
    return propagate_risk(load_valid_claims(spark, data_dir))
