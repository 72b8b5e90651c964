"""Data quality suites for the seven stored tables, and the quality score computed from their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, format_string, inline

from claimloom.operators.checks import (
    Check,
    between,
    contains,
    has_columns,
    in_set,
    matches,
    not_null,
)
from claimloom.schemas import get_table_schema

# Allowed claim statuses and genders, and regex patterns for state codes and National Provider Identifiers (NPIs).
STATUSES = ("PAID", "DENIED", "PENDING")
RAW_STATUSES = (*STATUSES, "paid", "denied", "pending")
GENDERS = ("F", "M", "U", "O")
STATE_CODE = "[A-Z]{2}"
NPI = "[0-9]{10}"


def _not_null_checks(*columns: str) -> list[Check]:
    return [not_null(column) for column in columns]


def _min_value_checks(min_value: int, *columns: str) -> list[Check]:
    return [between(column, min_value) for column in columns]


_SUITES = {
    ("bronze", "claims"): [
        *_not_null_checks(
            "claim_id", "member_id", "provider_id", "service_date", "paid_amount"
        ),
        *_not_null_checks("record_hash", "ingested_at"),
        in_set("claim_status", RAW_STATUSES),
        *_min_value_checks(0, "billed_amount", "paid_amount"),
        contains("record_source", "claims"),
    ],
    ("bronze", "members"): [
        *_not_null_checks("member_id", "full_name", "plan_id", "record_hash"),
        in_set("gender", GENDERS),
        matches("state", STATE_CODE),
        contains("record_source", "members"),
    ],
    ("bronze", "providers"): [
        *_not_null_checks(
            "provider_id", "provider_name", "specialty", "npi", "record_hash"
        ),
        matches("npi", NPI),
        matches("state", STATE_CODE),
        contains("record_source", "providers"),
    ],
    ("silver", "member_claims"): [
        *_not_null_checks("claim_id", "member_id", "provider_id"),
        *_not_null_checks("member_name", "provider_name", "plan_id", "claim_month"),
        in_set("claim_status", STATUSES),
        in_set("is_high_cost_claim", (True, False)),
        *_min_value_checks(0, "paid_amount", "patient_responsibility"),
        matches("member_state", STATE_CODE),
        matches("provider_state", STATE_CODE),
        matches("npi", NPI),
        contains("record_source", "claims"),
    ],
    ("silver", "claim_quality_metrics"): [
        *_not_null_checks("claim_month", "plan_id", "claim_status"),
        in_set("claim_status", STATUSES),
        *_min_value_checks(1, "claim_count"),
        *_min_value_checks(
            0,
            "total_billed_amount",
            "total_paid_amount",
            "average_patient_responsibility",
        ),
    ],
    ("gold", "monthly_cost_by_plan_state"): [
        *_not_null_checks("claim_month", "plan_id", "member_state"),
        *_min_value_checks(1, "total_claims", "distinct_members", "distinct_providers"),
        *_min_value_checks(
            0, "total_billed_amount", "total_paid_amount", "average_paid_amount"
        ),
        between("paid_to_billed_ratio", 0, 1),
        matches("member_state", STATE_CODE),
    ],
    ("gold", "provider_specialty_summary"): [
        *_not_null_checks("claim_month", "provider_specialty", "provider_state"),
        *_min_value_checks(1, "total_claims", "distinct_providers", "distinct_members"),
        *_min_value_checks(
            0,
            "total_paid_amount",
            "average_patient_responsibility",
            "high_cost_claim_count",
        ),
        matches("provider_state", STATE_CODE),
    ],
}


def get_suite(layer: str, name: str) -> list[Check]:
    """Return a stored table's checks, starting with its column check. Raise ValueError if it has no suite."""
    if (layer, name) not in _SUITES:
        raise ValueError(f"There is no quality suite for {layer}.{name}")
    return [has_columns(get_table_schema(layer, name).names), *_SUITES[layer, name]]


def quality_score(reports: DataFrame) -> DataFrame:
    """Return a single row with the passed and total check counts across the reports."""
    return (
        reports.select(inline("checks"))
        .agg(
            count_if("success").alias("quality_passed"),
            count("*").alias("quality_total"),
        )
        .withColumn(
            "quality_score", format_string("%d/%d", "quality_passed", "quality_total")
        )
    )
