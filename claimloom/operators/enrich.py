"""Clean the three feeds and join them into member claims, the source table for all reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, greatest, when

from claimloom.functions.dates import truncate_to_month, parse_date
from claimloom.functions.money import subtract_amounts
from claimloom.functions.text import capitalized_words, normalize_code
from claimloom.operators.joins import null_safe_join
from claimloom.schemas import MEMBER_CLAIMS

# Minimum paid amount, in dollars, for a claim to count as high-cost.
HIGH_COST_AMOUNT = 200

# SQL predicates that a valid claim must satisfy, keyed by rejection reason.
CLAIM_VALIDATION_RULES = {
    "missing_claim_id": "claim_id IS NOT NULL",
    "missing_member_id": "member_id IS NOT NULL",
    "missing_provider_id": "provider_id IS NOT NULL",
    "missing_paid_amount": "paid_amount IS NOT NULL",
    "negative_paid_amount": "paid_amount >= 0",
}


def is_valid_claim() -> Column:
    """Return whether a claim passes all validation rules. Never null."""
    return expr(" AND ".join(CLAIM_VALIDATION_RULES.values()))


def is_denied() -> Column:
    """Return whether a cleaned claim was denied, or null if it has no status."""
    return col("claim_status") == "DENIED"


def is_high_cost() -> Column:
    """Return whether a claim's paid amount is at least `HIGH_COST_AMOUNT`."""
    return col("paid_amount") >= HIGH_COST_AMOUNT


def clean_claims(claims: DataFrame) -> DataFrame:
    """Return valid claims with a parsed service date (null if unparseable), claim month and normalized status."""
    service_date = parse_date("service_date")
    return (
        claims.filter(is_valid_claim())
        .withColumns(
            {
                "service_date": service_date,
                "claim_status": normalize_code("claim_status"),
            }
        )
        .withColumn("claim_month", truncate_to_month("service_date"))
    )


def get_invalid_claims(claims: DataFrame) -> DataFrame:
    """Return the claims that `clean_claims` drops, unchanged, with the failed rules listed in `reasons`."""
    reasons = [
        when(~expr(predicate), reason)
        for reason, predicate in CLAIM_VALIDATION_RULES.items()
    ]
    return claims.filter(~is_valid_claim()).withColumn(
        "reasons", concat_ws(",", *reasons)
    )


def clean_members(members: DataFrame) -> DataFrame:
    """Return all members with a parsed birth date and normalized address."""
    return members.withColumns(
        {"date_of_birth": parse_date("date_of_birth"), **_normalize_address()}
    )


def clean_providers(providers: DataFrame) -> DataFrame:
    """Return all providers with a normalized specialty and address."""
    return providers.withColumns(
        {"specialty": capitalized_words("specialty"), **_normalize_address()}
    )


def member_claims(
    claims: DataFrame, members: DataFrame, providers: DataFrame
) -> DataFrame:
    """Left-join valid bronze claims to members and providers. `claims` may be a streaming DataFrame.

    Unmatched claims are kept with null attributes; duplicate member or provider IDs produce duplicate claim rows.
    `last_touched_at` is the latest ingestion timestamp among the joined rows.
    """
    member_attributes = clean_members(
        members.filter("member_id IS NOT NULL")
    ).selectExpr(
        "member_id",
        "full_name AS member_name",
        "date_of_birth",
        "gender",
        "city AS member_city",
        "state AS member_state",
        "plan_id",
        "ingested_at AS member_ingested_at",
    )
    provider_attributes = clean_providers(
        providers.filter("provider_id IS NOT NULL")
    ).selectExpr(
        "provider_id",
        "provider_name",
        "specialty AS provider_specialty",
        "npi",
        "city AS provider_city",
        "state AS provider_state",
        "ingested_at AS provider_ingested_at",
    )
    claims_with_members = null_safe_join(
        clean_claims(claims), member_attributes, ["member_id"], "left"
    )
    enriched_claims = null_safe_join(
        claims_with_members, provider_attributes, ["provider_id"], "left"
    )
    derived_columns = {
        "patient_responsibility": subtract_amounts("billed_amount", "paid_amount"),
        "is_high_cost_claim": is_high_cost(),
        "last_touched_at": greatest(
            "ingested_at", "member_ingested_at", "provider_ingested_at"
        ),
    }
    return enriched_claims.withColumns(derived_columns).selectExpr(MEMBER_CLAIMS.names)


def _normalize_address() -> dict[str, Column]:
    return {"city": capitalized_words("city"), "state": normalize_code("state")}
