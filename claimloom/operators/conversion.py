"""Convert an electronic health record (EHR) export into the claims, members and providers feeds.

Exports do not include plans, member states, NPIs or adjudication statuses. These are derived from a hash
of each ID, so the conversion is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    least,
    lit,
    min_by,
    substring,
    upper,
    when,
    zeroifnull,
)

from claimloom.functions.dates import written_iso_date
from claimloom.functions.hashing import (
    assign_uniform,
    assign_weighted,
    generate_surrogate_id,
)
from claimloom.functions.money import cents_to_dollars, to_cents_double
from claimloom.functions.text import parse_decimal, strip, title_case
from claimloom.operators.joins import filter_by_keys, null_safe_join

# The plans, states and statuses to assign. Hash-based assignment selects by index, so order matters.
PLANS = ("PLAN_BRONZE", "PLAN_SILVER", "PLAN_GOLD", "PLAN_PLATINUM")
STATES = (
    "TX",
    "CA",
    "NY",
    "FL",
    "IL",
    "PA",
    "OH",
    "GA",
    "NC",
    "WA",
    "MA",
    "AZ",
    "CO",
    "WI",
    "MN",
)
STATUS_PERCENTAGES = {"PAID": 78, "DENIED": 14, "PENDING": 8}

# Defaults for values missing from the export, keyed by feed column.
DEFAULTS = {
    "diagnosis_code": "Z00.00",
    "procedure_code": "99213",
    "city": "Unknown",
    "provider_name": "Unknown Provider",
    "specialty": "General Practice",
    "state": "XX",
}

NPI_DIGITS = 10
NEGLIGIBLE_BALANCE_CENTS = 1


def aggregate_ledger(transactions: DataFrame) -> DataFrame:
    """Compute each claim's billed total, paid total and first charged procedure in a single aggregation.

    Totals are exact decimals, or null if there is no corresponding charge or payment. Non-numeric values count as 0.
    """
    is_charge = col("txn_type") == "CHARGE"
    raw_amount = when(is_charge, col("amount")).otherwise(col("payments"))
    procedure_row_no = when(is_charge & isnotnull("procedurecode"), col("row_no"))
    return (
        transactions.filter("claimid IS NOT NULL AND txn_type IN ('CHARGE', 'PAYMENT')")
        .withColumn("posted", zeroifnull(parse_decimal(raw_amount)))
        .groupBy(col("claimid").alias("claim_id"))
        .agg(
            F.sum(when(is_charge, col("posted"))).alias("billed_amount"),
            F.sum(when(~is_charge, col("posted"))).alias("paid_amount"),
            min_by("procedurecode", procedure_row_no).alias("procedure_code"),
        )
    )


def assigned_status() -> Column:
    """Assign a status by hashing the claim header's ID, weighted to match a typical payer's distribution."""
    return assign_weighted("id", STATUS_PERCENTAGES)


def balance_status() -> Column:
    """Derive a claim header's status: PENDING if open, DENIED if closed with an outstanding balance, else PAID."""
    return (
        when(upper("status1") == "OPEN", "PENDING")
        .when(_outstanding_cents() > NEGLIGIBLE_BALANCE_CENTS, "DENIED")
        .otherwise("PAID")
    )


def compute_open_balances(headers: DataFrame) -> DataFrame:
    """Return the outstanding amount and balance-derived status of each claim header."""
    return headers.select(
        col("id").alias("claim_id"),
        cents_to_dollars(_outstanding_cents()).alias("outstanding_amount"),
        balance_status().alias("claim_status"),
    )


def convert_claims(
    headers: DataFrame, transactions: DataFrame, status: Column | None = None
) -> DataFrame:
    """Build the claims feed from headers with a positive billed amount. `status` defaults to `assigned_status()`.

    The paid amount is zero for denied claims and is always capped at the billed amount.
    """
    claims = headers.select(
        col("id").alias("claim_id"),
        col("patientid").alias("member_id"),
        col("providerid").alias("provider_id"),
        written_iso_date("servicedate").alias("service_date"),
        _or_default(col("diagnosis1"), "diagnosis_code"),
        (assigned_status() if status is None else status).alias("claim_status"),
    )
    billed, paid = (
        bround(name, 2).cast("double") for name in ("billed_amount", "paid_amount")
    )
    adjusted_paid = zeroifnull(when(col("claim_status") != "DENIED", paid))
    return null_safe_join(
        claims, aggregate_ledger(transactions).filter("billed_amount > 0"), ["claim_id"]
    ).select(
        "claim_id",
        "member_id",
        "provider_id",
        "service_date",
        "diagnosis_code",
        _or_default(col("procedure_code"), "procedure_code"),
        billed.alias("billed_amount"),
        least(adjusted_paid, billed).alias("paid_amount"),
        "claim_status",
    )


def convert_members(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Build the members feed from the patients referenced by the converted claims."""
    gender = upper("gender")
    return filter_by_keys(
        patients.withColumnRenamed("id", "member_id"), claims, ["member_id"]
    ).select(
        "member_id",
        strip(concat_ws(" ", "first_name", "last_name")).alias("full_name"),
        written_iso_date("birthdate").alias("date_of_birth"),
        when(gender.isin("M", "F"), gender).otherwise("U").alias("gender"),
        _or_default(col("city"), "city"),
        assign_uniform("member_id", STATES).alias("state"),
        assign_uniform("member_id", PLANS).alias("plan_id"),
    )


def convert_providers(providers: DataFrame, claims: DataFrame) -> DataFrame:
    """Build the providers feed from the exported providers referenced by the converted claims."""
    return filter_by_keys(
        providers.withColumnRenamed("id", "provider_id"), claims, ["provider_id"]
    ).select(
        "provider_id",
        _or_default(col("provider_name"), "provider_name"),
        _or_default(title_case(strip("speciality")), "specialty"),
        generate_surrogate_id("provider_id", NPI_DIGITS).alias("npi"),
        _or_default(col("city"), "city"),
        _or_default(upper(substring("state", 1, 2)), "state"),
    )


def _or_default(value: Column, column_name: str) -> Column:
    return coalesce(value, lit(DEFAULTS[column_name])).alias(column_name)


def _outstanding_cents() -> Column:
    return zeroifnull(to_cents_double("outstandingp")) + zeroifnull(
        to_cents_double("outstanding1")
    )
