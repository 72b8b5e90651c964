"""DuckDB SQL for the conversion of a clinical export."""

from __future__ import annotations

from claimloom.queries.loads_sql import numeric_text
from claimloom.queries.shared_sql import (
    FEED_VALUES,
    bronze_sql,
    as_decimal,
    member_claims_sql,
    monthly_cost_sql,
)


def _md5_mod(expr: str, modulus: int) -> str:
    hex_digits = (
        f"[CAST('0x' || digit AS BIGINT) FOR digit IN string_split(md5({expr}), '')]"
    )
    return f"list_reduce({hex_digits}, lambda so_far, digit: (so_far * 16 + digit) % {modulus})"


def _iso_date_prefix(expr: str) -> str:
    is_iso = rf"regexp_matches({expr}, '^\d{{4}}-\d\d-\d\d') AND TRY_CAST({expr} AS TIMESTAMP) IS NOT NULL"
    return f"if({is_iso}, {expr}[:10], NULL)"


def _strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def _sum_by_txn_type(amount_expr: str, txn_type: str) -> str:
    return f"sum(coalesce(CAST({numeric_text(amount_expr)} AS DECIMAL(24, 6)), 0)) FILTER (txn_type = '{txn_type}')"


def _csv_round_trip_sql(feed: str, source_sql: str) -> str:
    columns = FEED_VALUES[feed].split(", ")
    exprs = (
        name if name.endswith("_amount") else f"nullif({name}, '') AS {name}"
        for name in columns
    )
    return bronze_sql(
        feed,
        f"(SELECT {', '.join(exprs)}, '' AS source_file, now() AS received_at FROM ({source_sql}))",
    )


_LEDGER_TOTALS = f"""
    SELECT claimid AS claim_id, {_sum_by_txn_type("amount", "CHARGE")} AS billed, {_sum_by_txn_type("payments", "PAYMENT")} AS paid,
           arg_min(procedurecode, row_no) FILTER (txn_type = 'CHARGE' AND procedurecode IS NOT NULL) AS first_code
    FROM export_transactions WHERE claimid IS NOT NULL AND txn_type IN ('CHARGE', 'PAYMENT')
    GROUP BY claimid"""

CLAIM_FINANCIALS = f"""
    SELECT claim_id, CAST(billed AS DOUBLE) AS billed_amount, CAST(paid AS DOUBLE) AS paid_amount,
           first_code AS procedure_code
    FROM ({_LEDGER_TOTALS})"""

STATUS_FROM_BALANCES = f"""
    SELECT id AS claim_id, CAST(balance AS DOUBLE) AS outstanding_amount,
           CASE WHEN upper(status1) = 'OPEN' THEN 'PENDING' WHEN balance > 0.01 THEN 'DENIED' ELSE 'PAID' END
               AS claim_status
    FROM (
        SELECT *, coalesce({as_decimal("outstandingp")}, 0) + coalesce({as_decimal("outstanding1")}, 0) AS balance
        FROM export_claims
    )"""

CONVERT_EXPORT_CLAIMS = f"""
    SELECT id AS claim_id, patientid AS member_id, providerid AS provider_id,
           {_iso_date_prefix("servicedate")} AS service_date, coalesce(diagnosis1, 'Z00.00') AS diagnosis_code,
           coalesce(first_code, '99213') AS procedure_code, billed_cents / 100 AS billed_amount,
           if(status = 'DENIED', 0, least(paid_cents, billed_cents)) / 100 AS paid_amount, status AS claim_status
    FROM (
        SELECT *, CAST(round_even(billed * 100, 0) AS DOUBLE) AS billed_cents,
               CAST(round_even(coalesce(paid, 0) * 100, 0) AS DOUBLE) AS paid_cents,
               {_md5_mod("id", 100)} AS ticket,
               CASE WHEN ticket < 78 THEN 'PAID' WHEN ticket < 92 THEN 'DENIED' ELSE 'PENDING' END AS status
        FROM export_claims JOIN ({_LEDGER_TOTALS}) ON id = claim_id WHERE billed > 0
    )"""

CONVERT_EXPORT_MEMBERS = f"""
    SELECT id AS member_id, {_strip_whitespace("concat(first_name, ' ', last_name)")} AS full_name,
           {_iso_date_prefix("birthdate")} AS date_of_birth,
           if(upper(gender) IN ('M', 'F'), upper(gender), 'U') AS gender, coalesce(city, 'Unknown') AS city,
           string_split('TX CA NY FL IL PA OH GA NC WA MA AZ CO WI MN', ' ')[1 + {_md5_mod("id", 15)}] AS state,
           ['PLAN_BRONZE', 'PLAN_SILVER', 'PLAN_GOLD', 'PLAN_PLATINUM'][1 + {_md5_mod("id", 4)}] AS plan_id
    FROM export_patients WHERE id IN (SELECT c.member_id FROM ({CONVERT_EXPORT_CLAIMS}) c)"""

CONVERT_EXPORT_PROVIDERS = rf"""
    SELECT id AS provider_id, coalesce(provider_name, 'Unknown Provider') AS provider_name,
           coalesce(array_to_string([
               if(regexp_matches(stated[i - 1], '\pL'), lower(stated[i]), upper(stated[i]))
               FOR i IN generate_series(1, length(stated))
           ], ''), '') AS specialty,
           CAST({_md5_mod("id", 9_000_000_000)} + 1000000000 AS VARCHAR) AS npi,
           coalesce(city, 'Unknown') AS city, coalesce(upper(state[:2]), 'XX') AS state
    FROM (SELECT *, {_strip_whitespace("coalesce(speciality, 'General Practice')")} AS stated FROM export_providers)
    WHERE id IN (SELECT c.provider_id FROM ({CONVERT_EXPORT_CLAIMS}) c)"""

_CONVERTED_BRONZE = {
    "claims": _csv_round_trip_sql("claims", CONVERT_EXPORT_CLAIMS),
    "members": _csv_round_trip_sql("members", CONVERT_EXPORT_MEMBERS),
    "providers": _csv_round_trip_sql("providers", CONVERT_EXPORT_PROVIDERS),
}
EXPORT_COSTS_WITHOUT_LOAD_TIME = f"""
    SELECT * EXCLUDE (source_max_last_touched_at)
    FROM ({monthly_cost_sql(member_claims_sql(_CONVERTED_BRONZE))})"""
