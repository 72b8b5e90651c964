"""DuckDB SQL for the results of the initial load."""

from __future__ import annotations

from collections.abc import Mapping

from claimloom.queries.shared_sql import (
    FEED_KEYS,
    INITIAL_BRONZE,
    INITIAL_MEMBER_CLAIMS,
    VALID_CLAIMS,
    bronze_sql,
    initcap_sql,
    claim_metrics_sql,
    monthly_cost_sql,
    parse_date_sql,
    specialty_summary_sql,
)


def numeric_text(expr: str) -> str:
    """Build a SQL expression that returns the trimmed string if it is a decimal number, otherwise NULL."""
    return rf"if(regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), trim({expr}), NULL)"


def lineage_sql(bronze_queries: Mapping[str, str]) -> str:
    """Build a query for the business key, record hash and source metadata of every bronze row."""
    return " UNION ALL ".join(
        f"""SELECT record_source, {FEED_KEYS[feed]} AS business_key, record_hash, source_file, ingested_at
            FROM ({source_sql})"""
        for feed, source_sql in bronze_queries.items()
    )


_PARSED_LINES = f"""(
    SELECT f[1] AS claim_id, f[2] AS member_id, f[3] AS provider_id, f[4] AS service_date,
           f[5] AS diagnosis_code, f[6] AS procedure_code,
           CAST({numeric_text("f[7]")} AS DOUBLE) AS billed_amount,
           CAST({numeric_text("f[8]")} AS DOUBLE) AS paid_amount,
           f[9] AS claim_status, source_file, received_at
    FROM (
        SELECT *, [
            nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
        ] AS f
        FROM claim_file_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    )
)"""

BRONZE_INGEST_CSV = bronze_sql("claims", _PARSED_LINES)
BRONZE_FIRST_LOAD = lineage_sql(INITIAL_BRONZE)

_NORMALIZED_ADDRESS = f"{initcap_sql('city')} AS city, upper(trim(state, ' ')) AS state"
CLEAN_CLAIMS = VALID_CLAIMS
CLEAN_MEMBERS = f"""
    SELECT * REPLACE ({parse_date_sql("date_of_birth")} AS date_of_birth, {_NORMALIZED_ADDRESS}) FROM members"""
CLEAN_PROVIDERS = f"""
    SELECT * REPLACE ({initcap_sql("specialty")} AS specialty, {_NORMALIZED_ADDRESS}) FROM providers"""

SILVER_FULL_REFRESH = INITIAL_MEMBER_CLAIMS
CLAIM_QUALITY_METRICS = claim_metrics_sql(INITIAL_MEMBER_CLAIMS)
MONTHLY_COST_BY_PLAN_STATE = monthly_cost_sql(INITIAL_MEMBER_CLAIMS)
PROVIDER_SPECIALTY_SUMMARY = specialty_summary_sql(INITIAL_MEMBER_CLAIMS)
