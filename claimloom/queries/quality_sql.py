"""DuckDB SQL for the quality gates, profiles and integrity audits."""

from __future__ import annotations

from claimloom.queries.loads_sql import (
    CLAIM_QUALITY_METRICS,
    MONTHLY_COST_BY_PLAN_STATE,
    PROVIDER_SPECIALTY_SUMMARY,
)
from claimloom.queries.shared_sql import (
    FEED_KEYS,
    FEED_VALUES,
    INITIAL_BRONZE,
    INITIAL_MEMBER_CLAIMS,
    IS_VALID,
    VALID_CLAIMS,
    as_text,
    as_decimal,
    exact_mean,
    parse_date_sql,
    count_where,
    sum_or_zero,
)

_STATUSES = "'PAID', 'DENIED', 'PENDING'"


def _column_checks_sql(check_type: str, columns: str, failure_condition: str) -> str:
    return ", ".join(
        f"('{check_type}', '{name}', {count_where(f'{name} {failure_condition}')})"
        for name in columns.split()
    )


def _record_source_check_sql(feed: str) -> str:
    match_count = count_where(f"record_source = '{feed}'")
    return f"('contains', 'record_source', if({match_count} > 0, 0, 1))"


def _check_results_sql(dataset_name: str, source_sql: str, *checks: str) -> str:
    return f"""
        SELECT '{dataset_name}' AS dataset_name, found[1] AS check_type, found[2] AS column_name, element_count,
               found[3] AS unexpected_count, found[3] = 0 AS success
        FROM (
            SELECT count(*) AS element_count, unnest([('columns', '*', 0), {", ".join(checks)}]) AS found
            FROM ({source_sql})
        )"""


def _count_blanks(column: str) -> str:
    return count_where(f"coalesce(trim({column}, ' '), '') = ''")


_CLAIM_CHECKS = _check_results_sql(
    "claims",
    INITIAL_BRONZE["claims"],
    _column_checks_sql(
        "not_null",
        "claim_id member_id provider_id service_date paid_amount record_hash ingested_at",
        "IS NULL",
    ),
    _column_checks_sql(
        "in_set", "claim_status", f"NOT IN ({_STATUSES}, {_STATUSES.lower()})"
    ),
    _column_checks_sql("between", "billed_amount paid_amount", "< 0"),
    _record_source_check_sql("claims"),
)
_MEMBER_CHECKS = _check_results_sql(
    "members",
    INITIAL_BRONZE["members"],
    _column_checks_sql(
        "not_null", "member_id full_name plan_id record_hash", "IS NULL"
    ),
    _column_checks_sql("in_set", "gender", "NOT IN ('F', 'M', 'U', 'O')"),
    _column_checks_sql("regex", "state", "NOT SIMILAR TO '[A-Z]{2}'"),
    _record_source_check_sql("members"),
)
_PROVIDER_CHECKS = _check_results_sql(
    "providers",
    INITIAL_BRONZE["providers"],
    _column_checks_sql(
        "not_null", "provider_id provider_name specialty npi record_hash", "IS NULL"
    ),
    _column_checks_sql("regex", "state", "NOT SIMILAR TO '[A-Z]{2}'"),
    _column_checks_sql("regex", "npi", "NOT SIMILAR TO '[0-9]{10}'"),
    _record_source_check_sql("providers"),
)
_MEMBER_CLAIM_CHECKS = _check_results_sql(
    "member_claims",
    INITIAL_MEMBER_CLAIMS,
    _column_checks_sql(
        "not_null",
        "claim_id member_id provider_id member_name provider_name plan_id claim_month",
        "IS NULL",
    ),
    _column_checks_sql("in_set", "claim_status", f"NOT IN ({_STATUSES})"),
    _column_checks_sql("in_set", "is_high_cost_claim", "NOT IN (true, false)"),
    _column_checks_sql(
        "regex", "member_state provider_state", "NOT SIMILAR TO '[A-Z]{2}'"
    ),
    _column_checks_sql("regex", "npi", "NOT SIMILAR TO '[0-9]{10}'"),
    _column_checks_sql("between", "paid_amount patient_responsibility", "< 0"),
    _record_source_check_sql("claims"),
)
_METRIC_CHECKS = _check_results_sql(
    "claim_quality_metrics",
    CLAIM_QUALITY_METRICS,
    _column_checks_sql("not_null", "claim_month plan_id claim_status", "IS NULL"),
    _column_checks_sql("in_set", "claim_status", f"NOT IN ({_STATUSES})"),
    _column_checks_sql("between", "claim_count", "< 1"),
    _column_checks_sql(
        "between",
        "total_billed_amount total_paid_amount average_patient_responsibility",
        "< 0",
    ),
)
_COST_CHECKS = _check_results_sql(
    "monthly_cost_by_plan_state",
    MONTHLY_COST_BY_PLAN_STATE,
    _column_checks_sql("not_null", "claim_month plan_id member_state", "IS NULL"),
    _column_checks_sql("regex", "member_state", "NOT SIMILAR TO '[A-Z]{2}'"),
    _column_checks_sql(
        "between", "total_claims distinct_members distinct_providers", "< 1"
    ),
    _column_checks_sql(
        "between", "total_billed_amount total_paid_amount average_paid_amount", "< 0"
    ),
    _column_checks_sql("between", "paid_to_billed_ratio", "NOT BETWEEN 0 AND 1"),
)
_SPECIALTY_CHECKS = _check_results_sql(
    "provider_specialty_summary",
    PROVIDER_SPECIALTY_SUMMARY,
    _column_checks_sql(
        "not_null", "claim_month provider_specialty provider_state", "IS NULL"
    ),
    _column_checks_sql("regex", "provider_state", "NOT SIMILAR TO '[A-Z]{2}'"),
    _column_checks_sql(
        "between", "total_claims distinct_members distinct_providers", "< 1"
    ),
    _column_checks_sql(
        "between",
        "total_paid_amount average_patient_responsibility high_cost_claim_count",
        "< 0",
    ),
)

BRONZE_QUALITY_GATE = (
    f"{_CLAIM_CHECKS} UNION ALL {_MEMBER_CHECKS} UNION ALL {_PROVIDER_CHECKS}"
)
SILVER_QUALITY_GATE = f"{_MEMBER_CLAIM_CHECKS} UNION ALL {_METRIC_CHECKS}"
GOLD_QUALITY_GATE = f"{_COST_CHECKS} UNION ALL {_SPECIALTY_CHECKS}"

ALL_CHECKS = f"""
    SELECT 'bronze' AS layer, * FROM ({BRONZE_QUALITY_GATE})
    UNION ALL SELECT 'silver', * FROM ({SILVER_QUALITY_GATE})
    UNION ALL SELECT 'gold', * FROM ({GOLD_QUALITY_GATE})"""

QUALITY_SCORE = f"""
    SELECT {count_where("success")} AS quality_passed, count(*) AS quality_total,
           quality_passed || '/' || quality_total AS quality_score
    FROM ({ALL_CHECKS})"""

_REQUIRED_FEED_COLUMNS = {
    "claims": ("claim_id", "member_id", "provider_id", "service_date", "paid_amount"),
    "members": ("member_id", "full_name", "plan_id"),
    "providers": ("provider_id", "provider_name", "specialty", "npi"),
}
_FEED_FAILURE_CONDITIONS = [
    *(
        (feed, "not_null", column, "IS NULL")
        for feed, columns in _REQUIRED_FEED_COLUMNS.items()
        for column in columns
    ),
    ("claims", "in_set", "claim_status", f"NOT IN ({_STATUSES}, {_STATUSES.lower()})"),
    ("claims", "between", "billed_amount", "< 0"),
    ("claims", "between", "paid_amount", "< 0"),
    ("members", "in_set", "gender", "NOT IN ('F', 'M', 'U', 'O')"),
    ("members", "regex", "state", "NOT SIMILAR TO '[A-Z]{2}'"),
    ("providers", "regex", "state", "NOT SIMILAR TO '[A-Z]{2}'"),
    ("providers", "regex", "npi", "NOT SIMILAR TO '[0-9]{10}'"),
]


def _any_check_fails(target_feed: str) -> str:
    return " OR ".join(
        f"{column} {condition}"
        for feed, _, column, condition in _FEED_FAILURE_CONDITIONS
        if feed == target_feed
    )


UNEXPECTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{feed}' AS record_source, '{check_type}' AS check_type, '{column}' AS column_name,
               {as_text(column)} AS unexpected_value, count(*) AS row_count,
               min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
        FROM {feed} WHERE {column} {condition} GROUP BY {column}"""
    for feed, check_type, column, condition in _FEED_FAILURE_CONDITIONS
)

SOURCE_FILE_FAILURES = " UNION ALL ".join(
    f"""SELECT '{feed}' AS record_source, source_file, received_at AS ingested_at, count(*) AS row_count,
               {count_where(_any_check_fails(feed))} AS failed_rows, failed_rows / row_count AS failed_share
        FROM {feed} GROUP BY source_file, received_at"""
    for feed in FEED_VALUES
)

PROFILE_CLAIMS = f"""
    SELECT claim_status, count(*) AS claim_count, {count_where("claim_id IS NULL")} AS missing_claim_id_count,
           {count_where("member_id IS NULL")} AS missing_member_id_count,
           {count_where("provider_id IS NULL")} AS missing_provider_id_count,
           {count_where("paid_amount < 0")} AS negative_paid_amount_count
    FROM claims GROUP BY claim_status"""

PROFILE_MEMBERS = f"""
    SELECT plan_id, count(*) AS member_count, {count_where("member_id IS NULL")} AS missing_member_id_count,
           {_count_blanks("full_name")} AS missing_full_name_count,
           {count_where("date_of_birth IS NULL")} AS missing_date_of_birth_count,
           {_count_blanks("state")} AS missing_state_count
    FROM members GROUP BY plan_id"""

PROFILE_PROVIDERS = f"""
    SELECT specialty, count(*) AS provider_count,
           {count_where("provider_id IS NULL")} AS missing_provider_id_count,
           {_count_blanks("provider_name")} AS missing_provider_name_count, {_count_blanks("npi")} AS missing_npi_count,
           {_count_blanks("state")} AS missing_state_count
    FROM providers GROUP BY specialty"""

VALUE_FREQUENCIES = """
    SELECT column_name, column_value, count(*) AS row_count
    FROM (
        SELECT 'claim_status' AS column_name, claim_status AS column_value FROM claims
        UNION ALL SELECT 'plan_id', plan_id FROM members
    )
    WHERE column_value IS NOT NULL GROUP BY column_name, column_value"""

AMOUNT_DISTRIBUTION = f"""
    SELECT count(billed_amount) AS value_count, {exact_mean("billed_amount")} AS mean_billed,
           round(stddev_samp(cents)) / 100 AS stddev_billed, min(billed_amount) AS min_billed,
           round(quantile_cont(cents, 0.25)) / 100 AS p25_billed,
           round(quantile_cont(cents, 0.5)) / 100 AS p50_billed,
           round(quantile_cont(cents, 0.75)) / 100 AS p75_billed, max(billed_amount) AS max_billed
    FROM (SELECT billed_amount, CAST({as_decimal("billed_amount")} * 100 AS DOUBLE) AS cents FROM claims)"""

QUARANTINE_INVALID_CLAIMS = f"""
    SELECT *, concat_ws(',',
        if(claim_id IS NULL, 'missing_claim_id', NULL), if(member_id IS NULL, 'missing_member_id', NULL),
        if(provider_id IS NULL, 'missing_provider_id', NULL),
        if(paid_amount IS NULL, 'missing_paid_amount', NULL), if(paid_amount < 0, 'negative_paid_amount', NULL)
    ) AS reasons
    FROM claims WHERE ({IS_VALID}) IS NOT TRUE"""

_DUPLICATE_KEY_QUERIES = [
    f"""SELECT '{feed}' AS dataset_name,
               if(count(DISTINCT ({values})) = 1, 'repeated', 'conflicting') AS issue,
               {FEED_KEYS[feed]} AS business_key, count(*) AS row_count,
               count(DISTINCT ({values})) AS version_count
        FROM {feed} WHERE business_key IS NOT NULL GROUP BY business_key HAVING count(*) > 1"""
    for feed, values in FEED_VALUES.items()
]
_MISSING_KEY_QUERIES = [
    f"""SELECT '{feed}', 'missing', {key}, count(*), 0
        FROM claims ANTI JOIN {feed} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for feed, key in (("members", "member_id"), ("providers", "provider_id"))
]
KEY_INTEGRITY_AUDIT = " UNION ALL ".join(_DUPLICATE_KEY_QUERIES + _MISSING_KEY_QUERIES)

LAYER_RECONCILIATION = f"""
    SELECT claim_month, count(bronze) AS bronze_rows, count(dropped) AS dropped_rows,
           CAST(coalesce(sum(multiplied), 0) AS BIGINT) AS multiplied_rows, count(gold) AS gold_rows,
           {sum_or_zero("bronze * paid_amount")} AS bronze_paid,
           {sum_or_zero("dropped * paid_amount")} AS dropped_paid,
           {sum_or_zero("multiplied * paid_amount")} AS multiplied_paid,
           {sum_or_zero("gold * paid_amount")} AS gold_paid
    FROM (
        SELECT CAST(date_trunc('month', {parse_date_sql("service_date")}) AS DATE) AS claim_month, paid_amount,
               1 AS bronze, if({IS_VALID}, NULL, 1) AS dropped
        FROM claims
        UNION ALL BY NAME SELECT claim_month, paid_amount, -1 AS multiplied FROM ({VALID_CLAIMS})
        UNION ALL BY NAME SELECT claim_month, paid_amount, 1 AS multiplied, 1 AS gold FROM ({INITIAL_MEMBER_CLAIMS})
    )
    GROUP BY claim_month"""
