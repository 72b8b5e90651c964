"""DuckDB SQL for the expected contents of the stored tables after all deliveries."""

from __future__ import annotations

from claimloom.queries.loads_sql import CLAIM_QUALITY_METRICS, lineage_sql
from claimloom.queries.quality_sql import ALL_CHECKS
from claimloom.queries.shared_sql import (
    FEED_UPDATES,
    FEED_VALUES,
    LATEST_BRONZE,
    LATEST_MEMBER_CLAIMS,
    bronze_sql,
    claim_metrics_sql,
    as_decimal,
    exact_sum,
    member_claims_sql,
    monthly_cost_sql,
    count_where,
    specialty_summary_sql,
    sum_or_zero,
)

_MEMBER_VALUES = FEED_VALUES["members"]
_LATEST_METRICS = claim_metrics_sql(LATEST_MEMBER_CLAIMS)

REFRESH_ALL_LAYERS = f"""
    WITH audited AS (
        SELECT layer, dataset_name, max(element_count) AS records_out,
               count(*) AS checks_total, {count_where("NOT success")} AS checks_failed
        FROM ({ALL_CHECKS}) GROUP BY layer, dataset_name
    )
    SELECT t.layer, t.dataset_name, s.records_out AS records_in, t.records_out,
           greatest(s.records_out - t.records_out, 0) AS records_dropped, t.checks_total, t.checks_failed
    FROM audited t JOIN audited s ON s.dataset_name = CASE
        WHEN t.layer = 'bronze' THEN t.dataset_name
        WHEN t.dataset_name = 'member_claims' THEN 'claims'
        ELSE 'member_claims'
    END"""

BRONZE_INCREMENTAL_MERGE = lineage_sql(LATEST_BRONZE)
SILVER_INCREMENTAL_REFRESH = LATEST_MEMBER_CLAIMS
GOLD_INCREMENTAL_REFRESH = monthly_cost_sql(LATEST_MEMBER_CLAIMS)
SCHEDULED_DAILY_REFRESH = specialty_summary_sql(LATEST_MEMBER_CLAIMS)

REFRESH_RESTART_AFTER_STOP = f"""
    SELECT dataset_name, claim_month, count(*) AS row_count, CAST(sum(total_claims) AS BIGINT) AS total_claims,
           {exact_sum("total_paid_amount")} AS total_paid_amount,
           max(source_max_last_touched_at) AS source_max_last_touched_at
    FROM (
        SELECT 'claim_quality_metrics' AS dataset_name, claim_count AS total_claims, * FROM ({_LATEST_METRICS})
        UNION ALL BY NAME
        SELECT 'monthly_cost_by_plan_state' AS dataset_name, * FROM ({GOLD_INCREMENTAL_REFRESH})
        UNION ALL BY NAME
        SELECT 'provider_specialty_summary' AS dataset_name, * FROM ({SCHEDULED_DAILY_REFRESH})
    )
    GROUP BY dataset_name, claim_month"""

UPSERT_BY_KEY = f"""
    WITH accepted AS (
        SELECT arg_min(u, source_file) AS entry FROM member_updates u
        WHERE member_id IS NOT NULL AND plan_id IS NOT NULL
        GROUP BY member_id, plan_id, received_at HAVING count(DISTINCT ({_MEMBER_VALUES})) = 1
    ),
    latest AS (SELECT arg_max(entry, entry.received_at) AS entry FROM accepted GROUP BY entry.member_id, entry.plan_id)
    SELECT unnest(coalesce(entry, m))
    FROM members m FULL JOIN latest ON entry.member_id = m.member_id AND entry.plan_id = m.plan_id
    UNION ALL
    SELECT * FROM member_updates WHERE member_id IS NULL OR plan_id IS NULL"""

_IS_BACKFILLED = "coalesce(claim_month IN (DATE '1970-01-01', DATE '2024-03-01', DATE '2026-05-01'), false)"
REPLACE_MONTH_PARTITIONS = f"""
    SELECT * FROM ({CLAIM_QUALITY_METRICS}) WHERE NOT {_IS_BACKFILLED}
    UNION ALL
    SELECT * FROM ({_LATEST_METRICS}) WHERE {_IS_BACKFILLED}"""


def member_versions_sql(*tables: str) -> str:
    """Return SQL that builds SCD Type 2 member versions from the given tables."""
    return f"""
    WITH received AS ({" UNION ".join(f"SELECT {_MEMBER_VALUES}, received_at FROM {table}" for table in tables)}),
    undisputed AS (
        SELECT * FROM received WHERE member_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY member_id, received_at) = 1
    ),
    starts AS (
        SELECT * FROM undisputed
        QUALIFY ({_MEMBER_VALUES}) IS DISTINCT FROM
            lag(({_MEMBER_VALUES})) OVER (PARTITION BY member_id ORDER BY received_at)
    )
    SELECT {_MEMBER_VALUES}, received_at AS valid_from,
           lead(received_at) OVER (PARTITION BY member_id ORDER BY received_at) AS valid_to,
           valid_to IS NULL AS is_current
    FROM starts"""


MEMBER_CHANGE_HISTORY = member_versions_sql("members", "member_updates")


def _load_totals_sql(**landed: str) -> str:
    bronze = {feed: bronze_sql(feed, source) for feed, source in landed.items()}
    claims = member_claims_sql(bronze)
    tables = bronze | {
        "member_claims": claims,
        "claim_quality_metrics": claim_metrics_sql(claims),
    }
    paid_exprs = {
        "members": "0",
        "providers": "0",
        "claim_quality_metrics": "total_paid_amount",
    }
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS dataset_name, {name in bronze} AS is_bronze, count(*) AS n,
                   sum({as_decimal(paid_exprs.get(name, "paid_amount"))}) AS paid FROM ({table_sql})"""
        for name, table_sql in tables.items()
    )


_ALL_LANDED = {
    feed: f"(FROM {feed} UNION ALL FROM {updates})"
    for feed, updates in FEED_UPDATES.items()
}
LOAD_WITH_WRITE_MODES = f"""
    WITH parts AS (
        SELECT if(is_bronze, [1], [1, 2, 3, 4]) AS runs, *
        FROM ({_load_totals_sql(**{feed: feed for feed in FEED_UPDATES})})
        UNION ALL SELECT [2, 3, 4], * FROM ({_load_totals_sql(**_ALL_LANDED)})
        UNION ALL SELECT [5], * FROM ({_load_totals_sql(**FEED_UPDATES)})
    )
    SELECT run_no, ['error', 'append', 'error', 'ignore', 'overwrite'][run_no] AS write_mode,
           if(run_no = 3, 'failed', 'success') AS status, dataset_name, CAST(sum(n) AS BIGINT) AS row_count,
           {sum_or_zero("paid")} AS total_paid
    FROM (SELECT unnest(runs) AS run_no, * FROM parts) GROUP BY run_no, dataset_name"""

RECORD_RUN_OUTCOMES = f"""
    WITH layers AS (
        SELECT layer, sum(records_out) AS n, sum(checks_failed) AS failed,
               list_position(['bronze', 'silver', 'gold'], layer) AS step
        FROM ({REFRESH_ALL_LAYERS}) GROUP BY layer
    ),
    stages(run_no, stage, gate_mode, stage_status, errors, n) AS (
        SELECT 1, layer, 'report', 'success', failed, n FROM layers
        UNION ALL SELECT 2, layer, 'off', 'success', 0, n FROM layers WHERE layer = 'gold'
        UNION ALL SELECT 3, layer, 'strict', if(failed > 0, 'failed', 'success'), least(failed, 1), if(failed > 0, 0, n)
        FROM layers WHERE step <= ALL (SELECT step FROM layers WHERE failed > 0)
    )
    SELECT run_no, 'claims_refresh' AS pipeline_name, stage, gate_mode, stage_status,
           CAST(errors AS BIGINT) AS error_count, CAST(n AS BIGINT) AS records_out,
           CASE WHEN bool_or(stage_status = 'failed') OVER run THEN 'failed'
                WHEN sum(errors) OVER run > 0 THEN 'partial_failure' ELSE 'success' END AS run_status,
           CAST(sum(errors) OVER run AS BIGINT) AS total_errors,
           CAST(sum(n) OVER run AS BIGINT) AS total_records_processed
    FROM stages WINDOW run AS (PARTITION BY run_no)"""
