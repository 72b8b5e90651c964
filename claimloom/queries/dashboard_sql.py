"""DuckDB SQL for dashboard metrics and run history."""

from __future__ import annotations

from claimloom.queries.loads_sql import (
    MONTHLY_COST_BY_PLAN_STATE,
    PROVIDER_SPECIALTY_SUMMARY,
)
from claimloom.queries.shared_sql import INITIAL_MEMBER_CLAIMS, as_decimal, sum_or_zero

CLAIM_TOTALS = f"""
    SELECT count(*) AS total_claims_processed, {sum_or_zero("paid_amount")} AS total_paid_amount
    FROM ({INITIAL_MEMBER_CLAIMS})"""

MONTHLY_TREND = f"""
    SELECT strftime(claim_month, '%Y-%m') AS month, {sum_or_zero("total_billed_amount")} AS billed,
           {sum_or_zero("total_paid_amount")} AS paid, CAST(sum(total_claims) AS BIGINT) AS claims
    FROM ({MONTHLY_COST_BY_PLAN_STATE}) WHERE claim_month IS NOT NULL
    GROUP BY claim_month ORDER BY claim_month LIMIT 20"""

BILLED_BY_PLAN = f"""
    SELECT plan_id, billed, billed / nullif(CAST(sum({as_decimal("billed")}) OVER () AS DOUBLE), 0) AS billed_share
    FROM (
        SELECT coalesce(nullif(plan_id, ''), 'Unknown') AS plan_id, {sum_or_zero("total_billed_amount")} AS billed
        FROM ({MONTHLY_COST_BY_PLAN_STATE}) GROUP BY 1
    )"""

_RECONSTRUCTED_BILLED = f"""
    {as_decimal("total_paid_amount")} + coalesce({as_decimal("average_patient_responsibility")}, 0) * total_claims"""
SPECIALTY_SCORECARD = f"""
    SELECT coalesce(nullif(provider_specialty, ''), 'Unknown') AS specialty,
           max(distinct_providers) AS providers, CAST(sum(total_claims) AS BIGINT) AS claims,
           {sum_or_zero("total_paid_amount")} AS paid, {sum_or_zero(_RECONSTRUCTED_BILLED)} AS billed,
           paid / claims AS avg_paid, billed / claims AS avg_billed,
           if(billed > 0, paid / billed, 0) AS approval_rate
    FROM ({PROVIDER_SPECIALTY_SUMMARY}) GROUP BY 1 ORDER BY claims DESC, specialty LIMIT 10"""

PORTFOLIO_KPIS = f"""
    SELECT {sum_or_zero("total_billed_amount")} AS total_billed, {sum_or_zero("total_paid_amount")} AS total_paid,
           CAST(coalesce(sum(total_claims), 0) AS BIGINT) AS total_claims,
           if(total_billed > 0, total_paid / total_billed, 0) AS approval_rate,
           (SELECT count(DISTINCT [provider_specialty]) FROM ({PROVIDER_SPECIALTY_SUMMARY})) AS specialty_count
    FROM ({MONTHLY_COST_BY_PLAN_STATE})"""

COST_RANKING_SINCE = f"""
    SELECT claim_month, plan_id, member_state, total_claims, total_paid_amount, paid_to_billed_ratio,
           rank() OVER (ORDER BY total_paid_amount DESC) AS paid_rank
    FROM ({MONTHLY_COST_BY_PLAN_STATE}) WHERE claim_month >= DATE '2026-01-01'"""

TOP_SPECIALTIES_BY_PAID = f"""
    SELECT provider_specialty, {sum_or_zero("total_paid_amount")} AS total_paid,
           CAST(sum(high_cost_claim_count) AS BIGINT) AS high_cost_claims,
           CAST(sum(total_claims) AS BIGINT) AS volume
    FROM ({PROVIDER_SPECIALTY_SUMMARY})
    GROUP BY provider_specialty ORDER BY total_paid DESC, provider_specialty NULLS LAST LIMIT 10"""

_STAGES = """
    SELECT run_id, stage_no, entry.*
    FROM (SELECT run_id, generate_subscripts(stages, 1) AS stage_no, unnest(stages) AS entry FROM run_records)
    WHERE entry IS NOT NULL"""

RUN_SUMMARY = f"""
    SELECT run_id, layer, r.started_at, count(stage_no) AS stage_count,
           CAST(coalesce(sum(records_out), 0) AS BIGINT) AS records_processed,
           CAST(coalesce(sum(len(errors)), 0) AS BIGINT) AS error_count,
           coalesce(sum(duration_seconds ORDER BY stage_no), 0) AS stage_seconds,
           CASE WHEN bool_or(s.status = 'failed') THEN 'failed' WHEN error_count > 0 THEN 'partial_failure'
                ELSE 'success' END AS status
    FROM run_records r LEFT JOIN ({_STAGES}) s USING (run_id) GROUP BY run_id, layer, r.started_at"""

STAGE_THROUGHPUT = f"""
    SELECT run_id, CAST(stage_no AS INTEGER) AS stage_no, stage, duration_seconds, records_in, records_out,
           greatest(records_in - records_out, 0) AS records_dropped,
           records_out / greatest(max(records_out) OVER (PARTITION BY run_id), 1) AS relative_output
    FROM (
        SELECT * REPLACE (coalesce(records_in, 0) AS records_in, coalesce(records_out, 0) AS records_out)
        FROM ({_STAGES})
    )"""

RECENT_RUNS = f"""
    SELECT CAST(row_number() OVER (ORDER BY r.started_at DESC, run_id) AS INTEGER) AS recency, run_id, r.layer,
           r.started_at, (epoch_us(finished_at) - epoch_us(r.started_at)) / 1e6 AS duration_seconds,
           records_processed, error_count, status
    FROM run_records r JOIN ({RUN_SUMMARY}) USING (run_id) QUALIFY recency <= 10"""

DAILY_STAGE_TREND = """
    SELECT run_date, entry.stage, count(*) AS attempts, count(*) FILTER (WHERE entry.status = 'failed') AS failures,
           CAST(coalesce(sum(entry.records_out) FILTER (WHERE entry.status = 'success'), 0) AS BIGINT) AS records_out,
           records_out / nullif(sum(entry.duration_seconds) FILTER (WHERE entry.status = 'success'), 0)
               AS records_per_second
    FROM (
        SELECT CAST(make_timestamp(epoch_us(started_at)) AS DATE) AS run_date, unnest(stages) AS entry
        FROM run_records
    )
    WHERE entry IS NOT NULL GROUP BY run_date, entry.stage"""

GOLD_REFRESH_DELAYS = """
    WITH listed AS (SELECT run_id, unnest(stages) AS s, generate_subscripts(stages, 1) AS stage_no FROM run_records),
    done AS (
        SELECT run_id, stage_no, s.stage, s.started_at,
               s.started_at + to_microseconds(CAST(round(s.duration_seconds * 1e6) AS BIGINT)) AS ended_at
        FROM listed WHERE s.status = 'success' AND ended_at IS NOT NULL
    ),
    waits AS (
        SELECT run_id, CAST(stage_no AS INTEGER) AS stage_no, ended_at AS silver_finished_at,
               (SELECT min(g.ended_at) FROM done g WHERE g.stage = 'gold' AND g.started_at >= s.ended_at)
               AS gold_finished_at
        FROM done s WHERE stage = 'silver'
    )
    SELECT waits.*,
           greatest(epoch_us(coalesce(gold_finished_at, latest)) - epoch_us(silver_finished_at), 0) / 1e6
           AS delay_seconds,
           delay_seconds > 24 * 3600 AS is_late
    FROM waits, (SELECT max(finished_at) AS latest FROM run_records)"""
