"""DuckDB SQL for the payment forecast, model evaluation datasets and baseline predictors."""

from __future__ import annotations

from claimloom.queries.loads_sql import MONTHLY_COST_BY_PLAN_STATE
from claimloom.queries.reports_sql import MEMBER_YEAR_FEATURES
from claimloom.queries.shared_sql import INITIAL_MEMBER_CLAIMS, VALID_CLAIMS

_TRAINING_CUTOFF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

MONTHLY_PAID_FORECAST = f"""
    WITH history AS (
        SELECT plan_id, member_state, date_diff('month', DATE '2024-01-01', claim_month) AS x, total_paid_amount
        FROM ({MONTHLY_COST_BY_PLAN_STATE}) WHERE x BETWEEN 0 AND 23
    ),
    filled AS (
        SELECT plan_id, member_state, x, sum(total_paid_amount) AS y
        FROM (FROM history UNION ALL SELECT plan_id, member_state, unnest(range(24)), 0 FROM history)
        GROUP BY plan_id, member_state, x
    ),
    lines AS (
        SELECT plan_id, member_state, regr_slope(y, x) AS monthly_slope, regr_intercept(y, x) AS intercept,
               unnest(range(24, 36)) AS ahead
        FROM filled GROUP BY plan_id, member_state
    )
    SELECT plan_id, member_state, CAST(DATE '2024-01-01' + to_months(ahead) AS DATE) AS claim_month,
           monthly_slope, greatest(intercept + monthly_slope * ahead, 0) AS forecast_paid
    FROM lines"""

DENIAL_RATE_OF_PROCEDURE = f"""
    WITH settled AS (
        SELECT *, claim_status = 'DENIED' AS is_denied,
               if(received_at < {_TRAINING_CUTOFF}, CAST(is_denied AS INTEGER), NULL) AS known
        FROM ({VALID_CLAIMS}) WHERE claim_status IN ('PAID', 'DENIED')
    )
    SELECT claim_id, received_at, is_denied,
           coalesce(avg(known) OVER (PARTITION BY procedure_code), avg(known) OVER ()) AS denial_rate
    FROM settled QUALIFY known IS NULL"""

PAYMENT_AT_OVERALL_RATE = f"""
    WITH billed AS (
        SELECT *, claim_status = 'PAID' AND ingested_at < {_TRAINING_CUTOFF} AS known
        FROM ({INITIAL_MEMBER_CLAIMS}) WHERE billed_amount > 0 AND claim_status IN ('PAID', 'PENDING')
    )
    SELECT claim_id, claim_status, billed_amount, paid_amount,
           billed_amount * (SELECT sum(paid_amount) / sum(billed_amount) FROM billed WHERE known) AS estimate
    FROM billed WHERE NOT known"""

HIGH_COST_OUTCOMES = f"""
    WITH features AS ({MEMBER_YEAR_FEATURES})
    SELECT member_id,
           member_id IN (SELECT member_id FROM features WHERE service_year = 2026 AND high_cost_claims > 0)
               AS high_cost_next_year,
           total_paid
    FROM features WHERE service_year = 2025"""

PROVIDER_BILLING_PROFILES = f"""
    SELECT provider_id, count(*) AS total_claims, avg(billed_amount) AS avg_billed,
           avg(if(claim_status = 'DENIED', 1, 0)) AS denial_rate,
           count(DISTINCT member_id) / count(*) AS members_per_claim
    FROM ({VALID_CLAIMS}) WHERE billed_amount > 0 GROUP BY provider_id"""
