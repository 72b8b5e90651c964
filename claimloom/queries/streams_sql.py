"""DuckDB SQL for the expected output of each streaming job after it has processed all available input."""

from __future__ import annotations

from claimloom.queries.fraud_sql import SPECIALTY_AMOUNT_STATS
from claimloom.queries.loads_sql import BRONZE_INGEST_CSV, MONTHLY_COST_BY_PLAN_STATE
from claimloom.queries.shared_sql import (
    INITIAL_MEMBER_CLAIMS,
    VALID_CLAIMS,
    initcap_sql,
    count_where,
    sum_or_zero,
)

STREAM_BRONZE_INGEST = BRONZE_INGEST_CSV
STREAM_MEMBER_CLAIMS = INITIAL_MEMBER_CLAIMS
STREAM_MONTHLY_COST = MONTHLY_COST_BY_PLAN_STATE

STREAM_CLAIM_UPSERT = """
    SELECT * FROM (FROM claims UNION ALL FROM claim_updates) WHERE claim_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_id
        ORDER BY received_at DESC, member_id DESC NULLS LAST, provider_id DESC NULLS LAST,
                 service_date DESC NULLS LAST, diagnosis_code DESC NULLS LAST, procedure_code DESC NULLS LAST,
                 billed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST, claim_status DESC NULLS LAST,
                 source_file DESC
    )"""

STREAM_REPEAT_CLAIMS = f"""
    SELECT member_id, procedure_code, service_date, count(*) AS claims_on_day,
           CAST(sum(count(*)) OVER (
               PARTITION BY member_id, procedure_code ORDER BY service_date
               RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
           ) AS BIGINT) AS claims_in_7d_window,
           {sum_or_zero("billed_amount")} AS billed_on_day
    FROM ({VALID_CLAIMS}) WHERE service_date IS NOT NULL AND claim_status <> 'DENIED'
    GROUP BY member_id, procedure_code, service_date QUALIFY claims_in_7d_window > 1"""

STREAM_PROVIDER_BURSTS = f"""
    SELECT provider_id, service_date, count(*) AS claims_on_day, {sum_or_zero("billed_amount")} AS total_billed,
           if(count(*) >= 20, 'CRITICAL', 'HIGH') AS severity,
           list(received_at ORDER BY received_at)[10] AS reached_at
    FROM ({VALID_CLAIMS}) WHERE service_date IS NOT NULL
    GROUP BY provider_id, service_date HAVING count(*) >= 10"""

STREAM_AMOUNT_OUTLIERS = f"""
    SELECT claim_id, provider_id, provider_specialty, received_at, billed_amount,
           (billed_amount - specialty_avg) / specialty_stddev AS z_score,
           if(z_score >= 5, 'critical', 'high') AS severity
    FROM claim_updates
    JOIN (SELECT DISTINCT provider_id, {initcap_sql("specialty")} AS provider_specialty FROM providers)
        USING (provider_id)
    JOIN ({SPECIALTY_AMOUNT_STATS}) USING (provider_specialty)
    WHERE claim_id IS NOT NULL AND member_id IS NOT NULL AND paid_amount >= 0
      AND specialty_stddev > 0 AND billed_amount >= threshold_3sigma"""

STREAM_QUALITY_MONITOR = f"""
    SELECT arrival_date, count(*) AS row_count, {count_where("no_id")} AS missing_id_rows,
           {count_where("no_value")} AS missing_value_rows, {count_where("bad_status")} AS bad_status_rows,
           {count_where("negative")} AS negative_amount_rows,
           {count_where("no_id OR no_value OR bad_status OR negative")} AS failed_rows
    FROM (
        SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS arrival_date,
               claim_id || member_id || provider_id IS NULL AS no_id,
               service_date IS NULL OR paid_amount IS NULL AS no_value,
               claim_status NOT IN ('PAID', 'DENIED', 'PENDING', 'paid', 'denied', 'pending') AS bad_status,
               least(billed_amount, paid_amount) < 0 AS negative
        FROM claims
    )
    GROUP BY arrival_date"""
