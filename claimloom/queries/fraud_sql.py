"""DuckDB SQL for fraud flags and cross-claim pattern analysis."""

from __future__ import annotations

from claimloom.queries.shared_sql import (
    INITIAL_MEMBER_CLAIMS,
    VALID_CLAIMS,
    exact_mean,
    exact_sum,
    count_where,
    sum_or_zero,
)

_CENTS = "round(billed_amount * 100)"
_BASELINE = f"""
    avg({_CENTS}) / 100 AS specialty_avg,
    if(min(billed_amount) = max(billed_amount), 0, stddev_pop({_CENTS}) / 100) AS specialty_stddev,
    specialty_avg + 3 * specialty_stddev AS threshold_3sigma"""

REPEAT_CLAIMS_REPORT = f"""
    SELECT claim_id, member_id, procedure_code, service_date, billed_amount,
           count(*) OVER (
               PARTITION BY member_id, procedure_code ORDER BY service_date
               RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
           ) AS claims_in_7d_window,
           'DUPLICATE_CLAIM_7D' AS fraud_pattern, 'high' AS severity
    FROM ({INITIAL_MEMBER_CLAIMS}) WHERE claim_status <> 'DENIED'
    QUALIFY claims_in_7d_window > 1"""

PROVIDER_BURSTS_REPORT = f"""
    SELECT claim_id, provider_id, provider_name, provider_specialty, service_date, billed_amount,
           count(*) OVER (PARTITION BY provider_id, service_date) AS claims_on_day,
           'HIGH_VOLUME_PROVIDER_DAY' AS fraud_pattern, if(claims_on_day >= 20, 'critical', 'high') AS severity
    FROM ({INITIAL_MEMBER_CLAIMS})
    QUALIFY claims_on_day >= 10"""

SPECIALTY_AMOUNT_STATS = f"""
    SELECT provider_specialty, {_BASELINE}
    FROM ({INITIAL_MEMBER_CLAIMS}) WHERE billed_amount > 0 GROUP BY provider_specialty"""

AMOUNT_OUTLIERS_REPORT = f"""
    SELECT claim_id, provider_id, provider_name, provider_specialty, service_date, billed_amount,
           specialty_avg, threshold_3sigma,
           round((billed_amount - specialty_avg) / nullif(specialty_stddev, 0), 2) AS z_score,
           'AMOUNT_ANOMALY_3SIGMA' AS fraud_pattern,
           if(billed_amount >= specialty_avg + 5 * specialty_stddev, 'critical', 'high') AS severity
    FROM ({INITIAL_MEMBER_CLAIMS}) JOIN ({SPECIALTY_AMOUNT_STATS}) USING (provider_specialty)
    WHERE billed_amount >= threshold_3sigma"""

REPORT_FLAGS_WITHOUT_TIME = f"""
    SELECT claim_id, provider_id, provider_name, provider_specialty, member_id, service_date, billed_amount,
           fraud_pattern, severity
    FROM (
        ({REPEAT_CLAIMS_REPORT})
        UNION ALL BY NAME ({PROVIDER_BURSTS_REPORT})
        UNION ALL BY NAME ({AMOUNT_OUTLIERS_REPORT})
    )"""

FRAUD_SUMMARY = f"""
    SELECT fraud_pattern, severity, count(*) AS flagged_claims, count(DISTINCT claim_id) AS distinct_claims,
           {exact_sum("billed_amount")} AS total_billed_at_risk,
           {exact_mean("billed_amount")} AS avg_billed_per_flag,
           min(service_date) AS earliest_flag_date, max(service_date) AS latest_flag_date
    FROM ({REPORT_FLAGS_WITHOUT_TIME}) GROUP BY fraud_pattern, severity"""

_FEED_RULE_RESULTS = f"""
    SELECT *,
           count(service_date) OVER (
               PARTITION BY member_id, procedure_code ORDER BY service_date
               RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW
           ) > 1 AS is_repeat,
           count(service_date) OVER (PARTITION BY provider_id, service_date) AS claims_on_day,
           min(billed_amount) OVER peers < max(billed_amount) OVER peers
               AND {_CENTS} > avg({_CENTS}) OVER peers + 3 * stddev_samp({_CENTS}) OVER peers AS is_outlier
    FROM ({INITIAL_MEMBER_CLAIMS}) WINDOW peers AS (PARTITION BY provider_specialty)"""


def _feed_flags_sql(fraud_type: str, severity_expr: str, condition: str) -> str:
    return f"""
        SELECT claim_id, member_id, provider_id, service_date, procedure_code, billed_amount,
               '{fraud_type}' AS fraud_type, {severity_expr} AS severity
        FROM ({_FEED_RULE_RESULTS}) WHERE {condition}"""


REPEAT_CLAIMS_FEED = _feed_flags_sql("DUPLICATE_CLAIM", "'HIGH'", "is_repeat")
PROVIDER_BURSTS_FEED = _feed_flags_sql(
    "HIGH_VOLUME_PROVIDER",
    "if(claims_on_day >= 20, 'CRITICAL', 'HIGH')",
    "claims_on_day >= 10",
)
AMOUNT_OUTLIERS_FEED = _feed_flags_sql("AMOUNT_ANOMALY", "'MEDIUM'", "is_outlier")
FRAUD_FLAGS_FEED = f"{REPEAT_CLAIMS_FEED} UNION ALL {PROVIDER_BURSTS_FEED} UNION ALL {AMOUNT_OUTLIERS_FEED}"

FLAG_DISTRIBUTION = f"""
    SELECT fraud_type, count(claim_id) AS flag_count, CAST(sum(count(claim_id)) OVER () AS BIGINT) AS total_flags,
           100 * flag_count / nullif(total_flags, 0) AS share_percent
    FROM (VALUES ('DUPLICATE_CLAIM'), ('HIGH_VOLUME_PROVIDER'), ('AMOUNT_ANOMALY')) kinds(fraud_type)
    LEFT JOIN ({FRAUD_FLAGS_FEED}) USING (fraud_type) GROUP BY fraud_type"""

FLAG_PAGE = f"""
    SELECT row_number() OVER (
               ORDER BY claim_id, member_id, provider_id, service_date, procedure_code NULLS FIRST,
                        billed_amount NULLS FIRST
           ) AS flag_position, *
    FROM ({REPEAT_CLAIMS_FEED}) QUALIFY flag_position BETWEEN 26 AND 50"""

PROVIDER_RISK_RANKING = f"""
    SELECT provider_id, count(*) AS total_claims, {count_where("is_repeat")} AS duplicate_flags,
           {count_where("claims_on_day >= 10")} AS volume_flags, {count_where("is_outlier")} AS amount_flags,
           {count_where("flagged")} AS flagged_claims,
           {sum_or_zero("if(flagged, billed_amount, 0)")} AS billed_at_risk,
           rank() OVER (ORDER BY billed_at_risk DESC) AS risk_rank
    FROM (SELECT *, is_repeat OR claims_on_day >= 10 OR is_outlier AS flagged FROM ({_FEED_RULE_RESULTS}))
    GROUP BY provider_id HAVING flagged_claims > 0"""

CLIPPED_SPECIALTY_BASELINES = f"""
    WITH RECURSIVE amounts AS (
        SELECT provider_specialty, billed_amount FROM ({INITIAL_MEMBER_CLAIMS})
        WHERE billed_amount > 0 AND provider_specialty IS NOT NULL
    ),
    clipping AS (
        SELECT provider_specialty, 0 AS clips, count(*) AS all_claims, count(*) AS kept_claims,
               max(billed_amount) AS largest, {_BASELINE}
        FROM amounts GROUP BY provider_specialty
        UNION ALL
        SELECT provider_specialty, clips + 1, all_claims, count(*), max(billed_amount), {_BASELINE}
        FROM (
            SELECT provider_specialty, clips, all_claims, billed_amount
            FROM clipping JOIN amounts USING (provider_specialty)
            WHERE largest > threshold_3sigma AND billed_amount <= threshold_3sigma
        )
        GROUP BY provider_specialty, clips, all_claims
    )
    SELECT provider_specialty, clips AS rounds, kept_claims, all_claims - kept_claims AS removed_claims,
           specialty_avg, specialty_stddev, threshold_3sigma
    FROM clipping WHERE largest <= threshold_3sigma"""

_BILLED_SERVICES = f"""
    SELECT * FROM ({VALID_CLAIMS})
    WHERE service_date IS NOT NULL AND procedure_code IS NOT NULL AND claim_status <> 'DENIED'"""

REPEAT_CLAIM_EPISODES = f"""
    WITH gaps AS (
        SELECT *, service_date - lag(service_date) OVER (
            PARTITION BY member_id, procedure_code ORDER BY service_date
        ) AS gap
        FROM ({_BILLED_SERVICES})
    ),
    chained AS (
        SELECT *, max(if(gap <= 6, NULL, service_date)) OVER (
            PARTITION BY member_id, procedure_code ORDER BY service_date
        ) AS first_date
        FROM gaps
    )
    SELECT member_id, procedure_code, first_date, max(service_date) AS last_date, count(*) AS claim_count,
           count(DISTINCT provider_id) AS distinct_providers, {exact_sum("paid_amount")} AS total_paid,
           {sum_or_zero("if(service_date > first_date, paid_amount, 0)")} AS repeat_paid
    FROM chained GROUP BY member_id, procedure_code, first_date HAVING count(*) > 1"""

CO_BILLED_PROCEDURE_SETS = f"""
    WITH RECURSIVE items AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY member_id, provider_id, service_date) AS visit, procedure_code
        FROM ({VALID_CLAIMS}) WHERE service_date IS NOT NULL AND procedure_code IS NOT NULL
    ),
    subsets AS (
        SELECT visit, [procedure_code] AS codes FROM items
        UNION ALL
        SELECT visit, list_append(codes, procedure_code) FROM subsets JOIN items USING (visit)
        WHERE procedure_code > codes[-1]
    )
    SELECT array_to_string(codes, '+') AS procedure_codes, CAST(len(codes) AS INTEGER) AS set_size,
           count(*) AS visit_count, count(*) / (SELECT max(visit) FROM items) AS support
    FROM subsets WHERE len(codes) > 1
    GROUP BY codes HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT max(visit) FROM items)"""

DUPLICATE_BILLING_RINGS = f"""
    WITH RECURSIVE services AS ({_BILLED_SERVICES}),
    links AS (
        SELECT a.provider_id, b.provider_id AS partner_id
        FROM services a JOIN services b USING (member_id, procedure_code)
        WHERE a.provider_id <> b.provider_id AND abs(a.service_date - b.service_date) <= 6
        GROUP BY a.provider_id, b.provider_id HAVING count(DISTINCT member_id) >= 2
    ),
    reach AS (
        SELECT provider_id, provider_id AS reached FROM links
        UNION
        SELECT r.provider_id, l.partner_id FROM reach r JOIN links l ON l.provider_id = r.reached
    )
    SELECT provider_id, min(reached) AS ring_id, count(*) AS ring_size,
           (SELECT count(*) FROM links l WHERE l.provider_id = r.provider_id) AS linked_providers
    FROM reach r GROUP BY provider_id"""
