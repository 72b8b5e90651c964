"""DuckDB SQL for the cost and utilization reports, and exact reference values for the approximate queries."""

from __future__ import annotations

from claimloom.queries.refreshes_sql import member_versions_sql
from claimloom.queries.shared_sql import (
    INITIAL_MEMBER_CLAIMS,
    VALID_CLAIMS,
    as_decimal,
    exact_sum,
    count_where,
    sum_or_zero,
)

_MEMBER_VERSIONS = member_versions_sql(
    "members", "enrollment_changes", "member_updates"
)

_DENIED_CLAIMS = count_where("claim_status = 'DENIED'")

QUARTERLY_COST_REPORT = f"""
    SELECT CASE grouping(plan_id, member_state) WHEN 0 THEN 'state' WHEN 1 THEN 'plan' ELSE 'quarter' END
               AS report_level,
           CAST(date_trunc('quarter', service_date) AS DATE) AS claim_quarter, plan_id, member_state,
           count(*) AS total_claims, {_DENIED_CLAIMS} AS denied_claims,
           count(DISTINCT member_id) AS distinct_members, count(DISTINCT provider_id) AS distinct_providers,
           {sum_or_zero("billed_amount")} AS total_billed_amount, {sum_or_zero("paid_amount")} AS total_paid_amount
    FROM ({INITIAL_MEMBER_CLAIMS}) WHERE service_date IS NOT NULL
    GROUP BY claim_quarter, ROLLUP (plan_id, member_state)"""

PROVIDER_PEER_PERFORMANCE = f"""
    SELECT provider_id, provider_specialty, count(*) AS total_claims, {exact_sum("billed_amount")} AS total_billed,
           sum(peer_billed) AS expected_billed, total_billed / expected_billed AS price_index,
           {_DENIED_CLAIMS} AS denied_claims, sum(peer_denied) AS expected_denied
    FROM (
        SELECT *, avg(billed_amount) OVER peers AS peer_billed,
               avg(if(claim_status = 'DENIED', 1, 0)) OVER peers AS peer_denied
        FROM ({INITIAL_MEMBER_CLAIMS})
        WHERE billed_amount > 0 AND provider_specialty IS NOT NULL AND procedure_code IS NOT NULL
        WINDOW peers AS (PARTITION BY provider_specialty, procedure_code)
    )
    GROUP BY provider_id, provider_specialty"""

CLAIM_LAG_TRIANGLE = f"""
    SELECT claim_month, lag_months, claim_count, CAST(paid AS DOUBLE) AS paid_amount,
           CAST(sum(paid) OVER (PARTITION BY claim_month ORDER BY lag_months) AS DOUBLE) AS cumulative_paid,
           cumulative_paid / nullif(CAST(sum(paid) OVER (PARTITION BY claim_month) AS DOUBLE), 0)
               AS completion_ratio
    FROM (
        SELECT claim_month,
               CAST(date_diff('month', claim_month, make_timestamp(epoch_us(received_at))) AS INTEGER) AS lag_months,
               count(*) AS claim_count, sum({as_decimal("paid_amount")}) AS paid
        FROM ({VALID_CLAIMS}) WHERE lag_months >= 0 GROUP BY claim_month, lag_months
    )"""

UNREPORTED_CLAIMS_RESERVE = f"""
    WITH dated AS (
        SELECT claim_month, service_date, paid_amount, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS arrival,
               min(arrival) OVER () AS opening, max(arrival) OVER () AS today,
               if(today = last_day(today), 31, day(today)) AS closing_day
        FROM ({VALID_CLAIMS})
    ),
    cells AS MATERIALIZED (
        SELECT claim_month, paid_amount, date_diff('month', claim_month, today) AS age_months,
               date_diff('month', service_date, today) - if(day(service_date) > closing_day, 1, 0) AS age,
               age - date_diff('month', arrival, today) + if(day(arrival) > closing_day, 1, 0) AS lag,
               age <= date_diff('month', opening, today) - if(day(opening) > closing_day, 1, 0) AS is_observed
        FROM dated WHERE service_date <= arrival
    ),
    factors AS (
        SELECT step, {exact_sum("if(lag <= step, paid_amount, 0)")}
                     / nullif({exact_sum("if(lag < step, paid_amount, 0)")}, 0) AS growth
        FROM (SELECT *, unnest(range(1, age + 1)) AS step FROM cells WHERE is_observed) GROUP BY step
    ),
    grown AS (
        SELECT claim_month, age_months, {exact_sum("paid_amount")} AS paid,
               (SELECT coalesce(product(growth ORDER BY step), 1) FROM factors WHERE step > age) AS growth
        FROM cells GROUP BY claim_month, age_months, age
    )
    SELECT claim_month, CAST(age_months AS INTEGER) AS age_months, {exact_sum("paid")} AS paid_to_date,
           1 + coalesce(sum(paid * (growth - 1)) / nullif(paid_to_date, 0), 0) AS growth_to_come,
           sum(paid * (growth - 1)) AS reserve
    FROM grown GROUP BY claim_month, age_months"""

MEMBER_MONTH_RATES = f"""
    WITH coverage AS (
        SELECT member_id, CAST(month AS DATE) AS coverage_month, arg_max_null(plan_id, valid_from) AS plan_id
        FROM (
            SELECT *, unnest(generate_series(
                date_trunc('month', make_timestamp(epoch_us(valid_from))),
                (SELECT make_timestamp(epoch_us(max(received_at))) FROM claims),
                INTERVAL 1 MONTH
            )) AS month
            FROM ({_MEMBER_VERSIONS})
        )
        GROUP BY member_id, month
    )
    SELECT coverage_month, plan_id, count(DISTINCT m.member_id) AS covered_members,
           count(DISTINCT c.member_id) AS members_with_claims, count(claim_id) AS total_claims,
           {sum_or_zero("paid_amount")} AS total_paid, total_paid / covered_members AS paid_per_member,
           1000 * total_claims / covered_members AS claims_per_1000
    FROM coverage m LEFT JOIN ({VALID_CLAIMS}) c ON c.member_id = m.member_id AND claim_month = coverage_month
    GROUP BY coverage_month, plan_id"""

COST_BY_PLAN_AT_SERVICE = f"""
    WITH held AS (
        SELECT member_id, plan_id, CAST(make_timestamp(epoch_us(valid_from)) AS DATE) AS since
        FROM ({_MEMBER_VERSIONS})
        QUALIFY row_number() OVER (PARTITION BY member_id, since ORDER BY valid_from DESC) = 1
    ),
    spans AS (
        SELECT member_id, plan_id, if(row_number() OVER by_day = 1, DATE '-infinity', since) AS first_day,
               coalesce(lead(since) OVER by_day, DATE 'infinity') AS next_day
        FROM held WINDOW by_day AS (PARTITION BY member_id ORDER BY since)
    )
    SELECT claim_month, earlier.plan_id AS plan_at_service, latest.plan_id AS current_plan,
           count(*) AS total_claims, {exact_sum("paid_amount")} AS total_paid_amount
    FROM ({VALID_CLAIMS}) c
    LEFT JOIN spans earlier
      ON earlier.member_id = c.member_id AND earlier.first_day <= service_date AND service_date < earlier.next_day
    LEFT JOIN spans latest ON latest.member_id = c.member_id AND latest.next_day = DATE 'infinity'
    WHERE service_date IS NOT NULL GROUP BY claim_month, plan_at_service, current_plan"""

MEMBER_YEAR_FEATURES = f"""
    WITH yearly AS (
        SELECT member_id, CAST(year(service_date) AS INTEGER) AS service_year, count(*) AS total_claims,
               {_DENIED_CLAIMS} AS denied_claims, {count_where("paid_amount >= 200")} AS high_cost_claims,
               count(DISTINCT claim_month) AS active_months, count(DISTINCT provider_id) AS distinct_providers,
               count(DISTINCT procedure_code) AS distinct_procedures,
               {sum_or_zero("paid_amount")} AS total_paid, {sum_or_zero("billed_amount")} AS total_billed
        FROM ({VALID_CLAIMS}) WHERE service_date IS NOT NULL GROUP BY member_id, service_year
    )
    SELECT y.*, coalesce(p.total_paid, 0) AS prior_year_paid
    FROM yearly y LEFT JOIN yearly p ON p.member_id = y.member_id AND p.service_year = y.service_year - 1"""

MEMBER_COST_CONCENTRATION = f"""
    WITH ranked AS (
        SELECT service_year, total_paid AS paid,
               row_number() OVER (PARTITION BY service_year ORDER BY total_paid DESC) AS place,
               count(*) OVER (PARTITION BY service_year) AS all_members,
               CAST(sum({as_decimal("total_paid")}) OVER (PARTITION BY service_year) AS DOUBLE) AS all_paid
        FROM ({MEMBER_YEAR_FEATURES})
    )
    SELECT service_year, top_percent, count(*) AS member_count, {exact_sum("paid")} AS total_paid,
           min(paid) AS lowest_member_paid, total_paid / nullif(all_paid, 0) AS paid_share
    FROM (SELECT *, unnest([1, 5, 20, 50]) AS top_percent FROM ranked)
    WHERE (place - 1) * 100 < all_members * top_percent
    GROUP BY service_year, top_percent, all_paid"""

MASKED_CLAIMS_WITHOUT_TOKENS = f"""
    SELECT CAST(year(date_of_birth) AS INTEGER) AS birth_year, gender, member_state, plan_id, provider_id,
           provider_specialty, claim_month, diagnosis_code, procedure_code, claim_status, billed_amount, paid_amount
    FROM ({INITIAL_MEMBER_CLAIMS})"""

EXACT_DISTINCT_ROLLUP = f"""
    SELECT plan_id, period, count(*) AS total_claims, count(DISTINCT member_id) AS members,
           count(DISTINCT provider_id) AS providers
    FROM (
        SELECT *, unnest([strftime(service_date, '%Y-%m'), strftime(service_date, '%Y'), 'all']) AS period
        FROM ({INITIAL_MEMBER_CLAIMS}) WHERE service_date IS NOT NULL
    )
    GROUP BY plan_id, period"""

SORTED_AMOUNTS_BY_SPECIALTY = f"""
    SELECT provider_specialty, list(billed_amount ORDER BY billed_amount) AS amounts
    FROM ({INITIAL_MEMBER_CLAIMS}) WHERE billed_amount > 0 GROUP BY provider_specialty"""

CLAIMS_BY_PROVIDER_AND_PROCEDURE = f"""
    SELECT provider_id, procedure_code, count(*) AS claims
    FROM ({VALID_CLAIMS}) WHERE procedure_code IS NOT NULL GROUP BY provider_id, procedure_code"""
