"""DuckDB SQL for the base tables shared by many queries.

The `*_sql` modules are reference implementations that favor simplicity over scalability and share no logic with
the Spark code. They expect each input table to be registered as a view with the same name.
"""

from __future__ import annotations

from collections.abc import Mapping

FEED_VALUES = {
    "claims": (
        "claim_id, member_id, provider_id, service_date, diagnosis_code, procedure_code, "
        "billed_amount, paid_amount, claim_status"
    ),
    "members": "member_id, full_name, date_of_birth, gender, city, state, plan_id",
    "providers": "provider_id, provider_name, specialty, npi, city, state",
}
FEED_KEYS = {"claims": "claim_id", "members": "member_id", "providers": "provider_id"}
FEED_UPDATES = {
    "claims": "claim_updates",
    "members": "member_updates",
    "providers": "provider_updates",
}

IS_VALID = "claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL AND paid_amount >= 0"


def as_decimal(amount: str) -> str:
    """Return SQL that casts a dollar amount to a decimal."""
    return f"CAST({amount} AS DECIMAL(18, 2))"


def exact_sum(amount: str) -> str:
    """Return SQL for the exact sum of dollar amounts, or null if there are none."""
    return f"CAST(sum({as_decimal(amount)}) AS DOUBLE)"


def sum_or_zero(amount: str) -> str:
    """Return SQL for the exact sum of dollar amounts, or 0 if there are none."""
    return f"coalesce({exact_sum(amount)}, 0)"


def rounded_quotient(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides two scale-2 decimals with integer arithmetic, rounding half away from zero."""
    dividend = f"CAST({numerator} * 100 AS HUGEINT)"
    divisor = f"CAST(nullif({denominator}, 0) * 100 AS HUGEINT)"
    unscaled = (
        f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"CAST(sign({dividend}) * sign({divisor}) * ({unscaled}) AS DOUBLE) / {10**scale}"


def exact_mean(amount: str) -> str:
    """Return SQL for the mean of dollar amounts, rounded to cents."""
    return rounded_quotient(f"sum({as_decimal(amount)})", f"count({amount})", 2)


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def parse_date_sql(text: str) -> str:
    """Return SQL that parses a `yyyy[-M[-d]]` string as a date."""
    pattern = r"'(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?\s*$'"
    year, month, day = (
        f"nullif(regexp_extract({text}, {pattern}, {group}), '')" for group in (1, 2, 3)
    )
    full_date = f"nullif({year}, '0000') || '-' || coalesce({month}, '1') || '-' || coalesce({day}, '1')"
    return f"TRY_CAST({full_date} AS DATE)"


def initcap_sql(text: str) -> str:
    """Return SQL that trims a string and capitalizes each space-separated word."""
    words = f"string_split(trim({text}, ' '), ' ')"
    return (
        f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ' ')"
    )


def _amount_text(amount: str) -> str:
    digits = (
        f"rtrim(replace(CAST({as_decimal(f'abs({amount})')} AS VARCHAR), '.', ''), '0')"
    )
    exponent = f"length(CAST(CAST(floor(abs({amount})) AS BIGINT) AS VARCHAR)) - 1"
    scientific = f"{digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0') || 'E' || ({exponent})"
    return f"if(abs({amount}) < 1e7, CAST({amount} AS VARCHAR), if({amount} < 0, '-', '') || {scientific})"


def as_text(column: str) -> str:
    """Return SQL that serializes a feed column for the record hash."""
    return _amount_text(column) if column.endswith("_amount") else column


def bronze_sql(feed: str, landed_table: str) -> str:
    """Return SQL that adds lineage columns to a feed's landed rows."""
    hash_input = " || '||' || ".join(
        f"coalesce({as_text(name)}, '<null>')" for name in FEED_VALUES[feed].split(", ")
    )
    return f"""
        SELECT {FEED_VALUES[feed]}, source_file, sha256({hash_input}) AS record_hash,
               received_at AS ingested_at, '{feed}' AS record_source
        FROM {landed_table}"""


def merged_bronze_sql(feed: str, updates_table: str) -> str:
    """Return SQL that upserts each delivery into the initial bronze rows, in arrival order."""
    key = FEED_KEYS[feed]
    return f"""
        WITH RECURSIVE
        backlog AS ({bronze_sql(feed, feed)}),
        delivered AS ({bronze_sql(feed, updates_table)}),
        accepted AS (
            SELECT arg_min(delivered, source_file) AS entry, dense_rank() OVER (ORDER BY ingested_at) AS step
            FROM delivered WHERE {key} IS NOT NULL
            GROUP BY {key}, ingested_at HAVING count(DISTINCT ({FEED_VALUES[feed]})) = 1
        ),
        first_seen AS (
            SELECT backlog AS entry, CAST(0 AS BIGINT) AS step FROM backlog
            UNION ALL
            SELECT arg_min(entry, step), min(step) FROM accepted
            WHERE NOT EXISTS (SELECT 1 FROM backlog WHERE backlog.{key} = entry.{key})
            GROUP BY entry.{key}
        ),
        carried AS (
            SELECT * FROM first_seen
            UNION ALL
            SELECT if(a.entry.record_hash <> c.entry.record_hash, a.entry, c.entry), c.step + 1
            FROM carried c LEFT JOIN accepted a ON a.entry.{key} = c.entry.{key} AND a.step = c.step + 1
            WHERE c.step < (SELECT max(step) FROM accepted)
        )
        SELECT entry.* FROM carried WHERE step = (SELECT coalesce(max(step), 0) FROM accepted)
        UNION ALL
        SELECT * FROM delivered WHERE {key} IS NULL"""


def valid_claims_sql(claims: str) -> str:
    """Return SQL that selects valid claims, normalizes their date and status, and adds `claim_month`."""
    return f"""
        SELECT *, CAST(date_trunc('month', service_date) AS DATE) AS claim_month
        FROM (
            SELECT * REPLACE (
                {parse_date_sql("service_date")} AS service_date, upper(trim(claim_status, ' ')) AS claim_status
            )
            FROM {claims} WHERE {IS_VALID}
        )"""


def member_claims_sql(bronze: Mapping[str, str]) -> str:
    """Return SQL for member claims, given the queries for the three bronze tables."""
    return f"""
        SELECT c.claim_id, c.member_id, m.full_name AS member_name,
               {parse_date_sql("m.date_of_birth")} AS date_of_birth, m.gender,
               {initcap_sql("m.city")} AS member_city, upper(trim(m.state, ' ')) AS member_state, m.plan_id,
               c.provider_id, p.provider_name, {initcap_sql("p.specialty")} AS provider_specialty, p.npi,
               {initcap_sql("p.city")} AS provider_city, upper(trim(p.state, ' ')) AS provider_state,
               c.service_date, c.claim_month, c.diagnosis_code, c.procedure_code, c.claim_status,
               c.billed_amount, c.paid_amount,
               CAST({as_decimal("c.billed_amount")} - {as_decimal("c.paid_amount")} AS DOUBLE) AS patient_responsibility,
               c.paid_amount >= 200 AS is_high_cost_claim, c.source_file, c.ingested_at,
               greatest(c.ingested_at, m.ingested_at, p.ingested_at) AS last_touched_at, c.record_source
        FROM ({valid_claims_sql(f"({bronze['claims']})")}) c
        LEFT JOIN ({bronze["members"]}) m ON m.member_id = c.member_id
        LEFT JOIN ({bronze["providers"]}) p ON p.provider_id = c.provider_id"""


def claim_metrics_sql(member_claims: str) -> str:
    """Return SQL that aggregates member claims into the silver claim metrics table."""
    return f"""
        SELECT claim_month, plan_id, claim_status, count(*) AS claim_count,
               {exact_sum("billed_amount")} AS total_billed_amount,
               {exact_sum("paid_amount")} AS total_paid_amount,
               {exact_mean("patient_responsibility")} AS average_patient_responsibility,
               max(last_touched_at) AS source_max_last_touched_at
        FROM ({member_claims}) GROUP BY claim_month, plan_id, claim_status"""


def monthly_cost_sql(member_claims: str) -> str:
    """Return SQL that aggregates member claims into the gold monthly cost table."""
    paid = f"sum({as_decimal('paid_amount')})"
    billed = f"sum({as_decimal('billed_amount')})"
    return f"""
        SELECT claim_month, plan_id, member_state, count(*) AS total_claims,
               count(DISTINCT member_id) AS distinct_members, count(DISTINCT provider_id) AS distinct_providers,
               {exact_sum("billed_amount")} AS total_billed_amount,
               {exact_sum("paid_amount")} AS total_paid_amount,
               {exact_mean("paid_amount")} AS average_paid_amount,
               max(last_touched_at) AS source_max_last_touched_at,
               if({billed} = 0, 0, {rounded_quotient(paid, billed, 4)}) AS paid_to_billed_ratio
        FROM ({member_claims}) GROUP BY claim_month, plan_id, member_state"""


def specialty_summary_sql(member_claims: str) -> str:
    """Return SQL that aggregates member claims into the gold specialty summary table."""
    return f"""
        SELECT claim_month, provider_specialty, provider_state, count(*) AS total_claims,
               count(DISTINCT provider_id) AS distinct_providers, count(DISTINCT member_id) AS distinct_members,
               {exact_sum("paid_amount")} AS total_paid_amount,
               {exact_mean("patient_responsibility")} AS average_patient_responsibility,
               {count_where("is_high_cost_claim")} AS high_cost_claim_count,
               max(last_touched_at) AS source_max_last_touched_at
        FROM ({member_claims}) GROUP BY claim_month, provider_specialty, provider_state"""


VALID_CLAIMS = valid_claims_sql("claims")
INITIAL_BRONZE = {feed: bronze_sql(feed, feed) for feed in FEED_VALUES}
LATEST_BRONZE = {
    feed: merged_bronze_sql(feed, FEED_UPDATES[feed]) for feed in FEED_VALUES
}
INITIAL_MEMBER_CLAIMS = member_claims_sql(INITIAL_BRONZE)
LATEST_MEMBER_CLAIMS = member_claims_sql(LATEST_BRONZE)
