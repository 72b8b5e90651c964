"""DuckDB SQL for changes introduced by deliveries after the initial load."""

from __future__ import annotations

from claimloom.queries.loads_sql import MONTHLY_COST_BY_PLAN_STATE
from claimloom.queries.refreshes_sql import GOLD_INCREMENTAL_REFRESH
from claimloom.queries.shared_sql import (
    FEED_KEYS,
    FEED_UPDATES,
    FEED_VALUES,
    INITIAL_MEMBER_CLAIMS,
    LATEST_BRONZE,
    LATEST_MEMBER_CLAIMS,
    bronze_sql,
    as_decimal,
    count_where,
)


def _is_changed(feed: str) -> str:
    key = FEED_KEYS[feed]
    return f"""coalesce({key} IN (
        SELECT {key} FROM ({LATEST_BRONZE[feed]}) WHERE coalesce(ingested_at > (FROM mark), true)
    ), false)"""


def _delivery_outcomes_sql(feed: str) -> str:
    """Build SQL that compares each delivered key with its last accepted version, falling back to the initial load."""
    key = FEED_KEYS[feed]
    content = f"({FEED_VALUES[feed]})"
    updates = FEED_UPDATES[feed]
    return f"""(
        WITH delivered AS (
            SELECT {key} AS id, received_at, min({content}) AS content, count(*) AS copies,
                   count(DISTINCT {content}) AS versions
            FROM {updates} GROUP BY id, received_at
        ),
        backlog AS (SELECT {key} AS id, list({content}) AS contents FROM {feed} GROUP BY id),
        compared AS (
            SELECT d.*, coalesce(
                (SELECT arg_max([e.content], e.received_at) FROM delivered e
                 WHERE e.id = d.id AND e.versions = 1 AND e.received_at < d.received_at),
                b.contents
            ) AS held
            FROM delivered d LEFT JOIN backlog b ON b.id = d.id
        ),
        outcomes AS (
            SELECT received_at, copies, CASE
                WHEN id IS NULL THEN 'keyless'
                WHEN versions > 1 THEN 'rejected'
                WHEN held IS NULL THEN 'inserted'
                WHEN len([1 FOR other IN held IF other IS DISTINCT FROM content]) > 0 THEN 'updated'
                ELSE 'unchanged'
            END AS outcome
            FROM compared
        )
        SELECT '{feed}' AS record_source, received_at, CAST(sum(copies) AS BIGINT) AS rows_received,
               CAST(sum(if(outcome = 'keyless', copies, 0)) AS BIGINT) AS null_key_rows,
               {count_where("outcome = 'rejected'")} AS rejected_keys,
               {count_where("outcome = 'inserted'")} AS inserted_keys,
               {count_where("outcome = 'updated'")} AS updated_keys,
               {count_where("outcome = 'unchanged'")} AS unchanged_keys
        FROM outcomes GROUP BY received_at
    )"""


CHANGED_SINCE = f"""
    SELECT *, false AS is_removed FROM ({LATEST_MEMBER_CLAIMS})
    WHERE coalesce(last_touched_at > (SELECT max(last_touched_at) FROM ({INITIAL_MEMBER_CLAIMS})), true)
    UNION ALL BY NAME
    SELECT DISTINCT claim_id, true AS is_removed FROM ({INITIAL_MEMBER_CLAIMS})
    WHERE claim_id NOT IN (SELECT claim_id FROM ({LATEST_MEMBER_CLAIMS}))"""

IMPACTED_CLAIMS = f"""
    WITH mark AS (SELECT max(last_touched_at) FROM ({INITIAL_MEMBER_CLAIMS}))
    SELECT claim_id, bool_or({_is_changed("claims")}) AS claim_changed,
           bool_or({_is_changed("members")}) AS member_changed,
           bool_or({_is_changed("providers")}) AS provider_changed, (FROM mark) AS watermark
    FROM ({LATEST_BRONZE["claims"]}) WHERE claim_id IS NOT NULL
    GROUP BY claim_id HAVING claim_changed OR member_changed OR provider_changed"""

PENDING_MONTHS = f"""
    SELECT claim_month, {count_where("side = 'before'")} AS claims_before,
           {count_where("side = 'after'")} AS claims_after
    FROM (
        SELECT claim_id, claim_month, 'before' AS side FROM ({INITIAL_MEMBER_CLAIMS})
        UNION ALL
        SELECT claim_id, claim_month, 'after' FROM ({LATEST_MEMBER_CLAIMS})
    )
    WHERE claim_month IS NOT NULL AND claim_id IN (SELECT claim_id FROM ({IMPACTED_CLAIMS}))
    GROUP BY claim_month"""

STALE_GOLD_MONTHS = f"""
    WITH mark AS (SELECT max(source_max_last_touched_at) FROM ({MONTHLY_COST_BY_PLAN_STATE}))
    SELECT claim_month, count(*) AS touched_claims, max(last_touched_at) AS latest_touched_at,
           (FROM mark) AS watermark
    FROM ({LATEST_MEMBER_CLAIMS}) WHERE claim_month IS NOT NULL AND last_touched_at > (FROM mark)
    GROUP BY claim_month"""

GOLD_RESTATEMENT = f"""
    SELECT coalesce(b.claim_month, a.claim_month) AS claim_month, coalesce(b.plan_id, a.plan_id) AS plan_id,
           coalesce(b.member_state, a.member_state) AS member_state,
           CASE WHEN b.total_claims IS NULL THEN 'added' WHEN a.total_claims IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           coalesce(b.total_claims, 0) AS claims_before, coalesce(a.total_claims, 0) AS claims_after,
           coalesce(b.total_paid_amount, 0) AS paid_before, coalesce(a.total_paid_amount, 0) AS paid_after,
           CAST({as_decimal("paid_after")} - {as_decimal("paid_before")} AS DOUBLE) AS paid_change
    FROM ({MONTHLY_COST_BY_PLAN_STATE}) b FULL JOIN ({GOLD_INCREMENTAL_REFRESH}) a
      ON (b.claim_month, b.plan_id, b.member_state) IS NOT DISTINCT FROM (a.claim_month, a.plan_id, a.member_state)
    WHERE (b.total_claims, b.total_paid_amount) IS DISTINCT FROM (a.total_claims, a.total_paid_amount)"""

MERGE_CHANGE_COUNTS = " UNION ALL ".join(
    _delivery_outcomes_sql(feed) for feed in FEED_VALUES
)

REJECTED_DELIVERY_ROWS = " UNION ALL ".join(
    f"""SELECT record_source, {key} AS business_key, record_hash, source_file, ingested_at
        FROM ({bronze_sql(feed, FEED_UPDATES[feed])}) WHERE {key} IS NOT NULL
        QUALIFY count(DISTINCT ({FEED_VALUES[feed]})) OVER (PARTITION BY {key}, ingested_at) > 1"""
    for feed, key in FEED_KEYS.items()
)

CLAIM_STATUS_TRANSITIONS = f"""
    WITH versions AS (
        SELECT claim_id, received_at, upper(trim(claim_status, ' ')) AS status,
               {as_decimal("coalesce(paid_amount, 0)")} AS paid
        FROM (FROM claims UNION ALL FROM claim_updates) WHERE claim_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY claim_id, received_at ORDER BY status DESC NULLS LAST, paid DESC) = 1
    ),
    steps AS (
        SELECT lag(status) OVER earlier AS from_status, status AS to_status,
               paid - lag(paid) OVER earlier AS difference,
               epoch_us(received_at) - epoch_us(lag(received_at) OVER earlier) AS micros
        FROM versions WINDOW earlier AS (PARTITION BY claim_id ORDER BY received_at)
    )
    SELECT from_status, to_status, count(*) AS transitions, CAST(sum(difference) AS DOUBLE) AS paid_change,
           avg(micros) / 86400e6 AS avg_days
    FROM steps WHERE micros IS NOT NULL AND from_status IS DISTINCT FROM to_status
    GROUP BY from_status, to_status"""
