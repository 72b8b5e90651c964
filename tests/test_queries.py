"""Test that each deterministic query matches its reference SQL on generated and edge-case data."""

from __future__ import annotations

import pytest

from claimloom.queries import exports, exports_sql, fraud, fraud_sql
from tests.comparing import (
    QUERIES_WITH_SQL,
    assert_matches_sql,
    get_reference_sql,
    values,
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(
        query(spark, tables.folder), tables.duck, get_reference_sql(query)
    )


def test_fraud_flags_match_reference_sql_and_share_one_timestamp(spark, tables):
    flags_df = fraud.fraud_flags_report(spark, tables.folder)
    assert_matches_sql(
        flags_df.drop("flagged_at"), tables.duck, fraud_sql.REPORT_FLAGS_WITHOUT_TIME
    )
    (flagged_at,) = set(values(flags_df, "flagged_at"))
    assert flagged_at is not None


def test_csv_export_to_gold_matches_reference_sql(spark, tables):
    costs_df = exports.export_to_gold(spark, tables.folder)
    assert None not in values(costs_df, "source_max_last_touched_at")
    without_timestamp_df = costs_df.drop("source_max_last_touched_at")
    assert_matches_sql(
        without_timestamp_df, tables.duck, exports_sql.EXPORT_COSTS_WITHOUT_LOAD_TIME
    )
