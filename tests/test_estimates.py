"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from claimloom.operators.sketches import (
    QUANTILE_PERCENTS,
    approximate_quantiles,
    estimate_distinct_rollup,
    find_heavy_billers,
    monthly_sketches,
)
from claimloom.queries import reports, reports_sql
from tests.comparing import assert_same_rows, fetch_rows, to_sorted_tuples


def test_distinct_counts_per_period(spark, tables):
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            reports.approx_distinct_rollup(spark, tables.folder)
        )
    }
    assert estimates == {
        (row["plan_id"], row["period"]): (
            row["total_claims"],
            pytest.approx(row["members"], rel=0.05),
            pytest.approx(row["providers"], rel=0.05),
        )
        for row in fetch_rows(tables.duck, reports_sql.EXACT_DISTINCT_ROLLUP)
    }


def test_sketches_have_bounded_size_and_ignore_duplicates_and_row_order(spark):
    claims_df = spark.range(300_000).selectExpr(
        "'plan' AS plan_id",
        "add_months(DATE '2025-01-01', int(id % 2)) AS claim_month",
        "string(id) AS member_id",
        "string(id % 50000) AS provider_id",
    )
    sketches_df = monthly_sketches(claims_df)
    assert sketches_df.filter("length(members) > 300000").isEmpty()
    rollup_df = estimate_distinct_rollup(sketches_df).drop("total_claims")
    duplicated_rollup_df = estimate_distinct_rollup(
        monthly_sketches(claims_df.union(claims_df).repartition(5))
    ).drop("total_claims")
    assert_same_rows(duplicated_rollup_df, rollup_df)
    (overall_counts,) = to_sorted_tuples(
        rollup_df.filter("period = 'all'"), "approx_members", "approx_providers"
    )
    assert overall_counts == pytest.approx((300_000, 50_000), rel=0.03)


def test_quantiles_stay_within_rank_error(spark, tables):
    estimates = {
        row[0]: row[1:]
        for row in to_sorted_tuples(
            reports.approx_billed_quantiles(spark, tables.folder)
        )
    }
    exact_rows = fetch_rows(tables.duck, reports_sql.SORTED_AMOUNTS_BY_SPECIALTY)
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        amounts, (count, *quantiles) = (
            row["amounts"],
            estimates[row["provider_specialty"]],
        )
        assert count == len(amounts)
        for percent, amount in zip(QUANTILE_PERCENTS, quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_quantiles_stay_within_rank_error_across_heterogeneous_task_batches(
    spark, monkeypatch
):
    monkeypatch.setattr("claimloom.operators.sketches._TASKS_PER_SKETCH", 3)
    df = spark.range(0, 100_003, numPartitions=10).selectExpr("0 AS key", "id")
    ((_, count, *quantiles),) = to_sorted_tuples(
        approximate_quantiles(df, "key", "id", {"low": 25, "high": 99})
    )
    assert (count, quantiles) == (100_003, pytest.approx([25_000, 99_002], abs=60))


def assert_heavy_hitter_pairs(result_df, exact_counts):
    total = sum(exact_counts.values())
    reported = {row[:2]: row[2:] for row in to_sorted_tuples(result_df)}
    assert {
        pair for pair, count in exact_counts.items() if count >= total / 1000
    } <= set(reported)
    for pair, (estimate, reported_total) in reported.items():
        assert exact_counts[pair] >= total / 2000
        assert abs(estimate - exact_counts[pair]) <= total / 4000
        assert reported_total == total


def test_heavy_billers_stay_within_error_bounds(spark, tables):
    count_rows = fetch_rows(tables.duck, reports_sql.CLAIMS_BY_PROVIDER_AND_PROCEDURE)
    exact_counts = {
        (row["provider_id"], row["procedure_code"]): row["claims"] for row in count_rows
    }
    assert_heavy_hitter_pairs(
        reports.approx_heavy_billers(spark, tables.folder), exact_counts
    )


def test_heavy_billers_when_cardinality_exceeds_sketch_capacity(spark):
    provider_id_expr = (
        "CASE id % 10 WHEN 0 THEN id % 1000 WHEN 1 THEN id % 2100 ELSE id END"
    )
    claims_df = spark.range(0, 600_000, numPartitions=260).selectExpr(
        f"string({provider_id_expr}) AS provider_id",
        "'a \"quoted\" code' AS procedure_code",
    )
    exact_counts = {
        row[:2]: row[2]
        for row in to_sorted_tuples(claims_df.groupBy(claims_df.columns).count())
    }
    assert_heavy_hitter_pairs(find_heavy_billers(claims_df), exact_counts)
