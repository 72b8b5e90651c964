"""Tests that physical plans scale when no table can be broadcast and one hot key holds a third of the rows."""

from __future__ import annotations

import re
from datetime import date

import pytest

from claimloom.operators import costs, dashboard, fraud_flags
from claimloom.operators.aggregates import monthly_cost_by_plan_state
from claimloom.operators.enrich import member_claims
from claimloom.operators.fraud_rules import REPORT_RULE_SET
from claimloom.operators.joins import likely_having_keys
from claimloom.operators.lineage import with_lineage_by_feed
from claimloom.queries import dashboard as dashboard_queries
from claimloom.queries import fraud, quality, reports
from claimloom.queries.shared import load_initial_member_claims, new_store_with_table
from claimloom.sources.files import input_size_at_most
from claimloom.sources.scratch import stage
from tests.rows import claim, landed, member, provider

# Simulate large tables by disabling broadcast joins and lowering the AQE skew thresholds.
CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def final_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]

    return run_and_explain


@pytest.fixture(scope="module")
def skewed(spark):
    """Return member claims where a third of the rows share the same member, provider, procedure and service date."""
    feeds = landed(
        spark,
        claims=[claim()],
        members=[member(f"M{i}") for i in range(2_000)],
        providers=[provider(f"P{i}", specialty=f"S{i}") for i in range(2_000)],
    )
    column_exprs = {
        "claim_id": "md5(string(id))",
        "member_id": "'M' || key",
        "provider_id": "'P' || key",
        "service_date": "string(date_add(DATE '2024-01-01', int(key % 360)))",
        "billed_amount": "double(id)",
    }
    df = (
        feeds["claims"]
        .selectExpr("*", "explode(sequence(1, 30000)) AS id")
        .repartition(8)
    )
    df = df.selectExpr("*", "IF(id % 3 = 0, 0, id % 2000) AS key")
    feeds["claims"] = stage(
        df.selectExpr([f"{column_exprs.get(name, name)} AS {name}" for name in claim()])
    )
    return member_claims(**with_lineage_by_feed(feeds))


def count_skew_joins(plan):
    return len(re.findall(r"Join\(skew=true\)", plan))


def test_enrichment_uses_skew_joins_even_before_aggregation(
    skewed, configure, final_plan
):
    configure(CLUSTER_CONF)
    assert (
        count_skew_joins(final_plan(skewed.groupBy("provider_id").sum("billed_amount")))
        == 2
    )


def test_every_fraud_rule_uses_skew_join(skewed, configure, final_plan):
    staged_df = stage(skewed)
    configure(CLUSTER_CONF)
    plan = final_plan(
        fraud_flags.build_flags(staged_df, REPORT_RULE_SET).select(
            "claim_id", "severity"
        )
    )
    assert count_skew_joins(plan) == 3
    assert "Window" not in plan
    assert "Broadcast" not in plan


def test_skewed_month_partition_is_written_by_multiple_tasks(skewed, configure):
    staged_df = stage(skewed)
    configure(
        CLUSTER_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    )
    files = (
        new_store_with_table("silver", "member_claims", staged_df)
        .member_claims.read()
        .inputFiles()
    )
    assert sum("claim_month=2024-01-01" in file for file in files) > 2


def test_key_filter_has_no_false_negatives_and_does_not_shuffle_target(
    spark, configure, final_plan
):
    configure(CLUSTER_CONF)
    target_df = stage(spark.range(100_000))
    keys_df = spark.range(5_000).selectExpr("int(id * 20) AS id")
    filtered_df = likely_having_keys(target_df, keys_df, ["id"], slots=1_000)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    ).first()
    assert true_positives == 5_000 and false_positives < 0.02 * 95_000
    plan_above_scan, _ = final_plan(filtered_df).split("FileScan")
    assert "Exchange" not in plan_above_scan
    assert likely_having_keys(target_df, keys_df, ["id"], slots=1).count() == 100_000
    assert likely_having_keys(target_df, keys_df.limit(0), ["id"]).count() == 0


def test_input_size_check_requires_file_source_within_limit(spark, tmp_path):
    path = str(tmp_path / "50% of a+b")
    spark.range(1_000).write.parquet(path)
    assert input_size_at_most(spark.read.parquet(path), 1 << 20)
    assert not input_size_at_most(spark.read.parquet(path), 100)
    assert not input_size_at_most(spark.range(1), 1 << 20)


def test_month_filter_prunes_partitions(spark, generated, final_plan):
    table_name = "monthly_cost_by_plan_state"
    claims_df = load_initial_member_claims(spark, generated.folder)
    table = new_store_with_table(
        "gold", table_name, monthly_cost_by_plan_state(claims_df)
    ).table("gold", table_name)
    assert re.search(
        r"PartitionFilters: \[[^\]]*2026-01-01",
        final_plan(table.read([date(2026, 1, 1), None])),
    )
    assert len(table.read([date(2026, 1, 1), date(1900, 1, 1)]).inputFiles()) == 1
    ranking_plan = final_plan(
        dashboard.rank_costs_since(table.read(), date(2026, 1, 1))
    )
    assert "PartitionFilters: []" not in ranking_plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, generated, final_plan):
    plan = final_plan(fraud.specialty_amount_stats(spark, generated.folder))
    assert "GreaterThan(billed_amount,0.0)" in plan
    assert not re.search("diagnosis_code|full_name|service_date|sha2", plan)


@pytest.mark.parametrize(
    "query",
    [
        quality.amount_distribution,
        reports.member_cost_concentration,
        reports.provider_peer_performance,
        reports.claim_lag_triangle,
        dashboard_queries.specialty_scorecard,
        lambda spark, input_dir: costs.quarterly_costs(
            load_initial_member_claims(spark, input_dir)
        ),
    ],
)
def test_scans_claims_once_without_python_udfs_or_cartesian_joins(
    spark, generated, final_plan, query
):
    plan = final_plan(query(spark, generated.folder))
    assert plan.count("/claims.parquet") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
