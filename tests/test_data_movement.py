"""Test shuffle and sort behavior on large tables, and that the optimizations preserve results."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from claimloom.operators.costs import member_year_features, quarterly_costs
from claimloom.operators.joins import (
    get_frequent_keys,
    likely_having_keys,
    surely_lacking_keys,
)
from claimloom.operators.merge import get_latest_versions
from claimloom.queries import (
    changes,
    dashboard,
    loads,
    refreshes,
    reports,
    shared,
    streams,
)
from claimloom.sources.inputs import Inputs
from claimloom.sources.scratch import stage
from claimloom.sources.tables import MonthlyTable
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.rows import (
    claim,
    day,
    create_enriched_claims,
    landed,
    member,
    provider,
    write_inputs,
)

SMALL_ROW_COUNT = 20
CLAIMS = [
    claim(f"C{number}", service_date=f"2025-0{number % 3 + 1}-10")
    for number in range(300)
]
CORRECTION = claim(
    "C0", service_date="2025-02-11", paid_amount=70.0, received_at=day(1)
)


class ShuffleStats(NamedTuple):
    """Row count, columns and partitioning description of a shuffle exchange."""

    rows: int
    columns: set[str]
    description: str


def iter_plan_nodes(plan):
    """Yield every node of a physical plan, including those inside adaptive query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


def get_executed_plan_nodes(df):
    df.collect()
    return list(iter_plan_nodes(df._jdf.queryExecution().executedPlan()))


def get_shuffle_stats(df):
    return [
        ShuffleStats(
            node.longMetric("shuffleRecordsWritten").value(),
            {*node.schema().names()},
            node.simpleString(100),
        )
        for node in get_executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]


def max_shuffle_rows(shuffles):
    return max(shuffle.rows for shuffle in shuffles)


def get_fixed_partition_counts(shuffles):
    """Return the partition counts of shuffles that adaptive query execution cannot coalesce."""
    return [
        int(count)
        for shuffle in shuffles
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", shuffle.description)
    ]


@pytest.fixture
def small_tasks(inputs, monkeypatch):
    """Set the input size per task to one twelfth of the claims file size."""
    monkeypatch.setattr(
        "claimloom.session.TASK_INPUT_BYTES",
        Path(inputs.path("claims")).stat().st_size // 12,
    )


@pytest.fixture
def large(monkeypatch, configure):
    """Disable automatic broadcast joins and zero the size thresholds to force the large-table code paths."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("claimloom.operators.joins.UNFILTERED_LIMIT_BYTES", 0)
    monkeypatch.setattr("claimloom.plans.upsert.BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr("claimloom.sources.tables.BULK_BYTES", 0)


@pytest.fixture
def watch_writes(monkeypatch):
    """Return a function that starts recording shuffle stats for MonthlyTable writes, keyed by folder name."""

    def start_recording():
        shuffles_by_table = defaultdict(list)
        original_writer = MonthlyTable._writer

        def spy_writer(table, df, mode):
            shuffles_by_table[Path(table.path).name] += get_shuffle_stats(df)
            return original_writer(table, df, mode)

        monkeypatch.setattr(MonthlyTable, "_writer", spy_writer)
        return shuffles_by_table

    return start_recording


@pytest.fixture
def inputs(spark, tmp_path):
    tables = {
        "claims": CLAIMS,
        "members": [member()],
        "providers": [provider()],
        "claim_updates": [CORRECTION],
    }
    return Inputs(spark, write_inputs(tmp_path / "inputs", **tables))


def test_key_filter_splits_rows_exactly_despite_hash_collisions(spark):
    df = spark.range(500).selectExpr("nullif(id % 250, 7) AS key")
    keys_df = df.filter("key IS NULL OR key < 30")
    candidates_df, unmatched_df = (
        key_filter(df, keys_df, ["key"], slots=2)
        for key_filter in (likely_having_keys, surely_lacking_keys)
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.intersect(keys_df).isEmpty() and not unmatched_df.isEmpty()


def test_stored_digest_size_is_close_to_32_bytes(spark, tmp_path):
    df = spark.range(5000).selectExpr(
        "sha2(string(id), 256) AS digest", "DATE '2025-01-01' AS claim_month"
    )
    MonthlyTable(spark, str(tmp_path), df.schema).append(df)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 5000 * 40


def test_loading_latest_claims_does_not_shuffle_unchanged_rows(spark, inputs, large):
    assert (
        max_shuffle_rows(
            get_shuffle_stats(shared.load_latest_bronze(spark, inputs.folder)["claims"])
        )
        < SMALL_ROW_COUNT
    )
    pending = to_sorted_tuples(changes.pending_months(spark, inputs.folder))
    assert [(month.month, before, after) for month, before, after in pending] == [
        (1, 1, 0),
        (2, 0, 1),
    ]


def test_joining_small_merged_provider_table_does_not_shuffle_claims(
    spark, inputs, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "100k",
        }
    )
    changed_df = changes.changed_since(spark, inputs.folder)
    assert not any(
        "provider_id" in shuffle.description
        for shuffle in get_shuffle_stats(changed_df)
    )
    assert to_sorted_tuples(changed_df, "claim_id", "paid_amount", "is_removed") == [
        ("C0", 70.0, False)
    ]


def test_versions_are_sorted_only_after_shuffle(inputs):
    versions_df = (
        inputs.read("claims")
        .union(inputs.read("claim_updates"))
        .select("claim_id", "received_at", "paid_amount")
    )
    latest_df = get_latest_versions(
        versions_df, ["claim_id"], ["received_at", "paid_amount"]
    )
    node_names = [node.nodeName() for node in get_executed_plan_nodes(latest_df)]
    assert "Sort" not in node_names[node_names.index("Exchange") :]
    assert to_sorted_tuples(latest_df, "paid_amount") == [(70.0,)] + [(80.0,)] * 299


def test_frequent_keys_are_selected_first_and_ties_fill_remaining_limit(spark):
    df = spark.range(2000).selectExpr(
        "CASE WHEN id < 500 THEN id % 5 WHEN id >= 1000 THEN id END AS key"
    )
    assert get_frequent_keys(df, "key", 0).isEmpty()
    assert to_sorted_tuples(get_frequent_keys(df, "key", 5)) == [
        (key,) for key in range(5)
    ]
    assert 400 < get_frequent_keys(df, "key", 500).count() < 600
    assert get_frequent_keys(df, "key", 1005).count() == 1005


def test_large_full_refresh_does_not_shuffle_between_join_and_write(
    spark, inputs, large, watch_writes
):
    shuffles_by_table = watch_writes()
    assert_same_rows(
        loads.silver_full_refresh(spark, inputs.folder),
        create_enriched_claims(spark, CLAIMS),
    )
    assert not any(
        "is_high_cost_claim" in shuffle.columns
        for shuffle in shuffles_by_table["member_claims"]
    )


def test_refresh_all_layers_shuffles_claims_once_after_bronze(
    spark, inputs, large, watch_writes
):
    shuffles_by_table = watch_writes()
    output_counts = dict(
        to_sorted_tuples(
            refreshes.refresh_all_layers(spark, inputs.folder),
            "dataset_name",
            "records_out",
        )
    )
    assert (
        output_counts["member_claims"],
        output_counts["monthly_cost_by_plan_state"],
    ) == (300, 3)
    assert not any(
        "record_hash" in shuffle.columns for shuffle in shuffles_by_table.pop("claims")
    )
    assert [
        shuffle.rows
        for shuffle in sum(shuffles_by_table.values(), [])
        if shuffle.rows > SMALL_ROW_COUNT
    ] == [300]


def test_joined_claim_aggregation_scales_partitions_with_input_size(
    spark, inputs, small_tasks, watch_writes
):
    shuffles_by_table = watch_writes()
    assert to_sorted_tuples(
        dashboard.top_specialties_by_paid(spark, inputs.folder)
    ) == [("Cardiology", 24000.0, 0, 300)]
    assert (
        min(get_fixed_partition_counts(shuffles_by_table["provider_specialty_summary"]))
        >= 12
    )


def test_member_features_use_small_partitions_without_expand(
    spark, inputs, small_tasks
):
    features_df = member_year_features(shared.load_valid_claims(spark, inputs.folder))
    assert get_fixed_partition_counts(get_shuffle_stats(features_df)) == [12, 12]
    assert "Expand" not in [
        node.nodeName() for node in get_executed_plan_nodes(features_df)
    ]


def test_repartitioned_features_count_distinct_non_null_values_per_year(
    spark, tmp_path, small_tasks
):
    claims = [
        claim(),
        claim(),
        claim(provider_id="P2", procedure_code=None),
        claim(procedure_code=""),
    ]
    claims += [
        claim(service_date="2024-03-10"),
        claim(member_id="M2", procedure_code=None),
    ]
    features_df = reports.member_year_features(
        spark, write_inputs(tmp_path / "repeats", claims=claims)
    )
    counts = to_sorted_tuples(
        features_df,
        "member_id",
        "service_year",
        "total_claims",
        "distinct_providers",
        "distinct_procedures",
    )
    assert counts == [
        ("M1", 2024, 1, 1, 1),
        ("M1", 2025, 4, 2, 2),
        ("M2", 2025, 1, 1, 0),
    ]


def test_large_masked_extract_does_not_shuffle_tokens(
    spark, inputs, large, watch_writes
):
    shuffles_by_table = watch_writes()
    # Dummy secret for testing only.
    masked_df = reports.masked_member_claims(spark, inputs.folder, "not a real secret")
    assert (
        masked_df.select("claim_token").distinct().count() == masked_df.count() == 300
    )
    assert not any(
        "claim_token" in shuffle.columns
        for shuffle in sum(shuffles_by_table.values(), [])
    )


def test_backfill_shuffles_only_claims_in_target_months(
    spark, inputs, large, watch_writes, monkeypatch
):
    shuffles_by_table = watch_writes()
    original_overwrite = MonthlyTable.overwrite

    def overwrite_and_reset_stats(table, df):
        original_overwrite(table, df)
        shuffles_by_table.clear()

    monkeypatch.setattr(MonthlyTable, "overwrite", overwrite_and_reset_stats)
    metrics_df = refreshes.replace_month_partitions(
        spark, inputs.folder, (date(2025, 2, 1),)
    )
    assert [
        count for _, count in to_sorted_tuples(metrics_df, "claim_month", "claim_count")
    ] == [100, 101, 100]
    assert max_shuffle_rows(shuffles_by_table["claim_quality_metrics"]) == 101


def test_backfill_merges_updates_once_and_shuffles_only_updated_ids(
    spark, inputs, large, monkeypatch
):
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        shuffles.extend(
            shuffle
            for shuffle in get_shuffle_stats(writer._df)
            if "claim_id" in shuffle.columns
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    metrics_df = refreshes.replace_month_partitions(
        spark, inputs.folder, (date(2025, 1, 1), date(2025, 2, 1))
    )
    assert [
        count for _, count in to_sorted_tuples(metrics_df, "claim_month", "claim_count")
    ] == [99, 101, 100]
    assert max_shuffle_rows(shuffles) < SMALL_ROW_COUNT
    assert not any("text" in shuffle.columns for shuffle in shuffles)
    assert sum("ingested_at" in shuffle.columns for shuffle in shuffles) == 3


def test_quarterly_report_aggregates_members_before_rollup(
    spark, tmp_path, small_tasks
):
    plan_states = [
        {"plan_id": plan, "state": state}
        for plan in ("PLAN_GOLD", None)
        for state in ("TX", None)
    ]
    members = [member(f"M{number}", **plan_states[number % 4]) for number in range(100)]
    claims = [claim(f"C{number}", member_id=f"M{number}") for number in range(100)]
    folder = write_inputs(
        tmp_path / "homes", claims=claims, members=members, providers=[provider()]
    )
    report_df = quarterly_costs(shared.load_initial_member_claims(spark, folder))
    assert max_shuffle_rows(get_shuffle_stats(report_df)) < 300
    counts = to_sorted_tuples(
        report_df,
        "report_level",
        "total_claims",
        "distinct_members",
        "distinct_providers",
    )
    assert (
        counts
        == [("plan", 50, 50, 1)] * 2
        + [("quarter", 100, 100, 1)]
        + [("state", 25, 25, 1)] * 4
    )


def test_large_streaming_backlog_is_not_repartitioned_by_month(
    spark, inputs, large, monkeypatch
):
    monkeypatch.setattr(
        MonthlyTable,
        "arranged",
        lambda table, df: pytest.fail("The rows were shuffled by month"),
    )
    assert_same_rows(
        streams.stream_member_claims(spark, inputs.folder),
        create_enriched_claims(spark, CLAIMS),
    )
