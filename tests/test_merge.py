"""Tests for upserting delivery batches into bronze tables, with a row-by-row reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from claimloom.operators.lineage import with_lineage
from claimloom.operators.merge import DeliveryBatch
from claimloom.plans.upsert import merge_into, split_deliveries
from claimloom.schemas import FEED_SCHEMAS
from claimloom.sources.tables import Table
from claimloom.streaming.layers import upsert_latest_records
from tests.comparing import values
from tests.rows import day, create_df, landed, member


def bronze_members(spark, rows):
    return with_lineage(create_df(spark, "members", rows), "members")


def content(row):
    return tuple(row[name] for name in FEED_SCHEMAS["members"].names)


def reference_merge(target_rows, updates):
    """Apply the updates row by row and return the merged and rejected rows."""
    grouped_updates = defaultdict(list)
    rejected_rows = []
    for row in sorted(
        updates, key=lambda row: (row["received_at"], row["source_file"])
    ):
        grouped_updates[row["received_at"], row["member_id"]].append(row)
    for (_, key), rows in grouped_updates.items():
        new = rows[0]
        if key is None:
            target_rows = target_rows + rows
        elif len({content(row) for row in rows}) > 1:
            rejected_rows += rows
        elif all(old["member_id"] != key for old in target_rows):
            target_rows = [*target_rows, new]
        else:
            target_rows = [
                new if old["member_id"] == key and content(old) != content(new) else old
                for old in target_rows
            ]
    return target_rows, rejected_rows


def random_members(rng, count, days):
    keys = [None, *(f"M{i}" for i in range(120))]
    return [
        member(
            rng.choice(keys),
            city=rng.choice(["Lakeside", "Lakeside", None]),
            source_file=rng.choice("abc"),
            received_at=day(rng.choice(days)),
        )
        for _ in range(count)
    ]


def test_repeated_merges_do_not_accumulate_small_files(spark, store, configure):
    configure({"spark.sql.files.minPartitionNum": "1"})
    table = store.table("bronze", "members")
    for i in range(5):
        merge_into(
            table,
            bronze_members(spark, [member("kept"), member(f"M{i}")]),
            ["member_id"],
        )
    assert (table.read().count(), len(table.read().inputFiles())) == (6, 1)


def test_merge_requires_at_least_one_key(spark, store):
    members_df = bronze_members(spark, [member()])
    with pytest.raises(ValueError, match="at least one key"):
        merge_into(store.table("bronze", "members"), members_df, [])
    with pytest.raises(ValueError, match="at least one key"):
        DeliveryBatch(members_df, [], FEED_SCHEMAS["members"].names)


def test_deliveries_over_limit_are_combined_into_last_batch(spark):
    updates = landed(
        spark, members=[member(f"M{i}", received_at=day(i)) for i in range(5)]
    )
    ids_by_batch = [
        values(delivery["members"], "member_id")
        for delivery in split_deliveries(updates, most=3)
    ]
    assert ids_by_batch == [["M0"], ["M1"], ["M2", "M3", "M4"]]
