"""Tests for the rank, lag/lead and row number operators against Python sorting."""

from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql.functions import col, desc

from claimloom.operators.ordering import (
    with_row_number,
    rank_by_amount,
    with_next,
    with_previous,
)
from claimloom.schemas import COUNT, NUMBER, TEXT, TIME, schema
from claimloom.session import create_small_df
from tests.comparing import to_sorted_tuples
from tests.rows import day


def test_rank_handles_bucket_boundaries_negative_amounts_and_ties(spark):
    rng = random.Random(2)
    amounts = [
        rng.choice([0.0, 655.35, 655.36, round(rng.uniform(-3_000, 3_000), 2)])
        for _ in range(400)
    ]
    df = create_small_df(
        spark, [{"amount": amount} for amount in amounts], schema(amount=NUMBER)
    )
    expected = sorted(
        (1 + sum(other > amount for other in amounts), amount) for amount in amounts
    )
    assert (
        to_sorted_tuples(rank_by_amount(df, "amount", "rank"), "rank", "amount")
        == expected
    )


def test_lag_and_lead_within_and_across_hours(spark):
    rng = random.Random(4)
    minutes_by_key = {
        key: sorted(rng.sample(range(900), count))
        for key, count in {"a": 200, "b": 20, "c": 1}.items()
    }
    rows = [
        {"key": key, "minute": minute, "time": day(0) + timedelta(minutes=minute)}
        for key in minutes_by_key
        for minute in minutes_by_key[key]
    ]
    events_df = create_small_df(
        spark, rows, schema(key=TEXT, minute=COUNT, time=TIME)
    ).repartition(3)
    events_df = with_previous(events_df, "key", "time", col("minute"), "previous")
    events_df = with_next(events_df, "key", "time", col("minute"), "next")
    assert to_sorted_tuples(events_df, "key", "minute", "previous", "next") == [
        (key, *row)
        for key, minutes in minutes_by_key.items()
        for row in zip(minutes, [None, *minutes], [*minutes[1:], None])
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1_000).selectExpr("id * 37 % 101 AS value")
    expected = sorted((i * 37 % 101 for i in range(1_000)), reverse=True)
    assert to_sorted_tuples(with_row_number(df, [desc("value")], "position")) == list(
        enumerate(expected, start=1)
    )
