"""Tests for column expressions against plain Python equivalents."""

from __future__ import annotations

import hashlib
import statistics
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from claimloom.functions import dates, hashing, money, text
from claimloom.functions.moments import Moments
from claimloom.schemas import NUMBER, TEXT, TIME, schema
from claimloom.session import create_small_df


def create_single_column_df(spark, inputs, data_type):
    return create_small_df(
        spark, [{"value": value} for value in inputs], schema(value=data_type)
    )


def apply_column_function(spark, function, inputs, data_type=TEXT):
    results = (
        create_single_column_df(spark, inputs, data_type)
        .select(function("value"))
        .collect()
    )
    return {value: result for value, (result,) in zip(inputs, results)}


def test_parse_date_is_lenient_but_returns_null_for_invalid_dates(spark):
    expected = {
        "2025-03-04": date(2025, 3, 4),
        "\t2025-3-4 ": date(2025, 3, 4),
        "2025-03-04Tlate": date(2025, 3, 4),
        "2025-3": date(2025, 3, 1),
        "2025": date(2025, 1, 1),
        **dict.fromkeys(
            [
                "2026-02-30",
                "202503",
                "+2025-03-04",
                "0000-01-01",
                "03/04/2025",
                "",
                None,
            ]
        ),
    }
    assert apply_column_function(spark, dates.parse_date, expected) == expected


def test_extracts_iso_date_without_time_zone_conversion(spark):
    expected = {
        "2025-01-31T23:30:00-05:00": "2025-01-31",
        "2025-01-31 00:00:00.5Z": "2025-01-31",
        "2025-01-31": "2025-01-31",
        **dict.fromkeys(
            ["2025-01-31T25:00:00", "2025-02-30", "2025-1-3", "2025", None]
        ),
    }
    assert apply_column_function(spark, dates.written_iso_date, expected) == expected


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    expected = {
        datetime(2025, 1, 31, 23, tzinfo=UTC): date(2025, 1, 31),
        datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31),
    }
    assert apply_column_function(spark, dates.utc_date, expected, TIME) == expected


def test_numeric_parsers_accept_only_decimal_literals(spark):
    invalid_inputs = [
        "$5",
        "1,200.00",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "\t5",
        "1e400",
        "",
        None,
    ]
    expected = {
        " 12 ": 12.0,
        "+.5": 0.5,
        "1.": 1.0,
        "-1.5E2": -150.0,
        **dict.fromkeys(invalid_inputs),
    }
    assert apply_column_function(spark, text.parse_double, expected) == expected
    assert apply_column_function(spark, text.parse_decimal, expected) == expected


def test_capitalized_words_and_title_case(spark):
    inputs = ["OB/GYN", "WOMEN'S HEALTH", "24HR évora", ""]
    expected_capitalized = ["Ob/gyn", "Women's Health", "24hr Évora", ""]
    assert (
        list(apply_column_function(spark, text.capitalized_words, inputs).values())
        == expected_capitalized
    )
    assert apply_column_function(spark, text.title_case, inputs) == {
        value: value.title() for value in inputs
    }


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    inputs = ["\t a \t b\n", "\N{NO-BREAK SPACE}a", "   "]
    assert apply_column_function(spark, text.strip, inputs) == {
        value: value.strip() for value in inputs
    }


@pytest.mark.parametrize("modulus", [4, 15, 100, 9 * 10**9, 10**15 - 1])
def test_md5_mod_uses_all_128_bits(spark, modulus):
    keys = ["", "ü", *(f"key-{i}" for i in range(200))]
    expected = {
        key: int(hashlib.md5(key.encode()).hexdigest(), 16) % modulus for key in keys
    }
    assert (
        apply_column_function(spark, lambda key: hashing.md5_mod(key, modulus), keys)
        == expected
    )


def test_fingerprint_serializes_amounts_and_nulls(spark):
    serialized = {200.0: "200.0", 19.5: "19.5", 12_500_000.0: "1.25E7", None: "<null>"}
    expected = {
        amount: hashlib.sha256(f"a||{amount_str}".encode()).hexdigest()
        for amount, amount_str in serialized.items()
    }
    assert (
        apply_column_function(
            spark,
            lambda amount: hashing.fingerprint([lit("a"), amount]),
            serialized,
            NUMBER,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("amounts", "mean"), [([1.00, 1.01], 1.01), ([-1.00, -1.01], -1.01), ([None], None)]
)
def test_mean_rounds_half_away_from_zero(spark, amounts, mean):
    assert (
        create_single_column_df(spark, amounts, NUMBER)
        .agg(money.mean("value"))
        .first()[0]
        == mean
    )


def test_ratio_distinguishes_zero_from_null_billed_amount(spark):
    expected = {0.0: 0.0, None: None, 3.0: 0.3333, 32.0: 0.0313, -32.0: -0.0313}
    ratios = apply_column_function(
        spark,
        lambda billed: money.paid_to_billed_ratio(lit(1.0), billed),
        expected,
        NUMBER,
    )
    assert ratios == expected


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-(10**11), 10**11), min_size=2, max_size=30), st.integers(1, 5)
)
def test_sums_and_moments_are_exact_for_any_partitioning(spark, cents, partitions):
    amounts = [Decimal(value) / 100 for value in cents]
    moments = Moments.aggregate(money.cents("value"))
    total, mean, stddev_pop, stddev_samp = (
        create_single_column_df(spark, [float(amount) for amount in amounts], NUMBER)
        .repartition(partitions)
        .agg(
            money.total("value"),
            money.mean("value"),
            moments.stddev(),
            moments.stddev(sample=True),
        )
        .first()
    )
    assert total == float(sum(amounts))
    assert mean == float(
        statistics.mean(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )
    assert stddev_pop == pytest.approx(
        float(statistics.pstdev(amounts)), rel=1e-14, abs=0
    )
    assert stddev_samp == pytest.approx(
        float(statistics.stdev(amounts)), rel=1e-14, abs=0
    )


def test_constant_amounts_have_zero_stddev(spark):
    moments = Moments.aggregate(money.cents("value"))
    fees_df = create_single_column_df(spark, [49.99] * 1_001, NUMBER).repartition(7)
    assert tuple(fees_df.agg(moments.mean(), moments.stddev()).first()) == (49.99, 0.0)
