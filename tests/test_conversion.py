"""Test reading CSV exports and sampling them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from claimloom.operators.conversion import balance_status
from claimloom.operators.sampling import sample_rows
from claimloom.plans.export import convert_export, write_feeds
from claimloom.queries import exports, exports_sql
from claimloom.sources.exports import CsvExport
from claimloom.sources.feeds import read_feed
from claimloom.sources.inputs import Inputs
from tests.comparing import assert_matches_sql, to_sorted_tuples, values


def test_csv_reader_maps_columns_by_header_and_preserves_row_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1024"})
    charges = [
        f"{number},E1,CHARGE,0.01,0,{'' if number < 90 else 999 - number}"
        for number in range(400)
    ]
    # Synthetic export. The payment row has a multiline note before its amount.
    payment = '"paid\nlate",E1,PAYMENT,,9,'
    files = {
        "claims.csv": [
            "Id,PATIENTID,PROVIDERID,DEPARTMENTID,DIAGNOSIS1,SERVICEDATE,STATUS1,OUTSTANDINGP",
            "E1,A1,D1,7,,2025-03-01T10:00:00Z,CLOSED,0.01",
        ],
        "claims_transactions.csv": [
            "NOTES,CLAIMID,TYPE,AMOUNT,PAYMENTS,PROCEDURECODE",
            *charges,
            payment,
        ],
        "patients.csv": [
            "Id,BIRTHDATE,FIRST,LAST,GENDER,CITY",
            "A1,1980-01-02,,Test,x,",
            "A2,,No,Claims,F,",
        ],
        "providers.csv": ["Id,NAME,SPECIALITY,CITY,STATE", "D1,,OB/GYN,Hillview,texas"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))

    feeds = convert_export(CsvExport(spark, str(tmp_path)), status=balance_status())
    assert to_sorted_tuples(feeds["claims"]) == [
        ("E1", "A1", "D1", "2025-03-01", "Z00.00", "909", 4.0, 4.0, "PAID")
    ]
    assert to_sorted_tuples(feeds["members"].drop("state", "plan_id")) == [
        ("A1", "Test", "1980-01-02", "U", "Unknown")
    ]
    assert to_sorted_tuples(feeds["providers"].drop("npi")) == [
        ("D1", "Unknown Provider", "Ob/Gyn", "Hillview", "TE")
    ]


def test_sample_is_uniform_over_duplicates_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 10000 THEN NULL WHEN id < 20000 THEN id - id % 10 ELSE id END AS value",
        "id div 10000 AS third",
    )
    sample = to_sorted_tuples(sample_rows(df, 3_000, seed=42))
    assert len(sample) == 3_000
    assert Counter(sample) <= Counter(to_sorted_tuples(df))
    assert list(Counter(bucket for _, bucket in sample).values()) == pytest.approx(
        [1_000] * 3, abs=90
    )
    assert (
        to_sorted_tuples(
            sample_rows(df.orderBy(desc("value")).repartition(13), 3_000, seed=42)
        )
        == sample
    )
    assert to_sorted_tuples(sample_rows(df, 3_000, seed=43)) != sample


def test_oversized_sample_returns_all_claims(spark, odd):
    assert_matches_sql(
        exports.sample_claims(spark, odd.folder),
        odd.duck,
        exports_sql.CONVERT_EXPORT_CLAIMS,
    )


def test_sample_includes_only_referenced_members_and_providers(
    spark, generated, tmp_path
):
    reader = Inputs(spark, generated.folder)
    sources = write_feeds(convert_export(reader, sample_size=40), str(tmp_path))
    feed_dfs = {
        name: read_feed(spark, name, source) for name, source in sources.items()
    }
    assert feed_dfs["claims"].count() == 40
    for feed, key, table in (
        ("members", "member_id", "patients"),
        ("providers", "provider_id", "providers"),
    ):
        source_ids = set(values(reader.read(f"export_{table}"), "id")) - {None}
        assert (
            set(values(feed_dfs[feed], key))
            == set(values(feed_dfs["claims"], key)) & source_ids
        )
