"""Builders for small test inputs. All people, IDs and codes are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.operators.enrich import clean_claims, member_claims
from claimloom.operators.lineage import with_lineage_by_feed
from claimloom.schemas import INPUT_TABLES
from claimloom.session import create_small_df


def day(offset):
    """Return the arrival timestamp `offset` days after the default backlog arrival time."""
    return datetime(2025, 6, 1, 6, tzinfo=UTC) + timedelta(days=offset)


def claim(claim_id="C1", **overrides):
    return {
        "claim_id": claim_id,
        "member_id": "M1",
        "provider_id": "P1",
        "service_date": "2025-03-10",
        "diagnosis_code": "A10.1",
        "procedure_code": "00100",
        "billed_amount": 100.0,
        "paid_amount": 80.0,
        "claim_status": "PAID",
        "source_file": "claims_0.csv",
        "received_at": day(0),
    } | overrides


def member(member_id="M1", **overrides):
    return {
        "member_id": member_id,
        "full_name": "Test Member",
        "date_of_birth": "1980-05-06",
        "gender": "F",
        "city": "Lakeside",
        "state": "TX",
        "plan_id": "PLAN_GOLD",
        "source_file": "members_0.csv",
        "received_at": day(0),
    } | overrides


def provider(provider_id="P1", **overrides):
    return {
        "provider_id": provider_id,
        "provider_name": "Test Clinic",
        "specialty": "Cardiology",
        "npi": "1000000001",
        "city": "Hillview",
        "state": "CA",
        "source_file": "providers_0.csv",
        "received_at": day(0),
    } | overrides


def create_df(spark, table, rows):
    return create_small_df(spark, rows, INPUT_TABLES[table])


def landed(spark, **feeds):
    return {feed: create_df(spark, feed, rows) for feed, rows in feeds.items()}


def create_cleaned_claims(spark, claims):
    return clean_claims(create_df(spark, "claims", claims))


def create_enriched_claims(spark, claims, members=(member(),), providers=(provider(),)):
    return member_claims(
        **with_lineage_by_feed(
            landed(spark, claims=claims, members=members, providers=providers)
        )
    )


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table])), path
    )


def write_inputs(folder, **tables):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_rows(Path(folder, f"{table}.parquet"), table, tables.get(table, []))
    return str(folder)


def get_file_mtimes(folder):
    """Map each file under `folder` to its modification time, so tests can detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
