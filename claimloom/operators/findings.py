"""Trace failed bronze checks to the invalid values and source files, so upstream producers can be notified."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
)

from claimloom.operators.checks import row_findings
from claimloom.operators.joins import union_all
from claimloom.operators.suites import get_suite


def unexpected_values(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each value that fails a check, with its row count and first and last ingestion timestamps.

    The row counts for a check sum to its unexpected count in the table's report.
    """
    findings = union_all(
        _explode_failed_checks(df, feed) for feed, df in bronze_tables.items()
    )
    return findings.groupBy(
        "record_source", "check_type", "column_name", "unexpected_value"
    ).agg(
        count("*").alias("row_count"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
    )


def summarize_failures_by_file(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, and the count and share of rows failing any check, per source file and ingestion time."""
    lineage_columns = ["record_source", "source_file", "ingested_at"]
    row_results = union_all(
        df.select(
            *lineage_columns,
            isnotnull(coalesce(*row_findings(get_suite("bronze", feed)))).alias(
                "failed"
            ),
        )
        for feed, df in bronze_tables.items()
    )
    return (
        row_results.groupBy(lineage_columns)
        .agg(count("*").alias("row_count"), count_if("failed").alias("failed_rows"))
        .withColumn("failed_share", col("failed_rows") / col("row_count"))
    )


def _explode_failed_checks(df: DataFrame, feed: str) -> DataFrame:
    """Explode each input row into one row per failed check."""
    findings = row_findings(get_suite("bronze", feed))
    return (
        df.filter(isnotnull(coalesce(*findings)))
        .select("record_source", "ingested_at", inline(array(*findings)))
        .filter("check_type IS NOT NULL")
    )
