"""Monitor daily data quality metrics for incoming claims."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.dates import utc_date
from claimloom.operators.suites import RAW_STATUSES
from claimloom.schemas import COUNT, DATE, schema
from claimloom.sources.tables import Table
from claimloom.streaming.sinks import for_each_batch

DAILY_QUALITY_COUNTS = schema(
    arrival_date=DATE,
    row_count=COUNT,
    missing_id_rows=COUNT,
    missing_value_rows=COUNT,
    bad_status_rows=COUNT,
    negative_amount_rows=COUNT,
    failed_rows=COUNT,
)


def daily_faults(claims: DataFrame) -> DataFrame:
    """Count raw claims that fail the bronze checks for each UTC arrival date, per check and in total."""
    failure_conditions = {
        "missing_id_rows": expr(
            "claim_id IS NULL OR member_id IS NULL OR provider_id IS NULL"
        ),
        "missing_value_rows": expr("service_date IS NULL OR paid_amount IS NULL"),
        "bad_status_rows": ~col("claim_status").isin(*RAW_STATUSES),
        "negative_amount_rows": expr("billed_amount < 0 OR paid_amount < 0"),
    }
    return claims.groupBy(utc_date("received_at").alias("arrival_date")).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        count_if(reduce(or_, failure_conditions.values())).alias("failed_rows"),
    )


def monitor_quality(
    claims: DataFrame, counts_table: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain the daily quality counts. State is one row per day, so it stays small without a watermark."""
    writer = for_each_batch(
        daily_faults(claims), lambda df, _: counts_table.overwrite(df), checkpoint
    )
    return writer.outputMode("complete")
