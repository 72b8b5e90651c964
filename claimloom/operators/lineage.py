"""Convert landed feed rows to bronze rows with lineage metadata and a record hash."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimloom.functions.hashing import fingerprint
from claimloom.operators.joins import union_all
from claimloom.schemas import FEED_ID_COLUMNS, get_feed_schema


def with_lineage(landed: DataFrame, feed: str) -> DataFrame:
    """Return the feed columns unchanged, followed by the source file, record hash, ingestion time and feed name."""
    columns = get_feed_schema(feed).names
    return landed.select(
        *columns,
        "source_file",
        fingerprint(columns).alias("record_hash"),
        col("received_at").alias("ingested_at"),
        lit(feed).alias("record_source"),
    )


def with_lineage_by_feed(landed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply `with_lineage` to each DataFrame in a mapping keyed by feed name."""
    return {feed: with_lineage(df, feed) for feed, df in landed.items()}


def union_lineage(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Union the business key, record hash and lineage columns of all bronze tables."""
    return union_all(
        df.selectExpr(
            "record_source",
            f"{FEED_ID_COLUMNS[feed]} AS business_key",
            "record_hash",
            "source_file",
            "ingested_at",
        )
        for feed, df in bronze.items()
    )
