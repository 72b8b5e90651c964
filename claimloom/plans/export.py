"""Convert the four tables of a clinical export into the three CSV feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from claimloom.operators.conversion import (
    convert_claims,
    convert_members,
    convert_providers,
)
from claimloom.operators.joins import union_all
from claimloom.operators.profiles import (
    summarize_billed_amounts,
    count_value_frequencies,
)
from claimloom.operators.sampling import sample_rows
from claimloom.session import map_concurrently
from claimloom.sources.exports import CsvExport
from claimloom.sources.feeds import FeedSource, write_feed
from claimloom.sources.inputs import Inputs
from claimloom.sources.scratch import stage
from claimloom.sources.tables import Table

SAMPLE_SIZE = 5_000
SAMPLE_SEED = 42


def convert_export(
    reader: Inputs | CsvExport,
    sample_size: int | None = None,
    seed: int = SAMPLE_SEED,
    status: Column | None = None,
) -> dict[str, DataFrame]:
    """Return the converted claims, optionally sampled, and only the members and providers they reference."""
    claims = convert_claims(
        reader.read("export_claims"), reader.read("export_transactions"), status
    )
    claims = stage(
        claims if sample_size is None else sample_rows(claims, sample_size, seed)
    )
    return {
        "claims": claims,
        "members": convert_members(reader.read("export_patients"), claims),
        "providers": convert_providers(reader.read("export_providers"), claims),
    }


def write_feeds(feeds: Mapping[str, DataFrame], folder: str) -> dict[str, FeedSource]:
    """Write each feed as CSV to `<folder>/<feed>`. The result can be used as a store's `feeds` setting."""
    spark = feeds["claims"].sparkSession
    return dict(
        zip(
            feeds,
            map_concurrently(
                spark, lambda name: write_feed(feeds[name], name, folder), feeds
            ),
        )
    )


def write_feed_summary(
    feeds: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write row counts, status and plan frequencies, and billed amount statistics as JSON to `<folder>/summary`."""
    claims = feeds["claims"]
    row_counts = (
        df.selectExpr(f"'{name}' AS feed", "count(*) AS row_count")
        for name, df in feeds.items()
    )
    summaries = {
        "row_counts": union_all(row_counts),
        "frequencies": count_value_frequencies(
            claim_status=claims, plan_id=feeds["members"]
        ),
        "billed_amounts": summarize_billed_amounts(claims),
    }

    def write_summary(name: str) -> DataFrame:
        table = Table(
            claims.sparkSession,
            f"{folder}/summary/{name}",
            summaries[name].schema,
            "json",
        )
        table.append(summaries[name])
        return table.read()

    return dict(
        zip(summaries, map_concurrently(claims.sparkSession, write_summary, summaries))
    )
