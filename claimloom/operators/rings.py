"""Detect rings of providers who bill the same members for the same procedures within days of each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    sequence,
    struct,
    unix_date,
)

from claimloom.operators.enrich import is_denied
from claimloom.operators.graph import connected_components
from claimloom.operators.joins import null_safe_join, union_all
from claimloom.sources.scratch import ScratchSpace, stage

DENSE_CELL_THRESHOLD = 32

_SERVICE_KEY = ("member_id", "procedure_code")
_CELL_KEY = (*_SERVICE_KEY, "period")
_DAY_RANGE_COLUMNS = ("first_day", "last_day")
_PROVIDER_MEMBER_KEY = ("provider_id", "member_id")


def find_billing_rings(claims: DataFrame, max_gap_days: int = 6) -> DataFrame:
    """Return each linked provider with its ring ID, ring size and number of direct links.

    Two providers *share* a member if both billed that member for the same procedure at most `max_gap_days` apart,
    on cleaned claims that were not denied. Providers that share at least two members are linked, and rings are the
    connected components of those links.
    """
    with ScratchSpace(claims.sparkSession) as scratch:
        links = scratch.stage(find_provider_links(claims, max_gap_days, scratch))
        rings = connected_components(links, scratch).selectExpr(
            "node AS provider_id", "root AS ring_id"
        )
        ring_sizes = rings.groupBy("ring_id").agg(count("*").alias("ring_size"))
        endpoints = links.selectExpr("explode(array(low, high)) AS provider_id")
        degrees = endpoints.groupBy("provider_id").agg(
            count("*").alias("linked_providers")
        )
        return stage(
            null_safe_join(
                null_safe_join(rings, ring_sizes, ["ring_id"]), degrees, ["provider_id"]
            )
        )


def find_provider_links(
    claims: DataFrame,
    max_gap_days: int,
    scratch: ScratchSpace,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the exact set of provider pairs (`low`, `high`) that share at least two members.

    A self-join on member would grow quadratically on placeholder IDs that every provider bills. To avoid this skew,
    visits in dense (member, procedure, period) cells are not joined to each other, and links are found in three ways:

    1. Candidate pairs generated from the remaining visits are linked if they already share two members.
    2. Candidate pairs with one shared member are checked for a second one in the dense cells.
    3. For providers that co-occur only in dense cells, *pairs* of each provider's visits are joined, so every match
       implies two shared members.
    """
    visits = scratch.stage(
        _flag_dense_cells(
            scratch.stage(_aggregate_visits(claims, max_gap_days)), dense_threshold
        )
    )
    dense_visits = visits.filter("in_crowd").drop("in_crowd")
    partner_visits = _as_partner_visits(visits.filter("NOT in_crowd").drop("in_crowd"))
    candidates = scratch.stage(
        null_safe_join(visits, partner_visits, _CELL_KEY)
        .filter(
            _within_max_gap(max_gap_days) & (col("provider_id") != col("partner_id"))
        )
        .groupBy(
            expr("least(provider_id, partner_id) AS low"),
            expr("greatest(provider_id, partner_id) AS high"),
        )
        .agg(
            F.min("member_id").alias("shared"),
            expr("min(member_id) <> max(member_id) AS is_linked"),
        )
    )
    return union_all(
        [
            candidates.filter("is_linked").select("low", "high"),
            _confirm_pairs_in_dense_cells(
                candidates.filter("NOT is_linked"), dense_visits, max_gap_days
            ),
            _find_pairs_in_two_dense_cells(dense_visits, max_gap_days),
        ]
    ).distinct()


def _aggregate_visits(claims: DataFrame, max_gap_days: int) -> DataFrame:
    """Aggregate to one row per provider, service and period. Days in a period are at most `max_gap_days` apart."""
    epoch_day = unix_date("service_date")
    return (
        claims.filter(~is_denied())
        .dropna(subset=["service_date", "procedure_code"])
        .groupBy(
            "provider_id",
            *_SERVICE_KEY,
            floor(epoch_day / (max_gap_days + 1)).alias("period"),
        )
        .agg(F.min(epoch_day).alias("first_day"), F.max(epoch_day).alias("last_day"))
    )


def _flag_dense_cells(visits: DataFrame, dense_threshold: int) -> DataFrame:
    """Add an `in_crowd` flag that marks visits in cells with more than `dense_threshold` providers.

    A visit is flagged only if its cell size also exceeds its provider's number of dense-cell visits for other members.
    """
    dense_cells = (
        visits.groupBy(*_CELL_KEY)
        .agg(count("*").alias("size"))
        .filter(col("size") > dense_threshold)
    )
    with_sizes = null_safe_join(visits, dense_cells, _CELL_KEY, "left")
    member_counts = (
        with_sizes.dropna(subset=["size"])
        .groupBy(*_PROVIDER_MEMBER_KEY)
        .agg(count("*").alias("own"))
    )
    provider_counts = member_counts.groupBy("provider_id").agg(
        F.sum("own").alias("total")
    )
    with_counts = null_safe_join(
        with_sizes,
        null_safe_join(member_counts, provider_counts, ["provider_id"]),
        _PROVIDER_MEMBER_KEY,
        "left",
    )
    return with_counts.selectExpr(
        *visits.columns, "coalesce(size > total - own, false) AS in_crowd"
    )


def _as_partner_visits(visits: DataFrame, prefixes: Sequence[str] = ("",)) -> DataFrame:
    """Rename columns for the partner side of a self-join and replicate each visit into the adjacent periods."""
    visits = visits.withColumnRenamed("provider_id", "partner_id")
    for prefix in prefixes:
        period = col(f"{prefix}period")
        visits = visits.withColumnsRenamed(
            {
                f"{prefix}{name}": f"partner_{prefix}{name}"
                for name in _DAY_RANGE_COLUMNS
            }
        )
        visits = visits.withColumn(
            f"{prefix}period", explode(sequence(period - 1, period + 1))
        )
    return visits


def _within_max_gap(max_gap_days: int, prefix: str = "") -> Column:
    first_day, last_day = (f"{prefix}{name}" for name in _DAY_RANGE_COLUMNS)
    return (
        expr(
            f"greatest({first_day} - partner_{last_day}, partner_{first_day} - {last_day})"
        )
        <= max_gap_days
    )


def _confirm_pairs_in_dense_cells(
    pairs: DataFrame, dense_visits: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the pairs that share a member other than `shared` in a dense cell.

    The provider with fewer dense-cell visits is used to probe the other's visits.
    """
    endpoints = pairs.withColumn("provider_id", explode(array("low", "high")))
    probe_providers = (
        null_safe_join(
            endpoints, dense_visits.groupBy("provider_id").count(), ["provider_id"]
        )
        .groupBy("low", "high", "shared")
        .agg(
            F.min(struct("count", "provider_id"))["provider_id"].alias("provider_id"),
            count("*").alias("sides"),
        )
        .filter("sides = 2")
    )
    probes = _as_partner_visits(
        null_safe_join(probe_providers, dense_visits, ["provider_id"]).filter(
            "member_id <> shared"
        )
    )
    probes = probes.withColumn("provider_id", expr("IF(partner_id = low, high, low)"))
    return (
        null_safe_join(probes, dense_visits, ["provider_id", *_CELL_KEY])
        .filter(_within_max_gap(max_gap_days))
        .select("low", "high")
    )


def _find_pairs_in_two_dense_cells(
    dense_visits: DataFrame, max_gap_days: int
) -> DataFrame:
    second_visits = dense_visits.withColumnsRenamed(
        {name: f"second_{name}" for name in (*_CELL_KEY, *_DAY_RANGE_COLUMNS)}
    )
    visit_pairs = null_safe_join(dense_visits, second_visits, ["provider_id"]).filter(
        "member_id < second_member_id"
    )
    return (
        null_safe_join(
            visit_pairs,
            _as_partner_visits(visit_pairs, ["", "second_"]),
            [*_CELL_KEY, *(f"second_{name}" for name in _CELL_KEY)],
        )
        .filter(
            _within_max_gap(max_gap_days) & _within_max_gap(max_gap_days, "second_")
        )
        .filter("provider_id < partner_id")
        .selectExpr("provider_id AS low", "partner_id AS high")
    )
