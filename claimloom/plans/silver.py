"""Silver job: keep member claims and their metrics consistent with a full rebuild from bronze.

The job records pending work before modifying any table and clears that record last. Every step is idempotent,
so the next run recovers from a failure at any point.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, when

from claimloom.operators.aggregates import claim_quality_metrics
from claimloom.operators.changes import with_claim_partition, with_change_flag
from claimloom.operators.enrich import is_valid_claim, member_claims
from claimloom.operators.joins import (
    get_frequent_keys,
    likely_having_keys,
    null_safe_join,
    prefilter_for_join,
    surely_lacking_keys,
)
from claimloom.plans.aggregate import refresh_aggregate
from claimloom.plans.modes import (
    NON_OVERWRITE_MODES,
    raise_if_tables_exist,
    write_with_mode,
)
from claimloom.plans.output import TableOutput
from claimloom.plans.upsert import BROADCAST_LIMIT_BYTES, replace_keys, total_bytes
from claimloom.schemas import FEED_ID_COLUMNS, FEED_SCHEMAS
from claimloom.session import run_concurrently, map_concurrently, create_small_df
from claimloom.settings import QualityGateMode, WriteMode
from claimloom.sources.files import (
    iter_input_file_sizes,
    input_size_at_most,
    input_size_exceeds,
)
from claimloom.sources.notes import MonthQueue
from claimloom.sources.scratch import ScratchSpace
from claimloom.sources.store import Store
from claimloom.sources.tables import (
    Month,
    MonthlyTable,
    collect_months,
    in_months,
    is_bulk,
    to_month_set,
    not_in_months,
)

# Key for replacing member claims. These columns identify a row's partition and all the source rows it depends on.
_ROW_KEY = ("claim_id", "member_id", "provider_id", "claim_month")


def refresh_silver(store: Store) -> dict[str, TableOutput]:
    """Refresh the silver layer: in full on the initial load, otherwise incrementally from bronze changes."""
    missing = [
        name for name, table in store.tables("bronze").items() if not table.exists()
    ]
    if missing:
        raise FileNotFoundError(
            f"Silver needs the bronze tables {missing}; run the bronze layer first"
        )
    raise_if_tables_exist(store.tables("silver").values(), store.settings.write_mode)
    if store.settings.write_mode in NON_OVERWRITE_MODES:
        return _append_to_tables(store)
    change_logs = [store.changes(feed) for feed in FEED_SCHEMAS]
    with ExitStack() as stack:
        for queue in (store.rebuild_request, *change_logs):
            stack.enter_context(queue.working_off())
        is_incremental = (
            store.settings.incremental
            and store.member_claims.exists()
            and store.rebuild_request.is_empty()
        )
        is_incremental &= store.unfinished_rebuild.is_empty()
        if is_incremental and all(
            queue.is_empty() for queue in (store.unfinished_months, *change_logs)
        ):
            return _refresh_metrics(store, set())

        for queue in _get_downstream_month_sets(store):
            stack.enter_context(queue.changing())
        outputs = (
            _incremental_refresh(store) if is_incremental else _full_refresh(store)
        )
        store.unfinished_months.clear()
        store.unfinished_rebuild.clear()
        return outputs


def request_rebuild(store: Store) -> None:
    """Force a full rebuild on the next silver run. Required after the cleaning rules change."""
    store.rebuild_request.append(_create_rebuild_request(store))


def _create_rebuild_request(store: Store) -> DataFrame:
    return create_small_df(
        store.spark, [{"requested": True}], store.rebuild_request.schema
    )


def _full_refresh(store: Store) -> dict[str, TableOutput]:
    store.unfinished_rebuild.append(_create_rebuild_request(store))
    previous_months = store.member_claims.months() | store.unfinished_months.read()
    _record_months(
        store,
        [store.unfinished_months, *_get_downstream_month_sets(store)],
        previous_months,
    )
    months = _enrich_all(store, store.member_claims)
    _record_months(store, _get_downstream_month_sets(store), months - previous_months)
    return _refresh_metrics(store, None)


def _append_to_tables(store: Store) -> dict[str, TableOutput]:
    """Compute both silver tables from all bronze data and write them without overwriting existing rows."""
    bronze = store.read("bronze")
    tables = store.tables("silver")
    mode = store.settings.write_mode
    if mode == WriteMode.APPEND or not all(table.exists() for table in tables.values()):
        with ScratchSpace(store.spark) as scratch:
            staged = MonthlyTable(
                store.spark, scratch.folder, store.member_claims.schema
            )
            _record_months(
                store, _get_downstream_month_sets(store), _enrich_all(store, staged)
            )
            run_concurrently(
                store.spark,
                lambda: write_with_mode(
                    tables["member_claims"], staged.read(), mode, clustered=True
                ),
                lambda: write_with_mode(
                    tables["claim_quality_metrics"],
                    claim_quality_metrics(staged.read()),
                    mode,
                ),
            )
    claims, metrics = store.read("silver").values()
    return {
        "member_claims": TableOutput(claims, bronze["claims"]),
        "claim_quality_metrics": TableOutput(metrics, claims),
    }


def _enrich_all(store: Store, target: MonthlyTable) -> set[Month]:
    """Overwrite `target` with member claims built from all bronze data and return the months written."""
    claims, members = (
        store.table("bronze", feed).read() for feed in ("claims", "members")
    )
    with ScratchSpace(store.spark) as scratch:
        return target.overwrite(
            _enrich_claims(store, claims, members, scratch), clustered=is_bulk(claims)
        )


def _enrich_claims(
    store: Store, claims: DataFrame, members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build member claims, shuffling as few of these wide rows as possible for the provider join.

    If the providers table is too large to broadcast, broadcast only the hot keys and shuffle the remaining claims.
    The same filter splits claims and providers, so each claim still joins to every row of its provider.
    """
    providers = store.table("bronze", "providers").read()
    join_keys = ["provider_id"]
    if not input_size_exceeds(providers, BROADCAST_LIMIT_BYTES):
        return member_claims(claims, members, _broadcast_if_small(providers))
    max_hot_keys = (
        providers.count()
        * BROADCAST_LIMIT_BYTES
        // sum(iter_input_file_sizes(providers))
    )
    hot_keys = scratch.stage(get_frequent_keys(claims, "provider_id", max_hot_keys))
    hot_providers = scratch.stage(
        likely_having_keys(providers, hot_keys, join_keys).drop("record_hash")
    )
    hot_claims = member_claims(
        likely_having_keys(claims, hot_keys, join_keys),
        members,
        _broadcast_if_small(hot_providers),
    )
    return hot_claims.union(
        member_claims(
            surely_lacking_keys(claims, hot_keys, join_keys), members, providers
        )
    )


def _broadcast_if_small(providers: DataFrame) -> DataFrame:
    """Broadcast the providers if small. Spark overestimates their size because record hashes dominate the files."""
    return (
        broadcast(providers)
        if input_size_at_most(providers, BROADCAST_LIMIT_BYTES)
        else providers
    )


def _incremental_refresh(store: Store) -> dict[str, TableOutput]:
    """Re-enrich impacted claims, reading only the bronze and silver claim partitions that contain them."""
    unfinished_months = store.unfinished_months.read()
    with ScratchSpace(store.spark) as scratch:
        impacted, impact_stats = scratch.stage_and_measure(
            _find_impacted_rows(store, unfinished_months),
            size=total_bytes(_ROW_KEY),
            arrival_months=collect_months("arrival_month"),
            claim_months=collect_months("claim_month", where=col("is_valid")),
        )
        keys = impacted.filter(not_in_months("claim_month", unfinished_months)).select(
            *_ROW_KEY
        )
        months = unfinished_months | to_month_set(impact_stats["claim_months"])
        bronze_claims = (
            store.table("bronze", "claims")
            .read(to_month_set(impact_stats["arrival_months"]))
            .drop("record_hash")
        )
        to_reprocess = null_safe_join(
            with_claim_partition(prefilter_for_join(bronze_claims, keys, ["claim_id"])),
            keys,
            _ROW_KEY,
            "left_semi",
        )
        if unfinished_months:
            to_reprocess = to_reprocess.union(
                with_claim_partition(bronze_claims).filter(
                    in_months("claim_month", unfinished_months)
                )
            )
        claims, cleaning_stats = scratch.stage_and_measure(
            to_reprocess.select(bronze_claims.columns),
            dropped=count_if(~is_valid_claim()),
        )
        _record_months(
            store, [store.unfinished_months, *_get_downstream_month_sets(store)], months
        )
        members = prefilter_for_join(
            store.table("bronze", "members").read(), claims, ["member_id"]
        )
        enriched = _enrich_claims(store, claims, members, scratch)
        replace_keys(
            store.member_claims,
            keys,
            enriched,
            months,
            impact_stats["size"],
            unfinished_months,
        )
    return _refresh_metrics(store, months, cleaning_stats["dropped"])


def _find_impacted_rows(
    store: Store, unfinished_months: Collection[Month]
) -> DataFrame:
    """Locate the claims to reprocess. Bronze logs changed claims; finding any others takes one column-pruned scan.

    The last run may have failed while swapping the files of `unfinished_months`, so their rows cannot be trusted.
    Those months are rebuilt in full, so their claims are returned with null IDs.
    """
    locations = store.changes("claims").rows()
    # With a composite merge key, the bronze change log may not cover every row of a changed claim ID.
    feeds_to_check = [
        feed
        for feed in FEED_SCHEMAS
        if feed != "claims" or len(store.settings.keys(feed)) > 1
    ]
    changes_by_feed = {
        feed: store.changes(feed).rows()
        for feed in feeds_to_check
        if not store.changes(feed).is_empty()
    }
    if changes_by_feed or unfinished_months:
        claims = with_change_flag(
            with_claim_partition(store.table("bronze", "claims").read_with_month()),
            changes_by_feed,
        )
        impacted = claims.filter(
            col("is_changed") | in_months("claim_month", unfinished_months)
        )
        locations = locations.union(impacted.select(locations.columns))
    id_columns = {
        name: when(not_in_months("claim_month", unfinished_months), col(name))
        for name in FEED_ID_COLUMNS.values()
    }
    return locations.withColumns(id_columns).distinct()


def _refresh_metrics(
    store: Store, months: set[Month] | None, dropped_count: int = 0
) -> dict[str, TableOutput]:
    """Recompute metrics for `months` (all if None) and return the rows to validate in both silver tables.

    Months that have not yet passed a strict quality gate are reprocessed along with them.
    """
    if months:
        months = months | store.unchecked_months.read()
    table = store.table("silver", "claim_quality_metrics")
    metrics = refresh_aggregate(
        store.member_claims, table, claim_quality_metrics, months
    )
    source = store.table("bronze", "claims").read() if metrics.months is None else None
    claims = TableOutput(metrics.source, source, metrics.months, dropped_count)
    return {"member_claims": claims, "claim_quality_metrics": metrics}


def _get_downstream_month_sets(store: Store) -> list[MonthQueue]:
    is_strict = store.settings.gate == QualityGateMode.STRICT
    return (
        [store.pending_months, store.unchecked_months]
        if is_strict
        else [store.pending_months]
    )


def _record_months(
    store: Store, queues: list[MonthQueue], months: Collection[Month]
) -> None:
    map_concurrently(store.spark, lambda queue: queue.add(months), queues)
