"""Test that each streaming job produces the same table regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
import shutil

import pytest

from claimloom.operators.lineage import with_lineage
from claimloom.queries import streams_sql
from claimloom.queries.shared import load_initial_bronze, load_initial_member_claims
from claimloom.settings import Settings
from claimloom.sources.feeds import FeedSource, parse_feed_lines, stream_feed
from claimloom.sources.inputs import Inputs
from claimloom.sources.store import Store
from claimloom.sources.tables import MonthlyTable, Table
from claimloom.streaming import alerts, layers, monitor
from claimloom.streaming.sinks import run_available_now
from tests.comparing import assert_matches_sql, to_sorted_tuples, values
from tests.odd_tables import generate_edge_case_tables
from tests.rows import claim, get_file_mtimes, create_df, write_rows


def dimensions(store, folder):
    bronze = load_initial_bronze(store.spark, folder)
    return bronze["members"], bronze["providers"]


def create_test_table(store, table_cls, schema):
    return table_cls(store.spark, f"{store.settings.root}/rows", schema)


def bronze_ingest(store, stream, folder):
    return layers.ingest_bronze(
        store, "claims", parse_feed_lines(stream, "claims")
    ), store.table("bronze", "claims")


def member_claims(store, stream, folder):
    return (
        layers.enrich_claims(store, stream, *dimensions(store, folder)),
        store.member_claims,
    )


def monthly_cost(store, stream, folder):
    table = store.table("gold", "monthly_cost_by_plan_state")
    return layers.track_monthly_cost(store, stream, *dimensions(store, folder)), table


def claim_upsert(store, stream, folder):
    table = MonthlyTable.by_arrival(
        store.spark, f"{store.settings.root}/rows", stream.schema, "received_at"
    )
    return (
        layers.upsert_latest_records(
            stream, "claim_id", table, store.checkpoint("rows")
        ),
        table,
    )


def repeat_claims(store, stream, folder):
    table = create_test_table(store, MonthlyTable, alerts.REPEAT_ALERTS)
    return alerts.monitor_repeat_claims(stream, table, store.checkpoint("rows")), table


def provider_bursts(store, stream, folder):
    table = create_test_table(store, MonthlyTable, alerts.BURST_ALERTS)
    return (
        alerts.monitor_provider_bursts(stream, table, store.checkpoint("rows")),
        table,
    )


def amount_outliers(store, stream, folder):
    table, (_, providers_df) = create_test_table(
        store, Table, alerts.AMOUNT_ALERTS
    ), dimensions(store, folder)
    baselines = alerts.SCREENING_RULE.baselines(
        load_initial_member_claims(store.spark, folder)
    )
    return (
        alerts.monitor_amount_outliers(
            stream, providers_df, baselines, table, store.checkpoint("rows")
        ),
        table,
    )


def quality_monitor(store, stream, folder):
    table = create_test_table(store, Table, monitor.DAILY_QUALITY_COUNTS)
    return monitor.monitor_quality(stream, table, store.checkpoint("rows")), table


@pytest.mark.parametrize(
    ("job", "sources", "sql"),
    [
        (bronze_ingest, ["claim_file_lines"], streams_sql.STREAM_BRONZE_INGEST),
        (member_claims, ["claims"], streams_sql.STREAM_MEMBER_CLAIMS),
        (monthly_cost, ["claims"], streams_sql.STREAM_MONTHLY_COST),
        (claim_upsert, ["claims", "claim_updates"], streams_sql.STREAM_CLAIM_UPSERT),
        (repeat_claims, ["claims"], streams_sql.STREAM_REPEAT_CLAIMS),
        (provider_bursts, ["claims"], streams_sql.STREAM_PROVIDER_BURSTS),
        (amount_outliers, ["claim_updates"], streams_sql.STREAM_AMOUNT_OUTLIERS),
        (quality_monitor, ["claims"], streams_sql.STREAM_QUALITY_MONITOR),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_sql_after_out_of_order_input_and_crash_before_commit(
    spark, odd, tmp_path, job, sources, sql
):
    rows = [row for source in sources for row in generate_edge_case_tables()[source]]
    random.Random(8).shuffle(rows)
    reader = Inputs(spark, str(tmp_path / "landing"))

    def write_input_and_run(batch_ids, state_dir):
        for batch_id in batch_ids:
            write_rows(
                f"{reader.path(sources[0])}/{batch_id}.parquet",
                sources[0],
                rows[batch_id::3],
            )
        store = Store(
            spark, Settings(str(tmp_path / "store"), paths={"system": str(state_dir)})
        )
        writer, table = job(
            store, reader.stream(sources[0], max_bytes_per_batch=1), odd.folder
        )
        run_available_now(writer)
        return table.read()

    def ignore_last_commit(folder, _):
        return ["1", ".1.crc"] if folder.endswith("commits") else []

    write_input_and_run([0, 1], tmp_path / "state")
    # Resume from a checkpoint that simulates a crash between writing the second micro-batch and committing it.
    assert list(tmp_path.glob("state/streams/*/commits/1"))
    shutil.copytree(tmp_path / "state", tmp_path / "crashed", ignore=ignore_last_commit)
    result_df = write_input_and_run([2], tmp_path / "crashed")
    assert result_df.count() > 0
    assert_matches_sql(result_df.select(odd.duck.sql(sql).columns), odd.duck, sql)


def test_late_arriving_claim_triggers_repeat_alert_in_next_month(
    spark, store, tmp_path
):
    reader = Inputs(spark, str(tmp_path / "landing"))

    def write_input_and_run(file_stem, *dates):
        write_rows(
            f"{reader.path('claims')}/{file_stem}.parquet",
            "claims",
            [claim(service_date=d) for d in dates],
        )
        writer, table = repeat_claims(store, reader.stream("claims"), None)
        run_available_now(writer)
        return to_sorted_tuples(
            table.read().selectExpr("string(service_date)", "claims_in_7d_window")
        )

    assert write_input_and_run("first", "2024-06-01", "2024-06-01", "2025-01-02") == [
        ("2024-06-01", 2)
    ]
    june_mtimes = get_file_mtimes(tmp_path / "store/rows/claim_month=2024-06-01")
    assert write_input_and_run("late", "2024-12-27") == [
        ("2024-06-01", 2),
        ("2025-01-02", 2),
    ]
    assert write_input_and_run("undated", None) == [
        ("2024-06-01", 2),
        ("2025-01-02", 2),
    ]
    assert (
        get_file_mtimes(tmp_path / "store/rows/claim_month=2024-06-01")
        == june_mtimes
        != {}
    )


def test_csv_files_are_ingested_exactly_once_and_sink_rejects_batch_writes(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    table = store.table("bronze", "claims")
    landing_dir.mkdir()
    for name in ("first", "second"):
        (landing_dir / f"{name}.csv").write_text(
            f"header\n{name},M1,P1\n{name},M1,P1\n"
        )
        run_available_now(
            layers.ingest_bronze(
                store,
                "claims",
                stream_feed(spark, "claims", FeedSource(str(landing_dir))),
            )
        )
    assert values(table.read(), "claim_id") == ["first", "first", "second", "second"]
    with pytest.raises(ValueError, match="belongs to a stream"):
        table.append(with_lineage(create_df(spark, "claims", [claim()]), "claims"))


@pytest.mark.parametrize(
    ("job", "column"),
    [(monthly_cost, "total_claims"), (repeat_claims, "claims_on_day")],
)
def test_subtotal_file_count_is_bounded_and_replay_is_idempotent(
    spark, odd, tmp_path, monkeypatch, job, column
):
    monkeypatch.setattr("claimloom.streaming.sinks.LEDGER_SLOTS", 2)
    reader = Inputs(spark, str(tmp_path / "landing"))

    def write_input_and_run(batch_ids, state_dir):
        for batch_id in batch_ids:
            write_rows(
                f"{reader.path('claims')}/{batch_id}.parquet",
                "claims",
                [claim(member_id="x", provider_id="y")],
            )
        store = Store(
            spark,
            Settings(
                str(tmp_path / "store"), paths={"system": str(tmp_path / state_dir)}
            ),
        )
        writer, table = job(
            store, reader.stream("claims", max_bytes_per_batch=1), odd.folder
        )
        run_available_now(writer)
        return values(table.read(), column), len(
            list(tmp_path.glob(f"{state_dir}/streams/*/subtotals/**/*.parquet"))
        )

    claim_counts, file_count = write_input_and_run([0, 1, 2], "state")
    assert claim_counts == [3]
    ignore_last_commit = shutil.ignore_patterns("2", ".2.crc")
    shutil.copytree(
        tmp_path / "state",
        tmp_path / "crashed",
        ignore=lambda folder, names: (
            ignore_last_commit(folder, names) if folder.endswith("commits") else []
        ),
    )
    assert write_input_and_run([3, 4], "crashed") == ([5], file_count)
