"""Build a store and incrementally refresh its tables from deliveries of late and corrected records."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.operators.aggregates import claim_quality_metrics
from claimloom.operators.integrity import (
    hold_balance,
    hold_states,
    monthly_control_totals,
    table_totals,
)
from claimloom.operators.joins import union_all
from claimloom.operators.lineage import union_lineage
from claimloom.operators.merge import DeliveryBatch
from claimloom.operators.ordering import top_n_with_row_number
from claimloom.operators.runs import run_summary, get_stage_outcomes
from claimloom.plans.bronze import refresh_bronze
from claimloom.plans.gate import QualityGateError
from claimloom.plans.gold import refresh_gold
from claimloom.plans.history import FeedHistory
from claimloom.plans.refresh import ALL_LAYERS, LOAD_AUDIT, run_daily_tasks, run_layers
from claimloom.plans.silver import refresh_silver
from claimloom.plans.upsert import split_deliveries, upsert_delivery
from claimloom.queries.shared import (
    iter_deliveries,
    load_initial_member_claims,
    load_latest_member_claims,
    new_store,
    new_output_folder,
)
from claimloom.schemas import FEED_SCHEMAS, get_feed_schema
from claimloom.session import create_small_df
from claimloom.settings import QualityGateMode
from claimloom.sources.feeds import FeedSource
from claimloom.sources.inputs import Inputs
from claimloom.sources.scratch import ScratchSpace, stage
from claimloom.sources.store import Store
from claimloom.sources.tables import Month, MonthlyTable, ReadOnlyTableError, Table

BACKFILL_MONTHS = (date(1970, 1, 1), date(2024, 3, 1), date(2026, 5, 1))
REHEARSED_WRITE_MODES = ("error", "append", "error", "ignore", "overwrite")


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers with their quality gates and return row and check counts per table."""
    inputs = Inputs(spark, data_dir)
    store = new_store(
        spark,
        {
            feed: FeedSource(inputs.path(feed), "parquet", landed=True)
            for feed in FEED_SCHEMAS
        },
    )
    return create_small_df(
        spark, map(asdict, run_layers(spark, store.settings)), LOAD_AUDIT
    )


def bronze_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into bronze by business key and return the lineage of every stored row."""
    store = _create_bronze_store(spark, data_dir)
    for delivery in iter_deliveries(spark, data_dir):
        refresh_bronze(store, delivery)
    return union_lineage(store.read("bronze"))


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver after each delivery, recomputing only affected claims, and return the member claims."""
    store = _create_bronze_store(spark, data_dir)
    refresh_silver(store)
    _apply_deliveries_through_silver(store, data_dir)
    return store.member_claims.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate pending months over several silver refreshes, refresh gold once, and return the cost table."""
    store = _create_loaded_store(spark, data_dir)
    _apply_deliveries_through_silver(store, data_dir)
    refresh_gold(store)
    return store.table("gold", "monthly_cost_by_plan_state").read()


def scheduled_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three daily tasks on the initial load and then on each delivery; return the specialty table."""
    store = new_store(spark)
    for landed_feeds in (
        Inputs(spark, data_dir).feeds(),
        *iter_deliveries(spark, data_dir),
    ):
        run_daily_tasks(spark, store.settings, landed_feeds)
    return store.table("gold", "provider_specialty_summary").read()


def refresh_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a refresh at two critical points, resume it, and return control totals.

    Bronze merges all deliveries in one run, which is equivalent to merging them sequentially. Failures are then
    injected by making the next table to be written read-only: once between member claims and their metrics, and
    once between the two gold tables. Each restart relies only on the state persisted in the store.
    """
    store = _create_loaded_store(spark, data_dir)
    settings = replace(store.settings, gate=QualityGateMode.OFF)
    run_layers(spark, settings, "bronze", Inputs(spark, data_dir).updates())
    for layer, read_only_table in (
        ("silver", "claim_quality_metrics"),
        ("gold", "provider_specialty_summary"),
    ):
        with suppress(ReadOnlyTableError):
            run_layers(spark, replace(settings, read_only=[read_only_table]), layer)
        run_layers(spark, settings, layer)
    metrics = store.table("silver", "claim_quality_metrics").read()
    return monthly_control_totals(
        {"claim_quality_metrics": metrics, **store.read("gold")}
    )


def hold_and_release_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withhold failing claims from gold until corrected; return published, held and released totals per load."""
    inputs = Inputs(spark, data_dir)
    store = new_store(spark, hold_back=True)
    balances = []
    previous_states = None
    with ScratchSpace(spark) as scratch:
        for load_no, landed_feeds in enumerate(
            (inputs.feeds(), *split_deliveries(inputs.updates(), most=None))
        ):
            refresh_bronze(store, landed_feeds)
            refresh_silver(store)
            refresh_gold(store)
            held_claims, costs = (
                store.held_claims.read(),
                store.table("gold", "monthly_cost_by_plan_state").read(),
            )
            states = scratch.stage(hold_states(store.member_claims.read(), held_claims))
            balance = hold_balance(
                costs,
                held_claims,
                states if previous_states is None else previous_states,
                states,
            )
            balances.append(stage(balance.select(lit(load_no).alias("load_no"), "*")))
            previous_states = states
    return union_all(balances)


def load_with_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one store with each write mode in turn and return its bronze and silver table totals after each run."""
    inputs = Inputs(spark, data_dir)
    store = new_store(spark, incremental=False, gate=QualityGateMode.OFF)
    run_totals = []
    for run_no, mode in enumerate(REHEARSED_WRITE_MODES, start=1):
        landed_feeds = inputs.feeds() if run_no == 1 else inputs.updates()
        with suppress(FileExistsError):
            run_layers(
                spark,
                replace(store.settings, write_mode=mode),
                ["bronze", "silver"],
                landed_feeds,
            )
        status = run_summary(store.latest_run.read()).select("status").scalar()
        run_columns = [
            lit(run_no).alias("run_no"),
            lit(mode).alias("write_mode"),
            status.alias("status"),
        ]
        run_totals.append(
            stage(
                table_totals(store.read("bronze") | store.read("silver")).select(
                    *run_columns, "*"
                )
            )
        )
    return union_all(run_totals)


def record_run_outcomes(
    spark: SparkSession, data_dir: str, pipeline_name: str = "claims_refresh"
) -> DataFrame:
    """Rebuild one store under each quality gate mode and return every stage's outcome from the run history."""
    store = new_store(spark, incremental=False, pipeline_name=pipeline_name)
    for layer, gate_mode in (
        (ALL_LAYERS, QualityGateMode.REPORT),
        ("gold", QualityGateMode.OFF),
        (ALL_LAYERS, QualityGateMode.STRICT),
    ):
        with suppress(QualityGateError):
            run_layers(
                spark,
                replace(store.settings, gate=gate_mode),
                layer,
                Inputs(spark, data_dir).feeds(),
            )
    runs = store.run_history.read()
    run_numbers = top_n_with_row_number(runs, ["started_at"], 3, "run_no").select(
        "run_no", "run_id"
    )
    return run_numbers.join(get_stage_outcomes(runs), "run_id").select(
        *(
            "run_no",
            "pipeline_name",
            "stage",
            "fields.gate_mode",
            "stage_status",
            "error_count",
            "records_out",
        ),
        *("run_status", "total_errors", "total_records_processed"),
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into an enrollment table keyed by member and plan; incoming rows always overwrite matches."""
    inputs = Inputs(spark, data_dir)
    folder = new_output_folder(spark, "enrolments")
    members = inputs.read("members")
    enrollment_table = MonthlyTable.by_arrival(
        spark, f"{folder}/rows", members.schema, "received_at"
    )
    rejected_table = Table(spark, f"{folder}/rejected", members.schema)
    enrollment_table.append(members)
    for delivery in split_deliveries({"members": inputs.read("member_updates")}):
        batch = DeliveryBatch(
            delivery["members"],
            ["member_id", "plan_id"],
            get_feed_schema("members").names,
        )
        upsert_delivery(enrollment_table, batch, rejected_table)
    return enrollment_table.read()


def replace_month_partitions(
    spark: SparkSession, data_dir: str, months: tuple[Month, ...] = BACKFILL_MONTHS
) -> DataFrame:
    """Backfill the given month partitions of the metrics table from the latest data, leaving the others unchanged."""
    metrics_table = new_store(spark).table("silver", "claim_quality_metrics")
    metrics_table.overwrite(
        claim_quality_metrics(load_initial_member_claims(spark, data_dir))
    )
    metrics_table.replace_months(
        claim_quality_metrics(load_latest_member_claims(spark, data_dir)), months
    )
    return metrics_table.read()


def member_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 member history, updating it with each delivery."""
    inputs = Inputs(spark, data_dir)
    history = FeedHistory(spark, new_output_folder(spark, "member-history"), "members")
    history.add(inputs.read("members"))
    for delivery in split_deliveries({"members": inputs.read("member_updates")}):
        history.add(delivery["members"])
    return history.versions.read()


def _create_bronze_store(spark: SparkSession, data_dir: str) -> Store:
    store = new_store(spark)
    refresh_bronze(store, Inputs(spark, data_dir).feeds())
    return store


def _create_loaded_store(spark: SparkSession, data_dir: str) -> Store:
    store = _create_bronze_store(spark, data_dir)
    refresh_silver(store)
    refresh_gold(store)
    return store


def _apply_deliveries_through_silver(store: Store, data_dir: str) -> None:
    for delivery in iter_deliveries(store.spark, data_dir):
        refresh_bronze(store, delivery)
        refresh_silver(store)
