"""Queries over the run history, which has one record per run with an array of stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from claimloom.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    seconds_between,
    utc_date,
)
from claimloom.operators.joins import null_safe_join
from claimloom.operators.ordering import top_n_with_row_number


def run_summary(runs: DataFrame) -> DataFrame:
    """Return the output row count, error count, total stage duration and status of each run."""
    return runs.select(
        "run_id",
        "layer",
        "started_at",
        _sum_over_stages(lambda stage: stage.isNotNull().cast("int")).alias(
            "stage_count"
        ),
        _records_processed().alias("records_processed"),
        _error_count().alias("error_count"),
        _sum_over_stages(lambda stage: stage["duration_seconds"], "double").alias(
            "stage_seconds"
        ),
        _run_status().alias("status"),
    )


def recent_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` runs, newest first."""
    return top_n_with_row_number(
        runs, [desc("started_at"), "run_id"], limit, "recency"
    ).select(
        "recency",
        "run_id",
        "layer",
        "started_at",
        seconds_between("started_at", "finished_at").alias("duration_seconds"),
        _records_processed().alias("records_processed"),
        _error_count().alias("error_count"),
        _run_status().alias("status"),
    )


def stage_throughput(runs: DataFrame) -> DataFrame:
    """Return each stage's input, output and dropped row counts, and its output relative to the run's maximum."""
    max_records_out = greatest(array_max("stages.records_out"), lit(1))
    records_in = zeroifnull("entry.records_in")
    records_out = zeroifnull("entry.records_out")
    return (
        runs.select("run_id", max_records_out.alias("largest"), "stages")
        .select("run_id", "largest", posexplode("stages").alias("position", "entry"))
        .filter("entry IS NOT NULL")
        .select(
            "run_id",
            (col("position") + 1).alias("stage_no"),
            "entry.stage",
            "entry.duration_seconds",
            records_in.alias("records_in"),
            records_out.alias("records_out"),
            greatest(records_in - records_out, lit(0)).alias("records_dropped"),
            (records_out / col("largest")).alias("relative_output"),
        )
    )


def daily_stage_trend(runs: DataFrame) -> DataFrame:
    """Aggregate attempts, failures and throughput by stage and run start date (UTC).

    Throughput covers successful attempts only, since failed attempts take time without producing rows.
    """
    succeeded = col("status") == "success"
    records_out = zeroifnull(F.sum(when(succeeded, col("records_out"))))
    duration_seconds = F.sum(when(succeeded, col("duration_seconds")))
    return (
        runs.select(
            utc_date("started_at").alias("run_date"), inline(array_compact("stages"))
        )
        .groupBy("run_date", "stage")
        .agg(
            count("*").alias("attempts"),
            count_if(col("status") == "failed").alias("failures"),
            records_out.alias("records_out"),
            try_divide(records_out, duration_seconds).alias("records_per_second"),
        )
    )


def get_stage_outcomes(runs: DataFrame) -> DataFrame:
    """Return one row per started stage with its free-form `fields`, its status, and its run's status and totals."""
    run_totals = runs.select(
        "run_id",
        "pipeline_name",
        _run_status().alias("run_status"),
        _error_count().alias("total_errors"),
        _records_processed().alias("total_records_processed"),
        "stages",
    )
    stages = run_totals.select("*", inline(array_compact("stages"))).drop("stages")
    with_error_counts = stages.withColumn(
        "error_count", zeroifnull(array_size("errors")).cast("long")
    )
    return with_error_counts.withColumnRenamed("status", "stage_status")


def compute_gold_delays(
    runs: DataFrame, max_delay_seconds: float = SECONDS_PER_DAY
) -> DataFrame:
    """Compute the delay from the end of each successful silver stage until a gold stage started after it succeeds.

    If there is no such gold stage yet, the delay is measured to the end of the latest run. The earliest end time of
    all later gold stages is a running minimum, computed within each day and then across days, so that no single task
    sorts the whole history.
    """
    end_micros = unix_micros("started_at") + F.round(
        col("duration_seconds") * MICROS_PER_SECOND
    ).cast("long")
    events = (
        runs.select("run_id", posexplode("stages").alias("position", "entry"))
        .selectExpr("run_id", "position + 1 AS stage_no", "entry.*")
        .withColumn("end", timestamp_micros(end_micros))
        .filter(
            "status = 'success' AND stage IN ('silver', 'gold') AND end IS NOT NULL"
        )
        .withColumn("gold_end", expr("IF(stage = 'gold', end, NULL)"))
        .withColumn("instant", expr("IF(stage = 'gold', started_at, end)"))
        .withColumn("day", utc_date("instant"))
    )
    later_days_window = Window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_gold_ends = events.groupBy("day").agg(F.min("gold_end").alias("gold_end"))
    daily_gold_ends = daily_gold_ends.select(
        "day", F.min("gold_end").over(later_days_window).alias("later_gold_end")
    )
    same_day_gold_end = F.min("gold_end").over(
        Window.partitionBy("day").orderBy(desc("instant"))
    )
    delay_seconds = seconds_between(
        "end", coalesce("gold_finished_at", runs.agg(F.max("finished_at")).scalar())
    )
    return (
        null_safe_join(events, daily_gold_ends, ["day"])
        .withColumn("gold_finished_at", least(same_day_gold_end, "later_gold_end"))
        .filter("stage = 'silver'")
        .withColumn("delay_seconds", greatest(delay_seconds, lit(0.0)))
        .selectExpr(
            "run_id",
            "stage_no",
            "end AS silver_finished_at",
            "gold_finished_at",
            "delay_seconds",
        )
        .withColumn("is_late", col("delay_seconds") > max_delay_seconds)
    )


def _sum_over_stages(
    get_metric: Callable[[Column], Column], data_type: str = "long"
) -> Column:
    return aggregate(
        "stages",
        lit(0).cast(data_type),
        lambda acc, stage: acc + zeroifnull(get_metric(stage)),
    )


def _records_processed() -> Column:
    return _sum_over_stages(lambda stage: stage["records_out"])


def _error_count() -> Column:
    return _sum_over_stages(lambda stage: array_size(stage["errors"]))


def _run_status() -> Column:
    has_failed_stage = array_contains("stages.status", "failed")
    return (
        when(has_failed_stage, "failed")
        .when(_error_count() > 0, "partial_failure")
        .otherwise("success")
    )
