"""SparkSession setup and helpers for running Spark actions concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from operator import call
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.sources.files import iter_input_file_sizes

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on AQE to choose broadcasts from runtime sizes and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has row-group statistics, so timestamp filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates several hundred classes, and every delivery needs the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Roughly 250,000 claims in Parquet.
TASK_INPUT_BYTES = 4 * 2**20
SMALL_TASK_COUNT = 8

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_lock = Lock()


def build_session(overrides: Mapping[str, Any] | None = None) -> SparkSession:
    """Start a session with the recommended settings. The master comes from `overrides` or spark-submit."""
    settings = {"spark.app.name": "claimloom", **SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.config(map=settings).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: Any) -> Iterator[None]:
    """Set a Spark config until the last thread exits this context, unless the session already sets it explicitly."""
    with _default_lock:
        if (
            is_default := (spark, key) in _default_ref_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_default:
            with _default_lock:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to a few independent items concurrently, so that small Spark jobs share the cluster.

    All calls finish before the first failure is raised. Results preserve the order of `items`.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps with `map_concurrently`, and return their results in order."""
    return map_concurrently(spark, call, steps)


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether scanning the DataFrame produces at least one task per core."""
    return df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key based on input file size, before a step that holds most rows in memory.

    Spark sizes partitions by compressed bytes, so each can hold millions of narrow rows. Small inputs are unchanged.
    """
    num_partitions = sum(iter_input_file_sizes(df)) // TASK_INPUT_BYTES
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > SMALL_TASK_COUNT
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as a report or a list of months."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)
