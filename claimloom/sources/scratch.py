"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results that are used more than once are written there and read back. Unlike a cache, the staged copy
survives executor loss and gives Spark accurate size statistics for deciding whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimloom.sources.files import get_file_system

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/claimloom-{label}-{uuid.uuid4().hex}"


def stage(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame and return the staged copy, which is deleted when the application exits."""
    path = new_scratch_path(frame.sparkSession, "staged")
    staged_df = _materialize_parquet(frame, path)
    fs, hadoop_path = get_file_system(frame.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return staged_df


class ScratchSpace:
    """A staging directory for a single job, deleted on exit from the `with` block."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = get_file_system(self._spark, self.folder)
        fs.delete(hadoop_path, True)

    def stage(self, frame: DataFrame) -> DataFrame:
        """Materialize the DataFrame and return the staged copy."""
        return _materialize_parquet(frame, f"{self.folder}/{uuid.uuid4().hex}")

    def stage_and_measure(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage the DataFrame and compute the named aggregate metrics in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.stage(frame.observe(observation, *metric_columns)), observation.get


def _materialize_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
