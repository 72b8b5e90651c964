"""Read the landed input tables, each stored as a `<name>.parquet` file or directory under a common root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimloom.schemas import FEED_SCHEMAS, UPDATE_TABLES, get_input_schema


@dataclass(frozen=True)
class Inputs:
    """Reads the input tables from a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return self.spark.read.schema(get_input_schema(name)).parquet(self.path(name))

    def feeds(self) -> dict[str, DataFrame]:
        """Read each feed's historical data for the initial load."""
        return {feed: self.read(feed) for feed in FEED_SCHEMAS}

    def updates(self) -> dict[str, DataFrame]:
        """Read each feed's incremental updates."""
        return {feed: self.read(UPDATE_TABLES[feed]) for feed in FEED_SCHEMAS}

    def stream(self, *names: str, max_bytes_per_batch: int = 2**40) -> DataFrame:
        """Read tables that share a schema as a single stream, processing each file once.

        A large backlog is split into several micro-batches, so an interruption loses at most one batch of progress.
        """
        reader = self.spark.readStream.schema(get_input_schema(names[0]))
        table_glob = "{" + ",".join(names) + "}"
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            self.path(table_glob)
        )
