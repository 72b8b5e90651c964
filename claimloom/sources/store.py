"""Storage layout for the seven layer tables and the state shared between jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from claimloom.functions.hashing import fingerprint
from claimloom.schemas import (
    COUNT,
    DATE,
    FEED_ID_COLUMNS,
    FLAG,
    LAYER_SCHEMAS,
    MEMBER_CLAIMS,
    QUALITY_REPORT,
    RUN_RECORD,
    TEXT,
    get_feed_schema,
    schema,
    get_table_schema,
)
from claimloom.settings import Settings
from claimloom.sources.notes import MonthQueue, WorkQueue
from claimloom.sources.tables import MonthlyTable, Table

_CLAIM_INDEX_SCHEMA = schema(
    claim_id=TEXT,
    member_id=TEXT,
    provider_id=TEXT,
    claim_month=DATE,
    arrival_month=DATE,
    is_valid=FLAG,
)


@dataclass(frozen=True)
class Store:
    """A catalog of all stored tables. It is stateless, so any process can open an existing store."""

    spark: SparkSession
    settings: Settings

    def table(self, layer: str, name: str) -> MonthlyTable:
        """Return a layer table. Silver and gold are partitioned by claim month.

        Bronze is partitioned by the month in which a row was first ingested. Corrections mostly affect recent
        claims, so a merge skips most historical partitions.
        """
        settings = self.settings
        path = f"{settings.folder(layer)}/{name}"
        table_schema = get_table_schema(layer, name)
        options = {
            "format": settings.formats.get(layer, "parquet"),
            "read_only": name in settings.read_only,
        }
        if layer == "bronze":
            derived = {"record_hash": fingerprint(get_feed_schema(name).names)}
            return MonthlyTable.by_arrival(
                self.spark,
                path,
                table_schema,
                "ingested_at",
                derived=derived,
                **options,
            )
        return MonthlyTable(self.spark, path, table_schema, **options)

    @property
    def member_claims(self) -> MonthlyTable:
        """The silver table that all aggregates and reports are built from."""
        return self.table("silver", "member_claims")

    def tables(self, layer: str) -> dict[str, MonthlyTable]:
        """Return all tables in a layer, keyed by name."""
        return {name: self.table(layer, name) for name in LAYER_SCHEMAS[layer]}

    def read(self, layer: str) -> dict[str, DataFrame]:
        """Read all tables in a layer into DataFrames, keyed by name."""
        return {name: table.read() for name, table in self.tables(layer).items()}

    def register_views(self) -> None:
        """Register each existing table as the temp view `<layer>_<name>`. Call this again after a refresh."""
        for layer in LAYER_SCHEMAS:
            for name, table in self.tables(layer).items():
                if table.exists():
                    table.read().createOrReplaceTempView(f"{layer}_{name}")

    def rejected_rows(self, feed: str) -> Table:
        """Return the table of rows that a merge rejected because of conflicts within the incoming batch."""
        return Table(
            self.spark,
            f"{self.settings.folder('rejected')}/{feed}",
            get_table_schema("bronze", feed),
        )

    def quality_report(self, layer: str, name: str) -> Table:
        """Return a table's latest validation report, stored as a single JSON document."""
        return Table(
            self.spark,
            f"{self.settings.folder('quality')}/{layer}/{name}",
            QUALITY_REPORT,
            "json",
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes the named table."""
        return f"{self.settings.folder('system')}/streams/{name}"

    def loaded_files(self, feed: str) -> Table:
        """Return the table of files already ingested into bronze for an incrementally loaded feed."""
        return self._system_table(
            f"loaded_files/{feed}", schema(path=TEXT, modified_micros=COUNT)
        )

    def changes(self, feed: str) -> WorkQueue:
        """Return the queue of IDs changed in bronze since the last silver refresh, with partitions for claims."""
        queue_schema = (
            _CLAIM_INDEX_SCHEMA
            if feed == "claims"
            else schema(**{FEED_ID_COLUMNS[feed]: TEXT})
        )
        return WorkQueue(
            self.spark, self._system_folder(f"changes/{feed}"), queue_schema
        )

    @property
    def rebuild_request(self) -> WorkQueue:
        """A queue that is non-empty while silver needs a full rebuild, such as after a bronze reload."""
        return WorkQueue(
            self.spark, self._system_folder("rebuild_request"), schema(requested=FLAG)
        )

    @property
    def unfinished_rebuild(self) -> WorkQueue:
        """A queue that is non-empty from the start of a full silver rebuild until it completes."""
        return WorkQueue(
            self.spark,
            self._system_folder("unfinished_rebuild"),
            schema(requested=FLAG),
        )

    @property
    def unfinished_months(self) -> MonthQueue:
        """Months that a silver refresh started updating but has not yet recomputed metrics for."""
        return MonthQueue(self.spark, self._system_folder("unfinished_months"))

    @property
    def unchecked_months(self) -> MonthQueue:
        """Months that changed in silver and have not yet passed its strict quality gate."""
        return MonthQueue(self.spark, self._system_folder("unchecked_months"))

    @property
    def pending_months(self) -> MonthQueue:
        """Months that changed in silver since gold was last refreshed."""
        return MonthQueue(self.spark, self._system_folder("pending_months"))

    @property
    def held_claims(self) -> MonthlyTable:
        """Quarantined member claims that are excluded from gold, with each row's failed checks."""
        path = f"{self.settings.folder('rejected')}/held_claims"
        table_schema = schema(MEMBER_CLAIMS, failed_checks=ArrayType(TEXT))
        return MonthlyTable(self.spark, path, table_schema)

    @property
    def run_history(self) -> Table:
        """One record per run, including failed runs."""
        return self._system_table("run_history", RUN_RECORD)

    @property
    def latest_run(self) -> Table:
        """The record of the most recent run."""
        return self._system_table("latest_run", RUN_RECORD)

    def _system_table(self, name: str, table_schema: StructType) -> Table:
        return Table(self.spark, self._system_folder(name), table_schema)

    def _system_folder(self, name: str) -> str:
        return f"{self.settings.folder('system')}/{name}"
