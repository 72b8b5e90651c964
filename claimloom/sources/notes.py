"""Work queues that tell a downstream job what to reprocess, safe for a concurrent producer and consumer.

Entries are appended in numbered, immutable batches. The consumer commits the offset up to which it has processed
them, so entries added while it is running remain pending.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.schemas import DATE, schema
from claimloom.session import create_small_df
from claimloom.sources.files import has_committed_output, read_marker, write_marker
from claimloom.sources.tables import Month, Table, get_distinct_months


@dataclass(frozen=True)
class WorkQueue:
    """A file-backed queue of rows that one job produces and another consumes."""

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType = field(repr=False)

    def is_empty(self) -> bool:
        """Return whether there are no pending batches."""
        return not self._open_batches()

    def rows(self) -> DataFrame:
        """Return the rows of all currently pending batches."""
        batch_paths = [self._batch(batch_id).path for batch_id in self._open_batches()]
        if not batch_paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batch_paths)

    def append(self, rows: DataFrame) -> None:
        """Enqueue the rows as a new batch."""
        self._batch(self._open_batches().stop).append(rows)

    @contextmanager
    def changing(self) -> Iterator[None]:
        """Keep new entries pending until the block succeeds, so the producer can enqueue a change before making it."""
        if not read_marker(self.spark, self._unsettled_from):
            write_marker(
                self.spark, self._unsettled_from, str(self._open_batches().stop)
            )
        yield
        write_marker(self.spark, self._unsettled_from, "")

    @contextmanager
    def working_off(self) -> Iterator[None]:
        """If the consumer's block succeeds, acknowledge the batches whose changes were complete when it began."""
        pending_batches = self._open_batches()
        offset = min(
            pending_batches.stop,
            int(read_marker(self.spark, self._unsettled_from) or pending_batches.stop),
        )
        yield
        if offset > pending_batches.start:
            write_marker(self.spark, self._open_from, str(offset))

    def clear(self) -> None:
        """Acknowledge the batches without processing them."""
        with self.working_off():
            pass

    @property
    def _open_from(self) -> str:
        return f"{self.path}/_open_from"

    @property
    def _unsettled_from(self) -> str:
        return f"{self.path}/_unsettled_from"

    def _batch(self, batch_id: int) -> Table:
        return Table(self.spark, f"{self.path}/{batch_id:08d}", self.schema)

    def _open_batches(self) -> range:
        start = stop = int(read_marker(self.spark, self._open_from) or 0)
        while has_committed_output(self.spark, self._batch(stop).path):
            stop += 1
        return range(start, stop)


@dataclass(frozen=True)
class MonthQueue(WorkQueue):
    """A work queue of claim months."""

    schema: StructType = field(
        default_factory=lambda: schema(claim_month=DATE), repr=False
    )

    def read(self) -> set[Month]:
        """Return the pending months."""
        return (
            set() if self.is_empty() else get_distinct_months(self.rows().coalesce(1))
        )

    def add(self, months: Collection[Month]) -> None:
        """Enqueue the months even if already pending, since a consumer may be about to acknowledge them."""
        if months:
            self.append(
                create_small_df(
                    self.spark,
                    [{"claim_month": month} for month in months],
                    self.schema,
                )
            )
