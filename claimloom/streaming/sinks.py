"""Streaming sinks that write to tables with exactly-once semantics.

Every streaming job returns a configured writer. Start it with any trigger, or pass it to `run_available_now`. The
`checkpoint` directory holds all of a job's progress, so restarting with the same directory resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from claimloom.operators.joins import null_safe_join, union_all
from claimloom.plans.upsert import replace_keys
from claimloom.sources.tables import Month, MonthlyTable, Table, get_distinct_months

# Part of the checkpoint layout, so it must not change for an existing job.
LEDGER_SLOTS = 8


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_to_table(
    stream: DataFrame, table: Table, checkpoint: str, clustered: bool = False
) -> DataStreamWriter:
    """Append through Spark's file sink, whose commit log hides files from incomplete batches."""
    return table.stream_writer(stream, clustered).option(
        "checkpointLocation", checkpoint
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
) -> DataStreamWriter:
    """Apply a function to each micro-batch. It must be idempotent, since the last batch may be replayed."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


@dataclass(frozen=True)
class RestatedTable:
    """A result table that late data can update at any time, so an event-time watermark cannot evict its state.

    To avoid unbounded growth of Spark's state store, each batch is reduced to partial aggregates, partitioned by
    `claim_month` and stored in one slot of a ring buffer. Affected keys are then recomputed from the partial
    aggregates for their months. A replayed batch overwrites its own slot, so it is counted once. Slots are compacted
    into the `settled` table before reuse, so state grows with the number of keys rather than batches.

    Attributes:
        table: Target table for the result.
        keys: Key columns whose groups can be recomputed independently.
        subtotals: Computes partial aggregates. It must also accept its own output.
        result: Computes the final rows from partial aggregates.
        looks_back: Whether a month's result also depends on the previous month.
    """

    table: MonthlyTable
    keys: Sequence[str]
    subtotals: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame], DataFrame]
    looks_back: bool = False

    def writer(self, stream: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that incrementally updates the table from the stream."""
        state_dir = f"{checkpoint}/subtotals"
        return for_each_batch(
            stream,
            lambda df, batch_id: self._apply(df, batch_id, state_dir),
            checkpoint,
        )

    def _apply(self, df: DataFrame, batch_id: int, state_dir: str) -> None:
        spark = self.table.spark
        slot = batch_id % LEDGER_SLOTS
        subtotals = self._stamped(df, batch_id)
        slots = [
            MonthlyTable(spark, f"{state_dir}/slot-{index}", subtotals.schema)
            for index in range(LEDGER_SLOTS)
        ]
        compacted = MonthlyTable(
            spark, f"{state_dir}/settled", subtotals.schema, only_copy=True
        )
        if batch_id and not slot:
            self._settle(slots, compacted, batch_id)
        batch_months = slots[slot].overwrite(subtotals)

        def read_subtotals(months: Collection[Month] | None) -> DataFrame:
            return union_all(
                [
                    compacted.read(months),
                    _read_batches(slots, range(batch_id - slot, batch_id + 1), months),
                ]
            )

        if not self.table.exists():
            self.table.append(self.result(read_subtotals(None)))
            return
        affected_months = (
            batch_months | _shift_months(batch_months, 1)
            if self.looks_back
            else batch_months
        )
        input_months = (
            affected_months | _shift_months(affected_months, -1)
            if self.looks_back
            else affected_months
        )
        affected_keys = slots[slot].read().select(*self.keys).distinct()
        result_df = self.result(
            null_safe_join(
                read_subtotals(input_months), affected_keys, self.keys, "left_semi"
            )
        )
        replace_keys(
            replace(self.table, only_copy=True),
            affected_keys,
            result_df,
            affected_months,
        )

    def _settle(
        self, slots: Sequence[MonthlyTable], compacted: MonthlyTable, batch_id: int
    ) -> None:
        """Compact the batches before `batch_id`, unless the stored batch ID shows this has already been done."""
        recent = _read_batches(slots, range(batch_id - len(slots), batch_id))
        compacted.finish_swap()
        if (months := get_distinct_months(recent)) and compacted.read(months).filter(
            col("batch") == batch_id
        ).isEmpty():
            compacted.replace_months(
                self._stamped(compacted.read(months).union(recent), batch_id), months
            )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return self.subtotals(df).withColumn("batch", lit(batch_id).cast("long"))


def _read_batches(
    slots: Sequence[MonthlyTable],
    batch_ids: range,
    months: Collection[Month] | None = None,
) -> DataFrame:
    return union_all(
        slots[i % len(slots)].read(months).filter(col("batch") == i) for i in batch_ids
    )


def _shift_months(months: Collection[Month], offset: int) -> set[Month]:
    shifted = (
        divmod(month.year * 12 + month.month - 1 + offset, 12)
        for month in months
        if month
    )
    return {
        date(year, month_index + 1, 1)
        for year, month_index in shifted
        if MINYEAR <= year <= MAXYEAR
    }
