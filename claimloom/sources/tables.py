"""Tables stored as plain directories of Parquet (or any other Spark file format) with a declared schema.

Rows are only ever replaced through Spark's own writers. Each table expects one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any, Self

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    Row,
    SparkSession,
)
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    collect_set,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from claimloom.functions.columns import ColumnOrName, as_column
from claimloom.functions.dates import truncate_to_month, utc_date
from claimloom.schemas import DATE, schema
from claimloom.session import default_setting, create_small_df
from claimloom.sources.files import (
    has_committed_output,
    has_glob_match,
    has_stream_log,
    read_marker,
    input_size_exceeds,
    write_marker,
)

# The first day of a month. Rows without a parseable date have the month None, which is a regular partition.
Month = date | None

MAX_OPEN_PARTITIONS = 48
BULK_BYTES = 256 * 2**20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARQUET_OPTIONS = {
    # Snappy cannot compress hex digests and does little for IDs.
    "compression": "zstd",
    # Every open file holds a dictionary per column in memory.
    "parquet.dictionary.page.size": 128 * 2**10,
}


class ReadOnlyTableError(RuntimeError):
    """Raised when a job tries to write to a table configured as read-only."""


def in_months(month: ColumnOrName, months: Collection[Month]) -> Column:
    """Build a predicate matching the given months. On a partition column, this enables partition pruning."""
    month = as_column(month)
    predicate = month.isin(
        [expr(f"DATE '{day.isoformat()}'") for day in months if day is not None]
    )
    return predicate | month.isNull() if None in months else predicate


def not_in_months(month: ColumnOrName, months: Collection[Month]) -> Column:
    """Build a predicate excluding the given months. It never evaluates to null."""
    return ~coalesce(in_months(month, months), lit(False))


def collect_months(month: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate the distinct months and a flag for null months. The calendar bounds the result size."""
    condition = lit(True) if where is None else where
    non_null_months = collect_set(when(condition, as_column(month)))
    return struct(
        non_null_months.alias("dated"),
        bool_or(condition & isnull(month)).alias("any_undated"),
    )


def to_month_set(row: Row) -> set[Month]:
    """Convert the result of `collect_months` to a set."""
    non_null_months, has_null_month = row
    return {*non_null_months, None} if has_null_month else set(non_null_months)


def get_distinct_months(
    df: DataFrame, month: ColumnOrName = "claim_month"
) -> set[Month]:
    """Return the distinct months in the DataFrame."""
    return {value for (value,) in df.select(month).distinct().collect()}


def is_bulk(df: DataFrame) -> bool:
    """Return whether the input is large enough that it, or its joins, should be written as if `clustered`.

    Each task has enough data that one file per task and month is cheaper than another full shuffle.
    """
    return input_size_exceeds(df, BULK_BYTES)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task keep one file open per month to avoid a sort and spill. Above the limit, Spark still sorts."""
    return default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_PARTITIONS
    )


@dataclass(frozen=True)
class Table:
    """A table stored in a single directory. A table that was never written reads as empty."""

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType = field(repr=False)
    format: str = "parquet"
    read_only: bool = False

    def exists(self) -> bool:
        """Return whether the table has been written, even if it has no rows."""
        return has_committed_output(self.spark, self.path)

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.exists() or self.read().isEmpty()

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        return self._load(self.schema)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Prepare the DataFrame for writing."""
        return self._as_stored(df)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(self.arranged(df), "append").save(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. The new rows must not be computed from this table."""
        self._writer(self.arranged(df), "overwrite").save(self.path)

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.overwrite(create_small_df(self.spark, [], self.schema))

    def stream_writer(
        self, stream: DataFrame, clustered: bool = False
    ) -> DataStreamWriter:
        """Return a file sink writer that appends the stream to this table, making it read-only for batch jobs."""
        self._require_writable()
        if self.exists() and not has_stream_log(self.spark, self.path):
            raise ValueError(
                f"A stream would hide the rows that batch jobs wrote to {self.path}"
            )
        df = self._as_stored(stream) if clustered else self.arranged(stream)
        return df.writeStream.format(self.format).option("path", self.path)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(self.schema.names)

    def _load(
        self, read_schema: StructType, partition_glob: str | None = None
    ) -> DataFrame:
        if not self.exists():
            return create_small_df(self.spark, [], read_schema)
        df = self.spark.read.load(
            partition_glob or self.path, self.format, read_schema, basePath=self.path
        )
        return df.selectExpr(read_schema.names)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        self._require_batch_writable()
        return df.write.format(self.format).mode(mode)

    def _require_batch_writable(self) -> None:
        self._require_writable()
        if has_stream_log(self.spark, self.path):
            raise ValueError(
                f"The table at {self.path} belongs to a stream; batch writes would stay invisible"
            )

    def _require_writable(self) -> None:
        if self.read_only:
            raise ReadOnlyTableError(f"The table at {self.path} is read-only")


@dataclass(frozen=True)
class MonthlyTable(Table):
    """A table partitioned by month, so that a change rewrites only the affected partitions.

    The partition column is either declared in the schema, or derived from the timestamp column `month_from`
    and omitted from `read`. New files replace old ones only when the whole Spark job has succeeded, so a job
    may overwrite the partitions it reads, and a failed job changes nothing.

    Spark swaps a partition by deleting its directory and renaming the new one, so a crash in between loses data.
    A table that is the `only_copy` of its rows therefore stages new partitions first and records them in a marker.
    Until the swap completes, readers load those partitions from staging. The next writer finishes an interrupted swap.

    An unpartitioned table, with all months in one directory, can be read but not written.

    Rows are shuffled by month to avoid small files, unless they are already `clustered` with few months per task.

    `derived` columns are computed from other columns of the same row. They are stored, but only computed during the
    final write, which keeps them out of shuffles and staged partitions.
    """

    month_column: str = "claim_month"
    month_from: str | None = None
    only_copy: bool = False
    derived: Mapping[str, Column] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def by_arrival(
        cls,
        spark: SparkSession,
        path: str,
        columns: StructType,
        time_column: str,
        **options: Any,
    ) -> Self:
        """Create an `only_copy` table of ingested rows, partitioned by the month of `time_column` at first insert."""
        return cls(
            spark,
            path,
            columns,
            month_column="arrival_month",
            month_from=time_column,
            only_copy=True,
            **options,
        )

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the given months, or the whole table by default."""
        return self.read_with_month(months).selectExpr(self.schema.names)

    def read_with_month(self, months: Collection[Month] | None = None) -> DataFrame:
        """Like `read`, but always include the partition column."""
        df = self._load(
            self._stored_schema, None if months is None else self._folders_of(months)
        )
        if staged_months := self._months_being_swapped():
            is_staged = coalesce(
                in_months(self.month_column, staged_months), lit(False)
            )
            df = df.filter(~is_staged).union(
                self._completed(self._set_aside.read_with_month())
            )
        return df if months is None else df.filter(in_months(self.month_column, months))

    def with_month(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is missing."""
        if self.month_column in df.columns:
            return df
        return df.withColumn(
            self.month_column, truncate_to_month(utc_date(self.month_from))
        )

    def months(self) -> set[Month]:
        """Return the months that contain rows."""
        return (
            get_distinct_months(self.read_with_month(), self.month_column)
            if self.exists()
            else set()
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by month, coalescing small partitions and splitting large ones across tasks."""
        return self._as_stored(df).hint("rebalance", self.month_column)

    def append(self, df: DataFrame, clustered: bool = False) -> set[Month]:
        """Append rows and return the months written."""
        self.finish_swap()
        return self._write(
            self._as_stored(df) if clustered else self.arranged(df), "append"
        )

    def overwrite(self, df: DataFrame, clustered: bool = False) -> set[Month]:
        """Replace all rows and return the months written."""
        output_df = self._as_stored(df) if clustered else self.arranged(df)
        return (
            self._replace(output_df, self.months())
            if self.exists()
            else self._write(output_df, "append")
        )

    def replace_months(
        self, df: DataFrame, months: Collection[Month], clustered: bool = False
    ) -> set[Month]:
        """Overwrite each given month with its rows from `df`, even if there are none. Return the non-empty months."""
        if not months:
            raise ValueError("List at least one month to replace")
        output_df = self.with_month(df).filter(in_months(self.month_column, months))
        return self._replace(
            self._as_stored(output_df) if clustered else self.arranged(output_df),
            months,
        )

    def finish_swap(self) -> None:
        """Complete an interrupted partition swap. Call this before reading rows that will be written back."""
        if staged_months := self._months_being_swapped():
            self._swap_in(staged_months)

    def stream_writer(
        self, stream: DataFrame, clustered: bool = False
    ) -> DataStreamWriter:
        return (
            super()
            .stream_writer(stream, clustered)
            .options(**self._file_options)
            .partitionBy(self.month_column)
        )

    @property
    def _file_options(self) -> Mapping[str, Any]:
        return _PARQUET_OPTIONS if self.format == "parquet" else {}

    @property
    def _stored_schema(self) -> StructType:
        return (
            schema(self.schema, **{self.month_column: DATE})
            if self.month_from
            else self.schema
        )

    @property
    def _set_aside(self) -> MonthlyTable:
        staging_schema = StructType(
            [column for column in self.schema if column.name not in self.derived]
        )
        return replace(
            self,
            path=f"{self.path}/_swap/rows",
            schema=staging_schema,
            only_copy=False,
            derived={},
        )

    @property
    def _swap_note(self) -> str:
        return f"{self.path}/_swap/months"

    def _months_being_swapped(self) -> set[Month]:
        partition_values = (
            read_marker(self.spark, self._swap_note).split() if self.only_copy else ()
        )
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        }

    def _replace(self, df: DataFrame, months: Collection[Month]) -> set[Month]:
        if not self.only_copy:
            return self._overwrite_months(df, months)
        self._require_batch_writable()
        self.finish_swap()
        months = {*months, *self._set_aside._write(df, "overwrite", scope="static")}
        write_marker(
            self.spark, self._swap_note, " ".join(map(_partition_value, months))
        )
        return self._swap_in(months)

    def _swap_in(self, months: Collection[Month]) -> set[Month]:
        written_months = self._overwrite_months(
            self._set_aside.read_with_month(), months
        )
        write_marker(self.spark, self._swap_note, "")
        self._set_aside._write(
            create_small_df(self.spark, [], self._stored_schema),
            "overwrite",
            scope="static",
        )
        return written_months

    def _overwrite_months(self, df: DataFrame, months: Collection[Month]) -> set[Month]:
        written_months = self._write(df, "overwrite")
        # Dynamic overwrite only replaces partitions that receive rows.
        for empty_month in set(months) - written_months:
            self._partition(empty_month).clear()
        return written_months

    def _partition(self, month: Month) -> Table:
        data_schema = StructType(
            [column for column in self.schema if column.name != self.month_column]
        )
        return Table(
            self.spark,
            f"{self.path}/{self._folder_name(month)}",
            data_schema,
            self.format,
        )

    def _folder_name(self, month: Month) -> str:
        return f"{self.month_column}={_partition_value(month)}"

    def _folders_of(self, months: Collection[Month]) -> str | None:
        """Return a glob for the months' partition directories, so Spark does not list files in other partitions.

        Return None if no directory matches, or if a stream's commit log determines which files are valid.
        """
        pattern = self.path + "/{" + ",".join(map(self._folder_name, months)) + "}"
        return (
            pattern
            if has_glob_match(self.spark, pattern)
            and not has_stream_log(self.spark, self.path)
            else None
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return self.with_month(df).selectExpr(self._stored_schema.names)

    def _completed(self, df: DataFrame) -> DataFrame:
        return self._as_stored(
            df.withColumns(dict(self.derived)) if self.derived else df
        )

    def _require_writable(self) -> None:
        super()._require_writable()
        if has_glob_match(self.spark, f"{self.path}/{{part-*,*.{self.format}}}"):
            raise ValueError(
                f"The table at {self.path} is flat; month folders next to its files would hide them"
            )

    def _write(self, df: DataFrame, mode: str, scope: str = "dynamic") -> set[Month]:
        observation = Observation()
        df = self._completed(df).observe(
            observation, collect_months(self.month_column).alias("months")
        )
        writer = self._writer(df, mode).options(
            partitionOverwriteMode=scope, **self._file_options
        )
        with unsorted_writes(df.sparkSession):
            writer.partitionBy(self.month_column).save(self.path)
        return to_month_set(observation.get["months"])


def _partition_value(month: Month) -> str:
    return month.isoformat() if month else _NULL_PARTITION
