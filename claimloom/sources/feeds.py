"""Read and write the raw claims, members and providers feeds.

Every reader returns *landed* rows: the feed's declared columns, then `source_file` and `received_at`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from claimloom.functions.text import is_blank, parse_double
from claimloom.schemas import LANDING_METADATA, NUMBER, TEXT, get_feed_schema, schema

# RFC 4180: quotes inside a quoted field are escaped by doubling, backslashes are literal, and spaces are preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a field and its trailing comma. Quotes that do not enclose the whole field are literal.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"(?=,)|[^,]*+),'

# Options that make Spark return each line after the header verbatim. The separator and quote are Unicode
# noncharacters, and only the multi-line reader preserves lines made up entirely of control characters.
_RAW_LINE_OPTIONS = dict(
    CSV_DIALECT,
    sep="\ufffe",
    quote="\uffff",
    escape="\uffff",
    multiLine="true",
    lineSep="\n",
)
# File selection and encoding options. Any other option is treated as a CSV dialect option.
_FILE_OPTIONS = frozenset(
    """encoding pathglobfilter recursivefilelookup modifiedbefore modifiedafter ignorecorruptfiles ignoremissingfiles
    maxfilespertrigger maxbytespertrigger latestfirst maxfileage""".split()
)


@dataclass(frozen=True)
class FeedSource:
    """Location, format and read options for a feed's files.

    CSV files have a header and are parsed line by line, one task per file, as described in `parse_feed_lines`.
    If dialect options such as `sep`, `multiLine` or `enforceSchema` are set, Spark's CSV parser is used instead.

    Attributes:
        path: A file, directory or glob pattern, or a list of them.
        landed: Whether the files already contain the `source_file` and `received_at` columns.
        new_files_only: If true, files accumulate in the directory and each is a delivery whose arrival time is its
            modification time. Otherwise the directory holds only the latest delivery, which every run reads in full.
    """

    path: str | list[str]
    format: str = "csv"
    options: Mapping[str, str] = field(default_factory=dict)
    landed: bool = False
    new_files_only: bool = False


def read_feed(
    spark: SparkSession,
    name: str,
    source: FeedSource,
    received_at: datetime | None = None,
) -> DataFrame:
    """Read a feed with its declared schema. A single delivery is timestamped with `received_at` (default: now)."""
    return _load(spark.read, name, source, lit(received_at or datetime.now(UTC)))


def list_feed_files(spark: SparkSession, source: FeedSource) -> DataFrame:
    """Return the path and modification time of each feed file without opening it."""
    files = spark.read.format("binaryFile").options(**source.options).load(source.path)
    return files.select(
        "path", unix_micros("modificationTime").alias("modified_micros")
    )


def stream_feed(spark: SparkSession, name: str, source: FeedSource) -> DataFrame:
    """Stream a feed's directory, reading each file once. `received_at` defaults to the micro-batch timestamp."""
    return _load(spark.readStream, name, source, current_timestamp())


def parse_feed_lines(lines: DataFrame, name: str) -> DataFrame:
    """Parse a batch or streaming DataFrame of numbered CSV lines.

    The header and blank lines are skipped. Each remaining line produces a row: missing fields and unparseable
    amounts become null, and extra fields are ignored.
    """
    return _parse_csv_lines(
        lines.filter(col("line_no") != 1), get_feed_schema(name), LANDING_METADATA.names
    )


def write_feed(df: DataFrame, name: str, folder: str) -> FeedSource:
    """Write a feed to a new subdirectory as CSV with a header, and return a `FeedSource` for reading it back."""
    expected_columns = get_feed_schema(name).names
    if sorted(df.columns) != sorted(expected_columns):
        raise ValueError(
            f"The {name} feed needs the columns {expected_columns}, not {df.columns}"
        )
    path = f"{folder}/{name}"
    df.select(expected_columns).write.options(header="true", **CSV_DIALECT).csv(path)
    return FeedSource(path, options={"multiLine": "true", "lineSep": "\n"})


def _load(
    reader: DataFrameReader | DataStreamReader,
    name: str,
    source: FeedSource,
    received_at: Column,
) -> DataFrame:
    feed_schema = get_feed_schema(name)
    metadata_columns = []
    if source.landed:
        feed_schema = schema(feed_schema, LANDING_METADATA)
    else:
        arrival_time = (
            col("_metadata.file_modification_time")
            if source.new_files_only
            else received_at
        )
        metadata_columns = [
            col("_metadata.file_path").alias("source_file"),
            arrival_time.alias("received_at"),
        ]

    def read_files(read_schema: StructType, **defaults: str) -> DataFrame:
        return (
            reader.options(**defaults)
            .options(**source.options)
            .load(source.path, source.format, read_schema)
        )

    if source.format != "csv":
        return read_files(feed_schema).select(*feed_schema.names, *metadata_columns)
    if _FILE_OPTIONS.issuperset(map(str.lower, source.options)):
        lines = read_files(schema(line_text=TEXT), header="true", **_RAW_LINE_OPTIONS)
        lines = lines.select(
            regexp_replace("line_text", r"\r\z", "").alias("line_text"),
            *metadata_columns,
        )
        return _parse_csv_lines(lines, feed_schema, lines.columns[1:])
    raw_df = read_files(
        schema(**dict.fromkeys(feed_schema.names, TEXT)), header="true", **CSV_DIALECT
    )
    return raw_df.select(*_cast_string_columns(feed_schema), *metadata_columns)


def _parse_csv_lines(
    lines: DataFrame, feed_schema: StructType, metadata_columns: Sequence[str]
) -> DataFrame:
    def parse_field(index: int) -> Column:
        field = get("fields", index)
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
        )

    fields = regexp_extract_all(concat("line_text", lit(",")), lit(_CSV_FIELD_PATTERN))
    return (
        lines.filter(~is_blank("line_text"))
        .select(fields.alias("fields"), *metadata_columns)
        .select(
            *(
                parse_field(index).alias(name)
                for index, name in enumerate(feed_schema.names)
            ),
            *metadata_columns,
        )
        .select(*_cast_string_columns(feed_schema), *metadata_columns)
    )


def _cast_string_columns(feed_schema: StructType) -> list[Column]:
    def cast_column(column: StructField) -> Column:
        return (
            parse_double(column.name)
            if column.dataType == NUMBER
            else col(column.name).try_cast(column.dataType)
        )

    return [cast_column(column).alias(column.name) for column in feed_schema]
