"""Tests for reading and writing feeds, stored tables and scratch space."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from claimloom.schemas import COUNT, DATE, FEED_SCHEMAS, schema
from claimloom.session import create_small_df
from claimloom.sources.feeds import (
    FeedSource,
    parse_feed_lines,
    read_feed,
    stream_feed,
    write_feed,
)
from claimloom.sources.files import has_committed_output
from claimloom.sources.scratch import ScratchSpace, get_checkpoint_dir
from claimloom.sources.tables import MonthlyTable, ReadOnlyTableError, Table
from claimloom.streaming.sinks import append_to_table, run_available_now
from tests.comparing import to_sorted_tuples, values
from tests.odd_tables import FILE_LINES
from tests.rows import day, get_file_mtimes, create_df, member

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))
NUMBER_SCHEMA = schema(claim_month=DATE, number=COUNT)


def create_file_lines_df(spark, lines):
    metadata = {"source_file": "a.csv", "received_at": day(0)}
    rows = [
        metadata | {"line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_df(spark, "claim_file_lines", rows)


def numbers(spark, *rows):
    return create_small_df(
        spark, [dict(zip(NUMBER_SCHEMA.names, row)) for row in rows], NUMBER_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path / "numbers"), NUMBER_SCHEMA)
    monthly_table.overwrite(numbers(spark, (None, 0), (JANUARY, 1), (FEBRUARY, 2)))
    return monthly_table


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_batch_streaming_and_line_based_csv_parsing_match(spark, tmp_path, line_end):
    # Deliberately malformed lines: too many fields, stray quotes in a short and a long line, and control characters.
    misquoted = 'C8,"M1,P"1,"x""y"'
    lines = [
        "whatever,the,header,says",
        *FILE_LINES,
        "C7" + ",x" * 30_000,
        misquoted,
        misquoted + "," * 30_000,
        '\0"\0',
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_text(line_end.join(lines) + line_end, newline="")
    source = FeedSource(str(tmp_path / "landing"))
    batch_df = read_feed(spark, "claims", source, day(0))
    sink_table = Table(spark, str(tmp_path / "streamed"), batch_df.schema)
    run_available_now(
        append_to_table(
            stream_feed(spark, "claims", source), sink_table, str(tmp_path / "progress")
        )
    )

    parsed_rows = to_sorted_tuples(
        parse_feed_lines(create_file_lines_df(spark, lines), "claims"),
        *FEED_SCHEMAS["claims"].names,
    )
    assert len(parsed_rows) == len(lines) - 3
    assert (
        parsed_rows.count(("C8", '"M1', 'P"1', 'x"y', *[None] * 5)) == 2
        and ("\t", *[None] * 8) in parsed_rows
    )
    assert [
        to_sorted_tuples(df, *FEED_SCHEMAS["claims"].names)
        for df in (batch_df, sink_table.read())
    ] == [parsed_rows] * 2
    assert {path.rsplit("/", 1)[1] for path in values(batch_df, "source_file")} == {
        "a.csv"
    }


def test_parser_tolerates_malformed_lines(spark):
    # Deliberately malformed lines: far more fields than Spark's CSV parser allows, and an unterminated quote.
    oversized_line = 'C1,M1,P1,,"A1, B2",001,10,8,PAID' + ",x" * 30_000
    parsed_df = parse_feed_lines(
        create_file_lines_df(spark, ["header", oversized_line, 'C2,"M1']), "claims"
    )
    assert to_sorted_tuples(
        parsed_df, "claim_id", "diagnosis_code", "claim_status"
    ) == [
        ("C1", "A1, B2", "PAID"),
        ("C2", None, None),
    ]


def test_csv_round_trip_preserves_values_except_empty_strings_become_null(
    spark, tmp_path
):
    names = [
        " padded\t",
        'a "quote", a comma',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "Ørn",
        "",
    ]
    rows = [member(f"M{i}", full_name=name) for i, name in enumerate(names)]
    source = write_feed(
        create_df(spark, "members", rows).select(FEED_SCHEMAS["members"].names),
        "members",
        str(tmp_path),
    )
    actual_rows = to_sorted_tuples(
        read_feed(spark, "members", source), "member_id", "full_name"
    )
    assert actual_rows == [(row["member_id"], row["full_name"] or None) for row in rows]


def test_rejects_unknown_schema_and_mismatched_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown feed schema 'patients'"):
        read_feed(spark, "patients", FeedSource(str(tmp_path)))
    with pytest.raises(ValueError, match="needs the columns"):
        write_feed(create_df(spark, "members", [member()]), "members", str(tmp_path))


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = MonthlyTable(spark, str(tmp_path / "missing"), NUMBER_SCHEMA)
    assert not missing_table.exists()
    assert (
        missing_table.read().schema,
        missing_table.read().count(),
        missing_table.months(),
    ) == (NUMBER_SCHEMA, 0, set())


def test_unpartitioned_table_is_readable_but_rejects_partitioned_writes(
    spark, tmp_path
):
    numbers(spark, (JANUARY, 1), (MARCH, 3)).write.parquet(str(tmp_path / "flat"))
    unpartitioned = MonthlyTable(spark, str(tmp_path / "flat"), NUMBER_SCHEMA)
    assert to_sorted_tuples(unpartitioned.read([MARCH])) == [(MARCH, 3)]
    for write in (
        unpartitioned.append,
        unpartitioned.overwrite,
        lambda df: unpartitioned.replace_months(df, [MARCH]),
    ):
        with pytest.raises(ValueError, match="is flat"):
            write(numbers(spark, (MARCH, 30)))
    assert to_sorted_tuples(unpartitioned.read()) == [(JANUARY, 1), (MARCH, 3)]


def test_replace_months_overwrites_only_listed_partitions(spark, table):
    february_mtimes = get_file_mtimes(f"{table.path}/claim_month={FEBRUARY}")
    replacement_df = numbers(spark, (FEBRUARY, 20), (MARCH, 30))
    assert table.replace_months(replacement_df, [None, JANUARY, MARCH]) == {MARCH}
    assert to_sorted_tuples(table.read()) == [(FEBRUARY, 2), (MARCH, 30)]
    assert get_file_mtimes(f"{table.path}/claim_month={FEBRUARY}") == february_mtimes
    with pytest.raises(ValueError, match="at least one month"):
        table.replace_months(replacement_df, [])


def test_table_can_be_overwritten_from_itself(table):
    table.overwrite(
        table.read().filter("number > 0").withColumn("number", col("number") * 10)
    )
    assert to_sorted_tuples(table.read()) == [(JANUARY, 10), (FEBRUARY, 20)]


def test_failed_write_leaves_table_unchanged(table):
    original_rows = to_sorted_tuples(table.read())
    fails_on_february = when(col("number") == 2, raise_error(lit("lost"))).otherwise(9)
    with pytest.raises(SparkRuntimeException):
        table.overwrite(table.read().withColumn("number", fails_on_february))
    with pytest.raises(ReadOnlyTableError):
        replace(table, read_only=True).clear()
    assert to_sorted_tuples(table.read()) == original_rows


def test_pending_months_accumulate_without_duplicates_until_cleared(store):
    pending = store.pending_months
    assert pending.read() == set()
    pending.add([JANUARY])
    pending.add([FEBRUARY, JANUARY, None])
    assert pending.read() == {JANUARY, FEBRUARY, None}
    with pending.working_off():
        pending.add([JANUARY])
    assert pending.read() == {JANUARY}
    with pending.changing():
        pending.add([MARCH])
        pending.clear()
        assert pending.read() == {MARCH}
    pending.clear()
    assert pending.read() == set()


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        staged_df, metrics = scratch.stage_and_measure(
            spark.range(5), total=F.sum("id")
        )
        staging_dir = staged_df.inputFiles()[0].rsplit("/", 1)[0]
        assert (staged_df.count(), metrics) == (5, {"total": 10})
        assert get_checkpoint_dir(spark).removeprefix("file:") in staging_dir
    assert not has_committed_output(spark, staging_dir)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
