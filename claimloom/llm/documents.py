"""Document schema and helpers shared by the text operators.

Operators read an integer `doc_id` and a `text` column, treating null text as empty. Other columns can have any name,
since they are either dropped or passed through in a single struct. Rows with the same id and text are duplicates of
one document, while rows that share only the id are distinct documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from claimloom.operators.joins import null_safe_join

IDENTITY = ("doc_id", "text_key")

_PART_BYTES = 1 << 20
_SPACE = re.compile(rb"\s")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, aliased to `data`."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("data")


def select_with_identity(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `IDENTITY` columns, followed by `columns`."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64(text_bytes()).alias("text_key"), *columns
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `findings` on `IDENTITY`, nesting the original document columns in the `row` struct."""
    return null_safe_join(
        select_with_identity(docs, struct("*").alias("row")), findings, IDENTITY, how
    )


def iter_word_chunks(data: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace, yielding about a megabyte of words at a time to limit memory use."""
    start = 0
    while space := _SPACE.search(data, start + _PART_BYTES):
        yield data[start : space.start()].split()
        start = space.end()
    yield data[start:].split()


def words(data: bytes) -> Iterator[bytes]:
    """Iterate over the words in `data`, splitting on ASCII whitespace."""
    return chain.from_iterable(iter_word_chunks(data))
