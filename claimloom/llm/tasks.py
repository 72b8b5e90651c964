"""Utilities for running Python on executors in size-bounded Arrow batches and staging data in shared scratch space."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.sources.files import get_file_system
from claimloom.sources.scratch import ScratchSpace, new_scratch_path

Batches = Iterable[pa.RecordBatch]

_ARCHIVE_NAME = "claimloom-library.zip"
_SLICE_BYTES = 2 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace(ScratchSpace):
    """Scratch space that cleans up a step's shuffle files as soon as its result is staged.

    `settings` holds additional session config overrides, which are reverted when the `with` block exits.
    """

    def __init__(
        self, spark: SparkSession, settings: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark)
        self._conf = spark.conf
        self._settings = {**_SHUFFLE_CLEANUP_CONF, **(settings or {})}
        self._before = {key: spark.conf.get(key) for key in self._settings}

    def __enter__(self) -> Self:
        self._apply(self._settings)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._apply(self._before)
        super().__exit__(*exc_info)

    def _apply(self, settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            self._conf.set(key, value)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, path = get_file_system(
        spark, f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
    )
    stream = fs.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    sc.addPyFile(fs.makeQualified(path).toUri().toString())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def derive_columns(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Replace `input_cols` in each row with the tuple `func` returns for them, using the schema in `output_ddl`.

    Other columns pass through. Only a few megabytes of rows are materialized as Python objects at a time.
    """
    retained_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType.fromDDL(output_ddl)
    retained_cols = [field.name for field in retained_fields]
    names = schema.names
    types = to_arrow_schema(schema).types

    def transform_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows = map(func, *(batch[name].to_pylist() for name in input_cols))
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*rows), types, strict=True)
            ]
            yield pa.record_batch(
                [batch[name] for name in retained_cols] + arrays,
                names=retained_cols + names,
            )

    return map_batches(df, transform_batches, StructType([*retained_fields, *schema]))


def split_batches(
    batches: Batches, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively split batches in half until each has at most `max_bytes` bytes or a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            yield from split_batches(
                (batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]), max_bytes
            )
        elif batch.num_rows:
            yield batch


def iter_rows(batches: Batches) -> Iterator[tuple[Any, ...]]:
    """Yield the rows of a partition as tuples."""
    for batch in split_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def chunk_by_weight(
    items: Iterable[Any], weight_fn: Callable[[Any], int], limit: int
) -> Iterator[list[Any]]:
    """Group consecutive items into chunks, yielding each chunk once its total weight reaches `limit`."""
    chunk, chunk_weight = [], 0
    for item in items:
        chunk.append(item)
        chunk_weight += weight_fn(item)
        if chunk_weight >= limit:
            yield chunk
            chunk, chunk_weight = [], 0
    if chunk:
        yield chunk


def rebatch_by_key(
    batches: Batches, key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by `key` into batches of about `batch_size` rows, keeping each key in one batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        while len(keys) > batch_size and (
            end := int(np.searchsorted(keys, keys[batch_size - 1], "right"))
        ) < len(keys):
            yield pending[:end]
            pending, keys = pending[end:], keys[end:]
    if pending is not None and pending.num_rows:
        yield pending


def sample_by_hash(
    df: DataFrame, columns: Sequence[str], sample_size: int
) -> DataFrame:
    """Return a deterministic sample of at most `sample_size` rows, taking those with the lowest hash of `columns`.

    Tasks prefilter on a hash threshold, so only about twice `sample_size` rows in total reach the sort.
    """
    row_hash = xxhash64(*columns)
    fraction = (2 * sample_size + 100) / max(1, df.count())
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(sample_size)
    )
