"""File utilities built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from itertools import accumulate
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Markers created by a committed batch write or a streaming sink, even when the output is empty.
_STREAM_LOG = "_spark_metadata"
_COMMIT_MARKERS = ("_SUCCESS", _STREAM_LOG)


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def has_committed_output(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains committed output, ignoring hidden files left by failed writes."""
    fs, directory = get_file_system(spark, path)
    if not fs.exists(directory):
        return False
    entries = fs.listStatusIterator(directory)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if name in _COMMIT_MARKERS or not name.startswith(("_", ".")):
            return True
    return False


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a Hadoop glob pattern."""
    fs, glob_path = get_file_system(spark, pattern)
    return bool(fs.globStatus(glob_path))


def has_stream_log(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a streaming file sink log. If so, Spark reads only the files listed in it."""
    fs, log_path = get_file_system(spark, f"{path}/{_STREAM_LOG}")
    return fs.exists(log_path)


def iter_input_file_sizes(df: DataFrame) -> Iterator[int]:
    """Yield the size in bytes of each of the DataFrame's known input files."""
    resolved_paths = (
        get_file_system(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return (fs.getFileStatus(path).getLen() for fs, path in resolved_paths)


def input_size_exceeds(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the DataFrame's known input files total more than `limit_bytes`."""
    return any(total > limit_bytes for total in accumulate(iter_input_file_sizes(df)))


def input_size_at_most(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the input files total at most `limit_bytes`. False if none are known, as for a micro-batch."""
    return bool(df.inputFiles()) and not input_size_exceeds(df, limit_bytes)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a small marker file, or an empty string if it does not exist."""
    fs, marker_path = get_file_system(spark, path)
    if not fs.exists(marker_path):
        return ""
    with closing(fs.open(marker_path)) as stream:
        return bytes(
            spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(
                stream
            )
        ).decode()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a marker file. An interrupted write leaves it empty."""
    fs, marker_path = get_file_system(spark, path)
    with closing(fs.create(marker_path, True)) as stream:
        stream.write(text.encode())
