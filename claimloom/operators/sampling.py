"""Deterministic fixed-size sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from claimloom.operators.ordering import top_n_with_row_number

_RANDOM_BITS = 52


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are fewer.

    Each row gets an exponentially distributed waiting time derived from its content hash, and the rows with the
    smallest times are selected. The sample is therefore determined by the seed, regardless of input order or
    partitioning.

    Duplicate rows need independent waiting times, but numbering them would send a large group of duplicates to a
    single task. Among c copies, the gap between the (k - 1)-th and k-th order statistics is exponential with rate
    c - k + 1, so a group's smallest times can be derived from its count, and only those are generated.
    """
    if size < 1:
        raise ValueError(f"A sample holds at least one row, not {size}")
    groups = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    groups = groups.withColumn("_content", to_json(struct(*df.columns)))
    # Prune groups whose smallest waiting time is not in the top `size`, since none of their rows can be sampled.
    candidates = top_n_with_row_number(
        groups, [_exponential_gap(seed, lit(1)), "_content"], size, "_rank"
    )

    # Each higher-ranked group contributes at least one row, which bounds the copies needed from a candidate.
    copy_numbers = sequence(
        lit(1), least("_copies", size + 1 - col("_rank")).cast("int")
    )
    waiting_time = F.sum(_exponential_gap(seed, col("_copy"))).over(
        Window.partitionBy("_content").orderBy("_copy")
    )
    copies = candidates.repartition("_content").withColumn(
        "_copy", explode(copy_numbers)
    )
    with_waiting_times = copies.withColumn("_waiting_time", waiting_time).drop("_rank")
    return top_n_with_row_number(
        with_waiting_times, ["_waiting_time", "_content"], size, "_rank"
    ).select(df.columns)


def _exponential_gap(seed: int, copy_number: Column) -> Column:
    bits = shiftrightunsigned(
        xxhash64(lit(seed), "_content", copy_number), 64 - _RANDOM_BITS
    )
    uniform = (bits + 0.5) / 2.0**_RANDOM_BITS
    return -log(uniform) / (col("_copies") - copy_number + 1)
