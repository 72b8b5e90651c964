"""Join and key-filtering helpers for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from claimloom.sources.files import input_size_at_most

KEY_FILTER_SLOTS = 1 << 21
# Up to this input file size, joining directly is cheaper than prefiltering.
UNFILTERED_LIMIT_BYTES = 32 * 2**20


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality, allowing Spark to split skewed keys across tasks.

    Spark broadcasts `other` only if its estimated size is small enough. Otherwise adaptive query execution
    splits skewed partitions, unless the join shares its shuffle with an adjacent aggregation, as it would
    in "count per key, then join back". A null-safe join always gets its own shuffles.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `wanted`. Null keys never match."""
    return null_safe_join(
        rows, wanted.select(*keys).dropna().distinct(), keys, "left_semi"
    )


def likely_having_keys(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    slots: int = KEY_FILTER_SLOTS,
) -> DataFrame:
    """Return all rows whose key exists in `wanted`, plus some false positives, without shuffling `rows`.

    Only a Bloom filter of at most `slots` 64-bit words is broadcast, regardless of the size of `wanted`. The
    false positive rate is about 1% at up to five keys per slot and increases beyond that.
    """
    return _join_key_filter(rows, wanted, keys, slots, "left_semi")


def surely_lacking_keys(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    slots: int = KEY_FILTER_SLOTS,
) -> DataFrame:
    """Return the rows rejected by the Bloom filter, the exact complement of `likely_having_keys`."""
    return _join_key_filter(rows, wanted, keys, slots, "left_anti")


def prefilter_for_join(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter to a large input before a join with `wanted`. Small inputs are returned unchanged."""
    return (
        rows
        if input_size_at_most(rows, UNFILTERED_LIMIT_BYTES)
        else likely_having_keys(rows, wanted, keys)
    )


def transform_matching_rows(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a join transformation that affects only rows with a key in `wanted`.

    For large inputs, most other rows bypass the join and its shuffle, and get nulls in the columns that
    `transform` adds.
    """
    if input_size_at_most(rows, UNFILTERED_LIMIT_BYTES):
        return transform(rows)
    transformed = transform(likely_having_keys(rows, wanted, keys))
    return transformed.unionByName(
        surely_lacking_keys(rows, wanted, keys), allowMissingColumns=True
    )


def get_frequent_keys(rows: DataFrame, key: str, approx_count: int) -> DataFrame:
    """Return roughly `approx_count` of the most frequent non-null keys, breaking ties by hash.

    Only distinct frequencies are ranked, and n rows have fewer than sqrt(2n) of them.
    """
    counts = rows.dropna(subset=[key]).groupBy(key).agg(count("*").alias("_frequency"))
    keys_before = F.sum("_keys").over(Window.orderBy(desc("_frequency"))) - col("_keys")
    histogram = (
        counts.groupBy("_frequency")
        .agg(count("*").alias("_keys"))
        .withColumn("_room", approx_count - keys_before)
    )
    is_selected = pmod(xxhash64(key), "_keys") < col("_room")
    return (
        counts.join(broadcast(histogram), "_frequency").filter(is_selected).select(key)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def _join_key_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], slots: int, how: str
) -> DataFrame:
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )
    slot = pmod(shiftright(key_hash, 18), lit(slots))
    bloom_filter = wanted.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_word"))
    might_contain = (slot == col("_slot")) & (mask.bitwiseAND(col("_word")) == mask)
    return rows.join(broadcast(bloom_filter), might_contain, how)
