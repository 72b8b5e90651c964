"""Row fingerprints and deterministic, hash-based assignment of values to keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    conv,
    expr,
    get,
    lit,
    md5,
    sha2,
    substring,
    when,
)

from claimloom.functions.columns import ColumnOrName

# Row serialization format used for hashing. Changing these invalidates every stored fingerprint.
FINGERPRINT_SEPARATOR = "||"
FINGERPRINT_NULL = "<null>"


def concat_row_values(columns: Iterable[ColumnOrName]) -> Column:
    """Concatenate values without escaping, so values containing the separator or null token are ambiguous."""
    string_cols = [
        expr(f"string(`{col}`)") if isinstance(col, str) else col.cast("string")
        for col in columns
    ]
    return array_join(array(string_cols), FINGERPRINT_SEPARATOR, FINGERPRINT_NULL)


def fingerprint(columns: Iterable[ColumnOrName]) -> Column:
    """Return the SHA-256 hex digest of the columns as serialized by `concat_row_values`."""
    return sha2(concat_row_values(columns), 256)


def md5_mod(key: ColumnOrName, modulus: int) -> Column:
    """Return the key's MD5 digest, interpreted as an unsigned 128-bit integer, modulo `modulus`.

    No Spark numeric type holds 128 bits, so the two halves of the digest are combined as decimals.
    """
    if not 0 < modulus < 10**15:
        raise ValueError(
            f"The modulus must be positive and below 10**15, not {modulus}"
        )
    digest = md5(key)
    high, low = (
        conv(substring(digest, start, 16), 16, 10).cast("decimal(20, 0)")
        for start in (1, 17)
    )
    high_multiplier = lit(2**64 % modulus).cast("decimal(15, 0)")
    return ((high * high_multiplier + low) % modulus).cast("long")


def assign_uniform(key: ColumnOrName, labels: Sequence[str]) -> Column:
    """Hash each key to one of the labels with uniform probability."""
    return get(lit(list(labels)), md5_mod(key, len(labels)).cast("int"))


def assign_weighted(key: ColumnOrName, weights: Mapping[str, int]) -> Column:
    """Hash each key to a label with probability proportional to the label's integer weight."""
    bucket = md5_mod(key, sum(weights.values()))
    upper_bounds = accumulate(weights.values())
    return coalesce(
        *(when(bucket < bound, label) for label, bound in zip(weights, upper_bounds))
    )


def generate_surrogate_id(key: ColumnOrName, num_digits: int) -> Column:
    """Hash each key to a numeric string of exactly `num_digits` digits, with no check digit."""
    min_id = 10 ** (num_digits - 1)
    return (md5_mod(key, 9 * min_id) + min_id).cast("string")
