"""Exact arithmetic on dollar amounts.

Amounts are stored as doubles rounded to the cent. Floating-point addition depends on row order, so all sums
use 64-bit integer cents and convert back to dollars at the end. This is exact, independent of partitioning,
and several times faster than decimal sums.

A feed may also contain extreme amounts that overflow integer cents. Totals, means and differences therefore split
each amount into a high part (a multiple of about a billion dollars, which doubles add exactly) and a low part that
is converted to cents. Reports that rank, compare or accumulate use `to_cents_double`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from claimloom.functions.columns import ColumnOrName, as_column

_INTEGER_DECIMAL = "decimal(19, 0)"
_HIGH_PART_UNIT = 2.0**30


def cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents."""
    return rint(as_column(amount) * 100).cast("long")


def to_cents_double(amount: ColumnOrName) -> Column:
    """Convert dollars to whole cents as a double to avoid overflow. Sums stay exact up to 90 trillion dollars."""
    return rint(as_column(amount) * 100) + 0.0


def is_extreme_amount(amount_in_cents: ColumnOrName) -> Column:
    """Check whether an amount's magnitude exceeds about a billion dollars, too large for exact sums of squares."""
    return F.abs(cents_to_dollars(amount_in_cents)) > _HIGH_PART_UNIT


def cents_to_dollars(amount_in_cents: ColumnOrName) -> Column:
    """Convert cents to dollars."""
    return as_column(amount_in_cents) / 100


def divide_and_round(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 0
) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is zero."""
    quotient = try_divide(
        as_column(numerator).try_cast(_INTEGER_DECIMAL),
        as_column(denominator).try_cast(_INTEGER_DECIMAL),
    )
    return coalesce(
        F.round(quotient, scale).cast("double"),
        F.round(try_divide(numerator, denominator), scale),
    )


def subtract_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract `right` from `left`, exact to the cent."""
    return (
        _high_part(left)
        - _high_part(right)
        + cents_to_dollars(cents(_low_part(left)) - cents(_low_part(right)))
    )


def sum_cents(amount: ColumnOrName) -> Column:
    """Return the group's sum in cents as a double (see `to_cents_double`), or 0 if there are no non-null amounts."""
    return coalesce(_sum_in_cents(amount), lit(0.0))


def total(amount: ColumnOrName) -> Column:
    """Return the group's exact sum in dollars, or null if there are no non-null amounts."""
    return F.sum(_high_part(amount)) + cents_to_dollars(F.sum(cents(_low_part(amount))))


def sum_dollars_or_zero(amount: ColumnOrName) -> Column:
    """Return the group's exact sum in dollars, or 0 if there are no non-null amounts."""
    return coalesce(total(amount), lit(0.0))


def mean(amount: ColumnOrName, count: Column | None = None) -> Column:
    """Divide the group's sum by `count` (default: the non-null count), rounding half away from zero to the cent."""
    return cents_to_dollars(
        divide_and_round(
            _sum_in_cents(amount), F.count(amount) if count is None else count
        )
    )


def paid_to_billed_ratio(paid: ColumnOrName, billed: ColumnOrName) -> Column:
    """Return `paid` / `billed` to four decimal places, 0 if `billed` is zero, or null if it is null."""
    paid_cents = to_cents_double(paid)
    billed_cents = to_cents_double(billed)
    return when(as_column(billed) == 0, 0.0).otherwise(
        divide_and_round(paid_cents, billed_cents, 4)
    )


def _sum_in_cents(amount: ColumnOrName) -> Column:
    return F.sum(_high_part(amount)) * 100 + F.sum(cents(_low_part(amount)))


def _high_part(amount: ColumnOrName) -> Column:
    return rint(as_column(amount) / _HIGH_PART_UNIT) * _HIGH_PART_UNIT


def _low_part(amount: ColumnOrName) -> Column:
    return as_column(amount) - _high_part(amount)
