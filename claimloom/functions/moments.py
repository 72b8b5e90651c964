"""Mean and standard deviation of amounts, computed from exact integer sums.

Spark's `stddev` uses floating point, so its last digits depend on partitioning. A claim exactly on a threshold
could be flagged in one run but not the next, and a flat fee could get a tiny non-zero variance. Exact sums
avoid both problems and also allow amounts to be subtracted after aggregation.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    rint,
    signum,
    sqrt,
    struct,
    transform,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from claimloom.functions.money import cents_to_dollars

_NARROW_DECIMAL = "decimal(19, 0)"
_WIDE_DECIMAL = "decimal(38, 0)"


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of amounts in cents."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def aggregate(cls, cents: Column, frequency: Column | None = None) -> Moments:
        """Aggregate the non-null amounts, weighting each by `frequency` (1 by default).

        Without `frequency`, sums that overflow are null.
        """
        if frequency is None:
            return cls(
                F.count(cents), try_sum(cents), try_sum(_multiply_narrow(cents, cents))
            )
        return cls(
            F.sum(frequency),
            F.sum(cents * frequency),
            F.sum(_multiply_narrow(cents * frequency, cents)),
        )

    @classmethod
    def unpack(cls, struct_col: Column) -> Moments:
        """Read the moments from a struct created by `pack`."""
        return cls(struct_col["count"], struct_col["total"], struct_col["squares"])

    def pack(self) -> Column:
        """Combine the three aggregates into a struct column."""
        return struct(
            self.count.alias("count"),
            self.total.alias("total"),
            self.squares.cast(_WIDE_DECIMAL).alias("squares"),
        )

    def without(self, cents: Column, frequency: Column) -> Moments:
        """Return the moments excluding `frequency` occurrences of an amount."""
        excluded_sum = cents * frequency
        return Moments(
            self.count - frequency,
            self.total - excluded_sum,
            self.squares - _multiply_narrow(excluded_sum, cents),
        )

    def mean(self) -> Column:
        """Return the unrounded mean in dollars."""
        return cents_to_dollars(
            try_divide(
                self.total.cast(_NARROW_DECIMAL), self.count.cast(_NARROW_DECIMAL)
            ).cast("double")
        )

    def stddev(self, sample: bool = False) -> Column:
        """Return the population or sample standard deviation in dollars, or null if there are too few values."""
        count, (_, remainder, shifted_sum_sq) = (
            nullifzero(self.count),
            self._around_whole_mean(),
        )
        centered_sum_sq = shifted_sum_sq.cast("double") - remainder / count * remainder
        return cents_to_dollars(
            sqrt(try_divide(centered_sum_sq, count - 1 if sample else count))
        )

    def threshold(self, sigmas: float, sample: bool = False) -> Column:
        """Return the mean plus `sigmas` standard deviations in dollars, adjusted so that amounts compare exactly.

        Rounding error can only misclassify the nearest whole cent. Integer arithmetic determines which side of the
        exact threshold that cent is on, and the result's least significant digit is adjusted if needed.
        """

        def correct_rounding(estimate: Column) -> Column:
            nearest_cents = rint(estimate * 100)
            sign = self._side(
                nearest_cents.try_cast("long"), Fraction(str(sigmas)) ** 2, sample
            )
            amount = cents_to_dollars(nearest_cents)
            candidates = array(
                greatest(estimate, next_double_up(amount)),
                amount,
                least(estimate, next_double_down(amount)),
            )
            return coalesce(get(candidates, sign + 1), estimate)

        return transform(
            array(self.mean() + sigmas * self.stddev(sample)), correct_rounding
        )[0]

    def _around_whole_mean(self) -> tuple[Column, Column, Column]:
        """Return the truncated mean, the division remainder and the exact sum of squared deviations from that mean."""
        count = nullifzero(self.count)
        truncated_mean = call_function("div", self.total, count)
        remainder = self.total % count
        return (
            truncated_mean,
            remainder,
            self.squares
            - _multiply_narrow(truncated_mean, try_add(self.total, remainder)),
        )

    def _side(self, cents: Column, sigmas_squared: Fraction, sample: bool) -> Column:
        """Return -1, 0 or 1 for an amount below, at or above the threshold, or null on 38-digit decimal overflow.

        With n amounts and d = n * x - total, this is the sign of (n or n - 1) * d^2 - k^2 * n * (n * squares - total^2),
        rearranged so that the large terms cancel before they are multiplied by n.
        """
        truncated_mean, remainder, shifted_sum_sq = self._around_whole_mean()
        numerator = lit(sigmas_squared.numerator)
        denominator = lit(sigmas_squared.denominator)
        scaled_deviation = try_subtract(
            _multiply_wide(self.count, try_subtract(cents, truncated_mean)), remainder
        )
        scaled_variance = try_subtract(
            _multiply_wide(self.count, shifted_sum_sq),
            _multiply_wide(remainder, remainder),
        )
        deviation_term = _multiply_wide(denominator, scaled_deviation, scaled_deviation)
        excess = try_subtract(
            deviation_term, _multiply_wide(numerator, scaled_variance)
        )
        if sample:
            excess = try_subtract(_multiply_wide(self.count, excess), deviation_term)
        return when(scaled_deviation < 0, -1).otherwise(signum(excess).cast("int"))


def approx_mean_and_stddev(
    cents: Column, frequency: Column, sample: bool = False
) -> tuple[Column, Column]:
    """Aggregate a histogram's mean and standard deviation in dollars, using floating point for extreme amounts."""
    count = F.sum(frequency)
    total = F.sum(cents * frequency)
    centered_sum_sq = greatest(
        F.sum(cents * cents * frequency) - total / count * total, lit(0.0)
    )
    return cents_to_dollars(total / count), cents_to_dollars(
        sqrt(try_divide(centered_sum_sq, count - 1 if sample else count))
    )


def next_double_up(value: Column) -> Column:
    """Increase a double by roughly one unit in the last place (ULP)."""
    return value + F.abs(value) * sys.float_info.epsilon + sys.float_info.min


def next_double_down(value: Column) -> Column:
    """Decrease a double by roughly one unit in the last place (ULP)."""
    return -next_double_up(-value)


def _multiply_narrow(left: Column, right: Column) -> Column:
    return left.cast(_NARROW_DECIMAL) * right.cast(_NARROW_DECIMAL)


def _multiply_wide(*factors: Column) -> Column:
    return reduce(try_multiply, (factor.cast(_WIDE_DECIMAL) for factor in factors))
