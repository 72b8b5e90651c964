"""Declarative data quality checks. All checks for a table are evaluated in a single pass.

A single invalid row fails a check. Null values fail only `not_null`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when


@dataclass(frozen=True)
class Check:
    """A validation rule for one column.

    Attributes:
        violations: Builds the aggregate expression that counts violations in a DataFrame.
        holds: Row-level predicate that is true for valid values, or None for table-level checks.
    """

    check_type: str
    column_name: str
    violations: Callable[[DataFrame], Column]
    holds: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class CheckResult:
    """The result of one check on a table of `element_count` rows."""

    check_type: str
    column_name: str
    element_count: int
    unexpected_count: int
    success: bool


def has_columns(expected_columns: Sequence[str]) -> Check:
    """Check that the table has exactly these columns, in this order. Data types are not compared."""
    return Check(
        "columns", "*", lambda df: lit(int(df.columns != list(expected_columns)))
    )


def not_null(column: str) -> Check:
    """Check that the column contains no nulls."""
    return _build_row_check("not_null", column, lambda value: value.isNotNull())


def in_set(column: str, allowed_values: Collection[Any]) -> Check:
    """Check that each value is in `allowed_values`. The comparison is case- and whitespace-sensitive."""
    return _build_row_check("in_set", column, lambda value: value.isin(*allowed_values))


def between(column: str, low: float, high: float | None = None) -> Check:
    """Check that each value is at least `low` and, if given, at most `high`."""
    return _build_row_check(
        "between",
        column,
        lambda value: value >= low if high is None else value.between(low, high),
    )


def matches(column: str, pattern: str) -> Check:
    """Check that each value fully matches the regular expression."""
    return _build_row_check(
        "regex", column, lambda value: value.rlike(rf"\A(?:{pattern})\z")
    )


def contains(column: str, *required_values: Any) -> Check:
    """Check that each required value occurs at least once. Each missing value counts as one violation."""

    def count_missing(df: DataFrame) -> Column:
        return sum(
            (count_if(df[column] == value) == 0).cast("int")
            for value in required_values
        )

    return Check("contains", column, count_missing)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> list[CheckResult]:
    """Evaluate the checks in a single aggregation. A check on a missing column reports one violation."""
    available_columns = {"*", *df.columns}
    count_exprs = [
        check.violations(df) if check.column_name in available_columns else lit(1)
        for check in checks
    ]
    ((row_count, *violation_counts),) = df.agg(F.count("*"), *count_exprs).collect()
    return [
        CheckResult(
            check.check_type, check.column_name, row_count, count, success=count == 0
        )
        for check, count in zip(checks, violation_counts)
    ]


def row_findings(checks: Sequence[Check]) -> list[Column]:
    """Return one struct column per row-level check, with the check and failing value, or null if the row passes."""

    def build_finding(check: Check) -> Column:
        value = col(check.column_name)
        failure_details = struct(
            lit(check.check_type).alias("check_type"),
            lit(check.column_name).alias("column_name"),
            value.cast("string").alias("unexpected_value"),
        )
        return when(~check.holds(value), failure_details)

    return [build_finding(check) for check in checks if check.holds]


def _build_row_check(
    check_type: str, column: str, predicate: Callable[[Column], Column]
) -> Check:
    return Check(
        check_type, column, lambda df: count_if(~predicate(df[column])), predicate
    )
