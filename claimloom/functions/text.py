"""Text normalization and strict parsing."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    initcap,
    lit,
    nullif,
    regexp_replace,
    split,
    transform,
    trim,
    upper,
    when,
)

from claimloom.functions.columns import ColumnOrName, as_column

# Spark's cast also accepts "NaN", "1d" and hexadecimal floats, none of which is a valid amount.
_DECIMAL_NUMBER = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_SURROUNDING_WHITE_SPACE = r"(?U)^\s++|(?<!\s)\s++\z"
_START_OF_LETTERS = r"(?<!\p{L})(?=\p{L})"


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a code, such as a state or status."""
    return upper(trim(text))


def capitalized_words(text: ColumnOrName) -> Column:
    """Trim the text and capitalize each space-separated word, e.g. `Ob/gyn`."""
    return initcap(trim(text))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters regardless of the delimiter, e.g. `Ob/Gyn`, `24Hr`."""
    return array_join(
        transform(split(text, _START_OF_LETTERS), lambda segment: initcap(segment)), ""
    )


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace, unlike `trim`, which removes only spaces."""
    return regexp_replace(text, _SURROUNDING_WHITE_SPACE, "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return coalesce(nullif(text, lit("")), lit(default))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal number exactly, to 18 places. Return null for other input (`$5`, `1,200.00`)."""
    return _null_if_not_numeric(text).try_cast("decimal(38, 18)")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a plain decimal number as a finite double. Return null for other input."""
    number = _null_if_not_numeric(text).try_cast("double")
    return when(F.abs(number) <= sys.float_info.max, number)


def _null_if_not_numeric(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text.rlike(_DECIMAL_NUMBER), text)
