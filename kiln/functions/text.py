"""Text tokens and numeric parsing for landed text fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact strings that stand for a missing value in the landed loan files.
# Matching is case- and space-sensitive: "na" and " NA" are kept as data.
NULL_TOKENS = ("", "NA", "null", "NULL")

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. Thousands separators, units and words do not match.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def clear_tokens(col: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the value is exactly one of ``tokens``, else the value unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def is_plain_number(col: Column | str) -> Column:
    """True when the text is a plain decimal number (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(PLAIN_NUMBER)


def parse_double(col: Column | str) -> Column:
    """The text as a double, or null when it is not a plain decimal number.

    Malformed text never fails the job (as a plain cast does under ANSI mode) and
    never yields NaN, because NaN is not a plain number.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_plain_number(c), c.try_cast("double"))
