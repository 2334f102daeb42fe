"""Column expressions for the text fields of the raw inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of actions and search phrases:
# space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def trimmed(col: str | Column) -> Column:
    """The text without leading or trailing white space; case is kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def is_digits(col: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))


def is_positive_digits(col: str | Column) -> Column:
    """Digits only, with at least one non-zero digit: an integer above zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"^[0-9]*[1-9][0-9]*\z"), F.lit(False))


def signed_integer(col: str | Column) -> Column:
    """The value of an optional '-' followed by ASCII digits; null for any other text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


def digits_value(col: str | Column) -> Column:
    """The integer value of an all-digits text; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_digits(c), c.try_cast("bigint"))
