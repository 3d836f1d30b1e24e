"""Typed values from text cells.

The annual panel arrives as text: years such as ` 2007`, `2007.0` or `x`,
and counts such as `708.5`, an empty string or `n/a`.  These expressions
turn valid text into numbers and everything else into null, without the
silent leniency of a plain cast (a cast to int accepts `2007.0` under some
settings, a cast to double accepts `NaN` and `1d`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits only: a base-10 integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_integer_text(c: Column | str) -> Column:
    """True when the trimmed text is a signed base-10 integer; null for null."""
    return strip_space(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; null for null."""
    return strip_space(c).rlike(DECIMAL_PATTERN)


def parse_period(c: Column | str) -> Column:
    """Year text to int: trimmed integer text, else null (`2007.0`, `x`, empty)."""
    return F.when(is_integer_text(c), strip_space(c).try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Count text to double: trimmed decimal text, else null (empty, `n/a`)."""
    return F.when(is_decimal_text(c), strip_space(c).try_cast("double"))


def clean_double(c: Column | str) -> Column:
    """A double with NaN read as null, so sums skip it as they skip nulls."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def period_of(date: Column | str) -> Column:
    """Calendar year of a date or timestamp, as int."""
    return F.year(_col(date)).cast("int")
