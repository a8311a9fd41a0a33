"""Column expressions for text: blank tests, trimming and strict number syntax.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.schema import EXACT_DECIMAL

# White space allowed around numbers: tab, line feed, vertical tab, form feed,
# carriage return and space.
_NUMBER_WS = "[\\t\\n\\x0B\\f\\r ]"
_NUMBER_WS_CHARACTERS = "\t\n\x0b\f\r "

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent, optional outer white space.  No thousands
# separators, no hexadecimal, no NaN or Infinity.
DECIMAL_TEXT = f"^{_NUMBER_WS}*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{_NUMBER_WS}*$"

# An integer: optional sign, digits, optional outer white space.
INTEGER_TEXT = f"^{_NUMBER_WS}*[+-]?[0-9]+{_NUMBER_WS}*$"


def is_blank(c: Column) -> Column:
    """True for null, empty or only Unicode white space (tabs and no-break spaces included)."""
    return c.isNull() | ~c.rlike("(?U)\\S")


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(c, "(?U)^\\s+|\\s+$", "")


def strip_number_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(_NUMBER_WS_CHARACTERS))


def parse_decimal_text(c: Column) -> tuple[Column, Column, Column]:
    """Parse strict decimal text.

    Returns ``(well_formed, value, negative)``: ``value`` is the exact
    decimal(38,18) or null when the text is malformed or too large to hold;
    ``negative`` tells whether a well-formed value is below zero, however small.
    """
    well_formed = F.coalesce(c.rlike(DECIMAL_TEXT), F.lit(False))
    stripped = strip_number_ws(c)
    value = F.when(well_formed, stripped.try_cast(EXACT_DECIMAL))
    negative = well_formed & stripped.rlike("^-[0-9.]*[1-9]")
    return well_formed, value, negative


def parse_integer_text(c: Column) -> tuple[Column, Column]:
    """Parse strict integer text: ``(well_formed, value)`` with a bigint value."""
    well_formed = F.coalesce(c.rlike(INTEGER_TEXT), F.lit(False))
    value = F.when(well_formed, strip_number_ws(c).try_cast("bigint"))
    return well_formed, value
