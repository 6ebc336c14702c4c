"""Parsing of the landed quantity text.

The quantity arrives as free text. A value is usable when, after removing outer
white space, it reads as a decimal number (optional sign, digits, optional
fraction, optional exponent) that is a whole number inside the 32-bit integer
range. ``'2.0'``, ``'+3'``, ``'07'``, ``'1e2'`` and ``' 4 '`` are usable;
``'1,5'``, ``'0.5'``, ``'dois'``, ``''`` and ``'4294967296'`` are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number syntax accepted for a quantity: sign, digits, fraction, exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Digits that are always in integer range.
PLAIN_PATTERN = r"^[0-9]{1,9}\z"


def strip_outer_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(text, F.lit(" \t\n\x0b\f\r"))


def parse_quantity(text: Column) -> Column:
    """Return the whole-number quantity as ``int``, or null when it is unusable.

    The text is checked against :data:`NUMBER_PATTERN` first, so Spark's own,
    more lenient casts never decide what is a number. Whether it is whole follows
    from its digits and exponent alone, since both casts round: the digits must end
    in at least as many zeros as there are places behind the decimal point. Plain
    digits, which nearly all lines have, need none of this and are cast directly.
    """
    return F.when(text.rlike(PLAIN_PATTERN), text.cast("int")).otherwise(_checked_quantity(text))


def _checked_quantity(text: Column) -> Column:
    # Kept short: Java never compiles a method of more than 8,000 bytes, and this becomes part of the one
    # that Spark generates for a whole stage, which would then run several times slower.
    s = strip_outer_space(text)
    digits = F.regexp_replace(s, r"[eE].*$|[^0-9]", "")
    significant = F.rtrim(digits, F.lit("0"))
    fraction = F.length(F.regexp_extract(s, r"\.([0-9]+)", 1))
    exponent = F.coalesce(F.regexp_extract(s, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    tiny = s.rlike(r"[eE]-[0-9]*[1-9][0-9]{9,}$")
    whole = (significant == "") | (~tiny & (F.length(digits) - F.length(significant) >= fraction - exponent))
    # Null beyond the integer range.
    return F.when(s.rlike(NUMBER_PATTERN) & whole, s.try_cast("decimal(38,18)").try_cast("int"))
