"""Numeric parsing. Invalid input returns null and never raises an error.

A plain cast is not enough: it accepts ``1200d`` and ``NaN``, and rejects ``1_000`` and numbers
padded with non-breaking spaces.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    regexp_extract,
    replace,
    substring,
    when,
)

_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_INTEGER = rf"[+-]?{_DIGITS}"
_DECIMAL = rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE]{_INTEGER})?"


def _read(text: Column, pattern: str, data_type: str) -> Column:
    literal = regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1)
    return replace(literal, lit("_")).try_cast(data_type)


def _is_safe_to_cast(text: Column) -> Column:
    """Check that the text starts with 1-9 and ends with a digit, so a cast cannot misparse it."""
    return substring(text, 1, 1).between("1", "9") & substring(text, -1, 1).between(
        "0", "9"
    )


def parse_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    fast_path = when(_is_safe_to_cast(text), text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    return nanvl(
        coalesce(fast_path, _read(text, _DECIMAL, "double")) % math.inf, lit(None)
    )


def parse_money(text: Column) -> Column:
    """Parse an amount that may contain dollar signs and commas, such as ``$45,200.00``."""
    return parse_number(replace(replace(text, lit("$")), lit(",")))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer: ``036`` returns 36, and ``36.0`` returns null."""
    return _read(text, _INTEGER, "int")
