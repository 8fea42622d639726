"""Numeric parsing, unit conversion and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A plain integer: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that counts, maxima and averages skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round2_half_even(c: Column) -> Column:
    """Round to 2 decimals with ties to even on ``x * 100`` (``rint(x * 100) / 100``)."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def strip(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def parse_integer_text(text: Column) -> Column:
    """Trimmed text holding an integer, as bigint; NULL otherwise."""
    t = strip(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_decimal_text(text: Column) -> Column:
    """Spreadsheet number text as a double; NULL when empty or not a number.

    White space is trimmed and one trailing '%' removed; no rescaling, so
    '0.548' stays 0.548 and '76.6%' becomes 76.6.
    """
    t = strip(F.regexp_replace(strip(text), r"%\z", ""))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def celsius_tenths_to_fahrenheit(value: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit: v / 10.0 * 1.8 + 32."""
    return value.cast("double") / F.lit(10.0) * F.lit(1.8) + F.lit(32.0)


def divide_by_inch(value: Column) -> Column:
    """Precipitation divided by 25.4, as the warehouse defines it."""
    return value.cast("double") / F.lit(25.4)
