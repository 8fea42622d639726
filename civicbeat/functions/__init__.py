"""Column expressions used across the warehouse.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from Spark's own expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from civicbeat.functions.dates import (
    calendar_columns,
    day_key,
    local_day,
    month_start,
    unix_day_number,
    utc_day,
    year_start,
)
from civicbeat.functions.numbers import (
    celsius_tenths_to_fahrenheit,
    divide_by_inch,
    nan_to_null,
    parse_decimal_text,
    parse_integer_text,
    round2_half_even,
)
from civicbeat.functions.geo import web_mercator_x, web_mercator_y

__all__ = [
    "calendar_columns", "day_key", "local_day", "month_start", "unix_day_number", "utc_day",
    "year_start", "celsius_tenths_to_fahrenheit", "divide_by_inch", "nan_to_null",
    "parse_decimal_text", "parse_integer_text", "round2_half_even", "web_mercator_x",
    "web_mercator_y",
]
