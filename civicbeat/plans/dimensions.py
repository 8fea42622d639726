"""The three dimensions: calendar, offence code and location.

Code and location ids number the distinct natural keys without gaps from
1000 in ascending key order, so a rebuild from the same data gives the same
ids whatever the row order or partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicbeat import settings
from civicbeat.functions.dates import calendar_columns
from civicbeat.operators.keys import ranked_ids
from civicbeat.plans.extract import CODE_COLUMNS, LOCATION_COLUMNS

DATE_DIM_COLUMNS = [
    "date_id", "full_date", "year", "year_week", "year_day", "fiscal_year", "fiscal_qtr",
    "month", "month_name", "week_day", "day_name", "day_is_weekday",
]


def date_dim(spark: SparkSession, start: dt.date = settings.CALENDAR_START,
             end: dt.date = settings.CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (7,306 by default)."""
    days = (end - start).days + 1
    spine = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return spine.select(*calendar_columns(F.col("d")))


def keys_with_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct key tuples with their row counts (``rows``); each task
    reduces its own repeats before the shuffle."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))


def numbered_keys(rows: DataFrame, columns: list[str], id_col: str,
                  start: int = settings.FIRST_SURROGATE_ID, name: str = "keys") -> DataFrame:
    """Distinct key tuples of ``rows`` with gap-free ids in key order and
    their row counts; the counts also tell which keys are heavy."""
    return ranked_ids(keys_with_counts(rows, columns), columns, id_col, start, name=name)


def crime_code_dim(cleaned: DataFrame, start: int = settings.FIRST_SURROGATE_ID) -> DataFrame:
    """Distinct (fbi_code, primary_type) with code_id from ``start`` in key order."""
    return numbered_keys(cleaned, CODE_COLUMNS, "code_id", start, "crime_code_dim").drop("rows")


def location_dim(cleaned: DataFrame, start: int = settings.FIRST_SURROGATE_ID) -> DataFrame:
    """Distinct ten-column place tuples with location_id from ``start`` in key order."""
    return numbered_keys(cleaned, LOCATION_COLUMNS, "location_id", start, "location_dim").drop("rows")
