"""Extraction of the four landed feeds.

* Incidents: the landing holds every delivered version of every report; the
  current state is the latest version per ``unique_key``.  The warehouse
  extract is the 16 analysis columns of the incidents dated 2011-2019.
* Weather: result pages are parsed once into a VARIANT; a page is valid
  when its status is 200 and its body a JSON object with a ``results``
  array.  Per request (station, datatype, year, page) the latest valid fetch
  wins; ties are all used.
* Unemployment: the latest release per series and period; periods must read
  ``yyyy-MM`` with month 01-12 (13 is the annual average).
* Graduation: fixed cell positions of exported cohort sheets.

Every extract used by the warehouse raises ``EmptyExtractError`` naming its
feed when it comes out empty.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicbeat import settings
from civicbeat.functions.dates import local_day
from civicbeat.functions.numbers import (
    celsius_tenths_to_fahrenheit,
    divide_by_inch,
    parse_decimal_text,
    parse_integer_text,
)
from civicbeat.operators.versions import latest_of_repeated, latest_per_key
from civicbeat.sources.landing import INCIDENT_RECORDS_SCHEMA

log = logging.getLogger(__name__)

INCIDENT_COLUMNS = [f.name for f in INCIDENT_RECORDS_SCHEMA.fields]
EXTRACT_COLUMNS = [
    "arrest", "domestic", "description", "primary_type", "fbi_code", "location_description",
    "community_area", "district", "ward", "beat", "block", "latitude", "longitude",
    "x_coordinate", "y_coordinate", "date",
]
LOCATION_COLUMNS = [
    "location_description", "community_area", "district", "ward", "beat", "block",
    "latitude", "longitude", "x_coordinate", "y_coordinate",
]
CODE_COLUMNS = ["fbi_code", "primary_type"]

# A period of the labor release log: four digits, '-', month 01..13.
PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-3])\z"
REQUEST_KEYS = ["station_id", "datatype_id", "year", "page_no"]


class EmptyExtractError(RuntimeError):
    """An extract produced no rows; the message names the feed."""

    def __init__(self, feed: str):
        super().__init__(f"extract of the {feed} feed is empty")
        self.feed = feed


def require_rows(df: DataFrame, feed: str) -> int:
    """Count the extract, log it, and raise when it is empty."""
    n = df.count()
    log.info("extracted %d rows from the %s feed", n, feed)
    if n == 0:
        raise EmptyExtractError(feed)
    return n


# ---------------------------------------------------------------- incidents

def current_incidents(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``unique_key``: its latest version (greatest ``updated_on``)."""
    columns = list(columns) if columns is not None else [c for c in INCIDENT_COLUMNS if c != "unique_key"]
    return latest_of_repeated(records, "unique_key", "updated_on", columns)


def incidents_in_range(current: DataFrame, start=settings.INCIDENT_START,
                       end=settings.INCIDENT_END, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """The 16 extract columns (or ``columns``) of current incidents with ``start <= date < end``."""
    return current.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))) \
        .select(*columns)


def extract_incidents(records: DataFrame, start=settings.INCIDENT_START,
                      end=settings.INCIDENT_END) -> DataFrame:
    """The warehouse's incident extract; reads only the columns it needs."""
    current = current_incidents(records, EXTRACT_COLUMNS)
    return incidents_in_range(current, start, end)


# ------------------------------------------------------------------ weather

# Type the results array is read as: one VARIANT per reading.
RESULTS_TYPE = "array<variant>"


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``results`` (array of VARIANT, NULL if unusable) and the
    first reason a page cannot be used, before choosing among fetches:
    'status', 'unparseable' or 'no_results' (NULL when the page is valid)."""
    doc = F.try_parse_json(F.col("body"))
    results = F.try_variant_get(doc, "$.results", RESULTS_TYPE)
    ok_status = F.coalesce(F.col("http_status") == F.lit(200), F.lit(False))
    reason = (F.when(~ok_status, F.lit("status"))
              .when(F.col("body").isNull() | doc.isNull(), F.lit("unparseable"))
              .when(results.isNull(), F.lit("no_results")))
    return pages.select(
        "page_id", *REQUEST_KEYS, "fetched_at", "http_status",
        F.when(reason.isNull(), results).alias("results"),
        reason.alias("reason"),
    )


def choose_pages(classified: DataFrame) -> DataFrame:
    """Valid pages with ``used`` telling whether the page is the latest valid
    fetch of its request (ties on the latest fetch are all used).

    The latest fetch time per request comes from a narrow aggregate; it is
    joined back to the pages, which carry their parsed readings.
    """
    valid = classified.where(F.col("reason").isNull())
    latest = valid.groupBy(*REQUEST_KEYS).agg(F.max("fetched_at").alias("__latest"))
    return (valid.join(latest, REQUEST_KEYS, "inner")
            .withColumn("used", F.col("fetched_at") == F.col("__latest"))
            .drop("__latest"))


def page_rejects(classified: DataFrame) -> DataFrame:
    """Every unused page with its reason: status, unparseable, no_results or superseded."""
    bad = classified.where(F.col("reason").isNotNull()) \
        .select("page_id", "station_id", "datatype_id", "year", "fetched_at", "reason")
    superseded = choose_pages(classified).where(~F.col("used")) \
        .select("page_id", "station_id", "datatype_id", "year", "fetched_at",
                F.lit("superseded").alias("reason"))
    return bad.unionByName(superseded)


def page_readings(used_pages: DataFrame) -> DataFrame:
    """Explode used pages into readings whose datatype equals the page's.

    Columns: station_id, datatype_id, page year, reading time
    (timestamp_ntz) and value (double).
    """
    r = F.col("__r")
    readings = used_pages.select("station_id", "datatype_id", "year",
                                 F.explode("results").alias("__r"))
    return readings.select(
        "station_id", "datatype_id", "year",
        F.try_variant_get(r, "$.datatype", "string").alias("reading_datatype"),
        F.try_variant_get(r, "$.date", "string").try_cast("timestamp_ntz").alias("date"),
        F.try_variant_get(r, "$.value", "double").alias("value"),
    ).where(F.col("reading_datatype") == F.col("datatype_id")).drop("reading_datatype")


def weather_readings(pages: DataFrame, stations: Sequence[str] | None = None,
                     years: tuple[int, int] | None = None,
                     datatypes: Sequence[str] = (settings.TEMPERATURE, settings.PRECIPITATION)) -> DataFrame:
    """Readings of the used pages, optionally narrowed by station and requested year.

    The narrowing predicates are on landing columns, so they reach the scan.
    ``pages`` are landed pages or those that ``classify_pages`` has parsed.
    """
    if stations is not None:
        pages = pages.where(F.col("station_id").isin(list(stations)))
    if years is not None:
        pages = pages.where(F.col("year").between(years[0], years[1]))
    pages = pages.where(F.col("datatype_id").isin(list(datatypes)))
    classified = pages if "results" in pages.columns else classify_pages(pages)
    used = choose_pages(classified).where(F.col("used"))
    return page_readings(used)


def extract_weather(pages: DataFrame, station: str = settings.CITY_WEATHER_STATION,
                    first_year: int = settings.INDICATOR_FIRST_YEAR,
                    last_year: int = settings.INDICATOR_LAST_YEAR) -> DataFrame:
    """Daily temp (F) and prcp of one station: every TOBS reading paired with
    every PRCP reading of equal date, so a day missing either is absent and a
    repeated reading multiplies rows."""
    readings = weather_readings(pages, [station], (first_year, last_year))
    temps = readings.where(F.col("datatype_id") == settings.TEMPERATURE) \
        .select("date", celsius_tenths_to_fahrenheit(F.col("value")).alias("temp"))
    prcps = readings.where(F.col("datatype_id") == settings.PRECIPITATION) \
        .select("date", divide_by_inch(F.col("value")).alias("prcp"))
    return temps.join(prcps, "date", "inner").select("date", "temp", "prcp")


def weather_daily(pages: DataFrame) -> DataFrame:
    """Per station and day: average temp (F) of its TOBS readings and average
    prcp of its PRCP readings; NULL when that datatype has no reading."""
    readings = weather_readings(pages).where(F.col("date").isNotNull())
    is_t = F.col("datatype_id") == settings.TEMPERATURE
    is_p = F.col("datatype_id") == settings.PRECIPITATION
    return readings.groupBy("station_id", local_day(F.col("date")).alias("date")).agg(
        F.avg(F.when(is_t, celsius_tenths_to_fahrenheit(F.col("value")))).alias("temp"),
        F.avg(F.when(is_p, divide_by_inch(F.col("value")))).alias("prcp"),
    )


def weather_monthly(daily: DataFrame) -> DataFrame:
    """Per station and month: days, days with a temperature, mean and highest
    temperature, and total precipitation."""
    return daily.groupBy("station_id", F.trunc("date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count("temp").alias("temp_days"),
        F.avg("temp").alias("avg_temp"),
        F.max("temp").alias("max_temp"),
        F.sum("prcp").alias("total_prcp"),
    )


# ------------------------------------------------------------- unemployment

def valid_period(period: Column) -> Column:
    return F.coalesce(period.rlike(PERIOD_PATTERN), F.lit(False))


def period_rejects(series: DataFrame) -> DataFrame:
    """Release-log rows whose period is not ``yyyy-MM`` with month 01..13."""
    return series.where(~valid_period(F.col("period")))


def series_current(series: DataFrame) -> DataFrame:
    """Latest release per (series_id, period) with its version count."""
    valid = series.where(valid_period(F.col("period")))
    packed = F.struct(F.col("released_at"), F.col("value"), F.col("footnote_codes"))
    current = valid.groupBy("series_id", "period").agg(
        F.max(packed).alias("__latest"),
        F.count_distinct("released_at").alias("versions"),
    )
    month = F.substring("period", 6, 2).cast("int")
    return current.select(
        "series_id", "period",
        F.when(month <= 12, F.to_date(F.concat(F.col("period"), F.lit("-01")))).alias("period_start"),
        (month == 13).alias("is_annual"),
        F.col("__latest.value").alias("value"),
        F.col("__latest.footnote_codes").alias("footnote_codes"),
        F.col("__latest.released_at").alias("released_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def extract_unemployment(series: DataFrame, series_id: str = settings.CITY_UNEMPLOYMENT_SERIES,
                         first_year: int = settings.INDICATOR_FIRST_YEAR,
                         last_year: int = settings.INDICATOR_LAST_YEAR, keep: tuple[str, ...] = ()) -> DataFrame:
    """Monthly rate of one series: date (first of month) and unemployment_rate; a series for each value of ``keep``."""
    one = series.where(F.col("series_id") == series_id)
    monthly = one.where(valid_period(F.col("period")))
    year = F.substring("period", 1, 4).cast("int")
    month = F.substring("period", 6, 2).cast("int")
    monthly = monthly.where((month <= 12) & year.between(first_year, last_year))
    latest = latest_per_key(monthly, [*keep, "period"], "released_at", ["value"])
    return latest.select(*keep, F.to_date(F.concat(F.col("period"), F.lit("-01"))).alias("date"),
                         F.col("value").alias("unemployment_rate"))


def annual_average_check(current: DataFrame) -> DataFrame:
    """Per series and year: the published annual average against the mean of
    the current monthly values."""
    annual = F.col("is_annual")
    monthly_value = F.when(~annual & F.col("value").isNotNull(), F.col("value"))
    out = current.groupBy("series_id", F.substring("period", 1, 4).cast("bigint").alias("year")).agg(
        F.max(F.when(annual, F.col("value"))).alias("published_annual"),
        F.count(monthly_value).alias("months"),
        F.avg(monthly_value).alias("monthly_mean"),
    )
    return out.withColumn("difference", F.col("published_annual") - F.col("monthly_mean"))


# --------------------------------------------------------------- graduation

def grid_series(cells: DataFrame, columns: Sequence[int] = settings.ALL_GRID_COLUMNS,
                year_row: int = settings.GRID_YEAR_ROW, rate_row: int = settings.GRID_RATE_ROW) -> DataFrame:
    """Turn a year row and a rate row of every sheet into (workbook,
    sheet_name, column_no, year, rate) records.

    Only the two rows are read (pushed to the scan); repeated copies of a row
    are identical, so taking the maximum per cell position removes them.
    """
    rows = cells.where(F.col("row_no").isin(year_row, rate_row))
    stacked = rows.select(
        "workbook", "sheet_name", "row_no",
        F.inline(F.array(*[F.struct(F.lit(i).cast("bigint").alias("column_no"),
                                    F.col(f"c{i}").alias("text")) for i in columns])),
    )
    per_cell = stacked.groupBy("workbook", "sheet_name", "column_no").agg(
        F.max(F.when(F.col("row_no") == year_row, F.col("text"))).alias("year_text"),
        F.max(F.when(F.col("row_no") == rate_row, F.col("text"))).alias("rate_text"),
    )
    year = parse_integer_text(F.col("year_text"))
    return per_cell.where(year.isNotNull()).select(
        "workbook", "sheet_name", "column_no", year.alias("year"),
        parse_decimal_text(F.col("rate_text")).alias("rate"))


def extract_graduation(cells: DataFrame, workbook: str = settings.CITY_COHORT_WORKBOOK,
                       sheet: str = settings.CITY_COHORT_SHEET,
                       columns: Sequence[int] = settings.CITY_GRID_COLUMNS) -> DataFrame:
    """Yearly graduation rate of the city's cohort sheet: year and grad_rate."""
    one = cells.where((F.col("workbook") == workbook) & (F.col("sheet_name") == sheet))
    return grid_series(one, columns).select("year", F.col("rate").alias("grad_rate"))
