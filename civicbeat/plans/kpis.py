"""KPI queries over the analysis model.

Each KPI is a star query: the fact union joined to the dimensions it names,
a closed date range on the calendar, then one grouped aggregation.  Counting
``code_id`` counts incidents only, because indicator rows have no code; a
period with only indicator rows therefore counts 0 incidents, and one with
only incidents has a NULL indicator.  Indicators are repeated per day, so
the period's value is their maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat import settings
from civicbeat.functions.dates import unix_day_number
from civicbeat.functions.geo import web_mercator_x, web_mercator_y
from civicbeat.operators.star import StarModel, star_query
from civicbeat.operators.trend import with_trend, with_trend_ranges

KPI3_COLUMNS = ["district", "latitude", "longitude", "block", "crime_count", "max_beat",
                "max_community_area", "max_ward"]


def arrest_rate(model: StarModel, period=settings.KPI_ARREST_RANGE) -> DataFrame:
    """KPI 1: percentage of incidents with an arrest per district."""
    return star_query(
        model, ["district"], [("percentage_arrested", "pct_true", "arrest")],
        [("full_date", "between", period), ("location_id", "not_null")])


def crimes_vs_temperature(model: StarModel, period=settings.KPI_TEMPERATURE_RANGE) -> DataFrame:
    """KPI 2: incidents and the highest daily temperature per month."""
    return star_query(
        model, [("full_date", "month")],
        [("crime_count", "count", "code_id"), ("max_temp", "max", "temp")],
        [("full_date", "between", period)])


def crimes_by_location(model: StarModel, period=settings.KPI_LOCATION_RANGE) -> DataFrame:
    """KPI 3: incidents per map point with its district and block."""
    out = star_query(
        model, ["district", "latitude", "longitude", "block"],
        [("crime_count", "count_rows", None), ("max_beat", "max", "beat"),
         ("max_community_area", "max", "community_area"), ("max_ward", "max", "ward")],
        [("full_date", "between", period)])
    return out.select(*KPI3_COLUMNS)


def crimes_by_location_page(model: StarModel, district: int = settings.KPI_LOCATION_PAGE_DISTRICT,
                            period=settings.KPI_LOCATION_RANGE) -> DataFrame:
    """KPI 3 as saved on its page: one district's points (selected after grouping)."""
    return crimes_by_location(model, period).where(F.col("district") == F.lit(district))


def points_in_viewport(points: DataFrame, x_range=settings.MAP_VIEWPORT_X,
                       y_range=settings.MAP_VIEWPORT_Y) -> DataFrame:
    """Map points whose web-mercator projection lies inside the box."""
    mx = web_mercator_x(F.col("longitude"))
    my = web_mercator_y(F.col("latitude"))
    return points.where(mx.between(x_range[0], x_range[1]) & my.between(y_range[0], y_range[1]))


def point_place(model: StarModel, period=settings.KPI_LOCATION_RANGE) -> DataFrame:
    """Per KPI 3 point: its kind of place if unique, '*' if several, NULL if none."""
    return star_query(
        model, ["district", "latitude", "longitude", "block"],
        [("place", "attr", "location_description")],
        [("full_date", "between", period)])


def crimes_vs_graduation(model: StarModel, period=settings.KPI_GRADUATION_RANGE) -> DataFrame:
    """KPI 4: incidents and the graduation rate per year."""
    return star_query(
        model, [("full_date", "year")],
        [("crime_count", "count", "code_id"), ("grad_rate", "max", "grad_rate")],
        [("full_date", "between", period)])


def crimes_vs_unemployment(model: StarModel, period=settings.KPI_UNEMPLOYMENT_RANGE) -> DataFrame:
    """KPI 5: incidents and the unemployment rate per month."""
    return star_query(
        model, [("full_date", "month")],
        [("crime_count", "count", "code_id"), ("unemployment_rate", "max", "unemployment_rate")],
        [("full_date", "between", period)])


def _measure_points(monthly: DataFrame) -> DataFrame:
    """KPI 5 rows as (measure, month_start, x, value) points."""
    return monthly.select(
        "month_start",
        F.inline(F.array(
            F.struct(F.lit("crime_count").alias("measure"), F.col("crime_count").cast("double").alias("value")),
            F.struct(F.lit("unemployment_rate").alias("measure"),
                     F.col("unemployment_rate").cast("double").alias("value")),
        )),
    ).withColumn("x", unix_day_number(F.col("month_start")))


def trend_lines(monthly: DataFrame) -> DataFrame:
    """Both KPI 5 trend lines: each measure fitted by least squares against
    days since 1970-01-01, with the fitted value on every month."""
    points = _measure_points(monthly)
    out = with_trend(points, ["measure"], "x", "value")
    return out.select("measure", "month_start", "value", "fitted", "slope", "intercept")


def trend_ranges(monthly: DataFrame) -> DataFrame:
    """Both KPI 5 trend lines with the range that holds 95% of the lines through resampled months."""
    out = with_trend_ranges(_measure_points(monthly), ["measure"], "x", "value", "month_start")
    return out.select("measure", "month_start", "value", "fitted", "fitted_low", "fitted_high", "slope", "slope_low", "slope_high")


def forecast(monthly: DataFrame, start: dt.date = settings.FORECAST_START,
             months: int = settings.FORECAST_MONTHS) -> DataFrame:
    """Project the KPI 5 incident trend line over ``months`` months from ``start``."""
    points = _measure_points(monthly).where(F.col("measure") == "crime_count")
    # A global aggregate has exactly one row, so the 12 months are returned
    # (with NULL forecasts) even when there is nothing to fit.
    fit = points.agg(F.regr_slope(F.col("value"), F.col("x")).alias("slope"),
                     F.regr_intercept(F.col("value"), F.col("x")).alias("intercept"))
    month_starts = F.sequence(F.lit(start), F.add_months(F.lit(start), months - 1),
                              F.expr("INTERVAL 1 MONTH"))
    rows = fit.select("slope", "intercept", F.explode(month_starts).alias("month_start"))
    return rows.select(
        "month_start",
        (F.col("intercept") + F.col("slope") * unix_day_number(F.col("month_start"))).alias("forecast"),
        "slope", "intercept")


def measure_counts(model: StarModel, code_ids=settings.MEASURE_CODE_IDS) -> DataFrame:
    """Per year: incidents, the two declared code counts, arrests and non-arrests."""
    a, b = code_ids
    return star_query(
        model, ["year"],
        [("incidents", "count_rows", None), ("code_1001", "count_eq", "code_id", a),
         ("code_1002", "count_eq", "code_id", b), ("arrested", "count_true", "arrest"),
         ("not_arrested", "count_false", "arrest")],
        [("code_id", "not_null")])


def district_centroids(model: StarModel) -> DataFrame:
    """Per district: incidents, average position and the sum of ward numbers."""
    return star_query(
        model, ["district"],
        [("incidents", "count_rows", None), ("avg_latitude", "avg", "latitude"),
         ("avg_longitude", "avg", "longitude"), ("sum_ward", "sum", "ward")])


def code_variety(model: StarModel) -> DataFrame:
    """Per district: incidents, distinct offence codes and distinct locations."""
    return star_query(
        model, ["district"],
        [("incidents", "count_rows", None), ("distinct_codes", "count_distinct", "code_id"),
         ("distinct_locations", "count_distinct", "location_id")])


def crimes_vs_weather_daily(model: StarModel) -> DataFrame:
    """Per day with any fact row: incidents, highest temperature and precipitation."""
    return star_query(
        model, ["full_date"],
        [("crime_count", "count", "code_id"), ("max_temp", "max", "temp"), ("max_prcp", "max", "prcp")])


def arrest_rate_by_type(model: StarModel) -> DataFrame:
    """Per offence category: incidents, arrests and the arrest percentage."""
    return star_query(
        model, ["primary_type"],
        [("incidents", "count_rows", None), ("arrests", "count_true", "arrest"),
         ("percentage_arrested", "pct_true", "arrest")])


def crimes_by_weekday(model: StarModel) -> DataFrame:
    """Per day of week: incidents, days with incidents and the average per such day."""
    out = star_query(
        model, ["week_day", "day_name"],
        [("crime_count", "count_rows", None), ("active_days", "count_distinct", "full_date")],
        [("code_id", "not_null")])
    return out.withColumn("avg_per_active_day", F.col("crime_count") / F.col("active_days"))


def arrest_rate_by_district_month(model: StarModel) -> DataFrame:
    """Per district and month over the whole model: incidents, arrests and the
    arrest percentage (100 * arrests / incidents with a known flag)."""
    return star_query(
        model, ["district", ("full_date", "month")],
        [("incidents", "count_rows", None), ("arrests", "count_true", "arrest"),
         ("percentage_arrested", "pct_true", "arrest")])
