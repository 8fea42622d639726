"""Analyses of where and when incidents happen: near repeats, links with the
city's indicators, and a prediction per district."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicbeat import settings
from civicbeat.functions.numbers import nan_to_null
from civicbeat.operators.nearby import forerunners
from civicbeat.operators.star import StarModel, star_query
from civicbeat.sources.storage import stage

log = logging.getLogger(__name__)

NEAR_FEET = 1000.0
NEAR_DAYS = 14
_MICROS_PER_DAY = 86_400_000_000
# The stored precipitation divides tenths of a millimetre by 25.4, so an inch reads as ten.
STORED_PRCP_PER_INCH = 10.0


def near_repeats(current: DataFrame, feet: float = NEAR_FEET, days: int = NEAR_DAYS) -> DataFrame:
    """Per incident with a known position: how many of its category happened
    within ``feet`` during the ``days`` before it, and when the last one did.

    A position at (0, 0) marks an unknown place; such incidents are left out.
    """
    x, y = nan_to_null(F.col("x_coordinate")), nan_to_null(F.col("y_coordinate"))
    events = current.select(F.col("unique_key").alias("id"), F.col("primary_type").alias("category"),
                            x.alias("x"), y.alias("y"), F.unix_micros("date").alias("at")) \
        .where("x is not null and y is not null and not (x = 0 and y = 0)")
    found = forerunners(events, feet, days * _MICROS_PER_DAY)
    return found.select(F.col("id").alias("unique_key"), F.col("forerunners").cast("bigint").alias("forerunners"),
                        F.timestamp_micros("last_before").alias("last_before"))


def indicator_correlations(model: StarModel, first_year: int = settings.INDICATOR_FIRST_YEAR,
                           last_year: int = settings.INDICATOR_LAST_YEAR) -> DataFrame:
    """How monthly incidents move with each indicator, per category and in total
    (``primary_type`` NULL).

    Only months with a value of the indicator count; a month without incidents
    of a category counts as 0.  ``slope`` is incidents per unit of the
    indicator.  Both figures are NULL where they are undefined.
    """
    period = (dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))
    within = [("full_date", "between", period)]
    month = ("full_date", "month")
    by_type = star_query(model, ["primary_type", month], [("incidents", "count", "code_id")], within)
    monthly = star_query(model, [month], [
        ("incidents", "count", "code_id"), ("temp", "max", "temp"), ("prcp", "max", "prcp"),
        ("unemployment_rate", "max", "unemployment_rate"), ("grad_rate", "max", "grad_rate")], within)
    monthly = stage(monthly, "monthly")
    by_type = stage(by_type, "monthly_by_type")

    values = {"temp": F.col("temp"), "prcp": F.col("prcp") / F.lit(STORED_PRCP_PER_INCH),
              "unemployment_rate": F.col("unemployment_rate"), "grad_rate": F.col("grad_rate")}
    indicators = monthly.select("month_start", F.inline(F.array(*[
        F.struct(F.lit(name).alias("indicator"), value.alias("x")) for name, value in values.items()])))
    months = F.explode(F.sequence(F.lit(period[0]), F.lit(period[1]), F.expr("interval 1 month"))).alias("month_start")
    totals = monthly.select(F.lit(None).cast("string").alias("primary_type"), "month_start", "incidents")
    of_types = by_type.select("primary_type").distinct().select("primary_type", months) \
        .join(by_type, ["primary_type", "month_start"], "left")
    # The calendar bounds the indicator side: four values for each month.
    pairs = totals.unionByName(of_types).join(F.broadcast(indicators), "month_start")
    x = F.col("x")
    y = F.when(x.isNotNull(), F.coalesce(F.col("incidents"), F.lit(0)).cast("double"))
    together = F.covar_pop(y, x)
    return pairs.groupBy("primary_type", "indicator").agg(
        F.count(x).alias("months"),
        F.try_divide(together, F.stddev_pop(x) * F.stddev_pop(y)).alias("correlation"),
        F.try_divide(together, F.var_pop(x)).alias("slope"))


def predict_districts(model: StarModel, year: int = 2019, first_year: int = 2011) -> DataFrame:
    """Expected incidents per district and month of ``year``, learned from the years before.

    Last year's count of the same month is a noisy guess; the district's level
    of last year spread over the months as the whole city's last three years
    were is a steadier one.  How far to trust the second is learned by least
    squares on the earlier years, each predicted from its own past.  Rows
    cover every district with an incident before ``year``.
    """
    counts = star_query(model, ["district", "year", "month"], [("incidents", "count", "code_id")],
                        [("full_date", "between", (dt.date(first_year, 1, 1), dt.date(year, 12, 31)))])
    counts = stage(counts, "district_months")
    each = lambda first, last: F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint")))
    grid = counts.where(F.col("year") < year).select("district").distinct() \
        .select("district", each(first_year, year).alias("year")) \
        .select("district", "year", each(1, 12).alias("month"))
    full = grid.join(counts, ["district", "year", "month"], "left").fillna(0, ["incidents"])

    def next_years(df: DataFrame, years: int) -> DataFrame:
        """Rows moved to each of the ``years`` years that may learn from them."""
        later = F.explode(F.sequence(F.col("year") + 1, F.col("year") + years)).alias("year")
        return df.select(*[c for c in df.columns if c != "year"], later)

    last = next_years(full, 1).withColumnRenamed("incidents", "last_year")
    level = last.groupBy("district", "year").agg(F.sum("last_year").alias("level"))
    city = next_years(full, 3).groupBy("year", "month").agg(F.sum("incidents").alias("in_month"))
    city_year = city.groupBy("year").agg(F.sum("in_month").alias("in_year"))
    season = city.join(city_year, "year").select(
        "year", "month", F.try_divide("in_month", "in_year").alias("share"))
    rows = full.join(last, ["district", "year", "month"]).join(level, ["district", "year"]) \
        .join(season, ["year", "month"]) \
        .withColumn("steady", F.col("level") * F.coalesce("share", F.lit(1 / 12)))
    rows = stage(rows, "district_guesses")

    gap = F.col("steady") - F.col("last_year")
    fit = rows.where(F.col("year") < year).agg(
        F.try_divide(F.sum(gap * (F.col("incidents") - F.col("last_year"))), F.sum(gap * gap)).alias("trust")).first()
    trust = min(max(fit["trust"] or 0.0, 0.0), 1.0)
    return rows.where(F.col("year") == year).select(
        "district", F.make_date("year", "month", F.lit(1)).alias("month_start"),
        F.col("incidents").alias("actual"), "last_year",
        (F.col("last_year") + F.lit(trust) * gap).alias("predicted"))


def prediction_error(predicted: DataFrame) -> dict[str, float | None]:
    """Root mean square error of the prediction and of last year's count."""
    rmse = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2))).alias(c)
    errors = predicted.agg(rmse("predicted"), rmse("last_year")).first().asDict()
    log.info("error of the prediction %s, of last year's counts %s", errors["predicted"], errors["last_year"])
    return errors
