"""Monthly figures as they were known at past moments.

An incident counts with the version that was its latest at the time, a rate
with its latest release by then.  Versions are counted once per month and set
of moments that knew them, so the landing is read and shuffled once, whatever
the number of moments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicbeat import settings
from civicbeat.functions.dates import month_start, utc_day
from civicbeat.operators.quality import drop_missing
from civicbeat.operators.versions import version_history
from civicbeat.plans.extract import EXTRACT_COLUMNS, extract_unemployment, incidents_in_range

MOMENTS = [dt.date(year, 1, 1) for year in range(2012, 2023)]


def _known(moments: Sequence[dt.date], since: Column, until: Column | None = None) -> Column:
    """Those of ``moments`` (00:00 UTC) from ``since`` on and before ``until``."""
    all_ = F.array(*[F.lit(m) for m in moments])
    at = lambda m: F.unix_date(m).cast("bigint") * 86_400_000_000
    return F.filter(all_, lambda m: (at(m) >= F.unix_micros(since)) & (
        F.lit(True) if until is None else until.isNull() | (at(m) < F.unix_micros(until))))


def monthly_figures_as_known(records: DataFrame, series: DataFrame, moments: Sequence[dt.date] = MOMENTS) -> DataFrame:
    """Crime count, arrest percentage and unemployment rate of every month that had ended by each of ``moments``."""
    versions = version_history(records.select("unique_key", "updated_on", *EXTRACT_COLUMNS), ["unique_key"], "updated_on")
    incidents = drop_missing(incidents_in_range(versions, columns=["updated_on", "valid_to", *EXTRACT_COLUMNS]), EXTRACT_COLUMNS)
    crimes = incidents.groupBy(
        month_start(utc_day(F.col("date"))).alias("month_start"), _known(moments, F.col("updated_on"), F.col("valid_to")).alias("known"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests")).select(
        F.explode("known").alias("as_of"), "month_start", "n", "arrests").groupBy("as_of", "month_start").agg(
        F.sum("n").alias("n"), F.sum("arrests").alias("arrests"))
    # Each moment's releases are a series of their own.
    released = series.where(F.col("series_id") == settings.CITY_UNEMPLOYMENT_SERIES).withColumn(
        "as_of", F.explode(_known(moments, F.col("released_at"))))
    rates = extract_unemployment(released, keep=("as_of",)).select("as_of", F.col("date").alias("month_start"), "unemployment_rate")
    first, last = dt.date(settings.INDICATOR_FIRST_YEAR, 1, 1), dt.date(settings.INDICATOR_LAST_YEAR, 12, 1)
    months = records.sparkSession.createDataFrame([(m,) for m in moments], "as_of date").select(
        "as_of", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month_start")).where(
        "month_start < as_of")
    count = F.coalesce("n", F.lit(0).cast("bigint"))
    return months.join(crimes, ["as_of", "month_start"], "left").join(rates, ["as_of", "month_start"], "left").select(
        "as_of", "month_start", count.alias("crime_count"), (F.lit(100.0) * F.col("arrests") / F.col("n")).alias("percentage_arrested"),
        F.nanvl("unemployment_rate", F.lit(None).cast("double")).alias("unemployment_rate"))
