"""The dashboard: all five KPI sheets of one period, published as named tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicbeat.operators.star import StarModel
from civicbeat.plans import kpis
from civicbeat.sources.storage import publish_table

# Per sheet: its report, and which of its columns are the sheet's period and indicator.
SHEETS = {
    "arrest_rate": (kpis.arrest_rate, None, "percentage_arrested"),
    "temperature": (kpis.crimes_vs_temperature, "month_start", "max_temp"),
    "map": (kpis.crimes_by_location, None, None),
    "graduation": (kpis.crimes_vs_graduation, "year_start", "grad_rate"),
    "unemployment": (kpis.crimes_vs_unemployment, "month_start", "unemployment_rate"),
}
COLUMNS = {"period_start": "date", "district": "bigint", "latitude": "double", "longitude": "double",
           "block": "string", "crime_count": "bigint", "indicator": "double"}


def refresh(spark: SparkSession, model: StarModel, period: tuple[dt.date, dt.date], folder: str,
            prefix: str = "dashboard_") -> DataFrame:
    """Recompute every sheet over ``period`` (both ends included), replace the
    tables ``<prefix><sheet>`` stored below ``folder``, and return all rows in
    one shape; what a sheet lacks is NULL."""
    out = None
    for sheet, (report, start, indicator) in SHEETS.items():
        table, _ = publish_table(report(model, period=period), f"{prefix}{sheet}", f"{folder}/{sheet}")
        source = {c: c for c in COLUMNS if c in table.columns} | {"period_start": start, "indicator": indicator}
        part = table.select(F.lit(sheet).alias("sheet"), *[
            (F.col(source[c]) if source.get(c) else F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()])
        out = part if out is None else out.unionByName(part)
    return out


def refresh_map_and_trends(model: StarModel, period: tuple[dt.date, dt.date], district: int, folder: str,
                           prefix: str = "dashboard_") -> DataFrame:
    """Recompute the trend, forecast and map reports over ``period``, replace the
    tables ``<prefix><report>``, and return all rows in one shape.

    The forecast covers the twelve months after the period; the page shows ``district``.
    """
    monthly = kpis.crimes_vs_unemployment(model, period)
    points = kpis.crimes_by_location(model, period)
    reports = {
        "trend": (kpis.trend_lines(monthly), "fitted"),
        "forecast": (kpis.forecast(monthly, period[1] + dt.timedelta(days=1)), "forecast"),
        "page": (points.where(F.col("district") == district), "crime_count"),
        "viewport": (kpis.points_in_viewport(points), "crime_count"),
        "place": (kpis.point_place(model, period), None),
    }
    shape = {"measure": "string", "month_start": "date", "district": "bigint", "latitude": "double", "longitude": "double",
             "block": "string", "amount": "double", "place": "string"}
    out = None
    for report, (rows, amount) in reports.items():
        table, _ = publish_table(rows, f"{prefix}{report}", f"{folder}/{report}")
        source = {c: c for c in shape if c in table.columns} | {"amount": amount}
        part = table.select(F.lit(report).alias("report"), *[
            (F.col(source[c]) if source.get(c) else F.lit(None)).cast(t).alias(c) for c, t in shape.items()])
        out = part if out is None else out.unionByName(part)
    return out
