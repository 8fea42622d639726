"""Declared schemas and readers for the four landed feeds.

A landing folder holds one Parquet dataset per feed, named
``<feed>.parquet``.  Schemas are declared, never inferred, so a changed
landing fails loudly instead of silently shifting types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENT_RECORDS_SCHEMA = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.LongType()),
    T.StructField("district", T.LongType()),
    T.StructField("ward", T.LongType()),
    T.StructField("community_area", T.LongType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("x_coordinate", T.DoubleType()),
    T.StructField("y_coordinate", T.DoubleType()),
    T.StructField("year", T.LongType()),
    T.StructField("updated_on", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])

WEATHER_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("datatype_id", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LABOR_SERIES_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("footnote_codes", T.StringType()),
    T.StructField("released_at", T.TimestampType()),
])

REPORT_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
    ]
    + [T.StructField(f"c{i}", T.StringType()) for i in range(20)]
)

FEED_SCHEMAS = {
    "incident_records": INCIDENT_RECORDS_SCHEMA,
    "weather_pages": WEATHER_PAGES_SCHEMA,
    "labor_series": LABOR_SERIES_SCHEMA,
    "report_cells": REPORT_CELLS_SCHEMA,
}


@dataclass(frozen=True)
class Landing:
    """A folder of landed feeds, each read with its declared schema."""

    root: str

    def path(self, feed: str) -> str:
        return f"{self.root.rstrip('/')}/{feed}.parquet"

    def read(self, spark: SparkSession, feed: str) -> DataFrame:
        return spark.read.schema(FEED_SCHEMAS[feed]).parquet(self.path(feed))

    def incident_records(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "incident_records")

    def weather_pages(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "weather_pages")

    def labor_series(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "labor_series")

    def report_cells(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "report_cells")
