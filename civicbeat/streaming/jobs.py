"""Runnable incremental jobs taking ``(spark, landing_dir)``.

Each call keeps its state in a new folder below the session's shared root;
the underlying functions take an explicit state folder for runs that must
resume after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicbeat.session import new_work_dir
from civicbeat.sources.landing import Landing
from civicbeat.streaming.incidents import daily_district_counts, incident_fact_stream, upsert_incidents
from civicbeat.streaming.weather import weather_stream


def upsert_incident_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored current-incident table, merged from the files of the landing as they came in."""
    land = Landing(landing_dir)
    return upsert_incidents(spark, land.path("incident_records"), new_work_dir(spark, "incident_state"))


def stream_daily_district_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Incident and arrest counts per UTC day and district, maintained from the incident stream."""
    land = Landing(landing_dir)
    return daily_district_counts(spark, land.path("incident_records"), new_work_dir(spark, "district_counts"))


def stream_weather_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily station readings maintained from the weather page stream."""
    land = Landing(landing_dir)
    return weather_stream(spark, land.path("weather_pages"), new_work_dir(spark, "weather_ingest"))


def stream_incident_fact_append(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Incident fact rows appended per micro-batch of newly landed incident versions."""
    land = Landing(landing_dir)
    return incident_fact_stream(spark, land.path("incident_records"), new_work_dir(spark, "incident_fact_stream"))
