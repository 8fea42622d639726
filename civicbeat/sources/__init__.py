"""Readers for the landed feeds and the stored warehouse, and the sinks."""

from civicbeat.sources.landing import (
    INCIDENT_RECORDS_SCHEMA,
    LABOR_SERIES_SCHEMA,
    REPORT_CELLS_SCHEMA,
    WEATHER_PAGES_SCHEMA,
    Landing,
)
from civicbeat.sources.storage import publish_table, stage

__all__ = [
    "INCIDENT_RECORDS_SCHEMA", "LABOR_SERIES_SCHEMA", "REPORT_CELLS_SCHEMA",
    "WEATHER_PAGES_SCHEMA", "Landing", "publish_table", "stage",
]
