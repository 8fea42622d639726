"""Fixed business values of the warehouse.

These are the identifiers and ranges the city's warehouse is defined by.
Every job takes them as defaults and lets callers override them.
"""

from __future__ import annotations

import datetime as _dt

UTC = _dt.timezone.utc

# Source identifiers of the city's own series within the landed feeds.
CITY_WEATHER_STATION = "STN:CITY00001"
CITY_UNEMPLOYMENT_SERIES = "LAUCT9917000000000003"
CITY_COHORT_WORKBOOK = "cohort_metrics_citywide_2001_2019.xls"
CITY_COHORT_SHEET = "Citywide 4 Year Cohort Rates"

# Weather datatypes: observed temperature and precipitation.
TEMPERATURE = "TOBS"
PRECIPITATION = "PRCP"

# Incident extract: half-open range [start, end) of incident time, in UTC.
INCIDENT_START = _dt.datetime(2011, 1, 1, tzinfo=UTC)
INCIDENT_END = _dt.datetime(2020, 1, 1, tzinfo=UTC)

# Indicator extracts: inclusive year range.
INDICATOR_FIRST_YEAR = 2011
INDICATOR_LAST_YEAR = 2019

# Graduation grid positions: row 1 holds years, row 2 rates; the city
# extract reads columns c11..c19, the all-sheets report c1..c19.
GRID_YEAR_ROW = 1
GRID_RATE_ROW = 2
CITY_GRID_COLUMNS = tuple(range(11, 20))
ALL_GRID_COLUMNS = tuple(range(1, 20))
GRID_WIDTH = 20

# Calendar dimension, both ends inclusive.
CALENDAR_START = _dt.date(2005, 1, 1)
CALENDAR_END = _dt.date(2025, 1, 1)

# Surrogate keys start here.
FIRST_SURROGATE_ID = 1000

# Saved KPI date ranges, both ends inclusive (on the calendar's full_date).
KPI_ARREST_RANGE = (_dt.date(2019, 1, 1), _dt.date(2019, 2, 1))
KPI_TEMPERATURE_RANGE = (_dt.date(2015, 1, 1), _dt.date(2019, 12, 31))
KPI_LOCATION_RANGE = (_dt.date(2019, 1, 1), _dt.date(2019, 3, 31))
KPI_GRADUATION_RANGE = (_dt.date(2011, 1, 1), _dt.date(2019, 12, 31))
KPI_UNEMPLOYMENT_RANGE = (_dt.date(2011, 1, 1), _dt.date(2019, 12, 31))

# The dashboard shows all sheets over the same range.
DASHBOARD_RANGE = (_dt.date(2011, 1, 1), _dt.date(2019, 12, 31))

# The map and trend reports of the dashboard: their period, and the district of the page.
MAP_AND_TRENDS_RANGE = (_dt.date(2014, 1, 1), _dt.date(2018, 12, 31))
MAP_AND_TRENDS_DISTRICT = 7

# The page saved on the location KPI shows this district.
KPI_LOCATION_PAGE_DISTRICT = 1

# Saved map viewport as a web-mercator box (metres): x range then y range.
MAP_VIEWPORT_X = (-9755575.2261185329, -9753875.1307578292)
MAP_VIEWPORT_Y = (5142500.6081899423, 5143839.1758383997)

# Code ids counted by the model's two declared conditional measures.
MEASURE_CODE_IDS = (1001, 1002)

# Forecast horizon past the KPI 5 range.
FORECAST_START = _dt.date(2020, 1, 1)
FORECAST_MONTHS = 12
