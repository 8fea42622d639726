"""Runnable jobs: one function per report or table, each taking
``(spark, landing_dir)`` and returning a DataFrame.

``landing_dir`` is a folder holding the landed feeds as
``incident_records.parquet``, ``weather_pages.parquet``,
``labor_series.parquet`` and ``report_cells.parquet``.  Jobs that write
(the warehouse build, the model snapshot, quarantines, stored state) write
below the session's shared folder (see ``civicbeat.session``); the
``civicbeat.cli`` module runs any job by name.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicbeat import settings
from civicbeat.operators import profile as prof
from civicbeat.operators.dependencies import column_dependencies
from civicbeat.operators.versions import version_history, version_summary
from civicbeat.plans import audit, build, clean, dashboard, extract, hotspots, kpis, latency, monthly, patterns, published, repair, vintages
from civicbeat.plans.model import Warehouse
from civicbeat.plans.profiles import indicator_profiles
from civicbeat.session import new_work_dir, warehouse_root
from civicbeat.sources.landing import Landing
from civicbeat.sources.storage import stage
from civicbeat.operators.star import star_query as _star_query
from civicbeat.operators.star import star_rows as _star_rows


Period = tuple[dt.date, dt.date]


def _landing_tag(landing_dir: str) -> str:
    return hashlib.sha1(landing_dir.rstrip("/").encode()).hexdigest()[:12]


def _unchecked_extracts(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    land = Landing(landing_dir)
    return {
        "incidents": extract.extract_incidents(land.incident_records(spark)),
        "weather": extract.extract_weather(land.weather_pages(spark)),
        "unemployment": extract.extract_unemployment(land.labor_series(spark)),
        "graduation": extract.extract_graduation(land.report_cells(spark)),
    }


# ------------------------------------------------------------ landing views

def current_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest delivered version of every incident."""
    return extract.current_incidents(Landing(landing_dir).incident_records(spark))


def incident_change_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Incidents delivered more than once: versions, and whether the arrest
    flag or the offence changed between the first and last version."""
    records = Landing(landing_dir).incident_records(spark)
    summary = version_summary(records, ["unique_key"], "updated_on", {
        "arrest_changed": ["arrest"],
        "offence_changed": ["iucr", "primary_type", "description", "fbi_code"],
    })
    return summary.where(F.col("deliveries") > 1).select(
        "unique_key", "deliveries", F.col("versions").cast("bigint").alias("versions"),
        "first_updated_on", "last_updated_on", "arrest_changed", "offence_changed")


def incident_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every version of every incident with the time it was valid."""
    return version_history(Landing(landing_dir).incident_records(spark), ["unique_key"], "updated_on")


def weather_daily_all_stations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily temperature and precipitation of every station."""
    return extract.weather_daily(Warehouse.open(spark, landing_dir).parsed_pages)


def weather_monthly_by_station(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly weather summary of every station."""
    return extract.weather_monthly(weather_daily_all_stations(spark, landing_dir))


def labor_series_current(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current value of every labor series and period after revisions."""
    return extract.series_current(Landing(landing_dir).labor_series(spark))


def labor_annual_average_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Published annual averages against the mean of current monthly values."""
    return extract.annual_average_check(labor_series_current(spark, landing_dir))


def graduation_rates_all_sheets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Yearly rates of every exported cohort sheet."""
    return extract.grid_series(Landing(landing_dir).report_cells(spark))


# ----------------------------------------------------------------- extracts

def extract_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 16 warehouse columns of current incidents dated 2011-2019 (UTC, half-open); fails naming the feed when empty."""
    return Warehouse.open(spark, landing_dir).incidents_extract


def extract_weather(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily temperature (F) and precipitation of the reference station, 2011-2019, TOBS paired with PRCP per day."""
    return Warehouse.open(spark, landing_dir).weather_extract


def extract_unemployment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The city's monthly unemployment rate for 2011-2019 from the latest release of each month."""
    return Warehouse.open(spark, landing_dir).unemployment_extract


def extract_graduation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Nine yearly graduation rates from fixed cells of the city's cohort sheet."""
    return Warehouse.open(spark, landing_dir).graduation_extract


def check_non_empty(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row count of each extract and whether it is empty (reported, not raised)."""
    return audit.extract_counts(_unchecked_extracts(spark, landing_dir))


# ----------------------------------------------------------------- cleaning

def clean_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The incident extract without rows missing any value; repeated rows kept."""
    return Warehouse.open(spark, landing_dir).incidents


def clean_weather(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The weather extract without days missing a reading; repeated days kept."""
    return Warehouse.open(spark, landing_dir).weather


def clean_unemployment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The unemployment extract without months missing a rate."""
    return Warehouse.open(spark, landing_dir).unemployment


def clean_graduation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The graduation extract without years missing a rate."""
    return Warehouse.open(spark, landing_dir).graduation


def cleaning_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed: rows in, missing cells, dropped rows, rows out, surplus row and key repeats."""
    return clean.cleaning_report(Warehouse.open(spark, landing_dir).extracts())


def dedup_incident_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleaned incidents with whole-row repeats kept once (optional cleaning mode)."""
    return clean.dedup_rows(Warehouse.open(spark, landing_dir).incidents)


def repair_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The incident extract with missing places and areas filled from others on the same block."""
    current = extract.current_incidents(Landing(landing_dir).incident_records(spark), extract.EXTRACT_COLUMNS)
    return repair.repair_incidents(extract.incidents_in_range(current, columns=["unique_key", *extract.EXTRACT_COLUMNS]))


def incident_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Extracted incidents that cleaning drops, written to a quarantine table."""
    wh = Warehouse.open(spark, landing_dir)
    rejected = clean.rejects(wh.incidents_extract, clean.INCIDENT_RULE)
    return audit.quarantine(rejected, new_work_dir(spark, "quarantine/incidents"))


def weather_page_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed weather pages that are not used, with the reason, written to quarantine."""
    rejected = extract.page_rejects(Warehouse.open(spark, landing_dir).parsed_pages)
    return audit.quarantine(rejected, new_work_dir(spark, "quarantine/weather_pages"))


def labor_series_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Release-log rows with an unreadable period, written to quarantine."""
    rejected = extract.period_rejects(Landing(landing_dir).labor_series(spark))
    return audit.quarantine(rejected, new_work_dir(spark, "quarantine/labor_series"))


# ---------------------------------------------------------------- profiles

def profile_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 17-field column profile of the incident extract."""
    wh = Warehouse.open(spark, landing_dir)
    extracted = wh.incidents_extract
    return prof.profile_table(extracted)


def profile_indicators(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 17-field profile of the three indicator extracts' measures."""
    wh = Warehouse.open(spark, landing_dir)
    return indicator_profiles({"weather": wh.weather_extract, "unemployment": wh.unemployment_extract,
                               "graduation": wh.graduation_extract})


def profile_completeness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Non-null and null counts and shares of every landed incident column."""
    return prof.completeness(Landing(landing_dir).incident_records(spark))


def profile_distinct(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact distinct non-null values of every landed incident column."""
    return prof.distinct_counts(Landing(landing_dir).incident_records(spark))


def profile_moments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean, sample std, min and max of each numeric landed incident column."""
    return prof.moments(Landing(landing_dir).incident_records(spark))


def profile_quartiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact interpolated quartiles of each numeric landed incident column."""
    return prof.quartiles(Landing(landing_dir).incident_records(spark), exact=True)


def profile_quartiles_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate quartiles (1% rank error) of each numeric landed incident column."""
    return prof.quartiles(Landing(landing_dir).incident_records(spark), exact=False)


def profile_size(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Logical size in MiB of every landed incident column and its share."""
    return prof.storage_size(Landing(landing_dir).incident_records(spark))


def profile_approx_distinct(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct counts of every column of the seven warehouse tables."""
    out = None
    for name, df in Warehouse.open(spark, landing_dir).tables().items():
        part = prof.approx_distinct(df)
        part = part.select(F.lit(name).alias("table_name"), *part.columns)
        out = part if out is None else out.unionByName(part)
    return out


# ----------------------------------------------------- dimensions and facts

def dim_crime_code(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Offence-code dimension: distinct (fbi_code, primary_type) with ids from 1000 in key order."""
    return Warehouse.open(spark, landing_dir).crime_code_dim


def dim_location(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Location dimension: distinct ten-column place tuples with ids from 1000 in key order."""
    return Warehouse.open(spark, landing_dir).location_dim


def dim_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Calendar dimension, 2005-01-01 to 2025-01-01."""
    return Warehouse.open(spark, landing_dir).date_dim


def fact_incident(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Incident fact: each cleaned incident with day key, location id, code id and flags."""
    return Warehouse.open(spark, landing_dir).incident_fact


def fact_unemployment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unemployment fact: each month's rate on every calendar day of the month."""
    return Warehouse.open(spark, landing_dir).unemployment_fact


def fact_graduation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Graduation fact: each year's rate on every calendar day of the year."""
    return Warehouse.open(spark, landing_dir).graduation_fact


def fact_weather(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weather fact: each cleaned daily reading with its day key."""
    return Warehouse.open(spark, landing_dir).weather_fact


def fact_union(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The four facts stacked by column name and tagged with their table."""
    return Warehouse.open(spark, landing_dir).fact_union


def audit_key_integrity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per fact-to-dimension key: duplicate dimension keys, NULL and orphan fact keys."""
    return audit.key_integrity(Warehouse.open(spark, landing_dir).tables())


def build_warehouse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole batch build into the session's warehouse folder."""
    target = f"{warehouse_root(spark)}/{_landing_tag(landing_dir)}"
    return build.build_warehouse(spark, landing_dir, target)


def snapshot_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the analysis model (fact union and three dimensions)."""
    target = f"{warehouse_root(spark)}/{_landing_tag(landing_dir)}/model"
    return build.snapshot_model(spark, landing_dir, target)


def preview_head(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first five rows of each warehouse table, as JSON text."""
    return build.preview(Warehouse.open(spark, landing_dir).tables())


# --------------------------------------------------------------------- KPIs

def _star(spark: SparkSession, landing_dir: str):
    return Warehouse.open(spark, landing_dir).star()


def kpi_arrest_rate(spark: SparkSession, landing_dir: str,
                    period: Period = settings.KPI_ARREST_RANGE) -> DataFrame:
    """KPI 1: arrest percentage per district, 2019-01-01 to 2019-02-01 inclusive."""
    return kpis.arrest_rate(_star(spark, landing_dir), period)


def kpi_crimes_vs_temperature(spark: SparkSession, landing_dir: str,
                              period: Period = settings.KPI_TEMPERATURE_RANGE) -> DataFrame:
    """KPI 2: incidents and highest daily temperature per month, 2015-2019."""
    return kpis.crimes_vs_temperature(_star(spark, landing_dir), period)


def kpi_crimes_by_location(spark: SparkSession, landing_dir: str,
                           period: Period = settings.KPI_LOCATION_RANGE) -> DataFrame:
    """KPI 3: incidents per map point with district and block, first quarter of 2019."""
    return kpis.crimes_by_location(_star(spark, landing_dir), period)


def kpi_crimes_by_location_page(spark: SparkSession, landing_dir: str) -> DataFrame:
    """KPI 3 as saved on its page: district 1's points."""
    return kpis.crimes_by_location_page(_star(spark, landing_dir))


def map_points_in_viewport(spark: SparkSession, landing_dir: str) -> DataFrame:
    """KPI 3 points inside the saved web-mercator map box."""
    return kpis.points_in_viewport(kpis.crimes_by_location(_star(spark, landing_dir)))


def point_place_attribute(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per KPI 3 point: its kind of place if unique, '*' if several."""
    return kpis.point_place(_star(spark, landing_dir))


def kpi_crimes_vs_graduation(spark: SparkSession, landing_dir: str,
                             period: Period = settings.KPI_GRADUATION_RANGE) -> DataFrame:
    """KPI 4: incidents and graduation rate per year, 2011-2019."""
    return kpis.crimes_vs_graduation(_star(spark, landing_dir), period)


def kpi_crimes_vs_unemployment(spark: SparkSession, landing_dir: str,
                               period: Period = settings.KPI_UNEMPLOYMENT_RANGE) -> DataFrame:
    """KPI 5: incidents and unemployment rate per month, 2011-2019."""
    return kpis.crimes_vs_unemployment(_star(spark, landing_dir), period)


def kpi_trend_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Least-squares trend lines of KPI 5's two measures against time."""
    return kpis.trend_lines(kpis.crimes_vs_unemployment(_star(spark, landing_dir)))


def kpi_trend_ranges(spark: SparkSession, landing_dir: str, period: Period = settings.KPI_UNEMPLOYMENT_RANGE) -> DataFrame:
    """KPI 5's trend lines with their 95% ranges, which tell a trend from chance."""
    return kpis.trend_ranges(kpis.crimes_vs_unemployment(_star(spark, landing_dir), period))


def forecast_monthly_crimes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """KPI 5's incident trend line projected over the twelve months of 2020."""
    return kpis.forecast(kpis.crimes_vs_unemployment(_star(spark, landing_dir)))


def kpi_measure_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per year: incidents, two declared code counts, arrests and non-arrests."""
    return kpis.measure_counts(_star(spark, landing_dir))


def star_query(spark: SparkSession, landing_dir: str) -> DataFrame:
    """An example sheet in the general star form: incidents, arrests and the
    arrest percentage per year and offence category, on weekdays only."""
    return _star_query(
        _star(spark, landing_dir),
        dimensions=["year", "primary_type"],
        measures=[("incidents", "count", "code_id"), ("arrests", "count_true", "arrest"),
                  ("percentage_arrested", "pct_true", "arrest")],
        filters=[("day_is_weekday", "==", 1)],
    )


def district_centroids(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per district: incidents, average position and sum of ward numbers."""
    return kpis.district_centroids(_star(spark, landing_dir))


def code_variety_by_district(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per district: incidents, distinct offence codes and distinct places."""
    return kpis.code_variety(_star(spark, landing_dir))


def crimes_vs_weather_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per day: incidents, highest temperature and precipitation."""
    return kpis.crimes_vs_weather_daily(_star(spark, landing_dir))


def arrest_rate_by_crime_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per offence category: incidents, arrests and arrest percentage."""
    return kpis.arrest_rate_by_type(_star(spark, landing_dir))


def crimes_by_weekday(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per day of week: incidents, days with incidents and the average per such day."""
    return kpis.crimes_by_weekday(_star(spark, landing_dir))


def arrest_rate_by_district_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Arrest percentage per district and month over the whole model."""
    return kpis.arrest_rate_by_district_month(_star(spark, landing_dir))


def late_arrivals_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per incident year: how many incidents reached the landing more than 30 days late."""
    return latency.late_arrivals_by_year(Landing(landing_dir).incident_records(spark))


def refresh_dashboard(spark: SparkSession, landing_dir: str, period: Period = settings.DASHBOARD_RANGE,
                      drop_repeats: bool = True) -> DataFrame:
    """All five KPI sheets over one period, published as tables named ``dashboard_<sheet>``."""
    model = Warehouse.open(spark, landing_dir).star(drop_repeats)
    return dashboard.refresh(spark, model, period, f"{warehouse_root(spark)}/{_landing_tag(landing_dir)}/dashboard")


def refresh_map_and_trends(spark: SparkSession, landing_dir: str, period: Period = settings.MAP_AND_TRENDS_RANGE,
                           district: int = settings.MAP_AND_TRENDS_DISTRICT) -> DataFrame:
    """The trend, forecast and map reports of one period and a page's district, published as ``dashboard_<report>``."""
    folder = f"{warehouse_root(spark)}/{_landing_tag(landing_dir)}/dashboard"
    return dashboard.refresh_map_and_trends(_star(spark, landing_dir), period, district, folder)


def publish_warehouse(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seven tables by name, without repeats and in true inches; returns every incident with its day's indicators."""
    return published.publish_warehouse(spark, landing_dir, f"{warehouse_root(spark)}/{_landing_tag(landing_dir)}/published")


def load_warehouse_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The load log of a stored warehouse that takes up the landing month by month and never changes an id."""
    return monthly.load_months(spark, Landing(landing_dir).incident_records(spark), new_work_dir(spark, "monthly_warehouse"))


def kpi_vintages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly crime, arrest and unemployment figures as they were known on each 1 January from 2012 to 2022."""
    land = Landing(landing_dir)
    return vintages.monthly_figures_as_known(land.incident_records(spark), land.labor_series(spark))


# ----------------------------------------------------------------- patterns

def crime_hot_spots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per year and map square, how far crime in and around it exceeds chance."""
    records = Landing(landing_dir).incident_records(spark)
    return hotspots.hot_spots(extract.current_incidents(records, ["x_coordinate", "y_coordinate", "date"]))


def incident_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per incident, the area of dense crime it belongs to."""
    records = Landing(landing_dir).incident_records(spark)
    return hotspots.incident_clusters(extract.current_incidents(records, ["x_coordinate", "y_coordinate"]))


def place_dependencies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Which columns of the location dimension determine others, and which identify a place."""
    places = Warehouse.open(spark, landing_dir).location_dim
    return column_dependencies(places, extract.LOCATION_COLUMNS)


def district_change_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per district, the stretches of months between lasting changes of its level of crime."""
    return hotspots.change_points(_star(spark, landing_dir))


def active_blocks_any_period(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For every period of whole months, its incidents and about how many blocks had any, from stored daily summaries."""
    incidents = _star_rows(_star(spark, landing_dir), ["full_date", "block"]).where("location_id is not null")
    return hotspots.active_blocks(stage(hotspots.daily_summaries(incidents), "daily_summaries"), *settings.DASHBOARD_RANGE)


def near_repeat_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per incident: how many of its category happened within 1000 feet in the two weeks before."""
    records = Landing(landing_dir).incident_records(spark)
    return patterns.near_repeats(extract.current_incidents(records, ["primary_type", "x_coordinate", "y_coordinate", "date"]))


def crime_indicator_correlations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How monthly crime, in total and per category, moves with each of the four indicators."""
    return patterns.indicator_correlations(_star(spark, landing_dir))


def predict_district_crimes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expected incidents per district and month of 2019, learned from 2011 to 2018; logs the errors."""
    predicted = patterns.predict_districts(_star(spark, landing_dir))
    patterns.prediction_error(predicted)
    return predicted
