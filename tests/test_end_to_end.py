"""End-to-end semantics on a small landing built by the test.

All rows below are made up for the test.
"""

import datetime as dt
import json

import pytest

from civicbeat import jobs
from civicbeat.plans.extract import EmptyExtractError
from civicbeat.sources.landing import (
    INCIDENT_RECORDS_SCHEMA,
    LABOR_SERIES_SCHEMA,
    REPORT_CELLS_SCHEMA,
    WEATHER_PAGES_SCHEMA,
)

UTC = dt.timezone.utc
CITY = "STN:CITY00001"
SERIES = "LAUCT9917000000000003"
WORKBOOK = "cohort_metrics_citywide_2001_2019.xls"
SHEET = "Citywide 4 Year Cohort Rates"


def _incident(key, when, updated, district, arrest, ward=42, block="001XX W MAIN ST", lat=41.88, lon=-87.63):
    return (key, f"AB{key:06d}", when, block, "0486", "BATTERY", "SIMPLE", "STREET", arrest, False,
            111, district, ward, 32, "08B", 1176000.0, 1900000.0, when.year, updated, lat, lon,
            f"({lat}, {lon})")


def _page(pid, datatype, year, readings, fetched):
    body = json.dumps({"metadata": {}, "results": [
        {"date": d, "datatype": datatype, "station": CITY, "attributes": "", "value": v} for d, v in readings]})
    return (pid, CITY, datatype, year, 1, fetched, 200, body)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    t = dt.datetime
    upd = t(2020, 6, 1, tzinfo=UTC)
    incidents = [
        _incident(1, t(2019, 1, 15, 10, 0, tzinfo=UTC), upd, 1, True),
        _incident(2, t(2019, 2, 1, 23, 59, tzinfo=UTC), upd, 1, False),      # 1 February counts in KPI 1
        _incident(3, t(2020, 1, 1, 0, 0, tzinfo=UTC), upd, 1, True),          # outside the extract
        _incident(4, t(2019, 2, 2, 0, 30, tzinfo=UTC), upd, 2, True),         # after KPI 1's range
        _incident(5, t(2019, 1, 20, 12, 0, tzinfo=UTC), upd, 1, False),       # first version ...
        _incident(5, t(2019, 1, 20, 12, 0, tzinfo=UTC), upd + dt.timedelta(days=9), 1, True),  # ... revised
        _incident(5, t(2019, 1, 20, 12, 0, tzinfo=UTC), upd + dt.timedelta(days=9), 1, True),  # re-delivered
        _incident(6, t(2019, 1, 21, 12, 0, tzinfo=UTC), upd, 1, True, ward=None),  # dropped by cleaning
    ]
    spark.createDataFrame(incidents, INCIDENT_RECORDS_SCHEMA).write.parquet(f"{root}/incident_records.parquet")
    fetched = t(2021, 3, 1, tzinfo=UTC)
    pages = [
        _page(1, "TOBS", 2019, [("2019-01-15T00:00:00", -33), ("2019-03-01T00:00:00", 100)], fetched),
        _page(2, "PRCP", 2019, [("2019-01-15T00:00:00", 122), ("2019-03-01T00:00:00", 0)], fetched),
    ]
    spark.createDataFrame(pages, WEATHER_PAGES_SCHEMA).write.parquet(f"{root}/weather_pages.parquet")
    released = t(2019, 6, 1, tzinfo=UTC)
    labor = [(SERIES, "2019-01", 4.5, None, released), (SERIES, "2019-03", 4.1, None, released)]
    spark.createDataFrame(labor, LABOR_SERIES_SCHEMA).write.parquet(f"{root}/labor_series.parquet")
    years = [None] * 20
    rates = [None] * 20
    years[0], rates[0] = "Cohort Year", "Graduation Rate"
    for i in range(1, 20):
        years[i], rates[i] = str(2000 + i), f"{60 + i}.0"
    cells = [(WORKBOOK, SHEET, 1, *years), (WORKBOOK, SHEET, 2, *rates)]
    spark.createDataFrame(cells, REPORT_CELLS_SCHEMA).write.parquet(f"{root}/report_cells.parquet")
    return root


def test_extract_is_half_open_in_utc_and_takes_latest_versions(spark, landing):
    rows = jobs.extract_incidents(spark, landing).collect()
    assert len(rows) == 5  # incidents 1, 2, 4, 5 and 6; not 3
    assert sorted(r.arrest for r in rows if r.date.day == 20) == [True]


def test_kpi1_includes_the_first_of_february(spark, landing):
    rows = {r.district: r.percentage_arrested for r in jobs.kpi_arrest_rate(spark, landing).collect()}
    assert list(rows) == [1]
    assert rows[1] == pytest.approx(200.0 / 3)


def test_kpi5_months_with_only_indicators_count_zero(spark, landing):
    rows = {r.month_start: r for r in jobs.kpi_crimes_vs_unemployment(spark, landing).collect()}
    assert len(rows) == 108  # the yearly graduation rate covers every month of 2011-2019
    assert rows[dt.date(2019, 1, 1)].crime_count == 2 and rows[dt.date(2019, 1, 1)].unemployment_rate == 4.5
    assert rows[dt.date(2019, 2, 1)].crime_count == 2 and rows[dt.date(2019, 2, 1)].unemployment_rate is None
    assert rows[dt.date(2019, 3, 1)].crime_count == 0 and rows[dt.date(2019, 3, 1)].unemployment_rate == 4.1
    assert sum(r.crime_count for r in rows.values()) == 4


def test_kpi2_uses_the_highest_daily_temperature(spark, landing):
    rows = {r.month_start: r for r in jobs.kpi_crimes_vs_temperature(spark, landing).collect()}
    assert rows[dt.date(2019, 3, 1)].max_temp == pytest.approx(50.0)
    assert rows[dt.date(2019, 3, 1)].crime_count == 0
    assert rows[dt.date(2019, 2, 1)].max_temp is None


def test_cleaning_report_counts(spark, landing):
    rows = {r.feed: r for r in jobs.cleaning_report(spark, landing).collect()}
    inc = rows["incidents"]
    assert (inc.rows_in, inc.null_cells, inc.rows_dropped, inc.rows_out) == (5, 1, 1, 4)
    assert inc.duplicate_keys is None
    assert (rows["graduation"].rows_in, rows["graduation"].duplicate_keys) == (9, 0)


def test_empty_feed_is_named(spark, landing, tmp_path):
    from civicbeat.sources.landing import Landing

    other = str(tmp_path / "landing")
    for feed in ("incident_records", "weather_pages", "report_cells"):
        Landing(landing).read(spark, feed).write.parquet(f"{other}/{feed}.parquet")
    spark.createDataFrame([], LABOR_SERIES_SCHEMA).write.parquet(f"{other}/labor_series.parquet")
    with pytest.raises(EmptyExtractError, match="unemployment"):
        jobs.kpi_crimes_vs_unemployment(spark, other)
    report = {r.feed: r for r in jobs.check_non_empty(spark, other).collect()}
    assert report["unemployment"].is_empty and not report["incidents"].is_empty
