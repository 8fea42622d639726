import datetime as dt
import json

from pyspark.sql import functions as F

from civicbeat.plans import extract
from civicbeat.sources.landing import LABOR_SERIES_SCHEMA, REPORT_CELLS_SCHEMA, WEATHER_PAGES_SCHEMA

CITY = "STN:CITY00001"
T0 = dt.datetime(2021, 3, 1, 11, 0, tzinfo=dt.timezone.utc)


def _body(*readings):
    return json.dumps({"metadata": {}, "results": [
        {"date": d, "datatype": t, "station": CITY, "attributes": "", "value": v} for d, t, v in readings]})


def _pages(spark):
    # Made-up result pages: a valid page, a cut-off re-fetch, a failed fetch
    # and its retry, empty and non-object bodies, and an older fetch.
    good_tobs = _body(("2011-01-01T00:00:00", "TOBS", -33), ("2011-01-02T00:00:00", "TOBS", -106),
                      ("2011-01-01T00:00:00", "TMAX", 50))
    good_prcp = _body(("2011-01-01T00:00:00", "PRCP", 122), ("2011-01-01T00:00:00", "PRCP", 122),
                      ("2011-01-03T00:00:00", "PRCP", 0))
    rows = [
        (1, CITY, "TOBS", 2011, 1, T0, 200, good_tobs),
        (2, CITY, "TOBS", 2011, 1, T0 + dt.timedelta(days=2), 200, good_tobs[:40]),
        (3, CITY, "PRCP", 2011, 1, T0, 503, '{"status": "503"}'),
        (4, CITY, "PRCP", 2011, 1, T0 + dt.timedelta(hours=1), 200, good_prcp),
        (5, CITY, "TOBS", 2012, 1, T0, 200, "{}"),
        (6, CITY, "PRCP", 2012, 1, T0, 200, "[1, 2]"),
        (7, CITY, "TOBS", 2011, 1, T0 - dt.timedelta(days=1), 200, _body(("2011-01-01T00:00:00", "TOBS", 0))),
        (8, CITY, "TOBS", 2013, 1, T0, None, None),
    ]
    return spark.createDataFrame(rows, WEATHER_PAGES_SCHEMA)


def test_extract_weather_pairs_readings_and_multiplies_repeats(spark):
    rows = extract.extract_weather(_pages(spark)).collect()
    assert len(rows) == 2
    assert all(r.date == dt.datetime(2011, 1, 1) for r in rows)
    assert all(round(r.temp, 2) == 26.06 and round(r.prcp, 5) == 4.80315 for r in rows)


def test_page_rejects_give_first_reason(spark):
    got = {r.page_id: r.reason for r in extract.page_rejects(extract.classify_pages(_pages(spark))).collect()}
    assert got == {2: "unparseable", 3: "status", 5: "no_results", 6: "no_results", 7: "superseded", 8: "status"}


def test_weather_daily_averages_per_station_day(spark):
    rows = {r.date: r for r in extract.weather_daily(_pages(spark)).collect()}
    assert set(rows) == {dt.date(2011, 1, 1), dt.date(2011, 1, 2), dt.date(2011, 1, 3)}
    assert round(rows[dt.date(2011, 1, 1)].temp, 2) == 26.06
    assert rows[dt.date(2011, 1, 2)].prcp is None
    assert rows[dt.date(2011, 1, 3)].temp is None and rows[dt.date(2011, 1, 3)].prcp == 0.0


def test_unemployment_takes_latest_release_and_skips_bad_periods(spark):
    # Made-up release log rows.
    sid = "LAUCT9917000000000003"
    rows = [
        (sid, "2012-02", 5.0, "P", T0), (sid, "2012-02", 5.2, None, T0 + dt.timedelta(days=30)),
        (sid, "2012-02", 5.2, None, T0 + dt.timedelta(days=30)), (sid, "2012-13", 4.0, None, T0),
        (sid, "2012M03", 9.9, None, T0), (sid, "2010-01", 3.0, None, T0), (sid, "2013-01", None, None, T0),
        ("OTHER", "2012-02", 1.0, None, T0),
    ]
    df = spark.createDataFrame(rows, LABOR_SERIES_SCHEMA)
    got = sorted(tuple(r) for r in extract.extract_unemployment(df).collect())
    assert got == [(dt.date(2012, 2, 1), 5.2), (dt.date(2013, 1, 1), None)]
    assert [r.period for r in extract.period_rejects(df).collect()] == ["2012M03"]
    current = {(r.series_id, r.period): r for r in extract.series_current(df).collect()}
    assert current[(sid, "2012-02")].versions == 2 and current[(sid, "2012-13")].is_annual
    assert current[(sid, "2012-13")].period_start is None


def test_graduation_grid_positions(spark):
    # Made-up exported sheet rows; row 2 is exported twice.
    cells = [None] * 20
    years = list(cells)
    rates = list(cells)
    for i, y in enumerate(range(2001, 2020), start=1):
        years[i] = str(y)
        rates[i] = f"{50 + i}.5"
    rates[11], rates[12], rates[13], rates[14] = " 76.6% ", "n/a", None, "0.548"
    years[19] = "total"
    wb, sheet = "cohort_metrics_citywide_2001_2019.xls", "Citywide 4 Year Cohort Rates"
    rows = [(wb, sheet, 0, *(["title"] + [None] * 19)), (wb, sheet, 1, *years), (wb, sheet, 2, *rates),
            (wb, sheet, 2, *rates), (wb, "Notes and Definitions", 1, *(["note"] + [None] * 19))]
    df = spark.createDataFrame(rows, REPORT_CELLS_SCHEMA)
    got = sorted(tuple(r) for r in extract.extract_graduation(df).collect())
    assert got[:4] == [(2011, 76.6), (2012, None), (2013, None), (2014, 0.548)]
    assert [y for y, _ in got] == list(range(2011, 2019))
    all_sheets = extract.grid_series(df)
    assert all_sheets.where(F.col("sheet_name") == "Notes and Definitions").count() == 0
    assert all_sheets.count() == 18
