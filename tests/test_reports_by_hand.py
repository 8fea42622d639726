"""Reports over a small made-up model whose answers are worked out by hand."""

import datetime as dt

import pytest

from civicbeat.operators.star import FACT_FIELDS, LOCATION_FIELDS, StarModel
from civicbeat.plans import kpis
from civicbeat.plans.dimensions import date_dim

JAN, MAR = dt.date(2019, 1, 1), dt.date(2018, 3, 1)
FACT_TYPES = {"unemployment_rate": "double", "location_id": "long", "code_id": "long", "arrest": "boolean",
              "domestic": "boolean", "grad_rate": "double", "temp": "double", "prcp": "double"}


@pytest.fixture(scope="module")
def model(spark):
    facts = [
        dict(date_id="20190101", location_id=1000, code_id=1000, arrest=True),
        dict(date_id="20190101", location_id=1001, code_id=1001, arrest=False),
        dict(date_id="20190115", location_id=1000, code_id=1000, arrest=None),
        dict(date_id="20190201", location_id=1002, code_id=1001, arrest=True),
        dict(date_id="20180302", location_id=1002, code_id=1000, arrest=False),
        dict(date_id="20190101", temp=30.0, prcp=0.5), dict(date_id="20190102", temp=50.0, prcp=0.0),
        dict(date_id="20190101", grad_rate=80.0), dict(date_id="20180101", grad_rate=78.0),
    ]
    places = [
        (1000, "STREET", 1, 1, 2, 111, "A ST", 41.0, -87.0, 1.0, 2.0),
        (1001, "ALLEY", 1, 1, 2, 111, "A ST", 41.0, -87.0, 1.0, 2.0),
        (1002, "SHOP", 3, 2, 5, 211, "B ST", 42.0, -88.0, 3.0, 4.0),
    ]
    kinds = dict.fromkeys(LOCATION_FIELDS, "double") | dict.fromkeys(("location_description", "block"), "string") \
        | dict.fromkeys(("community_area", "district", "ward", "beat"), "long")
    return StarModel(
        spark.createDataFrame([tuple(f.get(c) for c in FACT_FIELDS) for f in facts],
                              ", ".join(f"{c} {FACT_TYPES.get(c, 'string')}" for c in FACT_FIELDS)),
        date_dim(spark),
        spark.createDataFrame(places, "location_id long, " + ", ".join(f"{c} {kinds[c]}" for c in LOCATION_FIELDS)),
        spark.createDataFrame([(1000, "05", "THEFT"), (1001, "06", "BATTERY")], "code_id long, fbi_code string, primary_type string"))


A_ST = (1, 41.0, -87.0, "A ST")
B_ST = (2, 42.0, -88.0, "B ST")


@pytest.mark.parametrize("report, want", [
    (kpis.crimes_by_location, {(*A_ST, 3, 111, 1, 2), (*B_ST, 1, 211, 3, 5)}),
    (kpis.crimes_by_location_page, {(*A_ST, 3, 111, 1, 2)}),
    (lambda m: kpis.points_in_viewport(kpis.crimes_by_location(m), (-9.7e6, -9.6e6), (5.0e6, 5.1e6)), {(*A_ST, 3, 111, 1, 2)}),
    (kpis.point_place, {(*A_ST, "*"), (*B_ST, "SHOP")}),
    (kpis.crimes_vs_graduation, {(dt.date(2018, 1, 1), 1, 78.0), (JAN, 4, 80.0)}),
    (kpis.measure_counts, {(2018, 1, 0, 0, 0, 1), (2019, 4, 2, 0, 2, 1)}),
    (kpis.district_centroids, {(1, 3, 41.0, -87.0, 6), (2, 2, 42.0, -88.0, 10)}),
    (kpis.code_variety, {(1, 3, 2, 2), (2, 2, 2, 1)}),
    (kpis.crimes_vs_weather_daily, {
        (dt.date(2018, 1, 1), 0, None, None), (dt.date(2018, 3, 2), 1, None, None), (JAN, 2, 30.0, 0.5),
        (dt.date(2019, 1, 2), 0, 50.0, 0.0), (dt.date(2019, 1, 15), 1, None, None), (dt.date(2019, 2, 1), 1, None, None)}),
    (lambda m: kpis.crimes_by_weekday(m).drop("week_day"), {("Tuesday", 3, 2, 1.5), ("Friday", 2, 2, 1.0)}),
    (kpis.arrest_rate_by_type, {("THEFT", 3, 1, 50.0), ("BATTERY", 2, 1, 50.0)}),
    (kpis.arrest_rate_by_district_month, {(1, JAN, 3, 1, 50.0), (2, dt.date(2019, 2, 1), 1, 1, 100.0), (2, MAR, 1, 0, 0.0)}),
], ids=["location", "page", "viewport", "place", "graduation", "measures", "centroids", "codes", "weather", "weekday", "type",
        "district_month"])
def test_report(model, report, want):
    rows = [tuple(r) for r in report(model).collect()]
    assert len(rows) == len(want) and set(rows) == want
