"""Near repeats, repairs, histories, the dashboard and the district prediction."""

import datetime as dt

import numpy as np

from civicbeat import jobs
from civicbeat.operators.nearby import forerunners
from civicbeat.operators.versions import version_history
from civicbeat.plans import patterns
from civicbeat.plans.repair import repair_incidents
from tests.helpers import data_dir


def test_forerunners_at_the_limits(spark):
    span = 100
    events = [
        (1, "a", 0.0, 0.0, 0), (2, "a", 600.0, 800.0, 100),   # exactly the radius and exactly the span apart
        (3, "a", 0.0, 0.0, 101),                              # event 1 is too old, event 2 is not
        (4, "a", 0.0, 0.0, 101),                              # the same moment as event 3
        (5, "b", 0.0, 0.0, 102), (6, "a", 0.0, 1000.5, 102),  # another category; too far from the origin
        (7, "a", -1.0, 0.0, -50), (8, "a", 0.0, 0.0, 250),    # before the epoch; nothing in the span before
    ]
    df = spark.createDataFrame(events, "id long, category string, x double, y double, at long")
    got = {r["id"]: (r["forerunners"], r["last_before"]) for r in forerunners(df, 1000.0, span).collect()}
    want = {}
    for i, c, x, y, t in events:
        times = [u for j, d, a, b, u in events
                 if c == d and t - span <= u < t and (x - a) ** 2 + (y - b) ** 2 <= 1000.0 ** 2]
        want[i] = (len(times), max(times, default=None))
    assert got == want
    assert want[2] == (1, 0) and want[3] == (1, 100) and want[8] == (0, None)


def test_version_history_collapses_copies(spark):
    df = spark.createDataFrame([(1, 10, "x"), (1, 10, "x"), (1, 30, "y"), (2, 5, None)], "k long, v long, c string")
    got = sorted(tuple(r) for r in version_history(df, ["k"], "v").collect())
    assert got == [(1, 10, "x", 1, 30, False), (1, 30, "y", 2, None, True), (2, 5, None, 1, None, True)]


def test_repair_takes_the_most_frequent_and_smallest(spark):
    nan = float("nan")
    rows = [
        (1, "b", 1, 5, 7, None, 1.0, 1.0, 1.0, 1.0), (2, "b", 1, 4, 7, None, 2.0, 1.0, 1.0, 1.0),
        (3, "b", 1, None, 8, None, nan, 9.0, 9.0, 9.0),       # ties in position and district go to the smallest
        (4, "c", 1, None, 1, 1, None, 3.0, 3.0, 3.0),         # nothing on this block to learn from
    ]
    df = spark.createDataFrame(rows, "unique_key long, block string, beat long, district long, ward long, "
                                     "community_area long, latitude double, longitude double, "
                                     "x_coordinate double, y_coordinate double")
    got = {r["unique_key"]: tuple(r)[1:] for r in repair_incidents(df).collect()}
    assert got[3] == ("b", 1, 4, 8, None, 1.0, 1.0, 1.0, 1.0, True)
    assert got[4] == ("c", 1, None, 1, 1, None, 3.0, 3.0, 3.0, False)
    assert got[1][-1] is False and len(got) == 4


def test_prediction_beats_last_year(spark):
    got = jobs.predict_district_crimes(spark, data_dir("sf0.01"))
    errors = patterns.prediction_error(got)
    assert errors["predicted"] <= errors["last_year"]
    rows = got.collect()
    assert len(rows) == 12 * len({r["district"] for r in rows})
    assert all(r["predicted"] >= 0 for r in rows)


def test_dashboard_tables_follow_the_period(spark):
    period = (dt.date(2018, 1, 1), dt.date(2018, 3, 31))
    for _ in range(2):  # a second refresh replaces the first
        got = jobs.refresh_dashboard(spark, data_dir("odd"), period=period, drop_repeats=False)
        months = {r["month_start"] for r in spark.table("dashboard_temperature").collect()}
        assert months == {dt.date(2018, m, 1) for m in (1, 2, 3)}
    direct = jobs.kpi_arrest_rate(spark, data_dir("odd"), period=period)
    assert got.where("sheet = 'arrest_rate'").count() == direct.count()


def test_measures_on_any_condition(spark):
    from civicbeat.operators.star import star_query

    model = jobs._star(spark, data_dir("odd"))
    got = star_query(model, ["year"], [("many", "count_if", "ward", (">", 20)), ("all", "count_rows", None)])
    want = star_query(model, ["year"], [("many", "count_rows", None)], [("ward", ">", 20)])
    assert {(r["year"], r["many"]) for r in got.collect()} == {(r["year"], r["many"]) for r in want.collect()}


def test_forerunners_match_a_comparison_of_all_events(spark):
    rng = np.random.default_rng(7)
    n, radius, span = 1_500, 1000.0, 50
    x, y = rng.integers(-90, 90, n) * 100.0, rng.integers(-10, 10, n) * 350.0
    at, category = rng.integers(-400, 400, n), rng.integers(0, 2, n)
    rows = [(i, str(category[i]), float(x[i]), float(y[i]), int(at[i])) for i in range(n)]
    got = {r["id"]: (r["forerunners"], r["last_before"]) for r in forerunners(
        spark.createDataFrame(rows, "id long, category string, x double, y double, at long"), radius, span).collect()}
    before = at[:, None] - at
    near = ((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= radius ** 2) & (category[:, None] == category) & (before > 0) & (before <= span)
    assert got == {i: (int(near[i].sum()), int(at[near[i]].max()) if near[i].any() else None) for i in range(n)}


def test_events_are_not_copied_for_each_place_around(spark):
    places = spark.range(4_000).selectExpr("id", "'a' as category", "double(id % 60) as x", "double(id div 60) as y", "id as at")
    plan = forerunners(places, 1000.0, 10_000)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
