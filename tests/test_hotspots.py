"""Change points, active blocks and monthly loads against brute force."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicbeat import jobs
from civicbeat.plans import hotspots, monthly
from civicbeat.plans.model import Warehouse
from civicbeat.sources.landing import Landing
from tests.compare import diff
from tests.helpers import data_dir


def cost(values, starts, penalty):
    return sum(((run - run.mean()) ** 2).sum() + penalty for run in np.split(values, starts[1:]))


def by_brute_force(values, penalty):
    splits = [[0, *s] for k in range(len(values)) for s in combinations(range(1, len(values)), k)]
    costs = [cost(values, s, penalty) for s in splits]
    return min((s for s, c in zip(splits, costs) if c < min(costs) + 1e-6), key=lambda s: (len(s), s))


def test_best_split_beats_every_other(spark):
    rng = np.random.default_rng(6)
    rows = [((rng.integers(0, 3, rng.integers(1, 9)) * rng.integers(0, 3)).astype(float).tolist(), [0.0, 0.5, 2.0][i % 3]) for i in range(150)]
    frame = spark.createDataFrame(rows, "values array<double>, penalty double")
    for r in frame.withColumn("starts", hotspots.best_split(F.col("values"), F.col("penalty"))).collect():
        assert r.starts == by_brute_force(np.array(r["values"]), r.penalty)


def test_change_points_cover_every_district_and_month(spark):
    rows = jobs.district_change_points(spark, data_dir("odd")).orderBy("district", "first_month").collect()
    counts = {(r.district, r.m): r.n for r in Warehouse.open(spark, data_dir("odd")).incidents.groupBy(
        "district", F.trunc("date", "month").alias("m")).agg(F.count("*").alias("n")).collect()}
    months = [dt.date(y, m, 1) for y in range(2011, 2020) for m in range(1, 13)]
    assert {r.district for r in rows} == {d for d, _ in counts}
    for district in {d for d, _ in counts}:
        own = [r for r in rows if r.district == district]
        crimes = np.array([counts.get((district, m), 0) for m in months], float)
        values = (crimes.reshape(9, 12) - crimes.reshape(9, 12).mean(0)).ravel()
        penalty = math.log(108) * (np.diff(values) ** 2).mean()
        starts = [months.index(r.first_month) for r in own]
        assert [months.index(r.last_month) + 1 for r in own] == [*starts[1:], 108]
        # No run can be split, and no two neighbours joined, at a lower total cost.
        least = cost(values, starts, penalty)
        others = [sorted({*starts} ^ {i}) for i in range(1, 108)]
        assert all(cost(values, other, penalty) > least - 1e-6 for other in others)
        assert np.allclose([r.avg_crimes for r in own], [x.mean() for x in np.split(crimes, starts[1:])])
        assert own[0].change is None
        assert np.allclose([r.change for r in own[1:]], np.diff([x.mean() for x in np.split(values, starts[1:])]))


def test_active_blocks_of_every_period(spark):
    got = {(r.first_month, r.last_month): r for r in jobs.active_blocks_any_period(spark, data_dir("odd")).collect()}
    assert len(got) == 108 * 109 // 2
    rows = Warehouse.open(spark, data_dir("odd")).incidents.select(F.trunc("date", "month").alias("m"), "block").collect()
    for first, last in list(got)[::97]:
        own = [r.block for r in rows if first <= r.m <= last]
        assert got[first, last].incidents == len(own)
        exact = len(set(own))
        assert math.floor(0.95 * exact) <= got[first, last].active_blocks <= math.ceil(1.05 * exact)


def test_hot_spots_by_hand(spark):
    """Made-up incidents: five in one square, one in the next, one far away, and two without a known place."""
    at = [(10.0, 10.0)] * 5 + [(1500.0, 900.0), (9000.0, 9000.0), (0.0, 0.0), (None, 5.0)]
    frame = spark.createDataFrame([(dt.datetime(2015, 5, 1), x, y) for x, y in at] + [(dt.datetime(2016, 5, 1), 1.0, 1.0)],
                                  "date timestamp, x_coordinate double, y_coordinate double")
    got = {(r.year, r.cell_x, r.cell_y): (r.incidents, r.z_score) for r in hotspots.hot_spots(frame).collect()}
    # Three squares with 5, 1 and 1: mean 7/3, deviation sqrt(32)/3.
    m, s = 7 / 3, math.sqrt(32) / 3
    near = (6 - 2 * m) / (s * math.sqrt((3 * 2 - 4) / 2))
    assert got.keys() == {(2015, 0, 0), (2015, 1, 0), (2015, 9, 9), (2016, 0, 0)}
    assert got[2015, 0, 0] == (5, pytest.approx(near)) and got[2015, 1, 0] == (1, pytest.approx(near))
    assert got[2015, 9, 9] == (1, pytest.approx((1 - m) / s)) and got[2016, 0, 0] == (1, None)


def test_monthly_loads_resume_and_keep_ids(spark, scratch_dir, monkeypatch):
    records = Landing(data_dir("odd")).incident_records(spark)
    whole = monthly.load_months(spark, records, f"{scratch_dir}/whole")
    parts = f"{scratch_dir}/parts"
    monthly.load_months(spark, records, parts, before=dt.date(2014, 7, 1))
    places = {r.location_id: r for r in monthly.read_loads(spark, parts, "location_dim", dt.date(2014, 6, 1)).collect()}
    add = monthly._add

    def stops_before_the_log(rows, folder, table):
        if table == "load_log":
            raise InterruptedError
        add(rows, folder, table)

    monkeypatch.setattr(monthly, "_add", stops_before_the_log)
    with pytest.raises(InterruptedError):
        monthly.load_months(spark, records, parts, before=dt.date(2018, 1, 1))
    monkeypatch.undo()
    resumed = monthly.load_months(spark, records, parts)
    assert diff(resumed.collect(), whole.collect()) is None
    assert diff(monthly.load_months(spark, records, parts).collect(), whole.collect()) is None  # nothing new
    last = monthly.last_load(spark, parts)
    now = {r.location_id: r for r in monthly.read_loads(spark, parts, "location_dim", last).collect()}
    assert places.items() <= now.items() and sorted(now) == list(range(1000, 1000 + len(now)))
    for table in ("location_dim", "crime_code_dim", "incident_fact"):
        assert diff(*(monthly.read_loads(spark, f"{scratch_dir}/{x}", table, last).collect() for x in ("whole", "parts"))) is None
    fact = monthly.stored_fact(spark, parts)
    assert fact.count() == jobs.fact_incident(spark, data_dir("odd")).count()
    columns = ["date_id", "arrest", "domestic", "description"]
    assert diff(fact.select(columns).collect(), jobs.fact_incident(spark, data_dir("odd")).select(columns).collect()) is None
