"""Joins with one very large key, and the ranges of trend lines."""

import random

from pyspark.sql import functions as F

from civicbeat.operators.components import components
from civicbeat.operators.joins import spread_join
from civicbeat.operators.nearby import forerunners
from civicbeat.operators.trend import with_trend_ranges


def test_spread_join_equals_a_plain_join(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 400).alias("k"))
    counts = rows.groupBy("k").agg(F.count("*").alias("n"))
    matches = counts.join(spark.range(3).withColumnRenamed("id", "m"), F.col("k") % 2 >= F.col("m") - 1)
    got = spread_join(rows, matches, ["k"], counts, "n", 5000)
    want = rows.join(matches.drop("n"), "k")
    assert sorted(got.select("k", "id", "m").collect()) == sorted(want.select("k", "id", "m").collect())
    assert got.columns == ["k", "id", "m"]


def test_components_around_a_node_with_very_many_links(spark):
    links = [(5000, i) for i in range(1, 3000)] + [(6001 + i, 6000 + i) for i in range(20)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in [*range(1, 3000), 5000]} | {6000 + i: 6000 for i in range(21)}


def test_forerunners_of_a_busy_place(spark):
    rng = random.Random(4)
    events = [(i, "a", 0.0 if i % 3 else float(rng.randint(0, 3000)), 0.0, rng.randint(0, 2000)) for i in range(900)]
    df = spark.createDataFrame(events, "id long, category string, x double, y double, at long")
    got = {r["id"]: r["forerunners"] for r in forerunners(df, 1000.0, 100).collect()}
    assert got == {i: sum(t - 100 <= u < t and abs(x - a) <= 1000 for _, _, a, _, u in events) for i, _, x, _, t in events}


def test_trend_ranges(spark):
    """A steep line with little noise, noise alone, points on one line, and a single point."""
    rng = random.Random(8)
    rows = [("steep", i, float(i), 3.0 * i + rng.gauss(0, 2)) for i in range(60)]
    rows += [("noise", i, float(i), rng.gauss(0, 2)) for i in range(60)]
    rows += [("exact", i, float(i), 2.0 * i) for i in range(10)] + [("single", 0, 1.0, 1.0)]
    out = with_trend_ranges(spark.createDataFrame(rows, "s string, k int, x double, y double"), ["s"], "x", "y", "k")
    got = {(r.s, r.k): r for r in out.collect()}
    assert len(got) == len(rows)
    assert got["steep", 0].slope_low < 3 < got["steep", 0].slope_high < 3.2
    assert got["noise", 0].slope_low < 0 < got["noise", 0].slope_high
    assert abs(got["exact", 3].slope_low - 2) < 1e-9 and abs(got["exact", 3].fitted_high - 6) < 1e-9
    assert got["single", 0].slope is None and got["single", 0].slope_low is None
    # The range agrees with the textbook's standard error: 2 / sqrt(sum of squared distances from the mean of x).
    error = 2 / sum((i - 29.5) ** 2 for i in range(60)) ** 0.5
    width = got["steep", 0].slope_high - got["steep", 0].slope_low
    assert 0.6 < width / (2 * 1.96 * error) < 1.5
    middle, end = (got["steep", k].fitted_high - got["steep", k].fitted_low for k in (30, 59))
    assert middle < end
