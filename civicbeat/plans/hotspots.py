"""Where crime concentrates and when its level changes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicbeat import settings
from civicbeat.functions.dates import utc_day
from civicbeat.functions.numbers import nan_to_null
from civicbeat.operators.clusters import place_clusters
from civicbeat.operators.joins import measured_lookup
from civicbeat.operators.star import StarModel, star_query
from civicbeat.sources.storage import stage

WIDTH = 1000  # feet of a map square
CLUSTER_FEET = 300.0
CLUSTER_INCIDENTS = 20


def hot_spots(current: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per year and map square with incidents, how far crime in and around it exceeds chance.

    That is the local Getis-Ord statistic over the square and the eight around
    it.  Incidents are counted per square first; only these counts are dealt
    to neighbours, so a busy square costs no more than a quiet one.  Incidents
    without a position, or at the point 0, 0, take no part.
    """
    x, y = (F.nanvl(c, F.lit(None).cast("double")) for c in ("x_coordinate", "y_coordinate"))
    square = lambda c: F.floor(c / width).cast("bigint")
    cells = current.where(x.isNotNull() & y.isNotNull() & ((x != 0) | (y != 0))).groupBy(
        F.year(utc_day(F.col("date"))).cast("bigint").alias("year"), square(x).alias("cell_x"), square(y).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("incidents"))
    years = cells.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.avg("incidents").alias("m"),
                                      F.stddev_pop("incidents").alias("s"), F.min("incidents").alias("least"),
                                      F.max("incidents").alias("most"))
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    given = cells.select("year", "cell_x", "cell_y", "incidents", F.explode(steps).alias("dx")).select("*", F.explode(steps).alias("dy"))
    around = given.groupBy("year", (F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("w"), F.sum("incidents").alias("t"),
        F.max(F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("incidents"))).alias("incidents")).where("incidents is not null")
    n, w = F.col("n"), F.col("w")
    score = (F.col("t") - F.col("m") * w) / (F.col("s") * F.sqrt((n * w - w * w) / (n - 1)))
    return around.join(F.broadcast(years), "year").select(
        "year", "cell_x", "cell_y", "incidents", F.when((w < n) & (F.col("least") < F.col("most")), score).alias("z_score"))


def incident_clusters(current: DataFrame, feet: float = CLUSTER_FEET, least: int = CLUSTER_INCIDENTS) -> DataFrame:
    """Per incident with a known position, the area of dense crime it belongs to (``cluster_id``, NULL for none).

    Incidents with at least ``least`` incidents within ``feet``, themselves
    included, are core incidents; chains of them make an area of any shape,
    named after its smallest core incident.  See ``place_clusters``.
    """
    x, y = nan_to_null(F.col("x_coordinate")), nan_to_null(F.col("y_coordinate"))
    events = stage(current.select(F.col("unique_key").alias("id"), x.alias("x"), y.alias("y"))
                   .where("x is not null and y is not null and not (x = 0 and y = 0)"), "positions")
    places = stage(place_clusters(events, feet, least).select("x", "y", F.struct("cluster_id", "is_core").alias("place")),
                   "place_clusters")
    # A few places hold a large share of all incidents, hence the lookup that splits such keys.
    return measured_lookup(events, places, ["x", "y"], "place").select(F.col("id").alias("unique_key"), "place.*")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def best_split(values: Column, penalty: Column) -> Column:
    """Where the runs of an array of doubles start (from 0) that have the least
    squared deviations from their means, plus ``penalty`` for each run.

    Costs within 1e-6 count as equal; then fewer runs win, then the split whose first differing run starts earlier.
    """
    running = lambda of: F.aggregate(values, F.array(F.lit(0.0)), lambda a, v: F.concat(a, F.array(F.element_at(a, -1) + of(v))))
    given = F.struct(running(lambda v: v).alias("sums"), running(lambda v: v * v).alias("squares"), penalty.alias("penalty"))
    end = F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("runs"), F.lit(-1).alias("next"))

    def options(g: Column, best: Column, start: Column) -> Column:
        """The cost of each place where the run from ``start`` may end; ``best`` has the best split from every later place."""
        def option(b: Column, i: Column) -> Column:
            stop = start + i + 1
            total = g["sums"][stop] - g["sums"][start]
            own = g["squares"][stop] - g["squares"][start] - total * total / (i + 1)
            return F.struct((b["runs"] + 1).alias("runs"), stop.alias("next"), (own + g["penalty"] + b["cost"]).alias("cost"))
        return F.transform(best, option)

    def choose(found: Column) -> Column:
        least = F.array_min(F.transform(found, lambda o: o["cost"]))
        return F.array_min(F.filter(found, lambda o: o["cost"] < least + 1e-6))

    def step(g: Column, best: Column, start: Column) -> Column:
        chosen = F.transform(F.array(options(g, best, start)), choose)
        return F.concat(F.transform(chosen, lambda c: F.struct(c["cost"].alias("cost"), c["runs"].alias("runs"), c["next"].alias("next"))), best)

    # From the last place back to the first.  Arrays of one element hold what is used several times.
    best = F.transform(F.array(given), lambda g: F.aggregate(
        F.sequence(F.size(values) - 1, F.lit(0)), F.array(end), lambda found, start: step(g, found, start)))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    follow = lambda b: F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), none, lambda a, i: F.when(
        a["at"] == i, F.struct(b[i]["next"].alias("at"), F.concat(a["starts"], F.array(i)).alias("starts"))).otherwise(a))
    return F.transform(best, follow)[0]["starts"]


def change_points(model: StarModel, first_year: int = settings.INDICATOR_FIRST_YEAR,
                  last_year: int = settings.INDICATOR_LAST_YEAR) -> DataFrame:
    """Per district, the stretches of months between lasting changes of its level of crime.

    Incidents are counted per district and month first, so what is split is a
    short series per district, however many incidents there are.  A month's
    usual level over the years is taken off before.
    """
    years = last_year - first_year + 1
    n = 12 * years
    monthly = star_query(model, ["district", ("full_date", "month")], [("crimes", "count", "code_id")],
                         [("full_date", "between", (dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))), ("code_id", "not_null")])
    place = (F.year("month_start") - first_year) * 12 + F.month("month_start") - 1
    counted = monthly.groupBy("district").agg(F.map_from_entries(F.collect_list(F.struct(place, F.col("crimes").cast("double")))).alias("by"))
    places = F.sequence(F.lit(0), F.lit(n - 1))
    series = counted.select("district", F.transform(places, lambda i: F.coalesce(F.col("by")[i], F.lit(0.0))).alias("crimes"))
    usual = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda m: _total(F.filter("crimes", lambda c, i: i % 12 == m)) / years)
    series = series.withColumn("usual", usual).withColumn("values", F.transform("crimes", lambda c, i: c - F.col("usual")[i % 12]))
    series = stage(series, "district_series")  # a row per district; else the series would be computed anew for each use
    steps = F.transform(F.sequence(F.lit(1), F.lit(n - 1)), lambda i: F.pow(F.col("values")[i] - F.col("values")[i - 1], F.lit(2)))
    runs = series.withColumn("starts", best_split(F.col("values"), _total(steps) / (n - 1) * math.log(n))).select(
        "*", F.posexplode("starts").alias("k", "first"))
    runs = runs.withColumn("end", F.coalesce(F.get("starts", F.col("k") + 1), F.lit(n)))
    before = F.get("starts", F.col("k") - 1)
    mean = lambda of, a, b: _total(F.slice(of, a + 1, b - a)) / (b - a)
    month = lambda i: F.add_months(F.lit(dt.date(first_year, 1, 1)), i)
    return runs.select(
        "district", month(F.col("first")).alias("first_month"), month(F.col("end") - 1).alias("last_month"),
        mean("crimes", F.col("first"), F.col("end")).alias("avg_crimes"),
        F.when(F.col("k") > 0, mean("values", F.col("first"), F.col("end")) - mean("values", before, F.col("first"))).alias("change"))


def daily_summaries(incidents: DataFrame) -> DataFrame:
    """Per day, the number of incidents and a sketch of their blocks that can be merged with other days'."""
    return incidents.groupBy("full_date").agg(
        F.count(F.lit(1)).alias("incidents"), F.hll_sketch_agg("block", F.lit(14)).alias("blocks"))


def active_blocks(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For every period of whole months from ``first`` to ``last``, its incidents and about how many blocks had any.

    Answers come from ``daily_summaries`` alone: days are merged into months,
    and each starting month adds up the months that follow.
    """
    months = summaries.where(F.col("full_date").between(first, last)).groupBy(F.trunc("full_date", "month").alias("last_month")).agg(
        F.sum("incidents").alias("n"), F.hll_union_agg("blocks").alias("blocks"))
    spine = summaries.sparkSession.range(1).select(F.explode(F.sequence(
        F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH"))).alias("last_month"))
    periods = spine.join(F.broadcast(months), "last_month", "left").withColumn(
        "first_month", F.explode(F.sequence(F.trunc(F.lit(first), "month"), "last_month", F.expr("INTERVAL 1 MONTH"))))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select(
        "first_month", "last_month", F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint").alias("incidents"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("blocks").over(so_far)), F.lit(0)).cast("bigint").alias("active_blocks"))
