"""Density clusters: places with many events close by, and chains of such places.

The map is cut into squares small enough that all events of one square are
near each other.  A square with enough events therefore needs no distances:
all its places are core places and belong together.  Only places in squares
with few events are compared with their surroundings, and there are fewer of
them in a square than the events a core place needs.  Clusters are then
chains of squares, so their number depends on the area, not on the events.

Whether two neighbouring squares hold core places near each other is decided
by the sides that face each other: of all places in one row of the left
square, the rightmost is the closest to everything in the right square.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicbeat.operators.components import components
from civicbeat.sources.storage import stage

_SQUARE = ["cx", "cy"]
_AROUND = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]


def _surroundings(places: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """``places`` once for each square that lies one of ``steps`` away, which becomes their ``cx`` and ``cy``."""
    moved = F.array(*[F.struct((F.col("cx") + dx).alias("cx"), (F.col("cy") + dy).alias("cy")) for dx, dy in steps])
    return places.select(*[c for c in places.columns if c not in _SQUARE], F.inline(moved))


def _distance(x: str = "x", y: str = "y") -> Column:
    """Squared distance between a place and the place ``px``, ``py`` that it is compared with."""
    dx, dy = F.col(x) - F.col("px"), F.col(y) - F.col("py")
    return dx * dx + dy * dy


def _core_places(places: DataFrame, limit: float, least: int) -> DataFrame:
    """``places`` with ``is_core``: at least ``least`` events within the radius."""
    enough = F.col("in_square") >= least
    kept = ["x", "y", "cx", "cy", "first_id"]
    few = places.where(~enough)
    asking = _surroundings(few.select(F.col("x").alias("px"), F.col("y").alias("py"), "first_id", *_SQUARE,
                                      F.col("cx").alias("own_cx"), F.col("cy").alias("own_cy")), _AROUND)
    near = places.select("x", "y", "events", *_SQUARE).join(asking, _SQUARE).where(_distance() <= limit)
    counted = near.groupBy(F.col("px").alias("x"), F.col("py").alias("y"), F.col("own_cx").alias("cx"),
                           F.col("own_cy").alias("cy"), "first_id").agg((F.sum("events") >= least).alias("is_core"))
    return places.where(enough).select(*kept, F.lit(True).alias("is_core")).unionByName(counted)


def _links(core: DataFrame, limit: float) -> DataFrame:
    """Pairs ``a``, ``b`` of squares that hold core places near each other."""
    def facing(line: str, across: str, steps: list[tuple[int, int]]) -> DataFrame:
        """Squares whose places differ along ``across``; the outermost places of each ``line`` stand for all."""
        sides = core.groupBy("square", *_SQUARE, line).agg(F.max(across).alias("far"), F.min(across).alias("near"))
        ahead = _surroundings(sides.select(F.col("square").alias("a"), F.col("far").alias("px"),
                                           F.col(line).alias("py"), *_SQUARE), steps)
        return sides.join(ahead, _SQUARE).where(_distance("near", line) <= limit).select("a", F.col("square").alias("b"))

    right = facing("y", "x", [(dx, dy) for dx, dy in _AROUND if dx > 0])
    above = facing("x", "y", [(0, 1), (0, 2)])
    return right.union(above).distinct()


def place_clusters(events: DataFrame, radius: float, least: int) -> DataFrame:
    """Per place (``x``, ``y``) of ``events`` whether it ``is_core``, and its ``cluster_id``.

    ``events`` holds ``id`` (unique), ``x`` and ``y`` (finite).  A core place
    has at least ``least`` events, its own included, at most ``radius`` away.
    Core places at most ``radius`` apart share a cluster, named after the
    smallest id of an event at one of its core places.  Any other place joins
    the cluster of the closest core place within the radius (ties: the
    smallest cluster), or none (NULL).
    """
    limit = float(radius) ** 2
    side = radius / math.sqrt(2) * 0.999  # slightly less, so rounding never parts what counts as near
    square = lambda c: F.floor(F.col(c) / side).cast("double")
    places = events.groupBy("x", "y").agg(F.count(F.lit(1)).alias("events"), F.min("id").alias("first_id")) \
        .withColumn("cx", square("x")).withColumn("cy", square("y")) \
        .withColumn("in_square", F.sum("events").over(Window.partitionBy(*_SQUARE)))
    marked = stage(_core_places(stage(places, "places"), limit, least), "core_places")

    name = F.min("first_id").over(Window.partitionBy(*_SQUARE))
    core = stage(marked.where("is_core").withColumn("square", name), "core_squares")
    joined = components(_links(core, limit)).select(F.col("id").alias("square"), "component")
    core = stage(core.join(joined, "square", "left").select(
        "x", "y", *_SQUARE, F.coalesce("component", "square").alias("cluster_id")), "clusters")

    others = marked.where("not is_core").select(F.col("x").alias("px"), F.col("y").alias("py"), *_SQUARE)
    closest = _surroundings(others, _AROUND).join(core, _SQUARE, "left").groupBy("px", "py").agg(
        F.min(F.when(_distance() <= limit, F.struct(_distance().alias("distance"), "cluster_id"))).alias("found"))
    return core.select("x", "y", F.lit(True).alias("is_core"), "cluster_id").union(
        closest.select("px", "py", F.lit(False), "found.cluster_id"))
