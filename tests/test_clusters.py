"""Density clusters and column dependencies against brute force on small tables."""

import random
from collections import Counter
from itertools import combinations

import pytest

from civicbeat.operators import dependencies
from civicbeat.operators.clusters import place_clusters
from civicbeat.operators.dependencies import column_dependencies
from civicbeat.plans import hotspots


def brute_clusters(events, radius, least):
    """Per place whether it is core and its cluster, by comparing every event with every other."""
    places = sorted({(x, y) for _, x, y in events})
    gap = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2
    core = {p for p in places if sum(gap(p, e[1:]) <= radius ** 2 for e in events) >= least}
    cluster = {p: min(i for i, x, y in events if (x, y) == p) for p in core}
    changed = True
    while changed:
        changed = False
        for a in core:
            low = min(cluster[b] for b in core if gap(a, b) <= radius ** 2)
            changed |= low < cluster[a]
            cluster[a] = low
    found = {}
    for p in places:
        near = [(gap(p, c), cluster[c]) for c in core if gap(p, c) <= radius ** 2]
        found[p] = (p in core, cluster[p] if p in core else min(near)[1] if near else None)
    return found


def clusters(spark, events, radius, least):
    frame = spark.createDataFrame(events, "id long, x double, y double")
    rows = place_clusters(frame, radius, least).collect()
    assert len(rows) == len({(r.x, r.y) for r in rows})
    return {(r.x, r.y): (r.is_core, r.cluster_id) for r in rows}


@pytest.mark.parametrize("seed, spread, least", [(1, 60, 4), (2, 25, 8), (3, 120, 3)])
def test_clusters_of_random_places(spark, seed, spread, least):
    draw = random.Random(seed)
    events = [(i, float(draw.randint(-spread, spread)), float(draw.randint(-spread, spread))) for i in range(250)]
    assert clusters(spark, events, 10.0, least) == brute_clusters(events, 10.0, least)


def test_clusters_at_the_limits(spark):
    pile = lambda first, x, y: [(first + i, x, y) for i in range(5)]
    events = pile(10, 0.0, 0.0) + pile(20, 6.0, 8.0) + pile(30, 16.5, 8.0) \
        + pile(40, 100.0, 0.0) + pile(50, 120.0, 0.0) + [(1, 110.0, 0.0), (2, 300.0, 0.0)]
    got = clusters(spark, events, 10.0, 5)
    assert got == brute_clusters(events, 10.0, 5)
    assert got[6.0, 8.0] == (True, 10)      # exactly the radius apart
    assert got[16.5, 8.0] == (True, 30)     # just too far
    assert got[100.0, 0.0] == got[120.0, 0.0] == (True, 1)  # linked by the place between them
    assert got[300.0, 0.0] == (False, None)
    assert clusters(spark, [], 10.0, 5) == {}


def test_a_place_between_two_clusters_takes_the_smaller(spark):
    pile = lambda first, n, x: [(first + i, x, 0.0) for i in range(n)]
    events = pile(40, 10, -1.0) + pile(50, 3, 0.0) + pile(20, 3, 20.0) + pile(30, 10, 21.0) + [(1, 10.0, 0.0)]
    got = clusters(spark, events, 10.0, 12)
    assert got == brute_clusters(events, 10.0, 12)
    assert got[0.0, 0.0] == (True, 40) and got[10.0, 0.0] == (False, 20)


def test_unknown_positions_take_no_part(spark):
    nan = float("nan")
    rows = [(i, 5.0, 5.0) for i in range(20)] + [(90, 0.0, 0.0), (91, nan, 5.0), (92, None, 5.0), (93, 0.0, 5.0)]
    frame = spark.createDataFrame(rows, "unique_key long, x_coordinate double, y_coordinate double")
    got = {r.unique_key: (r.cluster_id, r.is_core) for r in hotspots.incident_clusters(frame).collect()}
    assert got == {i: (0, True) for i in [*range(20), 93]}


def brute_dependencies(rows, columns):
    def determines(chosen, dependent):
        seen = {}
        return all(seen.setdefault(tuple(r[i] for i in chosen), r[dependent] if dependent is not None else r)
                   == (r[dependent] if dependent is not None else r) for r in rows)

    found = set()
    for dependent in (*range(len(columns)), None):
        smallest = []
        others = [i for i in range(len(columns)) if i != dependent]
        for size in range(len(others) + 1):
            for chosen in combinations(others, size):
                if not any(set(s) <= set(chosen) for s in smallest) and determines(chosen, dependent):
                    smallest.append(chosen)
        found |= {(None if dependent is None else columns[dependent], tuple(columns[i] for i in s)) for s in smallest}
    return found


@pytest.mark.parametrize("seed, n", [(1, 6), (2, 25), (3, 80)])
def test_dependencies_of_random_tables(spark, seed, n):
    draw = random.Random(seed)
    rows = set()
    for _ in range(n):
        a, b, c = draw.randint(0, 5), draw.choice([None, "x", "X", " x"]), draw.randint(0, 3)
        rows.add((a, b, c, a % 2, "same", None if c else 1.5))
    columns = ["a", "b", "c", "odd", "one", "null or not"]
    frame = spark.createDataFrame(sorted(rows, key=str), "a int, b string, c int, odd int, one string, `null or not` double")
    got = [(r.dependent, tuple(r.determinants)) for r in column_dependencies(frame, columns).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_dependencies(rows, columns)


def test_dependencies_without_rows_to_differ(spark):
    for rows in ([], [(1, "x")]):
        frame = spark.createDataFrame(rows, "a int, b string")
        got = {(r.dependent, tuple(r.determinants)) for r in column_dependencies(frame, ["a", "b"]).collect()}
        assert got == {("a", ()), ("b", ()), (None, ())}


def test_sets_that_share_a_column_are_grouped_after_one_shuffle(spark):
    frame = spark.range(60).selectExpr("id div 2 a", "id % 2 b", "cast(id % 3 as string) c", "id")
    groups = dependencies._grouped(frame, ["a", "b", "c", "id"], [0b0001, 0b0011, 0b0101], 0b0001, 60)
    assert groups._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    sizes = Counter((r["set"], r["rows"]) for r in groups.collect())
    assert sizes == {(0b0001, 2): 30, (0b0011, 1): 60, (0b0101, 1): 60}


def test_rows_are_dealt_by_sets_without_large_groups(spark):
    total = 10_000_000
    assert dependencies._dealings([0b011, 0b101, 0b110], {0: total, 0b001: 5, 0b010: total // 2, 0b100: total}) == {
        0b001: [0b011, 0b101], 0: [0b110]}
