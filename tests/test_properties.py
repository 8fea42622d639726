"""Randomized checks of core operators against brute-force Python versions."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicbeat.operators.quality import cleaning_stats
from civicbeat.operators.versions import latest_per_key

values = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, float("nan")]))
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, values, st.sampled_from(["x", "y", None])), max_size=40)


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _norm(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_cleaning_stats_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, v double, s string")
    got = cleaning_stats(df, ["v", "s"], ["k"]).first()
    kept = [r for r in data if not _missing(r[1]) and not _missing(r[2])]
    want_null = sum(_missing(r[1]) + _missing(r[2]) for r in data)
    dup_rows = sum(n - 1 for n in Counter(_norm(r) for r in kept).values())
    dup_keys = sum(n - 1 for n in Counter(r[0] for r in kept).values())
    assert (got.rows_in, got.null_cells, got.rows_dropped, got.rows_out) == (
        len(data), want_null, len(data) - len(kept), len(kept))
    assert (got.duplicate_rows, got.duplicate_keys) == (dup_rows, dup_keys)


versions = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.sampled_from(["p", "q", None])),
                    max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=versions)
def test_latest_per_key_matches_brute_force(spark, data):
    # Copies share (key, version) and carry the same payload, as the landing promises.
    payload = {}
    clean = []
    for k, v, p in data:
        payload.setdefault((k, v), p)
        clean.append((k, v, payload[(k, v)]))
    df = spark.createDataFrame(clean, "k long, v long, p string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "v", ["v", "p"]).collect())
    best = {}
    for k, v, p in clean:
        if k not in best or v > best[k][0]:
            best[k] = (v, p)
    assert got == sorted((k, v, p) for k, (v, p) in best.items())
