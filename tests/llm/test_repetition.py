"""Run detection, quality rules and whitening against brute force, on rows made up here."""

import hashlib
import math
import random
import re
from bisect import bisect_left

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicbeat.llm import periods, quality, whitening

SCHEMA = "doc_id long, text string, runs string, n_words long, x string"


@pytest.fixture(scope="module")
def texts():
    """Random, periodic and self-similar texts over few words, long ones, and empty, null and odd ones."""
    rng = random.Random(4)
    rows = [" ".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(40)]
    for _ in range(40):
        parts = ([rng.choice("abcd") for _ in range(rng.randint(1, 25))] * rng.randint(1, 8) for _ in range(4))
        rows.append("\n".join(" ".join(p) for p in parts))
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 10:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    prose = " ".join(f"w{rng.randint(0, 5_000)}" for _ in range(3_000))
    rows += fibonacci + [prose, prose + " " + prose, "x " * 500, prose[:900] + "\n\tend " + prose[:900]]
    return rows + ["", None, " \n\t ", "one", "é\xa0é é\xa0é", "same line\nsame line\n\n\nsame line \n!!\n!!", "# $5 | <b>&</b> * %"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "own", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA).repartition(3)


def runs_by_brute_force(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(documents, texts):
    got = {r.doc_id: r for r in periods.collapse_runs(documents).collect()}
    digests = {r.doc_id: r for r in periods.document_runs(documents).collect()}
    assert documents.count() == len(texts) + 1 == periods.document_runs(documents).count()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = runs_by_brute_force(words)
        gone = {w for s, n, p in want for w in range(s + p, s + n)}
        left = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert [tuple(r) for r in got[i].runs] == want and got[i].collapsed == left
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(want), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_quality_measures_match_brute_force(documents, texts):
    got = {r.doc_id: r for r in quality.measure_texts(documents, passage=6).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        n = len(words)

        def in_repeats(size):
            places = {}
            for s in range(n - size + 1):
                places.setdefault(tuple(words[s:s + size]), []).append(s)
            return {w for p in places.values() if len(p) > 1 for s in p for w in range(s, s + size)}

        longest = bisect_left(range(1, n + 1), True, key=lambda size: not in_repeats(size))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(in_repeats(5)), longest, len(in_repeats(6)))
        assert tuple(got[i][c] for c in quality.COUNTS) == want
        assert len({w for s, k in got[i].passages for w in range(s, s + k)}) == want[-1]


def test_only_texts_that_repeat_themselves_go(spark):
    rng = random.Random(9)
    words = [f"w{rng.randint(0, 9_999)}" for _ in range(1_000)]
    rows = {"clean": words, "long passage": words + words[:45], "many passages": words[:900] + [
        w for i in range(0, 100, 20) for w in [*words[i:i + 16], str(i)]], "phrase": words + words[:8], "short": words[:9]}
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows.values())], "doc_id long, text string")
    got = quality.judge_documents(frame).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [True, False, False, True, False]
    assert [r.base_failed for r in got] == [False, False, False, False, True]


def steps(x):
    return np.floor(np.asarray(x, np.float32).astype(float) * 256).astype(int)


def embeddings(spark, x):
    odd = [(900, None), (901, [math.nan] * 6), (902, [None] * 6), (903, []), (904, [1.0, 2.0]), (905, [math.inf] + [0.0] * 5)]
    return spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)] + odd, "vec_id long, embedding array<float>")


def test_whitening_matches_eigenvectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 6)) @ np.diag([5, 3, 1, 0.5, 0.1, 0]) + 1  # the last dimension is constant
    x[100:300] = x[100]
    got = whitening.whitened_embeddings(embeddings(spark, x)).collect()
    whole, fit = steps(x), np.unique(steps(x), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    by = {(r.vec_id, r.component): r for r in got}
    assert len(by) == len(got) == 4 * len(x)
    for k in range(1, 5):
        want = (whole - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        found = np.array([by[i, k].whitened for i in range(len(x))])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-8
        assert abs(by[0, k].explained / (values[-k] / values.sum()) - 1) < 1e-9
    for i in range(len(x)):
        assert by[i, 1].n == n and by[i, 1].deviation == ((n * whole[i] - sums) ** 2).sum()
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


def test_whitening_of_flat_and_empty_tables(spark):
    rng = np.random.default_rng(3)
    line = embeddings(spark, np.outer(np.arange(20), [1, 2, 0, 0, 0, 0]))
    got = whitening.whitened_embeddings(line).collect()
    assert {r.component for r in got} == {1} and len(got) == 20 and abs(got[0].explained - 1) < 1e-9
    assert whitening.whitened_embeddings(embeddings(spark, np.ones((5, 6)))).count() == 0
    assert whitening.whitened_embeddings(embeddings(spark, np.ones((5, 6))).limit(0)).count() == 0
    big = whitening.deviations(np.array([[2 ** 40, 1], [0, 0]]), 10 ** 6, [5, 5])
    assert big.tolist() == [(10 ** 6 * 2 ** 40 - 5) ** 2 + (10 ** 6 - 5) ** 2, 50]


def test_empty_tables_give_empty_results(documents):
    none = documents.where(F.lit(False))
    assert periods.document_runs(none).count() == quality.judge_documents(none).count() == 0
