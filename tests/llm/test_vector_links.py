"""Vectors that share large buckets, against brute force, on vectors made up here."""

import numpy as np

from civicbeat.llm import vectors
from civicbeat.llm.linking import tiles


def test_vectors_of_a_large_bucket_are_not_copied(spark):
    bucket = spark.range(1_000).selectExpr("id", "0L as bucket")
    assert tiles(bucket, vectors.TILE).count() == 1_000


def test_links_in_large_and_small_tiles_match_brute_force(spark):
    rng = np.random.default_rng(5)
    crowd = rng.normal(0, 1, 16) + rng.normal(0, 0.2, (300, 16))
    some = np.concatenate([crowd, rng.normal(0, 1, (100, 16))])
    unit = some / np.linalg.norm(some, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(some)], "id long, v array<double>")
    got = {r.id: r.n_links for r in vectors.link_vectors(rows, "id", "v").collect()}
    found, there = sum(got.values()), int(near.sum()) - len(some)
    assert all(got[i] <= n - 1 for i, n in enumerate(near.sum(1)))
    assert there * 0.999 <= found <= there
