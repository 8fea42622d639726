"""The merge of versions when most keys have one."""

import pytest

from civicbeat.operators import joins
from civicbeat.operators.versions import latest_of_repeated, latest_per_key


@pytest.mark.parametrize("limit", [joins.BROADCAST_MAX_BYTES, 0])
def test_merging_only_repeated_keys_gives_the_same_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", limit)
    rows = [(1, 1, "a"), (1, 3, "b"), (1, 3, "b"), (2, 1, None), (3, 5, "c"), (None, 1, "d"), (None, 2, "e"), (4, None, "f")]
    df = spark.createDataFrame(rows, "k long, v long, t string")
    for columns in (["t"], ["v", "t"]):
        got, want = latest_of_repeated(df, "k", "v", columns), latest_per_key(df, ["k"], "v", columns)
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
