"""What a dimension lookup shuffles."""

from civicbeat.operators.joins import lookup_id


def test_lookup_by_shuffle_leaves_out_the_key_columns(spark):
    keys = [(None, "a"), ("a", None), ("a", "a"), (None, None)]
    dim = spark.createDataFrame([(i, *k, 0.0) for i, k in enumerate(keys)], "id long, a string, b string, x double")
    rows = spark.createDataFrame([(i, *k, -0.0) for i, k in enumerate(keys)] * 2, "n long, a string, b string, x double")
    found = lookup_id(rows, dim, ["a", "b", "x"], "id").select("n", "id")
    assert sorted(map(tuple, found.collect())) == sorted([(i, i) for i in range(4)] * 2)
    join = next(line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line)
    assert "<=>" not in join
