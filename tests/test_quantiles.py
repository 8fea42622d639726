import random

import numpy as np
import pytest

from civicbeat.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(1, 400)
    rows = []
    for _ in range(n):
        a = rng.choice([None, float("nan"), rng.randint(-5, 5) * 1.0, rng.random() * 1e6])
        b = rng.choice([None, rng.randint(0, 3)])  # heavy repeats
        rows.append((a, b))
    df = spark.createDataFrame(rows, "a double, b long").repartition(rng.randint(1, 7))
    got = {r.column_name: r.q for r in exact_quantiles(df, ["a", "b"]).collect()}
    for name, idx in (("a", 0), ("b", 1)):
        vals = [r[idx] for r in rows if r[idx] is not None and not (isinstance(r[idx], float) and np.isnan(r[idx]))]
        if not vals:
            assert got[name] is None
            continue
        want = np.quantile(np.array(vals, dtype=float), [0.25, 0.5, 0.75], method="linear")
        assert np.allclose(got[name], want, rtol=1e-12, atol=1e-9)


@pytest.mark.parametrize("values, want", [
    ([2.7, 2.8, 9.0, 9.0], (2.78, 5.9, 9.0)),  # 2.7 + 0.75 * 0.1 is just over 2.775
    ([0.5, 0.6, 1.0, 1.0, 7.0], (0.6, 1.0, 1.0)),
    ([1.0, 1.1], (1.02, 1.05, 1.08)),  # 1.025 and 1.075 in binary, times 100: 102.49.. and 107.5
    ([4.0], (4.0, 4.0, 4.0)),
])
def test_quartiles_round_the_interpolated_value(spark, values, want):
    from civicbeat.operators import profile

    rows = profile.quartiles(spark.createDataFrame([(v,) for v in values], "a double")).collect()
    assert [(r.p25, r.p50, r.p75) for r in rows] == [want]
