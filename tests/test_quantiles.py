"""Exact quantiles against numpy."""

import numpy as np

from pitchframe.operators.quantiles import exact_summary


def test_exact_quantiles_of_small_skewed_and_repeated_groups(spark):
    draw = np.random.default_rng(5)
    groups = {
        "one": [4.0], "two": [1.0, 2.0], "three": [3.0, 1.0, 2.0], "same": [7.0] * 50,
        "steps": [float(i // 400) for i in range(1000)], "wide": np.exp(4 * draw.normal(size=6000)).tolist(),
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    found = {r["g"]: r for r in exact_summary(spark.createDataFrame(rows, "g string, v double"), "g", "v", (0.0, 0.25, 0.5, 0.75, 1.0)).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert found[g]["count"] == len(values)
        assert np.allclose([found[g][f"q{i}"] for i in range(5)], np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rtol=1e-12)
