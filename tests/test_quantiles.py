import random

import numpy as np

from tickwright.operators.quantiles import exact_percentiles


def test_exact_percentiles_match_linear_interpolation(spark):
    rng = random.Random(3)
    rows = [("hot", rng.random()) for _ in range(3000)] + [("cold", float(i)) for i in range(7)] + [("one", 5.0)]
    rows += [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in ["hot", "cold", "one"]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert abs(got[g].p50 - np.percentile(vals, 50)) < 1e-9
        assert abs(got[g].p99 - np.percentile(vals, 99)) < 1e-9
