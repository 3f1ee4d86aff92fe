"""The bucketed exact median equals a plain median on random groups."""

from __future__ import annotations

import random
import statistics

from reelscope.operators.quantiles import exact_median, value_bucket


def _groups(seed: int):
    rng = random.Random(seed)
    rows = []
    # One hot group holding most rows, many small ones, an all-NULL group and a NULL key.
    sizes = {"hot": 5000, **{f"g{i}": rng.randint(1, 40) for i in range(150)}, "empty": 3, None: 7}
    for key, n in sizes.items():
        for _ in range(n):
            kind = rng.random()
            if key == "empty" or kind < 0.05:
                v = None
            elif kind < 0.15:
                v = float(rng.choice([0, 1, 1, 2, 100000]))
            elif kind < 0.25:
                v = -rng.uniform(0, 1e4)
            elif kind < 0.35:
                v = rng.uniform(0, 1)
            else:
                v = float(int(rng.lognormvariate(8, 2)))
            rows.append((key, v))
    return rows


def test_exact_median_matches_plain_median(spark):
    for seed in (1, 2):
        rows = _groups(seed)
        df = spark.createDataFrame(rows, "k string, v double")
        got = {r.k: r.m for r in exact_median(df, ["k"], "v", "m").collect()}
        values: dict = {}
        for k, v in rows:
            values.setdefault(k, [])
            if v is not None:
                values[k].append(v)
        assert set(got) == set(values)
        for k, vs in values.items():
            if not vs:
                assert got[k] is None, k
            else:
                assert abs(got[k] - statistics.median(vs)) <= 1e-9 * max(1.0, abs(got[k])), (k, got[k])


def test_buckets_are_monotone(spark):
    vals = sorted({0.0, -0.0, 0.3, 1.0, 1.5, 2.0, 1023.0, 1024.0, 1e9, -1.0, -5.5, -1e9, 99999.0, 100000.0})
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    buckets = [r.b for r in df.select(value_bucket(df.v).alias("b")).orderBy("v").collect()]
    assert buckets == sorted(buckets)
