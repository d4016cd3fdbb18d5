"""Exact percentiles and label dictionaries against plain Python on made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from panelcast.operators.quantiles import _rank_bounds, exact_percentiles

WANTED = {"low": 0.1, "mid": 0.5, "high": 0.9, "least": 0.0, "most": 1.0}


def check(spark, groups: dict[str, list], **options):
    rows = [(g, v) for g, values in groups.items() for v in values]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", WANTED, **options).collect()}
    real = {g: [v for v in values if v is not None and v == v] for g, values in groups.items()}
    assert set(got) == {g for g, values in real.items() if values}
    for g, row in got.items():
        assert row.n == len(real[g])
        want = np.quantile(real[g], list(WANTED.values()))
        np.testing.assert_allclose([row[name] for name in WANTED], want, rtol=1e-12)


def test_percentiles_of_odd_groups(spark):
    rng = random.Random(0)
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "mostly equal": [7.0] * 9000 + [rng.gauss(7, 1) for _ in range(500)],
        "all equal": [-2.5] * 5000,
        "different": [rng.gauss(0, 100) for _ in range(20000)],
        "nulls": [None, float("nan"), 4.0, None, 5.0],
        "nothing": [None, None],
    }
    check(spark, groups)
    # Few values between the bounds, as in groups of billions.
    check(spark, groups, accuracy=100, target_slice=200)


def test_larger_groups_get_closer_bounds(spark):
    df = spark.range(200_000).select(F.lit("a").alias("g"), F.rand(3).alias("_v"))
    for accuracy in (1000, 10_000):
        low, high = _rank_bounds(df, ["g"], {"mid": 0.5}, accuracy).select("_lo0", "_hi0").first()
        assert df.where(F.col("_v").between(low, high)).count() <= 10 * 200_000 / accuracy
