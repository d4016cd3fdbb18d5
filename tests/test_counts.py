"""The negative-binomial forecaster against plain likelihoods, on counts made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.jobs import models as jobs
from panelcast.models.counts import CountForecaster, count_pairs, count_quantile, share_below, value_pairs
from panelcast.models.windows import series_histories
from panelcast.plans.prepare import load_long_panel

CUTOFF = dt.date(2017, 12, 1)


def log_probability(y, mean, dispersion):
    if dispersion == 0:
        return y * math.log(mean) - mean - math.lgamma(y + 1)
    r = 1 / dispersion
    return (
        math.lgamma(y + r) - math.lgamma(r) - math.lgamma(y + 1)
        + r * math.log(r / (r + mean)) + y * math.log(mean / (r + mean))
    )


def panel_of(spark, series):
    rows = [
        (f"{i:05d}", dt.date(2017, k + 1, 1), None if v is None else float(v))
        for i, values in enumerate(series)
        for k, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "series_id string, period date, target double")


@pytest.mark.parametrize("level, spread", [(4, 0.5), (3000, 0.02), (30, 0.0)])
def test_parameters_maximise_the_likelihood(spark, level, spread):
    rng = np.random.default_rng(level)
    series = []
    for _ in range(60):
        mean = level * rng.uniform(0.5, 3)
        means = rng.gamma(1 / spread, spread * mean, 12) if spread else np.full(12, mean)
        series.append(rng.poisson(means).tolist())
    series[3][5] = None
    panel = panel_of(spark, series)
    model = CountForecaster.fit(panel, CUTOFF, horizon=3)
    pairs = value_pairs(panel, CUTOFF, 3).collect()
    assert [p[0] for p in model.parameters] == [1, 2, 3]
    for step, a, b, dispersion in model.parameters:
        mine = [(r.z, r.y) for r in pairs if r.step == step]

        def likelihood(a, b, d):
            return sum(log_probability(y, math.exp(a + b * z), d) for z, y in mine)

        best = likelihood(a, b, dispersion)
        near = [(a + e, b, dispersion) for e in (-0.003, 0.003)] + [(a, b + e, dispersion) for e in (-0.001, 0.001)]
        near += [(a, b, max(dispersion, 1e-5) * e) for e in (0.98, 1.02)]
        assert all(likelihood(*n) <= best + 1e-9 * abs(best) for n in near)


def test_pairs_from_histories_are_the_value_pairs(spark):
    """With nulls, zeros, values below 0 and a month that comes twice."""
    panel = panel_of(spark, [[5, 0, None, 2.5, -1, 8], [3, 4], [None, 7, 9]])
    panel = panel.union(panel.where("series_id = '00001'"))
    expected = sorted((r.step, r.z, r.y) for r in value_pairs(panel, CUTOFF, 4).collect())
    table = series_histories(panel.where("target >= 0"), CUTOFF).toArrow().combine_chunks()
    found = [count_pairs(batch, CUTOFF.year * 12 + CUTOFF.month - 1, 4) for batch in table.to_batches()]
    got = sorted((step, *pair) for pairs in found for step, z, y in pairs for pair in zip(z.tolist(), y.tolist()))
    assert len(got) == len(expected) == 8
    assert np.allclose(got, expected, rtol=1e-12)


def test_quantiles_equal_summed_probabilities():
    cases = [(0.3, 0.0), (5, 0.7), (5, 3.0), (400, 0.01), (400, 0.0), (3000, 0.02), (0.01, 1.0)]
    for q in (0.1, 0.5, 0.9):
        got = count_quantile(q, *(np.array(x, float) for x in zip(*cases)))
        for (mean, dispersion), k in zip(cases, got):
            total, want = 0.0, -1
            while total < q:
                want += 1
                total += math.exp(log_probability(want, mean, dispersion))
            assert k == want, (q, mean, dispersion)


def test_quantiles_of_large_counts_reach_their_share():
    """The number itself reaches q and the one before does not, also where few counts are likely or many are zero."""
    mean, dispersion = np.array([2e5, 9e5, 3e4, 0.5]), np.array([5e-5, 1e-2, 3e-3, 20.0])
    for q in (0.1, 0.5, 0.9):
        got = count_quantile(q, mean, dispersion)
        assert (share_below(got, mean, 1 / dispersion) >= q).all()
        assert (share_below(got[:3] - 1, mean[:3], 1 / dispersion[:3]) < q).all()


def test_steps_without_a_maximum_have_no_forecasts(spark):
    zeros = panel_of(spark, [[5] + [0] * 11])
    assert CountForecaster.fit(zeros, CUTOFF, horizon=3).parameters == []
    alike = CountForecaster.fit(panel_of(spark, [[7] * 12, [7] * 12]), CUTOFF, horizon=2)
    assert [(p[2], p[3]) for p in alike.parameters] == [(0.0, 0.0)] * 2
    assert {round(r["mean"], 9) for r in alike.forecast(panel_of(spark, [[7] * 12])).collect()} == {7.0}


def test_forecasts_are_ordered_and_ignore_later_targets(spark, small_root):
    got = jobs.forecast_negative_binomial(spark, small_root).cache()
    assert got.select("step").distinct().count() == 36
    assert got.where("not (q10 <= q50 and q50 <= q90 and mean > 0 and dispersion > 0)").isEmpty()
    panel = load_long_panel(spark, small_root)
    later = panel.withColumn("target", F.when(F.col("period") > F.lit(CUTOFF), 1.0).otherwise(F.col("target")))
    again = CountForecaster.fit(later, CUTOFF).forecast(later)
    assert got.join(again.withColumnRenamed("q50", "again"), ["series_id", "step"]).where("q50 <> again").isEmpty()
    assert got.count() == again.count()
