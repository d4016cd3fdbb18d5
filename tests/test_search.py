"""Bayesian search of settings, on error surfaces made up for the test and on a small panel."""

from __future__ import annotations

import random
import threading

import pytest

from panelcast.jobs import models as jobs

BEST = {"maxIter": 33, "maxDepth": 4, "stepSize": 0.12, "subsamplingRate": 0.9}


def surface(settings):
    """Least at BEST; settings matter unequally."""
    parts = zip(jobs.SEARCH_RANGES.items(), (3.0, 1.0, 5.0, 0.3))
    error = sum(w * ((settings[k] - BEST[k]) / (high - low)) ** 2 for (k, (low, high)), w in parts)
    return 1, 100 + 50 * error


def random_search(trials, seed):
    rng = random.Random(seed)
    draws = [{k: rng.uniform(*r) for k, r in jobs.SEARCH_RANGES.items()} for _ in range(trials)]
    return min(surface(d)[1] for d in draws)


def test_tuned_forecaster_keeps_the_best_trial(spark, small_root):
    small = {"maxIter": (2, 4), "maxDepth": (2, 3), "stepSize": (0.1, 0.3), "subsamplingRate": (0.8, 1.0)}
    rows = jobs.tune_forecaster(spark, small_root, trials=2, ranges=small, parallel=2).collect()
    assert sorted(r.trial_id for r in rows) == [1, 2] and len({r.n_scored for r in rows}) == 1
    assert [r.rmse for r in rows if r.is_best] == [min(r.rmse for r in rows)]
