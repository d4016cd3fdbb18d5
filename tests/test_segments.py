"""Market segments and turning points on small made-up panels, and their laws."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from panelcast.jobs import models as jobs
from panelcast.models.segments import growth_profiles, segment
from panelcast.models.turning_points import best_split, best_splits, turning_points


def month(i: int) -> dt.date:
    return dt.date(2010 + i // 12, i % 12 + 1, 1)


def test_segments_of_all_markets(spark, root):
    rows = jobs.segment_markets(spark, root).collect()
    members = {}
    for row in rows:
        members.setdefault(row.segment, []).append(row)
    assert sorted(members) == list(range(8))
    sizes = [len(members[i]) for i in range(8)]
    assert sizes == sorted(sizes, reverse=True)
    centres = np.array([members[i][0].centre for i in range(8)])
    for i, group in members.items():
        profiles = np.array([r.profile for r in group])
        assert all(r.centre == group[0].centre for r in group)
        assert np.abs(profiles.mean(axis=0) - centres[i]).max() < 1e-4
        away = np.linalg.norm(profiles[:, None] - centres[None], axis=2)
        np.testing.assert_allclose(away[:, i], [r.distance for r in group], atol=1e-9)
        assert (away[:, i] <= away.min(axis=1) + 1e-9).all()


def test_same_seed_gives_the_same_segments_in_any_order(spark, root):
    panel = jobs.load_long_panel(spark, root).where("series_id < '5'").cache()
    mixed = panel.orderBy(F.rand(5)).repartition(13)
    first, again = (
        sorted(map(tuple, segment(growth_profiles(p, 2013, 2017).cache(), 5, seed=3).collect()))
        for p in (panel, mixed)
    )
    assert first and first == again


def test_few_different_profiles(spark):
    rows = [("a", [0.0, 1.0]), ("b", [0.0, 1.0]), ("c", [0.0, 1.0]), ("d", [2.0, 0.5])]
    table = spark.createDataFrame(rows, "series_id string, profile array<double>")
    got = {r.series_id: (r.segment, r.centre, r.distance) for r in segment(table, 8).collect()}
    assert got == {k: (0, [0.0, 1.0], 0.0) for k in "abc"} | {"d": (1, [2.0, 0.5], 0.0)}
    assert segment(table.limit(0), 8).count() == 0


def test_profiles_leave_out_series_with_a_missing_year(spark):
    rows = [("whole", month(i), 100.0 * 2 ** (i // 12)) for i in range(36)]
    rows += [("gap", month(i), None if 12 <= i < 24 else 5.0) for i in range(36)]
    rows += [("zero", month(i), 0.0 if i < 12 else 5.0) for i in range(36)]
    panel = spark.createDataFrame(rows, "series_id string, period date, target double")
    (row,) = growth_profiles(panel, 2011, 2012).collect()
    assert row.series_id == "whole"
    np.testing.assert_allclose(row.profile, [math.log(2)] * 2)


def cost(months, logs, ends, price):
    total = 0.0
    for a, b in zip((0, *ends), (*ends, len(months))):
        line = np.polyfit(months[a:b], logs[a:b], 1)
        total += ((np.polyval(line, months[a:b]) - logs[a:b]) ** 2).sum() + price
    return total


def test_best_split_equals_trying_all_splits():
    rng = np.random.default_rng(0)
    for price in (0.001, 0.02, 0.3):
        months = np.sort(rng.choice(40, 17, replace=False)).astype(float)
        logs = 12 + np.cumsum(rng.normal(0, 0.1, 17))
        tried = [
            cost(months, logs, ends, price)
            for k in range(5)
            for ends in itertools.combinations(range(1, 17), k)
            if min(np.diff((0, *ends, 17))) >= 4
        ]
        ends = [end for _, end, _ in best_split(months, logs, 4, price)][:-1]
        assert math.isclose(cost(months, logs, ends, price), min(tried), rel_tol=1e-9)


def test_series_split_side_by_side_as_each_alone():
    rng = np.random.default_rng(1)
    series = [(np.arange(n) * 1.0, np.cumsum(rng.normal(0, 0.1, n))) for n in (12, 90, 30, 61)]
    assert best_splits(series, 12, 0.02) == [best_split(*one, 12, 0.02) for one in series]


def test_turning_points(spark):
    up_down = [1000 * 1.01 ** min(i, 60 - i) for i in range(60)]
    rows = [("turns", month(i), v) for i, v in enumerate(up_down)]
    rows += [("scaled", month(i), 7 * v) for i, v in enumerate(up_down)]
    rows += [("short", month(i), 5.0 if i < 11 else None) for i in range(30)]
    rows += [("flat", month(2 * i), 5.0) for i in range(12)] + [("flat", month(1), -1.0)]
    panel = spark.createDataFrame(rows, "series_id string, period date, target double").repartition(4)
    got = {(r.series_id, r.segment): r for r in turning_points(panel).collect()}
    assert set(got) == {("turns", 1), ("turns", 2), ("scaled", 1), ("scaled", 2), ("flat", 1)}
    for name in ("turns", "scaled"):
        rise, fall = got[name, 1], got[name, 2]
        assert rise.months + fall.months == 60 and abs(rise.months - 30) <= 1
        assert math.isclose(rise.annual_growth, 1.01**12 - 1, rel_tol=1e-6)
        assert math.isclose(fall.annual_growth, 1.01**-12 - 1, rel_tol=1e-6)
    flat = got["flat", 1]
    assert (flat.first_period, flat.last_period, flat.months) == (month(0), month(22), 12)
    assert abs(flat.annual_growth) < 1e-12
