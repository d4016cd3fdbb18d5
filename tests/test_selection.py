"""Per-series forecasters, the choice between them and the history of panel values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcast.models.selection import best_methods, chosen_forecasts
from panelcast.models.trend import WEIGHTS, fit_trends, local_trend
from panelcast.operators.releases import latest_values, merge_into_panel, panel_as_of, panel_versions
from panelcast.plans.prepare import load_long_panel
from panelcast.sources.tables import read_releases


def plain_trend(values):
    """One series at a time, one pair of weights at a time."""
    best = None
    for alpha in WEIGHTS:
        for beta in WEIGHTS:
            level, trend, squares = None, 0.0, 0.0
            for value in values:
                if level is None:
                    level = value
                    continue
                level += trend
                if value is not None:
                    error = value - level
                    level, trend = level + alpha * error, trend + alpha * beta * error
                    squares += error * error
            if best is None or squares < best[0] * (1 - 1e-9):
                best = (squares, alpha, beta, level, trend)
    return best[1:]


def test_trends_equal_a_plain_computation():
    made = np.random.default_rng(3)
    rows = [list(100 + np.cumsum(made.normal(1, 3, 40))) for _ in range(20)]
    rows = [[None if i and made.random() < 0.2 else v for i, v in enumerate(row)] for row in rows]
    rows.append([5.0] * 40)
    fitted = np.transpose(fit_trends(np.array(rows, dtype=float)))
    for got, row in zip(fitted, rows):
        assert got == pytest.approx(plain_trend(row), rel=1e-9, abs=1e-9)


def test_trend_forecasts_start_after_the_cutoff_and_ignore_later_values(spark):
    months = [dt.date(2017, m, 1) for m in (9, 10, 11, 12)]
    rows = [("a", m, 10.0 * i) for i, m in enumerate(months)]
    rows += [("b", months[0], 7.0), ("c", months[0], None), ("c", dt.date(2018, 1, 1), 3.0)]
    panel = spark.createDataFrame(rows, "series_id string, period date, target double")
    later = spark.createDataFrame([("a", dt.date(2018, 1, 1), 1e6)], panel.schema)
    got = sorted(map(tuple, local_trend(panel, months[-1], 2).collect()))
    assert got == sorted(map(tuple, local_trend(panel.union(later), months[-1], 2).collect()))
    assert [r[:2] for r in got] == [
        (s, dt.date(2018, m, 1)) for s in ("a", "b") for m in (1, 2)
    ]
    assert got[2][2:] == (0.1, 0.1, 7.0)


def test_least_error_wins_and_ties_go_to_the_earlier_method(spark):
    month = dt.date(2017, 12, 1)
    shape = "series_id string, period date, {} double"

    def table(values, name="predicted"):
        return spark.createDataFrame([(s, month, v) for s, v in values.items()], shape.format(name))

    known = table({"tie": 10.0, "second": 10.0, "unscored": 10.0}, "target")
    forecasts = {
        "first": table({"tie": 11.0, "second": 15.0}),
        "other": table({"tie": 9.0, "second": 10.5}),
    }
    choices = best_methods(known, forecasts)
    assert {r[0]: r[1:] for r in map(tuple, choices.collect())} == {
        "tie": ("first", 1.0), "second": ("other", 0.5), "unscored": ("first", None),
    }
    assert {r["series_id"]: r["predicted"] for r in chosen_forecasts(choices, forecasts).collect()} == {
        "tie": 11.0, "second": 10.5,
    }


def test_versions_give_back_the_panel_of_any_time(spark, small_root):
    panel, releases = load_long_panel(spark, small_root), read_releases(spark, small_root)
    versions = panel_versions(panel, releases).cache()
    for moment in (dt.datetime(2021, 1, 1), dt.datetime(2021, 9, 20), dt.datetime(2030, 1, 1)):
        arrived = releases.where(releases.received_at <= moment)
        want = merge_into_panel(panel, latest_values(arrived)).where("target is not null")
        got = panel_as_of(versions, moment)
        assert got.count() == want.count()
        assert got.exceptAll(want.select("series_id", "period", "target")).isEmpty()
