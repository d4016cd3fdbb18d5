"""Packed records, previews and approximate quartiles against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from panelcast.jobs import panel as jobs
from panelcast.plans.prepare import load_long_panel

CUTOFF, LAST = dt.date(2017, 12, 1), dt.date(2020, 12, 1)


@pytest.fixture(scope="module")
def rows(spark, small_root):
    return sorted(map(tuple, load_long_panel(spark, small_root).collect()), key=lambda r: (r[0], r[3]))


@pytest.fixture(scope="module")
def series(rows):
    found = defaultdict(list)
    for row in rows:
        found[row[0]].append(row)
    return found


def without_gaps(months, end):
    """Targets and event counts of the months up to `end` that have a target."""
    kept = [r for r in months if r[4] is not None and r[3] <= end]
    return [r[4] for r in kept], [float(r[5]) for r in kept]


def test_compact_records(spark, small_root, series):
    got = {r.series_id: (r.start, r.target, r.covariate) for r in jobs.pack_series_compact(spark, small_root).collect()}
    assert got == {key: (months[0][3], *without_gaps(months, LAST)) for key, months in series.items()}


def test_preview_shows_both_ends(spark, small_root, rows):
    got = {(r.series_id, r.period): r.target for r in jobs.preview_rows(spark, small_root).collect()}
    assert got == {(r[0], r[3]): r[4] for r in rows[:10] + rows[-10:]}


def test_approximate_quartiles_are_close_in_rank(spark, small_root, rows):
    groups = defaultdict(list)
    for row in rows:
        if row[4] is not None:
            groups[row[1], row[3]].append(row[4])
    got = jobs.approx_state_month_quantiles(spark, small_root).collect()
    assert {(r.state, r.period): r.n for r in got} == {key: len(values) for key, values in groups.items()}
    for row in got:
        values = groups[row.state, row.period]
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert value in values and below <= q * row.n + 1 and upto >= q * row.n - 1
