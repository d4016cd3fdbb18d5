"""Jobs most exposed to dirty input, checked on the copy of the tables that
holds nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from panelcast.jobs import panel as pjobs
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_root):
    return duck(odd_root)


def test_panel_has_one_row_per_series_and_month(spark, odd_root):
    panel = pjobs.prepare_panel(spark, odd_root)
    assert panel.count() == panel.select("series_id", "period").distinct().count()
    assert panel.count() % 300 == 0
