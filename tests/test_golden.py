"""A hand-made case small enough to check by eye.

The four regions and the calendar are made up for this test: a complete
series whose key lost its leading zeros, a late starter, a series with an
interior gap and a missing horizon value (sharing its city name with
another state), and one with no history before the cutoff.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from panelcast.functions.keys import pad_key
from panelcast.functions.periods import parse_event_date, parse_period
from panelcast.operators.calendar import holiday_counts
from panelcast.plans.prepare import long_panel
from panelcast.sources.tables import WIDE_ATTRIBUTES

MONTHS = ["m2017_09", "m2017_10", "m2017_11", "m2017_12", "m2018_01", "m2018_02"]
CUTOFF = dt.date(2017, 12, 1)
END = dt.date(2018, 2, 1)
N = None


@pytest.fixture(scope="module")
def wide(spark):
    schema = T.StructType(
        list(WIDE_ATTRIBUTES.fields) + [T.StructField(m, T.DoubleType()) for m in MONTHS]
    )
    rows = [
        (1, 0, "501", "zip", "NY", "NY", "Alden", N, N, 100.0, 101.0, 102.0, 103.0, 104.0, 105.0),
        (2, 1, "2134", "zip", "MA", "MA", "Brook", N, N, N, N, 200.0, 202.0, 204.0, 206.0),
        (3, 2, "80202", "zip", "CO", "CO", "Alden", N, N, 300.0, N, 306.0, 309.0, 312.0, N),
        (4, 3, "80203", "zip", "CO", "CO", "Cedar", N, N, N, N, N, N, 400.0, 404.0),
    ]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def calendar(spark):
    rows = [
        ("2017-09-04", "Labor Day"), ("2017-11-11", "Veterans Day"),
        ("2017-11-23", "Thanksgiving"), ("2017-12-25", "Christmas"), ("2017-12-31", None),
        ("2018-01-01", "New Year"), ("2018-01-15", "Winter Holiday"),
    ]
    return spark.createDataFrame(
        [(d, n, "XA", True) for d, n in rows],
        "date string, holiday_name string, country string, is_observed boolean",
    )


@pytest.fixture(scope="module")
def panel(wide, calendar):
    return long_panel(wide, MONTHS, calendar).cache()


def test_long_panel(panel):
    rows = panel.collect()
    assert len(rows) == 24
    assert sum(r["target"] is not None for r in rows) == 16
    counts = {r["period"]: r["cnt_holidays"] for r in rows if r["series_id"] == "00501"}
    assert [counts[p] for p in sorted(counts)] == [1, 0, 2, 1, 2, 0]
    assert {r["series_id"] for r in rows} == {"00501", "02134", "80202", "80203"}


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("501", " 2019-02-03 ", "2021-03"), ("123456", "2019-02-30", "2021-03-31"),
         ("00501", "02/03/2019", "2021/03"), ("7", "2019-02-03 00:00:00", "2021-13")],
        "k string, d string, p string",
    )
    rows = df.select(
        pad_key("k").alias("k"), parse_event_date("d").alias("d"), parse_period("p").alias("p")
    ).collect()
    assert [r["k"] for r in rows] == ["00501", "123456", "00501", "00007"]
    assert [r["d"] for r in rows] == [dt.date(2019, 2, 3), None, dt.date(2019, 2, 3), dt.date(2019, 2, 3)]
    assert [r["p"] for r in rows] == [dt.date(2021, 3, 1), dt.date(2021, 3, 1), None, None]


def test_holiday_counts_ignore_bad_dates(spark):
    cal = spark.createDataFrame(
        [("TBD", "X"), ("0000-00-00", "Y"), ("2019-02-30", "Z"), ("2019-03-01", None),
         ("2019-03-02", "A"), ("2019-03-02", "A")],
        "date string, holiday_name string",
    )
    got = {r["period"]: r["cnt_holidays"] for r in holiday_counts(cal).collect()}
    assert got == {dt.date(2019, 3, 1): 2}
