"""Small operators on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators import basics


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [("1", "x", "1.5"), ("2", "y", "NaN"), ("3", None, "bad")], "a string, b string, c string"
    )
    assert basics.drop_rename(df, ["b", "zz"], {"a": "key"}).columns == ["key", "c"]
    assert basics.select_columns(df, ["c", "a", "nope"], target_field="c").columns == ["a", "c", "target"]
    lenient = basics.cast_columns(df, {"c": "double"}).collect()
    assert [r["c"] for r in lenient] == [1.5, None, None]
    with pytest.raises(Exception):
        basics.cast_columns(df, {"c": "double"}, strict=True).collect()
    assert basics.count_records(df).first()["records"] == 3


def test_history_and_pairs(spark):
    panel = spark.createDataFrame(
        [("s", dt.date(2020, m, 1), float(m) if m != 2 else None) for m in (1, 2, 3)],
        "series_id string, period date, target double",
    )
    hist = {r["period"].month: r["target_history"] for r in basics.running_history(panel, "target").collect()}
    assert hist == {1: [1.0], 2: [1.0], 3: [1.0, 3.0]}
    arrays = spark.createDataFrame(
        [("s", [dt.date(2018, 1, 1), dt.date(2018, 2, 1), dt.date(2018, 3, 1)], [5.0]), ("t", [], [])],
        "series_id string, months array<date>, vals array<double>",
    )
    rows = basics.explode_pairs(arrays, "months", "vals").collect()
    assert [(r["series_id"], r["month_of"], r["value"]) for r in rows] == [("s", dt.date(2018, 1, 1), 5.0)]
    spine = basics.attach_horizon(arrays.limit(1), dt.date(2018, 1, 1), 36).first()["horizon"]
    assert len(spine) == 36 and spine[-1] == dt.date(2020, 12, 1)
    periods = basics.sorted_period_array(panel).first()["periods"]
    assert periods == sorted(periods)
