"""Small cases worked out by hand: null positions, exact CSV text, folder tables."""

from __future__ import annotations

import datetime as dt
import shutil

from panelcast.jobs import streams
from panelcast.operators.reshape import clean_snapshot
from panelcast.plans.panel_table import merge_table, write_panel_table
from panelcast.plans.prepare import long_panel_from_csv


def test_rows_that_differ_only_in_where_nulls_stand_are_left_out(spark):
    rows = [
        ("00501", "NY", None, 100.0, 101.0),
        ("501", "NY", 100.0, 101.0, None),
        ("00502", "NY", None, 7.0, 8.0),
        ("502", "NY", None, 7.0, 8.0),
        ("00503", None, 1.0, 2.0, 3.0),
        ("503", "NY", 1.0, 2.0, 3.0),
    ]
    months = ["m2000_01", "m2000_02", "m2000_03"]
    wide = spark.createDataFrame(
        rows, "region_name string, state string, m2000_01 double, m2000_02 double, m2000_03 double"
    )
    assert [r.series_id for r in clean_snapshot(wide, months).collect()] == ["00502"]


def test_streams_read_tables_stored_as_folders(spark, small_root, tmp_path):
    for name in ("home_values_wide", "holiday_calendar"):
        shutil.copy(f"{small_root}/{name}.parquet", tmp_path)
    for name in ("value_releases", "scored_forecasts"):
        table = spark.read.parquet(f"{small_root}/{name}.parquet")
        table.repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        streams.stream_release_dedup,
        streams.stream_release_counts_by_state,
        streams.stream_new_regions,
        streams.stream_release_upsert,
    ):
        assert job(spark, str(tmp_path)).count() == job(spark, small_root).count() > 0
    compared = streams.stream_forecast_comparison(spark, str(tmp_path))
    assert compared.where(compared.columns[-1] + " is not null").count() > 0


JANUARY, FEBRUARY = dt.date(2019, 1, 1), dt.date(2020, 2, 1)
LATEST = "series_id string, period date, value double, posting_id long, published_at timestamp"


def test_feeds_merge_one_after_the_other(spark, tmp_path):
    table = str(tmp_path / "panel")
    panel = [("00501", JANUARY, 1.0), ("00501", FEBRUARY, 2.0), ("00502", FEBRUARY, None)]
    write_panel_table(spark.createDataFrame(panel, "series_id string, period date, target double"), table)

    def merge(name, *rows, into=table):
        latest = spark.createDataFrame(list(rows), LATEST)
        return {r[:2]: r[2:] for r in map(tuple, merge_table(into, latest, str(tmp_path / name)).collect())}

    early, late = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    merge("first", ("00501", FEBRUARY, 20.0, 5, late))
    second = (("00501", FEBRUARY, 10.0, 4, early), ("00503", FEBRUARY, 3.0, 6, late))
    want = {
        ("00501", JANUARY): (1.0, "snapshot"),
        ("00501", FEBRUARY): (20.0, "release"),
        ("00502", FEBRUARY): (None, "snapshot"),
        ("00503", FEBRUARY): (3.0, "release"),
    }
    assert merge("second", *second) == want
    assert merge("again", *second) == want
    # A table that a stopped merge left without a year gets it back from the staged rows.
    stopped = str(tmp_path / "stopped")
    shutil.copytree(f"{table}/year=2019", f"{stopped}/year=2019")
    assert merge("second", *second, into=stopped) == want


def test_panel_from_csv(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        "RegionID,SizeRank,RegionName,RegionType,StateName,State,City,Metro,CountyName,2017-11-30,2017-12-31\n"
        "1,2,00501,Zip,NY,NY,Holtsville,,Suffolk,100.5,\n"
    )
    (tmp_path / "events.csv").write_text("date,holiday_name\n2017-12-25,Christmas\n2017-12-26,Boxing Day\n")
    rows = long_panel_from_csv(spark, str(tmp_path / "wide.csv"), str(tmp_path / "events.csv")).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[3]) == [
        ("00501", "NY", "Holtsville", dt.date(2017, 11, 1), 100.5, 0),
        ("00501", "NY", "Holtsville", dt.date(2017, 12, 1), None, 2),
    ]
