"""Streaming jobs: final results equal the batch definitions, also across a
stop and restart with files landing in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from panelcast.jobs import forecasts_sql, releases_sql
from panelcast.jobs import streams as jobs
from panelcast.streaming import feeds
from tests.compare import assert_same_rows


def test_streams_match_batch_sql(spark, root, duck_root):
    assert_same_rows(jobs.stream_release_dedup(spark, root), duck_root, releases_sql.RELEASE_DEDUP_SQL)
    assert_same_rows(
        jobs.stream_release_upsert(spark, root), duck_root, releases_sql.STREAM_RELEASE_UPSERT_SQL
    )
    assert_same_rows(
        jobs.stream_release_counts_by_state(spark, root),
        duck_root,
        releases_sql.STREAM_RELEASE_COUNTS_BY_STATE_SQL,
    )
    assert_same_rows(
        jobs.stream_new_regions(spark, root), duck_root, releases_sql.STREAM_NEW_REGIONS_SQL
    )
    assert_same_rows(
        jobs.stream_forecast_comparison(spark, root),
        duck_root,
        forecasts_sql.POSTPROCESS_FORECASTS_SQL,
    )


def _land_in_parts(src: str, folder: str, parts: int, order: str) -> list[str]:
    """Splits a table into `parts` files by `order`, landing none yet."""
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    names = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"value_releases-{i:03d}.parquet")
        names.append((path, piece))
    return names


def test_dedup_and_upsert_survive_restart(spark, small_root):
    src = os.path.join(small_root, "value_releases.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    pieces = _land_in_parts(src, landing, 4, "received_at")
    for path, piece in pieces[:2]:
        pq.write_table(piece, path)
    first = feeds.stream_release_dedup(spark, landing, f"{work}/d", f"{work}/dc").count()
    feeds.stream_release_upsert(spark, landing, f"{work}/u", f"{work}/uq", f"{work}/uc")
    for path, piece in pieces[2:]:
        pq.write_table(piece, path)
    dedup = feeds.stream_release_dedup(spark, landing, f"{work}/d", f"{work}/dc")
    upsert = feeds.stream_release_upsert(spark, landing, f"{work}/u", f"{work}/uq", f"{work}/uc")
    table = pq.read_table(src)
    distinct_ids = len(pc.unique(table["posting_id"]))
    assert first <= distinct_ids
    assert dedup.count() == distinct_ids
    assert dedup.select("posting_id").distinct().count() == distinct_ids
    batch = spark.read.parquet(src)
    from panelcast.operators.releases import latest_values

    want = {
        (r["series_id"], r["period"]): r["posting_id"]
        for r in latest_values(batch).collect()
    }
    got = {(r["series_id"], r["period"]): r["posting_id"] for r in upsert.collect()}
    assert got == want


def test_results_do_not_depend_on_how_the_feed_is_split_into_files(spark, small_root):
    source = pq.read_table(os.path.join(small_root, "value_releases.parquet"))
    shuffled = source.take(np.random.default_rng(3).permutation(source.num_rows))
    results = []
    for table, parts in ((source, 1), (shuffled, 5)):
        root = tempfile.mkdtemp(prefix="feed-")
        os.symlink(os.path.join(small_root, "home_values_wide.parquet"), os.path.join(root, "home_values_wide.parquet"))
        os.mkdir(os.path.join(root, "value_releases.parquet"))
        size = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * size, size), os.path.join(root, "value_releases.parquet", f"part-{i}.parquet"))
        streams = (jobs.stream_release_dedup, jobs.stream_release_counts_by_state, jobs.stream_new_regions)
        found = [stream(spark, root) for stream in streams]
        results.append([sorted(map(str, df.select(sorted(df.columns)).collect())) for df in found])
    assert results[0] == results[1] and all(results[0])


def test_small_files_share_a_micro_batch(spark, small_root, tmp_path):
    source = os.path.join(small_root, "value_releases.parquet")
    for path, piece in _land_in_parts(source, str(tmp_path), 5, "received_at"):
        pq.write_table(piece, path)
    found = feeds.stream_release_upsert(spark, str(tmp_path), f"{tmp_path}/u", f"{tmp_path}/q", f"{tmp_path}/c")
    assert found.count() > 0
    assert [name for name in os.listdir(tmp_path / "u") if name.startswith("batch_id=")] == ["batch_id=0"]


def test_small_forecast_files_share_a_micro_batch(spark, small_root, tmp_path):
    records = pq.read_table(os.path.join(small_root, "scored_forecasts.parquet"))
    for i in range(4):
        pq.write_table(records.slice(i * 5, 5), tmp_path / f"scored_forecasts-{i}.parquet")
    places = [f"{tmp_path}/{name}" for name in ("p", "q", "c")]
    found = feeds.stream_forecast_predictions(spark, str(tmp_path), *places, dt.date(2018, 1, 1))
    assert found.count() > 0
    assert [name for name in os.listdir(tmp_path / "p") if name.startswith("batch_id=")] == ["batch_id=0"]
