"""Streaming jobs over the tables stored under `root`, read as landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.releases import snapshot_keys
from panelcast.plans.postprocess import COMPARISON_COLUMNS
from panelcast.plans.prepare import load_long_panel
from panelcast.spec import DEFAULT_HORIZON
from panelcast.streaming import feeds
from panelcast.workspace import cut_lineage, run_dir

# Patterns, because only those find a table both as one file and as a folder.
FEED = "value_releases.parquet*"
FORECASTS = "scored_forecasts.parquet*"


def stream_release_dedup(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_release_dedup")
    return feeds.stream_release_dedup(spark, root, f"{out}/postings", f"{out}/checkpoint", FEED)


def stream_release_counts_by_state(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_release_counts_by_state")
    return feeds.stream_release_counts_by_state(
        spark, root, f"{out}/counts", f"{out}/checkpoint", pattern=FEED
    )


def stream_new_regions(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_new_regions")
    # Written once, because every micro-batch reads them.
    keys = cut_lineage(snapshot_keys(spark, root).distinct(), "snapshot_keys")
    return feeds.stream_new_regions(spark, root, keys, f"{out}/alerts", f"{out}/checkpoint", FEED)


def stream_release_upsert(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_release_upsert")
    return feeds.stream_release_upsert(
        spark, root, f"{out}/panel", f"{out}/quarantine", f"{out}/checkpoint", FEED
    )


def stream_forecast_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Predictions upserted from the forecast stream, joined to the static panel."""
    out = run_dir(spark, "stream_forecast_comparison")
    preds = feeds.stream_forecast_predictions(
        spark, root, f"{out}/predictions", f"{out}/quarantine", f"{out}/checkpoint",
        DEFAULT_HORIZON.first_forecast, DEFAULT_HORIZON.length, FORECASTS,
    )
    panel = load_long_panel(spark, root)
    return panel.join(preds, ["series_id", "period"], "left").select(*COMPARISON_COLUMNS)
