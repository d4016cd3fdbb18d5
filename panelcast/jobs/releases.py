"""Jobs over the monthly release feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import releases as rel
from panelcast.operators.reshape import with_series_key
from panelcast.plans.panel_table import merge_table, write_panel_table
from panelcast.plans.prepare import load_long_panel
from panelcast.sources.tables import read_releases, read_wide_snapshot
from panelcast.workspace import cut_lineage, run_dir


def release_dedup(spark: SparkSession, root: str) -> DataFrame:
    return rel.dedup_postings(read_releases(spark, root))


def release_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return rel.quarantine(read_releases(spark, root))


def release_latest_values(spark: SparkSession, root: str) -> DataFrame:
    return rel.latest_values(read_releases(spark, root))


def release_revision_stats(spark: SparkSession, root: str) -> DataFrame:
    return rel.revision_stats(read_releases(spark, root))


def late_release_rows(spark: SparkSession, root: str, hours: float = 24) -> DataFrame:
    return rel.late_rows(read_releases(spark, root), dt.timedelta(hours=hours))


def release_completeness(spark: SparkSession, root: str) -> DataFrame:
    return rel.completeness(read_releases(spark, root))


def snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Padded series ids of every stored snapshot row."""
    wide, _ = read_wide_snapshot(spark, root)
    return with_series_key(wide.select("region_name")).select("series_id")


def new_regions(spark: SparkSession, root: str) -> DataFrame:
    return rel.new_regions(read_releases(spark, root), snapshot_keys(spark, root))


def approx_distinct_series_by_state(spark: SparkSession, root: str) -> DataFrame:
    return rel.approx_series_by_state(read_releases(spark, root))


def merge_releases_into_panel(spark: SparkSession, root: str) -> DataFrame:
    """Writes the long panel as a table, then merges the releases into it in place."""
    out = run_dir(spark, "merge_releases_into_panel")
    table = f"{out}/panel"
    write_panel_table(load_long_panel(spark, root), table)
    latest = rel.latest_values(read_releases(spark, root))
    return merge_table(table, latest, f"{out}/staging")


def panel_versions(spark: SparkSession, root: str) -> DataFrame:
    """The table of all values the panel has held; `panel_as_of` reads a past state from it."""
    versions = rel.panel_versions(load_long_panel(spark, root), read_releases(spark, root))
    return cut_lineage(versions, "panel_versions")
