"""Jobs over the snapshot and calendar: the long panel and its reshapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import calendar as cal
from panelcast.operators import audit, reshape, splits, stats
from panelcast.operators.encode import category_encode, category_fit
from panelcast.operators.packing import (
    pack_series_aligned as _pack_aligned,
    pack_series_compact as _pack_compact,
)
from panelcast.plans.prepare import load_long_panel, long_panel_from_csv, write_panel
from panelcast.sources.files import publish_csv
from panelcast.sources.tables import read_calendar, read_wide_snapshot
from panelcast.spec import DEFAULT_HORIZON, PANEL_LAST
from panelcast.workspace import run_dir

CUTOFF = DEFAULT_HORIZON.cutoff
HORIZON = DEFAULT_HORIZON.length


def prepare_panel(spark: SparkSession, root: str) -> DataFrame:
    """Builds the long panel, writes it as a table in a fresh run folder and returns it.

    Rows set aside (malformed keys, conflicting duplicates) are written
    beside it as `quarantine`.
    """
    wide, months = read_wide_snapshot(spark, root)
    out = run_dir(spark, "prepare_panel")
    reshape.snapshot_quarantine(wide).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return write_panel(load_long_panel(spark, root), f"{out}/long_panel")


def unpivot_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row × month column, empty cells kept."""
    wide, months = read_wide_snapshot(spark, root)
    return reshape.unpivot_wide(wide, months)


def unpivot_drop_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Month cells holding a value, with the column label as text."""
    wide, months = read_wide_snapshot(spark, root)
    return reshape.unpivot_drop_nulls(wide, months)


def densify_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned series from its first to last observed month."""
    wide, months = read_wide_snapshot(spark, root)
    long = reshape.unpivot_cells(
        reshape.clean_snapshot(wide, months), months, ids=("series_id",), drop_nulls=True
    )
    return reshape.densify_panel(long)


def holiday_counts(spark: SparkSession, root: str) -> DataFrame:
    return cal.holiday_counts(read_calendar(spark, root))


def calendar_date_audit(spark: SparkSession, root: str) -> DataFrame:
    return cal.calendar_date_audit(read_calendar(spark, root))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return splits.temporal_split(load_long_panel(spark, root), CUTOFF)


def split_profile(spark: SparkSession, root: str) -> DataFrame:
    return splits.split_profile(load_long_panel(spark, root), CUTOFF)


def series_start(spark: SparkSession, root: str) -> DataFrame:
    return splits.series_start(load_long_panel(spark, root))


def history_length_profile(spark: SparkSession, root: str) -> DataFrame:
    return splits.history_length_profile(load_long_panel(spark, root), CUTOFF, HORIZON)


def category_fit_job(spark: SparkSession, root: str) -> DataFrame:
    """State and city dictionaries fitted on training rows."""
    return category_fit(splits.train_rows(load_long_panel(spark, root), CUTOFF))


def category_encode_job(spark: SparkSession, root: str) -> DataFrame:
    """Every panel row with its state and city codes."""
    panel = load_long_panel(spark, root)
    dictionaries = category_fit(splits.train_rows(panel, CUTOFF)).cache()
    return category_encode(panel, dictionaries).select(
        "series_id", "period", F.col("state_code").cast("int"), F.col("city_code").cast("int")
    )


def pack_series_aligned(spark: SparkSession, root: str) -> DataFrame:
    return _pack_aligned(load_long_panel(spark, root), PANEL_LAST)


def pack_series_compact(spark: SparkSession, root: str) -> DataFrame:
    return _pack_compact(load_long_panel(spark, root), PANEL_LAST)


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First and last `n` panel rows in (series_id, period) order.

    Each end is a top-k (`TakeOrderedAndProject`): every task keeps only its
    own k best rows, so only 2k rows reach the final step, where they are
    numbered.
    """
    panel = load_long_panel(spark, root).select("series_id", "period", "target")
    asc = [F.col("series_id").asc(), F.col("period").asc()]
    desc = [F.col("series_id").desc(), F.col("period").desc()]
    ends = []
    for end, order in (("head", asc), ("tail", desc)):
        top = panel.orderBy(*order).limit(n)
        ends.append(
            top.select(
                F.lit(end).alias("end"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                "series_id",
                "period",
                "target",
            )
        )
    return ends[0].unionByName(ends[1])


def state_month_median(spark: SparkSession, root: str) -> DataFrame:
    return stats.state_month_median(load_long_panel(spark, root))


def approx_state_month_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_state_month_quantiles(load_long_panel(spark, root))


def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return stats.yoy_change(load_long_panel(spark, root))


def top_growth_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Ten fastest-growing series per state over the five years to the cutoff."""
    start = dt.date(CUTOFF.year - 5, CUTOFF.month, 1)
    return stats.top_growth_by_state(load_long_panel(spark, root), start, CUTOFF)


def series_volatility(spark: SparkSession, root: str) -> DataFrame:
    return stats.series_volatility(load_long_panel(spark, root))


def wide_key_audit(spark: SparkSession, root: str) -> DataFrame:
    wide, _ = read_wide_snapshot(spark, root)
    return audit.wide_key_audit(wide)


def duplicate_series_periods(spark: SparkSession, root: str) -> DataFrame:
    wide, months = read_wide_snapshot(spark, root)
    return audit.duplicate_series_periods(wide, months)


def panel_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.panel_gap_report(load_long_panel(spark, root), PANEL_LAST)


def city_state_collisions(spark: SparkSession, root: str) -> DataFrame:
    wide, _ = read_wide_snapshot(spark, root)
    return audit.city_state_collisions(wide)


def snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows left out of the panel: region_name, padded series_id,
    and reason ('malformed_key' or 'conflict')."""
    wide, _ = read_wide_snapshot(spark, root)
    return reshape.snapshot_quarantine(wide).select(
        "region_id", "region_name", "series_id", "state", "city", "reason"
    )


def state_value_index(spark: SparkSession, root: str) -> DataFrame:
    return stats.state_value_index(load_long_panel(spark, root))


def publish_panel_from_csv(
    spark: SparkSession, snapshot: str, calendar: str, output: str
) -> DataFrame:
    """The long panel from a wide CSV and an event CSV, published as CSV at `output`."""
    return publish_csv(long_panel_from_csv(spark, snapshot, calendar), output)
