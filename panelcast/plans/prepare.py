"""Wide snapshot + event calendar → long panel (one lazy plan).

Plan shape: scan → month cells packed into one array → key clean-up (one
shuffle by series id) → unpivot (`posexplode`, no shuffle) → broadcast join
with the monthly event counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.calendar import holiday_counts, join_calendar
from panelcast.operators.reshape import clean_snapshot, unpivot_cells
from panelcast.sources.files import read_csv_columns
from panelcast.sources.tables import EVENT_COLUMNS, read_calendar, read_wide_csv, read_wide_snapshot

PANEL_COLUMNS = ("series_id", "state", "city", "period", "target", "cnt_holidays")
PANEL_SCHEMA = (
    "series_id string, state string, city string, period date, target double, cnt_holidays bigint"
)


def long_panel(wide: DataFrame, months: list[str], calendar: DataFrame) -> DataFrame:
    """The long panel: series_id, state, city, period, target, cnt_holidays.

    One row per kept series and month column, null targets kept.  Malformed
    keys and conflicting duplicates are left out (`snapshot_quarantine`
    lists them); exact duplicates count once.
    """
    clean = clean_snapshot(wide, months)
    long = unpivot_cells(clean, months, ids=("series_id", "state", "city"))
    return join_calendar(long, holiday_counts(calendar)).select(*PANEL_COLUMNS)


def load_long_panel(spark: SparkSession, root: str) -> DataFrame:
    """`long_panel` over the snapshot and calendar stored under `root`."""
    wide, months = read_wide_snapshot(spark, root)
    return long_panel(wide, months, read_calendar(spark, root))


def long_panel_from_csv(spark: SparkSession, snapshot: str, calendar: str) -> DataFrame:
    """`long_panel` over a wide snapshot and an event calendar given as CSV files."""
    wide, months = read_wide_csv(spark, snapshot)
    return long_panel(wide, months, read_csv_columns(spark, calendar, EVENT_COLUMNS))


def write_panel(panel: DataFrame, path: str) -> DataFrame:
    """Writes the panel as Parquet to a new path and reads it back.

    The unpivot already emits each series' months together within a task,
    so files come out clustered by series without another shuffle.
    """
    panel.write.mode("errorifexists").parquet(path)
    return panel.sparkSession.read.parquet(path)


def with_period_filter(panel: DataFrame, upto) -> DataFrame:
    """Rows with period at most `upto` (a date)."""
    return panel.where(F.col("period") <= F.lit(upto).cast("date"))


def reusable_panel(spark: SparkSession, root: str) -> DataFrame:
    """The long panel written once to the checkpoint folder and read back.

    For jobs that run several actions over the panel (fitting, tuning,
    backtests): each then scans columnar files with pruning instead of
    repeating the snapshot clean-up and unpivot.
    """
    from panelcast.workspace import cut_lineage

    return cut_lineage(load_long_panel(spark, root), "long_panel")
