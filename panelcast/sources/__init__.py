"""Readers and writers: the project tables with declared schemas, CSV and JSON Lines."""

from panelcast.sources.tables import (
    read_calendar,
    read_forecast_records,
    read_releases,
    read_table,
    read_wide_snapshot,
    table_path,
)

__all__ = [
    "read_calendar",
    "read_forecast_records",
    "read_releases",
    "read_table",
    "read_wide_snapshot",
    "table_path",
]
