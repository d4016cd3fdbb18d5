"""Panel jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from panelcast.jobs import panel as jobs
from panelcast.jobs import panel_sql as sql
from tests.compare import assert_same_rows

CASES = [
    ("prepare_panel", jobs.prepare_panel, sql.PREPARE_PANEL_SQL),
    ("unpivot_wide", jobs.unpivot_wide, sql.UNPIVOT_WIDE_SQL),
    ("unpivot_drop_nulls", jobs.unpivot_drop_nulls, sql.UNPIVOT_DROP_NULLS_SQL),
    ("holiday_counts", jobs.holiday_counts, sql.HOLIDAY_COUNTS_SQL),
    ("densify_panel", jobs.densify_panel, sql.DENSIFY_PANEL_SQL),
    ("temporal_split", jobs.temporal_split, sql.TEMPORAL_SPLIT_SQL),
    ("split_profile", jobs.split_profile, sql.SPLIT_PROFILE_SQL),
    ("series_start", jobs.series_start, sql.SERIES_START_SQL),
    ("history_length_profile", jobs.history_length_profile, sql.HISTORY_LENGTH_PROFILE_SQL),
    ("category_fit", jobs.category_fit_job, sql.CATEGORY_FIT_SQL),
    ("category_encode", jobs.category_encode_job, sql.CATEGORY_ENCODE_SQL),
    ("state_month_median", jobs.state_month_median, sql.STATE_MONTH_MEDIAN_SQL),
    ("yoy_change", jobs.yoy_change, sql.YOY_CHANGE_SQL),
    ("top_growth_by_state", jobs.top_growth_by_state, sql.TOP_GROWTH_BY_STATE_SQL),
    ("series_volatility", jobs.series_volatility, sql.SERIES_VOLATILITY_SQL),
    ("calendar_date_audit", jobs.calendar_date_audit, sql.CALENDAR_DATE_AUDIT_SQL),
    ("city_state_collisions", jobs.city_state_collisions, sql.CITY_STATE_COLLISIONS_SQL),
    ("panel_gap_report", jobs.panel_gap_report, sql.PANEL_GAP_REPORT_SQL),
    ("wide_key_audit", jobs.wide_key_audit, sql.WIDE_KEY_AUDIT_SQL),
    ("duplicate_series_periods", jobs.duplicate_series_periods, sql.DUPLICATE_SERIES_PERIODS_SQL),
    ("state_value_index", jobs.state_value_index, sql.STATE_VALUE_INDEX_SQL),
    ("snapshot_quarantine", jobs.snapshot_quarantine, sql.SNAPSHOT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck_root, name, job, query):
    assert_same_rows(job(spark, root), duck_root, query)
