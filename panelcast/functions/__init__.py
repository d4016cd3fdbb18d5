"""Column expressions shared by the operators: keys, periods, values and arrays.

Every helper returns a `Column` built from Spark's built-in functions, so it
stays inside whole-stage code generation.
"""

from panelcast.functions.keys import is_digits, pad_key, series_key
from panelcast.functions.periods import (
    add_months_col,
    month_index,
    month_spine,
    parse_event_date,
    parse_month_label,
    parse_period,
    period_from_index,
    utc_date,
)
from panelcast.functions.values import clean_double

__all__ = [
    "add_months_col",
    "clean_double",
    "is_digits",
    "month_index",
    "month_spine",
    "pad_key",
    "parse_event_date",
    "parse_month_label",
    "parse_period",
    "period_from_index",
    "series_key",
    "utc_date",
]
