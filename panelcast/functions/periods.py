"""Monthly periods.

A period is the `DATE` of the first day of its month.  Month arithmetic goes
through an integer month index (year * 12 + month - 1), which avoids the
month-end surprises of `add_months` on days 29 to 31.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats accepted for calendar dates once surrounding spaces are removed.
EVENT_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy-MM-dd HH:mm:ss")

_MONTH_LABEL = re.compile(r"^m(\d{4})_(\d{2})$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_date(col: Column | str, formats=EVENT_DATE_FORMATS) -> Column:
    """Date of a calendar entry, or null when no format gives a real day.

    Spark's parser is strict: `2019-02-30`, `0000-00-00` or trailing text give
    null under `try_to_date`.
    """
    text = F.trim(_col(col))
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def parse_period(col: Column | str) -> Column:
    """Month start of a period written `yyyy-MM` or as a real `yyyy-MM-dd` day.

    Other spellings (`2021/03`, `2021-13`, empty, `n/a`) give null.
    """
    text = _col(col)
    return F.coalesce(
        F.try_to_date(text, "yyyy-MM"),
        F.trunc(F.try_to_date(text, "yyyy-MM-dd"), "month"),
    )


def parse_month_label(name: str) -> dt.date:
    """Month start named by a wide column label such as `m2017_12`.

    Raises ValueError for a name that does not name a month.
    """
    m = _MONTH_LABEL.match(name)
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"column {name!r} does not name a month (expected mYYYY_MM)")
    return dt.date(int(m.group(1)), int(m.group(2)), 1)


def is_month_label(name: str) -> bool:
    try:
        parse_month_label(name)
    except ValueError:
        return False
    return True


def month_index(col: Column | str) -> Column:
    """Months since year 0 of a date: year * 12 + month - 1."""
    c = _col(col)
    return F.year(c) * 12 + F.month(c) - 1


def period_from_index(col: Column | str) -> Column:
    """Month start of a month index."""
    c = _col(col)
    return F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def add_months_col(col: Column | str, months: Column | int) -> Column:
    """Month start `months` after the month of a date column."""
    m = months if isinstance(months, Column) else F.lit(months)
    return F.add_months(F.trunc(_col(col), "month"), m)


def month_spine(lo: Column | str, hi: Column | str) -> Column:
    """Array of month starts from `lo` to `hi`, both included; empty if lo > hi.

    `sequence` raises on reversed date bounds, so those give an empty array.
    """
    lo_c, hi_c = F.trunc(_col(lo), "month"), F.trunc(_col(hi), "month")
    return F.when(
        lo_c <= hi_c, F.sequence(lo_c, hi_c, F.expr("interval 1 month"))
    ).otherwise(F.array().cast("array<date>"))


def utc_date(col: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(col), F.current_timezone()))


def months_between_periods(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from `earlier` to `later` (both month starts)."""
    return month_index(later) - month_index(earlier)


def lit_date(value) -> Column:
    """A `DATE` literal from a date or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")
