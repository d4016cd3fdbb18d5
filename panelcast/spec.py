"""Column names and calendar parameters of a monthly panel.

A `PanelSpec` names the columns every operator reads, so nothing downstream
hard-codes them.  `Horizon` bundles the time parameters of one forecasting
setup: the last training month, how many months to forecast and how much
history one example may look back on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelSpec:
    """Names of the columns of a long panel."""

    key: str = "series_id"
    period: str = "period"
    target: str = "target"
    categories: tuple[str, ...] = ("state", "city")
    covariates: tuple[str, ...] = ("cnt_holidays",)


@dataclass(frozen=True)
class Horizon:
    """Time parameters of one forecasting setup.

    cutoff is the first day of the last month that training may read;
    forecasts cover `length` months after it.  `context` months, ending at an
    origin month, are averaged to scale one example.
    """

    cutoff: dt.date = dt.date(2017, 12, 1)
    length: int = 36
    context: int = 145
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def first_forecast(self) -> dt.date:
        return add_months(self.cutoff, 1)

    @property
    def last_forecast(self) -> dt.date:
        return add_months(self.cutoff, self.length)


def month_start(value) -> dt.date:
    """First day of the month of a date, datetime or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return dt.date(value.year, value.month, 1)


def add_months(value: dt.date, months: int) -> dt.date:
    """Month start `months` after the month of `value`."""
    index = value.year * 12 + value.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


DEFAULT_SPEC = PanelSpec()
DEFAULT_HORIZON = Horizon()
# Months held by the snapshot: the panel's first and last month.
PANEL_FIRST = dt.date(1996, 1, 1)
PANEL_LAST = dt.date(2020, 12, 1)
