"""Where a series' trend turned: its best split into periods of steady growth.

Every period has a least-squares line of ln(target) against time.  Of all
splits the one with the least sum of squared residuals plus a fixed price per
period is found exactly, by dynamic programming over the series' months.
Spark gathers a series into one row and spreads the rows over tasks, where
numpy splits many series side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.periods import month_index
from panelcast.shipping import ship_with_tasks

ship_with_tasks(__name__)

SCHEMA = (
    "series_id string, segment int, first_period date, last_period date, months bigint, annual_growth double"
)
# Series that are split side by side.
SERIES_AT_ONCE = 50


def best_splits(
    series: list[tuple[np.ndarray, np.ndarray]], least: int, price: float
) -> list[list[tuple[int, int, float]]]:
    """Per series, given as months and logarithms: (start, end, slope) of each period, ends exclusive, in order of time."""
    sizes = [len(months) for months, _ in series]
    n = max(sizes)
    sums = np.zeros((5, len(series), n + 1))
    for i, (months, logs) in enumerate(series):
        t, y = months - months.mean(), logs - logs.mean()
        np.cumsum([t, y, t * t, t * y, y * y], axis=1, out=sums[:, i, 1 : len(t) + 1])
    best = np.full((len(series), n + 1), np.inf)
    cut, slopes, row = np.zeros(best.shape, int), np.zeros(best.shape), np.arange(len(series))
    best[:, 0] = 0.0
    # What stands behind a series' own end is worked out like the rest and never looked at.
    with np.errstate(all="ignore"):
        for end in range(least, n + 1):
            starts = np.arange(end - least + 1)
            st, sy, stt, sty, syy = sums[:, :, end, None] - sums[:, :, starts]
            size = end - starts
            spread, joint = stt - st * st / size, sty - st * sy / size
            slope = joint / spread
            cost = best[:, starts] + np.maximum(syy - sy * sy / size - slope * joint, 0.0) + price
            cut[:, end] = np.argmin(cost, axis=1)
            best[:, end], slopes[:, end] = cost[row, cut[:, end]], slope[row, cut[:, end]]
    found = []
    for i, end in enumerate(sizes):
        periods = []
        while end:
            periods.append((int(cut[i, end]), end, float(slopes[i, end])))
            end = cut[i, end]
        found.append(periods[::-1])
    return found


def best_split(months: np.ndarray, logs: np.ndarray, least: int, price: float) -> list[tuple[int, int, float]]:
    """`best_splits` of one series."""
    return best_splits([(months, logs)], least, price)[0]


def turning_points(panel: DataFrame, least: int = 12, price: float = 0.02) -> DataFrame:
    """One row per series and period of steady growth, numbered from 1.

    Only targets above 0 count; a series with fewer than `least` of them has
    no rows.  A period holds at least `least` targets and may span gaps.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SERIES_AT_ONCE):
                part = batch.slice(start, SERIES_AT_ONCE)
                ends = np.cumsum(part.column("months").value_lengths().to_numpy())[:-1]
                months, targets = (part.column(c).flatten().to_numpy().astype(float) for c in ("months", "targets"))
                series = list(zip(np.split(months, ends), map(np.log, np.split(targets, ends))))
                periods = np.split(part.column("periods").flatten().to_numpy(zero_copy_only=False), ends)
                rows = [
                    (key, i, days[a], days[b - 1], b - a, np.expm1(12 * slope))
                    for key, days, found in zip(part.column("series_id").to_pylist(), periods, best_splits(series, least, price))
                    for i, (a, b, slope) in enumerate(found, 1)
                ]
                types = (pa.string(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.float64())
                columns = [pa.array(np.array(c) if t == pa.date32() else c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])

    counted = panel.where((F.col("target") > 0) & ~F.isnan("target"))
    cells = F.array_sort(F.collect_list(F.struct(month_index("period").alias("month"), "period", "target")))
    series = counted.groupBy("series_id").agg(cells.alias("cells")).where(F.size("cells") >= least)
    return series.select(
        "series_id",
        F.col("cells.month").alias("months"),
        F.col("cells.period").alias("periods"),
        F.col("cells.target").alias("targets"),
    ).mapInArrow(split, SCHEMA)
