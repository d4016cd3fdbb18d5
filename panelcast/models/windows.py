"""Direct multi-step training examples cut from a long panel.

An example is (series, origin month o, step h): the context ends at o and
the label is the value h months later.  Both come from one window per
series ordered by month index, with range frames (so missing months are
handled exactly): the scale averages months o-context+1..o, and the next
`horizon` months are gathered as (month, value) pairs and then inlined.
Everything stays within one shuffle by series id; no join.

Only rows up to the cutoff enter the window, so no example can read a
value after it.

Fitting needs no example as a row.  `series_histories` keeps one small row per
series, and `scaled_pairs` works the same examples out of many histories at
once inside a task, as often as a fit has to see them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.periods import lit_date, month_index, period_from_index
from panelcast.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Histories whose examples are worked out together.
SERIES_AT_ONCE = 500


def origin_features(panel: DataFrame, cutoff: dt.date, context: int) -> DataFrame:
    """Rows up to `cutoff` with idx (month index), scale and x per origin."""
    rows = panel.where(F.col("period") <= lit_date(cutoff)).select(
        "series_id", "period", "target", month_index("period").alias("idx")
    )
    w = Window.partitionBy("series_id").orderBy("idx")
    return rows.withColumn(
        "scale", F.lit(1.0) + F.avg("target").over(w.rangeBetween(-(context - 1), 0))
    )


def training_examples(
    panel: DataFrame, cutoff: dt.date, context: int, horizon: int
) -> DataFrame:
    """(series_id, origin, step, scale, x, y) for every usable origin and step.

    target(o) and target(o+h) must be non-null and o+h at most the cutoff.
    """
    # Months without a target are neither origin nor label, and no mean counts them.
    feats = origin_features(panel.where(F.col("target").isNotNull()), cutoff, context)
    w = Window.partitionBy("series_id").orderBy("idx").rangeBetween(1, horizon)
    ahead = F.collect_list(F.struct("idx", "target")).over(w)
    exploded = feats.withColumn("_ahead", ahead).select(
        "series_id", "idx", "scale", "target", F.inline("_ahead").alias("_lidx", "_label")
    )
    return exploded.select(
        "series_id",
        period_from_index("idx").alias("origin"),
        (F.col("_lidx") - F.col("idx")).cast("int").alias("step"),
        "scale",
        (F.col("target") / F.col("scale")).alias("x"),
        (F.col("_label") / F.col("scale")).alias("y"),
        period_from_index("_lidx").alias("label_period"),
    )


def series_state(panel: DataFrame, cutoff: dt.date, context: int) -> DataFrame:
    """Per series at the cutoff: s = 1 + mean of non-null targets in the
    `context` months ending at the cutoff, and last = its latest non-null
    target up to the cutoff.  Series without a target in that span drop."""
    c = lit_date(cutoff)
    lo = F.add_months(c, -(context - 1))
    rows = panel.where((F.col("period") <= c) & F.col("target").isNotNull())
    agg = rows.groupBy("series_id").agg(
        F.avg(F.when(F.col("period") >= lo, F.col("target"))).alias("_mean"),
        F.max_by("target", "period").alias("last"),
    )
    return agg.where(F.col("_mean").isNotNull()).select(
        "series_id", (F.lit(1.0) + F.col("_mean")).alias("s"), "last"
    )


def never_broadcast(steps: DataFrame) -> DataFrame:
    """Rows per series and month that joins sort and merge.

    They are exploded from one row per series, which is the size Spark expects
    them to have.  It would therefore gather many millions of them on the driver
    to send them to every executor.
    """
    return steps.hint("merge")


def series_histories(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per series its non-null targets up to `cutoff` in time order: months (month indexes) and targets."""
    known = panel.where((F.col("period") <= lit_date(cutoff)) & F.col("target").isNotNull())
    cells = F.array_sort(F.collect_list(F.struct(month_index("period").cast("int").alias("idx"), "target")))
    gathered = known.groupBy("series_id").agg(cells.alias("cells"))
    return gathered.select(F.col("cells.idx").alias("months"), F.col("cells.target").alias("targets"))


def value_grids(batch: pa.RecordBatch, last: int) -> Iterator[np.ndarray]:
    """Targets up to month `last` as arrays over (copy, series, month), NaN where there is none.

    A month that a series has several times fills several copies.
    """
    for start in range(0, batch.num_rows, SERIES_AT_ONCE):
        part = batch.slice(start, SERIES_AT_ONCE)
        months, targets = (part.column(c).flatten().to_numpy() for c in ("months", "targets"))
        sizes = part.column("months").value_lengths().to_numpy()
        series = np.repeat(np.arange(len(sizes)), sizes)
        kept = months <= last
        months, targets, series = months[kept], targets[kept], series[kept]
        if not len(months):
            continue
        months = months - months.min()
        place = series * (months.max() + 1) + months
        new = np.flatnonzero(np.diff(place, prepend=-1))
        copy = np.arange(len(place)) - np.repeat(new, np.diff(np.append(new, len(place))))
        grid = np.full((copy.max() + 1, len(sizes), months.max() + 1), np.nan)
        grid[copy, series, months] = targets
        yield grid


def trailing_sums(cells: np.ndarray, length: int) -> np.ndarray:
    """Sums over the `length` columns that end at each column, from sums over 1, 2, 4 ... columns."""

    def later(values: np.ndarray, columns: int) -> np.ndarray:
        return np.pad(values, ((0, 0), (columns, 0)))[:, : values.shape[1]]

    length = min(length, cells.shape[1])
    total, covered, size = np.zeros(cells.shape), 0, 1
    while covered < length:
        if length & size:
            total += later(cells, covered)
            covered += size
        cells, size = cells + later(cells, size), 2 * size
    return total


def scaled_pairs(
    batch: pa.RecordBatch, last: int, context: int, horizon: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """step, x and y of the `training_examples` of a batch of histories, up to month `last`."""
    for grid in value_grids(batch, last):
        seen = ~np.isnan(grid)
        count = trailing_sums(seen.sum(0, dtype=float), context)
        scale = 1.0 + trailing_sums(np.nansum(grid, 0), context) / np.maximum(count, 1.0)
        for now in grid:
            x = now / scale
            for later in grid:
                for step in range(1, min(horizon, grid.shape[2] - 1) + 1):
                    y = later[:, step:] / scale[:, :-step]
                    both = ~np.isnan(x[:, :-step] + y)
                    if both.any():
                        yield step, x[:, :-step][both], y[both]
