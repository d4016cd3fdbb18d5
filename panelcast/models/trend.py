"""One small trend model per series: a level and a monthly trend, both smoothed.

Every series tries each pair of smoothing weights and keeps the pair whose
one-month forecasts had the least squared error.  Series are packed into short
arrays by Spark and fitted many at a time in numpy, so no series affects
another and a task holds one Arrow batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.periods import lit_date, month_index, month_spine
from panelcast.shipping import ship_with_tasks
from panelcast.spec import add_months

ship_with_tasks(__name__)

WEIGHTS = (0.1, 0.3, 0.5, 0.7, 0.9)
TIE = 1e-9


def fit_trends(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weights alpha and beta, last level and trend of each row of monthly values.

    NaN marks a month without a value; months before a row's first value are
    not part of its history.  Among equal errors the smaller alpha, then the
    smaller beta wins.
    """
    alpha = np.repeat(WEIGHTS, len(WEIGHTS))
    beta = np.tile(WEIGHTS, len(WEIGHTS))
    level = np.full((len(values), len(alpha)), np.nan)
    trend = np.zeros_like(level)
    squares = np.zeros_like(level)
    for value in values.T[:, :, None]:
        forecast = level + trend
        error = value - forecast
        scored = ~np.isnan(error)
        level = np.where(scored, forecast + alpha * error, np.where(np.isnan(level), value, forecast))
        trend = np.where(scored, trend + alpha * beta * error, trend)
        squares += np.where(scored, error**2, 0.0)
    best = np.argmax(squares <= squares.min(axis=1, keepdims=True) * (1 + TIE), axis=1)
    row = np.arange(len(values))
    return alpha[best], beta[best], level[row, best], trend[row, best]


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        ages = batch.column("ages")
        row = np.repeat(np.arange(batch.num_rows), np.diff(ages.offsets.to_numpy()))
        age = ages.flatten().to_numpy()
        values = np.full((batch.num_rows, age.max() + 1), np.nan)
        values[row, age.max() - age] = batch.column("targets").flatten().to_numpy()
        fitted = [pa.array(column) for column in fit_trends(values)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("series_id"), *fitted], ["series_id", "alpha", "beta", "level", "trend"]
        )


def local_trend(panel: DataFrame, cutoff: dt.date, horizon: int = 36) -> DataFrame:
    """series_id, period, alpha, beta and predicted for each month after the cutoff.

    Series without a value up to the cutoff have no forecast.
    """
    end = lit_date(cutoff)
    series = (
        panel.where((F.col("period") <= end) & F.col("target").isNotNull())
        .groupBy("series_id")
        .agg(
            F.collect_list((month_index(end) - month_index("period")).cast("int")).alias("ages"),
            F.collect_list("target").alias("targets"),
        )
    )
    fitted = series.mapInArrow(
        _fit_batches, "series_id string, alpha double, beta double, level double, trend double"
    )
    months = month_spine(lit_date(add_months(cutoff, 1)), lit_date(add_months(cutoff, horizon)))
    return fitted.select("*", F.posexplode(months).alias("ahead", "period")).select(
        "series_id",
        "period",
        "alpha",
        "beta",
        (F.col("level") + (F.col("ahead") + 1) * F.col("trend")).alias("predicted"),
    )
