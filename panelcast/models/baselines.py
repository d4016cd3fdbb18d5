"""Naive baseline forecasts: last value and same month last year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.periods import lit_date, month_spine
from panelcast.models.windows import never_broadcast
from panelcast.spec import add_months


def naive_last_value(panel: DataFrame, cutoff: dt.date, horizon: int = 36) -> DataFrame:
    """Each series' latest non-null target up to the cutoff, for every forecast month."""
    rows = panel.where((F.col("period") <= lit_date(cutoff)) & F.col("target").isNotNull())
    last = rows.groupBy("series_id").agg(F.max_by("target", "period").alias("predicted"))
    months = month_spine(lit_date(add_months(cutoff, 1)), lit_date(add_months(cutoff, horizon)))
    return never_broadcast(last.select("series_id", F.explode(months).alias("period"), "predicted"))


def seasonal_naive(panel: DataFrame, cutoff: dt.date, horizon: int = 36) -> DataFrame:
    """Each forecast month predicted by the same calendar month of the
    cutoff's year (null where that target is null).  One conditional
    aggregate per series gathers those twelve values."""
    c = lit_date(cutoff)
    year_start = dt.date(cutoff.year, 1, 1)
    rows = panel.where(F.col("period") <= c)
    months = [lit_date(add_months(year_start, i)) for i in range(12)]
    agg = rows.groupBy("series_id").agg(
        F.max(F.col("target").isNotNull()).alias("_has"),
        F.array(
            *[F.max(F.when(F.col("period") == m, F.col("target"))) for m in months]
        ).alias("_year"),
    ).where("_has")
    spine = month_spine(lit_date(add_months(cutoff, 1)), lit_date(add_months(cutoff, horizon)))
    exploded = agg.select("series_id", "_year", F.explode(spine).alias("period"))
    return never_broadcast(
        exploded.select("series_id", "period", F.element_at("_year", F.month("period")).alias("predicted"))
    )
