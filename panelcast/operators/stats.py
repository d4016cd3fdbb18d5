"""Panel statistics: cross-sectional medians, growth, change and volatility.

Per-series calculations use range frames over a month index inside one
window partitioned by series (a series holds at most one row per month), so
"the same month a year earlier" is exact even where months are missing.
Cross-sections by state use the bounded exact percentile, because one state
may hold a large share of all series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.periods import lit_date, month_index
from panelcast.operators.quantiles import approx_percentiles, exact_percentiles


def state_month_median(panel: DataFrame) -> DataFrame:
    """(state, period, n, median) of non-null targets."""
    return exact_percentiles(
        panel, ["state", "period"], "target", {"median": 0.5}, count_name="n"
    )


def approx_state_month_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(state, period, n, p25, p50, p75), approximate quartiles in one pass."""
    return approx_percentiles(
        panel,
        ["state", "period"],
        "target",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        accuracy=accuracy,
    )


def _by_month(key: str = "series_id"):
    return Window.partitionBy(key).orderBy(month_index("period"))


def value_months_ago(months: int, target: str = "target", key: str = "series_id"):
    """The series' target exactly `months` months before the row's period."""
    w = _by_month(key).rangeBetween(-months, -months)
    return F.first(target).over(w)


def yoy_change(panel: DataFrame) -> DataFrame:
    """Year-over-year change where both months hold a value and the earlier is not 0."""
    with_prior = panel.select(
        "series_id", "period", "target", value_months_ago(12).alias("prior")
    )
    return with_prior.where(
        F.col("target").isNotNull() & F.col("prior").isNotNull() & (F.col("prior") != 0)
    ).select(
        "series_id", "period", "prior", (F.col("target") / F.col("prior") - 1).alias("yoy")
    )


def series_volatility(panel: DataFrame) -> DataFrame:
    """Count, mean and sample stdev of monthly log returns per series.

    A return needs two consecutive months, both above 0.
    """
    prev = value_months_ago(1)
    returns = panel.select(
        "series_id",
        F.when(
            (F.col("target") > 0) & (prev > 0), F.log(F.col("target") / prev)
        ).alias("r"),
    ).where(F.col("r").isNotNull())
    return returns.groupBy("series_id").agg(
        F.count("r").alias("n_returns"),
        F.avg("r").alias("mean_return"),
        F.stddev_samp("r").alias("stdev_return"),
    )


def top_growth_by_state(
    panel: DataFrame, start: dt.date, end: dt.date, k: int = 10
) -> DataFrame:
    """The k series of each state with greatest growth from `start` to `end`.

    Growth is one conditional aggregate per series.  The ranking filter
    `row_number() <= k` lets Spark keep only k rows per state in each task
    before the shuffle (`WindowGroupLimit`), so a large state sends k rows
    per task, not all its series.
    """
    s, e = lit_date(start), lit_date(end)
    per_series = panel.groupBy("series_id").agg(
        F.first("state", ignorenulls=True).alias("state"),
        F.max(F.when(F.col("period") == s, F.col("target"))).alias("_a"),
        F.max(F.when(F.col("period") == e, F.col("target"))).alias("_b"),
    )
    growth = per_series.where(
        F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") != 0)
    ).select("state", "series_id", (F.col("_b") / F.col("_a") - 1).alias("growth"))
    w = Window.partitionBy("state").orderBy(F.col("growth").desc(), F.col("series_id").asc())
    ranked = growth.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "state", F.col("rank").cast("int"), "series_id", "growth"
    )


def state_value_index(panel: DataFrame) -> DataFrame:
    """A chained index of each state's values, 100 in its first observed month.

    A month's change compares only series with a value in both that month and
    the month before, so regions entering or leaving the data do not move the
    index.  Months without such series, or whose earlier values sum to 0, are
    left out.  Only one row per state and month reaches the window.
    """
    values = panel.withColumn("earlier", value_months_ago(1)).where(F.col("target").isNotNull())
    matched = F.col("earlier").isNotNull()
    monthly = values.groupBy("state", "period").agg(
        F.count_if(matched).alias("matched"),
        (
            F.try_divide(F.sum(F.when(matched, F.col("target"))), F.sum("earlier")) - 1
        ).alias("change"),
    )
    by_month = Window.partitionBy("state").orderBy("period")
    return (
        monthly.withColumn("first", F.min("period").over(Window.partitionBy("state")))
        .where(F.col("change").isNotNull() | (F.col("period") == F.col("first")))
        .select(
            "state",
            "period",
            "matched",
            "change",
            (100 * F.product(1 + F.coalesce("change", F.lit(0.0))).over(by_month)).alias("value_index"),
        )
    )
