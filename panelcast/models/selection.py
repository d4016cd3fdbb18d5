"""Choosing a forecasting method for every series by its own held-out months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIE = 1e-9


def _side_by_side(forecasts: dict[str, DataFrame]) -> DataFrame:
    """One row per series_id and period with a column for each method's prediction."""
    stacked = reduce(
        DataFrame.unionByName,
        [
            df.select("series_id", "period", F.lit(method).alias("method"), "predicted")
            for method, df in forecasts.items()
        ],
    )
    return stacked.groupBy("series_id", "period").agg(
        *[F.max(F.when(F.col("method") == m, F.col("predicted"))).alias(m) for m in forecasts]
    )


def _first_match(methods: list[str], test, value) -> Column:
    """`value` of the first method that passes `test`, else null."""
    return F.coalesce(*[F.when(test(m), value(m)) for m in methods])


def best_methods(known: DataFrame, trial: dict[str, DataFrame]) -> DataFrame:
    """series_id, method and holdout_rmse for every series in `known`.

    `known` holds the non-null targets that may be looked at, and `trial` each
    method's forecasts for some of those months.  The least error wins, and the
    earlier method among equals; a series that no method could be scored on
    gets the first method and a null error.
    """
    methods = list(trial)
    errors = known.join(_side_by_side(trial), ["series_id", "period"], "left").groupBy("series_id").agg(
        *[F.sqrt(F.avg((F.col(m) - F.col("target")) ** 2)).alias(m) for m in methods]
    )
    limit = F.least(*methods) * (1 + TIE)

    def among_least(method: str) -> Column:
        return F.col(method) <= limit

    return errors.select(
        "series_id",
        F.coalesce(_first_match(methods, among_least, F.lit), F.lit(methods[0])).alias("method"),
        _first_match(methods, among_least, F.col).alias("holdout_rmse"),
    )


def chosen_forecasts(choices: DataFrame, forecasts: dict[str, DataFrame]) -> DataFrame:
    """Each series' forecast by its chosen method; null where that method gives none."""
    methods = list(forecasts)
    return _side_by_side(forecasts).join(choices, "series_id").select(
        "series_id",
        "period",
        "method",
        "holdout_rmse",
        _first_match(methods, lambda m: F.col("method") == m, F.col).alias("predicted"),
    )
