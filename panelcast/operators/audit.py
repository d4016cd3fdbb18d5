"""Data-quality reports on the snapshot and the panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.keys import is_digits, pad_key
from panelcast.functions.periods import lit_date, month_index, period_from_index
from panelcast.operators.packing import gather_cells
from panelcast.operators.reshape import row_fingerprint, unpivot_wide


def wide_key_audit(wide: DataFrame) -> DataFrame:
    """One row per distinct stored region_name with what is wrong with its key.

    issue is the first of 'malformed', 'conflict', 'repeated', 'padded', 'ok'.
    Rows are grouped by padded key in one window; fingerprints (see
    `row_fingerprint`) are computed only for keys stored more than once.
    """
    trimmed = F.trim("region_name")
    attrs = [c for c in wide.columns if c != "region_name"]
    w = Window.partitionBy("_key")
    keyed = wide.select(
        "region_name",
        *attrs,
        pad_key(trimmed).alias("_key"),
        is_digits(trimmed).alias("_ok"),
    )
    flagged = (
        keyed.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_fp", F.when(F.col("_n") > 1, row_fingerprint(attrs)))
        .withColumn("_versions", F.size(F.collect_set("_fp").over(w)))
    )
    per_name = flagged.groupBy("region_name").agg(
        F.first("_key").alias("_key"),
        F.first("_ok").alias("_ok"),
        F.count(F.lit(1)).alias("rows"),
        F.max("_n").alias("_n"),
        F.max("_versions").alias("_versions"),
    )
    series_id = F.when(F.col("_ok"), F.col("_key"))
    issue = (
        F.when(~F.col("_ok"), "malformed")
        .when(F.col("_versions") > 1, "conflict")
        .when(F.col("_n") > 1, "repeated")
        .when(F.col("region_name") != F.col("_key"), "padded")
        .otherwise("ok")
    )
    return per_name.select(
        "region_name", series_id.alias("series_id"), "rows", issue.alias("issue")
    )


def duplicate_series_periods(wide: DataFrame, months: list[str]) -> DataFrame:
    """(series_id, period) pairs held by more than one stored row.

    Only keys stored more than once can repeat a pair, so those rows are
    found first on the wide table and only they are unpivoted and grouped.
    Malformed keys keep their trimmed text as id.
    """
    trimmed = F.trim("region_name")
    key = F.when(is_digits(trimmed), pad_key(trimmed)).otherwise(trimmed)
    keyed = wide.withColumn("series_id", key)
    repeated = keyed.withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    ).where(F.col("_n") > 1)
    long = unpivot_wide(repeated, months, ids=("series_id",))
    return long.groupBy("series_id", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("target").alias("distinct_values"),
    ).where(F.col("rows") > 1)


def panel_gap_report(panel: DataFrame, end: dt.date) -> DataFrame:
    """Per series: observed span, observed count, interior gaps and their runs.

    From the sorted month indexes of observed cells: interior_missing is the
    span length minus the observed count, and each step of more than one
    month between neighbouring observed months is one gap run.
    """
    g = gather_cells(panel, covariates=())
    observed = F.array_sort(
        F.transform(
            F.filter("cells", lambda c: c["target"].isNotNull()),
            lambda c: month_index(c["period"]),
        )
    )
    g = g.select("series_id", "first_period", "first_observed", observed.alias("_idx"))
    n = F.size("_idx")
    steps = F.zip_with(
        F.slice("_idx", 2, F.greatest(n - 1, F.lit(1))),
        F.slice("_idx", 1, F.greatest(n - 1, F.lit(1))),
        lambda later, earlier: later - earlier,
    )
    runs = F.when(n > 1, F.size(F.filter(steps, lambda d: d > 1))).otherwise(0)
    first_i, last_i = F.element_at("_idx", 1), F.element_at("_idx", -1)
    has_obs = n > 0
    e = month_index(lit_date(end))
    return g.select(
        "series_id",
        "first_observed",
        F.when(has_obs, period_from_index(last_i)).alias("last_observed"),
        n.cast("bigint").alias("observed"),
        F.when(has_obs, last_i - first_i + 1 - n).otherwise(0).cast("bigint").alias(
            "interior_missing"
        ),
        runs.cast("bigint").alias("gap_runs"),
        F.coalesce(F.col("first_observed") > F.col("first_period"), F.lit(False)).alias(
            "late_start"
        ),
        F.when(has_obs, e - last_i)
        .otherwise(e - month_index("first_period") + 1)
        .cast("bigint")
        .alias("trailing_missing"),
    )


def city_state_collisions(wide: DataFrame) -> DataFrame:
    """City names used in two or more states, with their series count."""
    rows = wide.where(F.col("city").isNotNull()).select(
        "city", "state", pad_key(F.trim("region_name")).alias("series_id")
    )
    return (
        rows.groupBy("city")
        .agg(
            F.count_distinct("state").alias("states"),
            F.count_distinct("series_id").alias("series"),
        )
        .where(F.col("states") >= 2)
    )


