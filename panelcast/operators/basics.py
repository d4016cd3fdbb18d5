"""Small column and row operators used while preparing and inspecting panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import zip_shortest
from panelcast.functions.periods import lit_date, month_spine
from panelcast.functions.values import clean_double


def drop_rename(df: DataFrame, drop=(), rename: dict | None = None) -> DataFrame:
    """Drops the listed columns (absent ones ignored) and renames others."""
    out = df.drop(*[c for c in drop if c in df.columns])
    return out.withColumnsRenamed(rename or {})


def select_columns(df: DataFrame, keep, target_field: str | None = None) -> DataFrame:
    """Keeps listed columns in source order, ignoring absent names; with
    `target_field`, also copies that field to `target`."""
    wanted = set(keep)
    cols = [F.col(c) for c in df.columns if c in wanted]
    if target_field is not None:
        cols.append(F.col(target_field).alias("target"))
    return df.select(*cols)


def filter_period(df: DataFrame, period: dt.date, column: str = "period") -> DataFrame:
    """Cross-section of the panel at one month (pushed into the scan)."""
    return df.where(F.col(column) == lit_date(period))


def filter_predicted(df: DataFrame) -> DataFrame:
    """Comparison rows that carry a prediction."""
    return df.where(F.col("predicted").isNotNull())


def count_records(df: DataFrame) -> DataFrame:
    """One row: the number of records."""
    return df.agg(F.count(F.lit(1)).alias("records"))


def running_history(
    df: DataFrame, column: str, key: str = "series_id", period: str = "period"
) -> DataFrame:
    """Adds `<column>_history`: the series' non-null values up to each row.

    The output grows quadratically with series length; packing never uses
    it (see `operators.packing`), it serves inspection of short series.
    """
    w = Window.partitionBy(key).orderBy(period).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(f"{column}_history", F.collect_list(column).over(w))


def sorted_period_array(df: DataFrame, column: str = "period") -> DataFrame:
    """One row: the distinct periods as one sorted array, built inside the plan."""
    return df.agg(F.array_sort(F.collect_set(column)).alias("periods"))


def format_period(col: Column | str, fmt: str = "yyyy-MM") -> Column:
    """A period as text, `yyyy-MM` or `yyyy-MM-dd`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, fmt)


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Casts columns: strict raises on a bad value, lenient gives null; doubles
    also turn NaN into null."""
    out = df
    for name, kind in types.items():
        c = F.col(name).cast(kind) if strict else F.expr(f"try_cast(`{name}` AS {kind})")
        if kind.lower() == "double":
            c = clean_double(c)
        out = out.withColumn(name, c)
    return out


def assemble_record(
    df: DataFrame, categories=("state_code", "city_code"), covariates=("covariate",)
) -> DataFrame:
    """Adds `cat` (array of codes) and `dynamic_feat` (array of covariate arrays)."""
    return df.withColumn("cat", F.array(*categories).cast("array<int>")).withColumn(
        "dynamic_feat", F.array(*covariates)
    )


def attach_horizon(df: DataFrame, first: Column | dt.date, months: int) -> DataFrame:
    """Adds `horizon`: the forecast months, from `first`, per record."""
    start = lit_date(first) if isinstance(first, dt.date) else first
    return df.withColumn("horizon", month_spine(start, F.add_months(start, months - 1)))


def explode_pairs(df: DataFrame, months: str, values: str, keep=("series_id",)) -> DataFrame:
    """One row per (month, value) pair, pairing by position and stopping at
    the shorter array; empty arrays give no rows."""
    pairs = zip_shortest(F.col(months), F.col(values), ("month_of", "value"))
    return df.select(*keep, F.inline(pairs))
