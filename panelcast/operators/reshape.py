"""Wide snapshot → long rows.

The snapshot holds one row per region and one column per month.  Unpivoting
explodes one array of month cells per row, so it streams row by row with no
shuffle.  Cleaning keys needs one shuffle by series id: duplicate rows are
dropped and conflicting ones set aside within the same hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.keys import is_digits, pad_key
from panelcast.functions.periods import month_spine, parse_month_label
from panelcast.functions.values import clean_double


def _month_cells(wide: DataFrame, months: list[str], ids) -> DataFrame:
    """(ids..., pos, cell): one row per stored row and month column.

    The month cells are gathered into one array of doubles and exploded
    with their position.  This is one generated expression per row; an
    `Expand` with one projection per month column (what `unpivot` plans)
    falls out of whole-stage code generation at this width and runs about
    five times slower.
    """
    return wide.select(*ids, F.posexplode(F.array(*months)).alias("_pos", "_cell"))


def unpivot_wide(
    wide: DataFrame,
    months: list[str],
    ids: tuple[str, ...] = ("region_name", "state", "city"),
    drop_nulls: bool = False,
) -> DataFrame:
    """One row per stored row and month column: ids, period, target.

    period is the month named by the column; target is the cell with NaN read
    as null.  Null cells are kept unless `drop_nulls`.
    """
    periods = F.array(*[F.lit(parse_month_label(m)) for m in months])
    long = _month_cells(wide, months, ids).select(
        *ids,
        F.element_at(periods, F.col("_pos") + 1).alias("period"),
        clean_double("_cell").alias("target"),
    )
    if drop_nulls:
        long = long.where(F.col("target").isNotNull())
    return long


def unpivot_drop_nulls(wide: DataFrame, months: list[str]) -> DataFrame:
    """Stacks month cells holding a value into (region_name, month_label, target).

    The month label stays the column name as stored; null and NaN cells go.
    """
    labels = F.array(*[F.lit(m) for m in months])
    cells = _month_cells(wide, months, ("region_name",))
    return cells.where(F.col("_cell").isNotNull() & ~F.isnan("_cell")).select(
        "region_name",
        F.element_at(labels, F.col("_pos") + 1).alias("month_label"),
        F.col("_cell").alias("target"),
    )


def with_series_key(wide: DataFrame, width: int = 5) -> DataFrame:
    """Adds `series_id` (trimmed, zero-padded) and `key_ok` (digits only)."""
    trimmed = F.trim("region_name")
    return wide.withColumn("series_id", pad_key(trimmed, width)).withColumn(
        "key_ok", is_digits(trimmed)
    )


def row_fingerprint(columns: list[str]) -> Column:
    """A 128-bit fingerprint of a row: two independent 64-bit hashes.

    Rows are compared by fingerprint instead of by all their columns (over
    300 here), which keeps shuffles and sort keys small.  The row is hashed as
    JSON text with its nulls spelt out, because Spark's hash functions skip
    nulls and would not tell apart rows whose values stand in other months.
    Equal rows always agree; two different rows agree with probability about
    2^-128.
    """
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.struct(
        F.xxhash64(text).alias("h1"),
        F.xxhash64(F.lit("panelcast"), text).alias("h2"),
    )


def clean_snapshot(wide: DataFrame, months: list[str], width: int = 5) -> DataFrame:
    """The snapshot with one row per series id, ready to unpivot.

    Output: series_id, the attribute columns other than region_name, and
    `cells`, the month cells in column order as one array.  Keys are trimmed
    and zero-padded.  Rows whose key is not all digits are dropped (see
    `snapshot_quarantine`).  Rows equal in every column once region_name is
    replaced by the padded key count once; a series id whose rows still
    differ is dropped whole.

    The month cells are packed into one array right after the scan, so the
    single shuffle by series id and its window carry a dozen columns rather
    than hundreds.  Within the window, rows are compared by fingerprint, and
    only for keys stored more than once.
    """
    keyed = with_series_key(wide, width).where("key_ok")
    attrs = [c for c in wide.columns if c != "region_name" and c not in set(months)]
    packed = keyed.select("series_id", *attrs, F.array(*months).alias("cells"))
    w = Window.partitionBy("series_id")
    return (
        packed.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_fp", F.when(F.col("_n") > 1, row_fingerprint([*attrs, "cells"])))
        .withColumn("_versions", F.size(F.collect_set("_fp").over(w)))
        .withColumn("_rn", F.row_number().over(w.orderBy("_fp")))
        .where((F.col("_versions") <= 1) & (F.col("_rn") == 1))
        .drop("_n", "_fp", "_versions", "_rn")
    )


def unpivot_cells(
    clean: DataFrame,
    months: list[str],
    ids: tuple[str, ...] = ("series_id", "state", "city"),
    drop_nulls: bool = False,
) -> DataFrame:
    """Long rows (ids, period, target) from `clean_snapshot`'s cell arrays."""
    periods = F.array(*[F.lit(parse_month_label(m)) for m in months])
    long = clean.select(*ids, F.posexplode("cells").alias("_pos", "_cell")).select(
        *ids,
        F.element_at(periods, F.col("_pos") + 1).alias("period"),
        clean_double("_cell").alias("target"),
    )
    if drop_nulls:
        long = long.where(F.col("target").isNotNull())
    return long


def snapshot_quarantine(wide: DataFrame, width: int = 5) -> DataFrame:
    """Stored rows set aside by `clean_snapshot`, with the reason.

    reason is 'malformed_key' when the trimmed key is not all digits, else
    'conflict' when other rows with the same padded key differ from it.
    """
    keyed = with_series_key(wide, width)
    attrs = [c for c in wide.columns if c != "region_name"]
    conflicted = (
        keyed.where("key_ok")
        .groupBy("series_id")
        .agg(F.count_distinct(row_fingerprint(attrs)).alias("_versions"))
        .where(F.col("_versions") > 1)
        .select("series_id", F.lit(True).alias("_conflict"))
    )
    flagged = keyed.join(conflicted, "series_id", "left")
    return flagged.where(~F.col("key_ok") | F.col("_conflict").isNotNull()).select(
        *wide.columns,
        "series_id",
        F.when(~F.col("key_ok"), "malformed_key").otherwise("conflict").alias("reason"),
    )


def densify_panel(
    long: DataFrame,
    key: str = "series_id",
    period: str = "period",
    target: str = "target",
) -> DataFrame:
    """One row per month from each series' first to last observed value.

    Observed cells are non-null targets; series without one give no rows.
    One aggregate per series gathers its observed months into a map (at most
    one entry per month, so bounded by the span) and the dense spine is read
    from it: one shuffle by series, no join.  A repeated (series, period)
    raises, as the map refuses duplicate keys.
    """
    observed = long.where(F.col(target).isNotNull())
    per_series = observed.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(period, target))).alias("_cells"),
        F.min(period).alias("_lo"),
        F.max(period).alias("_hi"),
    )
    return per_series.select(
        key, F.explode(month_spine("_lo", "_hi")).alias(period), "_cells"
    ).select(key, period, F.try_element_at("_cells", F.col(period)).alias(target))
