"""The four input tables of the workload, read with declared schemas.

Schemas are declared rather than inferred so that keys stay text (a postal
code `00501` must not become the number 501) and so that a change in the
stored layout fails loudly instead of flowing into the panel.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.periods import parse_month_label
from panelcast.sources.files import read_csv

# Attribute columns of the wide snapshot, in stored order, before the months.
WIDE_ATTRIBUTES = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("size_rank", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("region_type", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("metro", T.StringType()),
        T.StructField("county_name", T.StringType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("is_observed", T.BooleanType()),
    ]
)

# The calendar columns that event counts need.
EVENT_COLUMNS = T.StructType([CALENDAR_SCHEMA["date"], CALENDAR_SCHEMA["holiday_name"]])

RELEASES_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", T.LongType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("zip", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FORECAST_OUTPUT = T.StructType(
    [
        T.StructField(
            "quantiles", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))
        ),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
    ]
)

FORECAST_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("zip", T.StringType()),
        T.StructField("output", FORECAST_OUTPUT),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Path of table `name` stored as Parquet under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any table under `root` with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def wide_schema(spark: SparkSession, path: str) -> tuple[T.StructType, list[str]]:
    """Declared schema of a wide snapshot file and its month columns in order.

    Only the file footer is read.  Every column after the attributes must name
    a month (`mYYYY_MM`); anything else raises, as does a missing attribute.
    """
    stored = spark.read.parquet(path).schema
    names = [f.name for f in stored]
    missing = [f.name for f in WIDE_ATTRIBUTES if f.name not in names]
    if missing:
        raise ValueError(f"wide snapshot lacks attribute columns {missing}")
    attrs = {f.name for f in WIDE_ATTRIBUTES}
    months = [n for n in names if n not in attrs]
    periods = [parse_month_label(n) for n in months]  # raises on a non-month
    if len(set(periods)) != len(periods):
        raise ValueError("wide snapshot names one month twice")
    fields = list(WIDE_ATTRIBUTES.fields) + [
        T.StructField(n, T.DoubleType()) for n in months
    ]
    return T.StructType(fields), months


def read_wide_snapshot(
    spark: SparkSession, root: str, name: str = "home_values_wide"
) -> tuple[DataFrame, list[str]]:
    """The wide snapshot with its declared schema, and its month column names."""
    path = table_path(root, name)
    schema, months = wide_schema(spark, path)
    return spark.read.schema(schema).parquet(path), months


def read_wide_csv(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """A wide snapshot from a headered CSV, in the shape of `read_wide_snapshot`.

    Attribute headers may be written `RegionName` or `region_name`, and months
    `2017-12-31`, `2017-12` or `m2017_12`.  Any other header raises.
    """
    table = read_csv(spark, path)
    attributes = {f.name.replace("_", ""): f for f in WIDE_ATTRIBUTES}
    columns, months = [], []
    for name in table.columns:
        field = attributes.pop(name.replace("_", "").lower(), None)
        if field is None:
            label = re.sub(r"^(\d{4})-(\d{2})(-\d{2})?$", r"m\1_\2", name)
            parse_month_label(label)  # raises on a non-month
            months.append(label)
            field = T.StructField(label, T.DoubleType())
        columns.append(F.col(f"`{name}`").cast(field.dataType).alias(field.name))
    if attributes or len(set(months)) != len(months):
        raise ValueError(f"wide CSV lacks {sorted(attributes)} or names one month twice")
    return table.select(*columns), months


def read_calendar(
    spark: SparkSession, root: str, name: str = "holiday_calendar"
) -> DataFrame:
    return spark.read.schema(CALENDAR_SCHEMA).parquet(table_path(root, name))


def read_releases(
    spark: SparkSession, root: str, name: str = "value_releases"
) -> DataFrame:
    return spark.read.schema(RELEASES_SCHEMA).parquet(table_path(root, name))


def read_forecast_records(
    spark: SparkSession, root: str, name: str = "scored_forecasts"
) -> DataFrame:
    return spark.read.schema(FORECAST_RECORDS_SCHEMA).parquet(table_path(root, name))
