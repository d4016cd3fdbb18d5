"""Event calendar: parsing dirty dates and counting events per month.

The counts table has one row per month.  Parsed dates have four-digit years,
so it can never exceed 120,000 rows (about 2 MB): a proven bound that makes
broadcasting it to every panel partition safe however large the panel is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.periods import parse_event_date


def parse_calendar(calendar: DataFrame) -> DataFrame:
    """Adds `event_date`: the parsed date, or null when it does not parse."""
    return calendar.withColumn("event_date", parse_event_date("date"))


def holiday_counts(calendar: DataFrame) -> DataFrame:
    """Named events per month: (period, cnt_holidays).

    One row per month holding at least one parsed date.  Rows without a name
    count 0, repeated rows count again, unparseable dates are ignored.
    """
    return (
        parse_calendar(calendar)
        .where(F.col("event_date").isNotNull())
        .groupBy(F.trunc("event_date", "month").alias("period"))
        .agg(F.count("holiday_name").alias("cnt_holidays"))
    )


def join_calendar(
    panel: DataFrame, counts: DataFrame, period: str = "period"
) -> DataFrame:
    """Adds each row's month event count, 0 for months without events.

    The counts side is broadcast (see the module note on its size bound), so
    the panel is not shuffled.
    """
    joined = panel.join(F.broadcast(counts), period, "left")
    return joined.withColumn(
        "cnt_holidays", F.coalesce(F.col("cnt_holidays"), F.lit(0).cast("bigint"))
    )


def calendar_date_audit(calendar: DataFrame) -> DataFrame:
    """One row per distinct stored (date, holiday_name), with what is wrong.

    issue is the first of 'unparseable', 'no_name', 'repeated', else 'ok'.
    """
    grouped = calendar.groupBy(
        F.col("date").alias("date_text"), "holiday_name"
    ).agg(F.count(F.lit(1)).alias("rows"))
    parsed = grouped.withColumn("parsed_date", parse_event_date("date_text"))
    issue = (
        F.when(F.col("parsed_date").isNull(), "unparseable")
        .when(F.col("holiday_name").isNull(), "no_name")
        .when(F.col("rows") > 1, "repeated")
        .otherwise("ok")
    )
    return parsed.select(
        "date_text", "holiday_name", "rows", "parsed_date", issue.alias("issue")
    )
