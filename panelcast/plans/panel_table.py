"""The panel as a table partitioned by year, merged in place.

Releases touch only recent months, so a merge rewrites only the year
partitions that the releases reach (dynamic partition overwrite) and leaves
the rest of the table alone.  The merged rows are first written in full to a
staging folder.  A merge that was stopped is run again with the same staging
folder: it takes the staged rows if they are complete, so that no year is lost
when the stop came while the table was being rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.releases import PANEL_TABLE_COLUMNS, merge_into_panel
from panelcast.sources.files import finished_folders

RESULT_COLUMNS = ("series_id", "period", "target", "source")


def write_panel_table(panel: DataFrame, path: str) -> None:
    """Writes a long panel as `PANEL_TABLE_COLUMNS`, partitioned by year."""
    (
        panel.select(
            "series_id",
            "period",
            "target",
            F.lit("snapshot").alias("source"),
            F.lit(None).cast("timestamp").alias("published_at"),
            F.lit(None).cast("bigint").alias("posting_id"),
            F.year("period").alias("year"),
        )
        .repartition("year", "series_id")
        .write.mode("errorifexists")
        .partitionBy("year")
        .parquet(path)
    )


def merge_table(path: str, latest: DataFrame, staging: str) -> DataFrame:
    """Upserts the newest released values into the table at `path`.

    `staging` belongs to this feed alone; give the same one to repeat a
    stopped merge, and a new one for the next feed.
    """
    spark = latest.sparkSession
    finished = finished_folders(spark, staging)
    if finished:
        staged = finished[0]
    else:
        years = [r.year for r in latest.select(F.year("period").alias("year")).distinct().collect()]
        touched = spark.read.parquet(path).where(F.col("year").isin(years))
        staged = f"{staging}/attempt-{uuid.uuid4().hex[:12]}"
        merged = merge_into_panel(touched, latest).withColumn("year", F.year("period"))
        merged.write.mode("errorifexists").partitionBy("year").parquet(staged)
    (
        spark.read.parquet(staged)
        .select(*PANEL_TABLE_COLUMNS, "year")
        .repartition("year", "series_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )
    return spark.read.parquet(path).select(*RESULT_COLUMNS)
