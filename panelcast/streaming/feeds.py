"""Streaming jobs over the release feed and landed forecast files.

Sources are folders of landed Parquet files, picked up in the order they
land (`maxBytesPerTrigger` bounds a micro-batch).  Every query checkpoints
its progress and state, so a stopped query resumes where it left off:

* stream_release_dedup — each posting once, at its earliest arrival; ids that
  an earlier micro-batch wrote are left out.
* stream_release_counts_by_state — postings and distinct series per state
  and publication day, for postings that arrive within 7 days of
  publication.  A watermark on publication time (8 days) bounds the
  de-duplication state; counts are upserted per micro-batch.
* stream_new_regions — an alert for each series absent from the snapshot,
  at its first valid posting (state: series seen).
* stream_release_upsert — the newest posting of every (series, month),
  kept in the aggregation state and upserted per micro-batch; malformed
  periods go to a quarantine sink.
* stream_forecast_comparison — the latest record per zip, upserted as 36
  dated predictions per series; comparing with the static panel is a join
  at read time.  Records with a null output or no median are quarantined.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from panelcast.functions.arrays import is_number, quantile_array
from panelcast.functions.keys import series_key
from panelcast.functions.periods import lit_date, utc_date
from panelcast.operators.releases import dedup_postings, normalise
from panelcast.sources.tables import FORECAST_RECORDS_SCHEMA, RELEASES_SCHEMA
from panelcast.streaming.changelog import batch_writer, read_changes, read_latest
from panelcast.shipping import ship_with_tasks

ship_with_tasks(__name__)


def landed_files(
    spark: SparkSession, folder: str, pattern: str, schema: T.StructType, batch_bytes: int = 512 << 20
) -> DataFrame:
    """A stream of what lands in `folder` under `pattern`: Parquet files, or
    folders of part files.

    A micro-batch takes files of about `batch_bytes` together, because each one
    costs a round of tasks over the whole state, however little it brings.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )


def _run(query_writer, checkpoint: str, timeout: float | None = None) -> None:
    """Processes everything available, then stops (resumable from `checkpoint`)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout)
    if q.exception() is not None:
        raise q.exception()


# -- release de-duplication -------------------------------------------------

def stream_release_dedup(
    spark: SparkSession, folder: str, out: str, checkpoint: str, pattern: str = "value_releases*.parquet"
) -> DataFrame:
    """Each posting once, as it first arrived, in whatever order the files land.

    A copy is passed on only if it arrived earlier than every copy passed on
    before; readers take the earliest.
    """
    feed = landed_files(spark, folder, pattern, RELEASES_SCHEMA)
    append = batch_writer(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_changes(batch.sparkSession, out, RELEASES_SCHEMA).where(F.col("batch_id") < batch_id)
        # Only ids that come again are taken from the written table, however long it grows.
        repeated = earlier.select("posting_id", F.col("received_at").alias("known_at")).join(
            batch.select("posting_id"), "posting_id", "left_semi"
        )
        firsts = dedup_postings(batch).alias("new")
        known = (F.col("new.posting_id") == F.col("old.posting_id")) & (F.col("known_at") <= F.col("received_at"))
        append(firsts.join(repeated.alias("old"), known, "left_anti"), batch_id)

    _run(feed.writeStream.foreachBatch(write), checkpoint)
    return dedup_postings(read_changes(spark, out, RELEASES_SCHEMA).select(*RELEASES_SCHEMA.fieldNames()))


# -- counts per state and day -------------------------------------------------

COUNTED_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("series_id", T.StringType()),
    ]
)


def stream_release_counts_by_state(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    allowed: dt.timedelta = dt.timedelta(days=7),
    pattern: str = "value_releases*.parquet",
) -> DataFrame:
    """Postings and distinct series per (state, UTC publication day).

    A posting counts when a copy arrives within `allowed` of publication.  That
    is decided by the row alone, so files may land in any order.  The table
    holds each counted posting once; the counts are taken from it on reading.
    """
    feed = landed_files(spark, folder, pattern, RELEASES_SCHEMA)
    limit = int(allowed.total_seconds() * 1_000_000)
    on_time = feed.where(
        F.unix_micros("received_at") - F.unix_micros("published_at") <= F.lit(limit)
    ).select(
        "posting_id",
        F.upper(F.trim("state")).alias("state"),
        utc_date("published_at").alias("day"),
        series_key("zip").alias("series_id"),
    )
    append = batch_writer(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_changes(batch.sparkSession, table, COUNTED_SCHEMA).where(F.col("batch_id") < batch_id)
        repeated = earlier.select("posting_id").join(batch.select("posting_id"), "posting_id", "left_semi")
        append(batch.dropDuplicates(["posting_id"]).join(repeated, "posting_id", "left_anti"), batch_id)

    _run(on_time.writeStream.foreachBatch(write), checkpoint)
    return read_changes(spark, table, COUNTED_SCHEMA).groupBy("state", "day").agg(
        F.count("*").alias("postings"), F.count_distinct("series_id").alias("series")
    )


# -- new regions ----------------------------------------------------------------

NEW_REGION_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("first_received", T.TimestampType()),
        T.StructField("posting_id", T.LongType()),
    ]
)


def _first_valid(key, batches, state):
    """Alerts a new series at its earliest valid posting, and again if an earlier one turns up."""
    first = pd.concat(list(batches)).sort_values(["received_at", "posting_id"], kind="stable").head(1)
    place = (int(first["received_at"].iloc[0].value), int(first["posting_id"].iloc[0]))
    if state.exists and state.get <= place:
        return
    state.update(place)
    yield first[["series_id", "received_at", "posting_id"]].rename(columns={"received_at": "first_received"})


def stream_new_regions(
    spark: SparkSession,
    folder: str,
    snapshot_keys: DataFrame,
    out: str,
    checkpoint: str,
    pattern: str = "value_releases*.parquet",
) -> DataFrame:
    feed = normalise(landed_files(spark, folder, pattern, RELEASES_SCHEMA)).where("valid")
    unseen = feed.join(snapshot_keys.select("series_id").distinct(), "series_id", "left_anti")
    alerts = unseen.select("series_id", "received_at", "posting_id").groupBy(
        "series_id"
    ).applyInPandasWithState(
        _first_valid, NEW_REGION_SCHEMA, "received long, posting long", "append", GroupStateTimeout.NoTimeout
    )
    _run(alerts.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    alert = F.struct("first_received", "posting_id")
    earliest = spark.read.schema(NEW_REGION_SCHEMA).parquet(out).groupBy("series_id").agg(F.min(alert).alias("first"))
    return earliest.select("series_id", "first.*")


# -- upsert of newest values ----------------------------------------------------

UPSERT_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("posting_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("revision", T.IntegerType()),
    ]
)


def stream_release_upsert(
    spark: SparkSession,
    folder: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    pattern: str = "value_releases*.parquet",
) -> DataFrame:
    feed = normalise(landed_files(spark, folder, pattern, RELEASES_SCHEMA))
    bad = feed.where(F.col("period_start").isNull()).select(*RELEASES_SCHEMA.fieldNames())
    q = (
        bad.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    usable = feed.where(F.col("period_start").isNotNull() & F.col("clean_value").isNotNull())
    newest = usable.groupBy("series_id", F.col("period_start").alias("period")).agg(
        F.max_by(
            F.struct(
                F.col("clean_value").alias("value"), "posting_id", "published_at", "revision"
            ),
            F.struct("published_at", "posting_id"),
        ).alias("_n")
    ).select("series_id", "period", "_n.value", "_n.posting_id", "_n.published_at", "_n.revision")
    _run(newest.writeStream.outputMode("update").foreachBatch(batch_writer(table)),
         f"{checkpoint}/upsert")
    q.awaitTermination()
    return read_latest(spark, table, ["series_id", "period"], UPSERT_SCHEMA)


# -- forecast comparison ----------------------------------------------------------

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("predicted", T.DoubleType()),
    ]
)


def stream_forecast_predictions(
    spark: SparkSession,
    folder: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    first: dt.date,
    horizon: int = 36,
    pattern: str = "scored_forecasts*.parquet",
) -> DataFrame:
    """Upserts, per re-scored zip, its dated median predictions for all
    forecast months (null where its latest record gives none)."""
    records = landed_files(spark, folder, pattern, FORECAST_RECORDS_SCHEMA)
    bad = records.where(
        F.col("output").isNull() | quantile_array("output", "0.5").isNull()
    )
    q = (
        bad.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    latest = records.groupBy("zip").agg(
        F.max_by(F.col("output"), F.struct("landed_at", "source_file")).alias("output")
    )
    arr = quantile_array("output", "0.5")
    dated = latest.select(
        F.col("zip").alias("series_id"),
        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("pos"),
        arr.alias("_arr"),
    ).select(
        "series_id",
        F.add_months(lit_date(first), F.col("pos")).alias("period"),
        F.try_element_at("_arr", F.col("pos") + 1).alias("_v"),
    ).select("series_id", "period", F.when(is_number(F.col("_v")), F.col("_v")).alias("predicted"))
    _run(dated.writeStream.outputMode("update").foreachBatch(batch_writer(table)),
         f"{checkpoint}/predictions")
    q.awaitTermination()
    return read_latest(spark, table, ["series_id", "period"], PREDICTION_SCHEMA)
