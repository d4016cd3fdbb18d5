"""The monthly release feed: postings of new and revised monthly values.

Rows sharing a posting_id are copies of one posting (retransmissions that
differ at most in received_at).  Resolving the feed is keyed by
(series_id, period), a pair that holds at most a handful of postings, so
grouping by it never concentrates a hot state in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.keys import series_key
from panelcast.functions.periods import parse_period, utc_date
from panelcast.functions.values import clean_double

POSTING_COLUMNS = (
    "posting_id", "region_id", "zip", "state", "city", "period", "value",
    "revision", "published_at", "received_at",
)


def normalise(releases: DataFrame) -> DataFrame:
    """Adds series_id (padded zip), period_start (month start or null),
    clean_value (NaN as null) and valid (period and value usable)."""
    return (
        releases.withColumn("series_id", series_key("zip"))
        .withColumn("period_start", parse_period("period"))
        .withColumn("clean_value", clean_double("value"))
        .withColumn(
            "valid", F.col("period_start").isNotNull() & F.col("clean_value").isNotNull()
        )
    )


def dedup_postings(releases: DataFrame) -> DataFrame:
    """One row per posting_id with its earliest received_at.

    Other columns keep the stored values of the earliest copy; nothing is
    trimmed or dropped.
    """
    others = [c for c in releases.columns if c not in ("posting_id", "received_at")]
    first = releases.groupBy("posting_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("_r"),
        F.min("received_at").alias("received_at"),
    )
    return first.select(
        "posting_id", *[F.col(f"_r.{c}").alias(c) for c in others], "received_at"
    ).select(*[c for c in releases.columns])


def quarantine(releases: DataFrame) -> DataFrame:
    """Stored rows that cannot be applied, with the first failing check."""
    zip_ok = F.trim("zip").rlike("^[0-9]{1,5}$")
    period_ok = parse_period("period").isNotNull()
    value_ok = clean_double("value").isNotNull()
    reason = (
        F.when(~F.coalesce(zip_ok, F.lit(False)), "bad_zip")
        .when(~period_ok, "bad_period")
        .when(~value_ok, "no_value")
    )
    return releases.select(
        "posting_id", "received_at", "zip", "period", "value", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def latest_values(releases: DataFrame) -> DataFrame:
    """Newest valid posting per (series_id, period), whatever the arrival order.

    Newest is greatest published_at, ties by greatest posting_id.  postings
    counts distinct valid postings of the pair (copies count once).  One
    aggregation: copies of a posting fall in the same pair, so a small set
    of ids per pair gives the distinct count without a second shuffle.
    """
    valid = normalise(releases).where("valid")
    newest = F.max_by(
        F.struct(
            F.col("clean_value").alias("value"), "posting_id", "published_at", "revision"
        ),
        F.struct("published_at", "posting_id"),
    )
    agg = valid.groupBy("series_id", F.col("period_start").alias("period")).agg(
        newest.alias("_n"), F.size(F.collect_set("posting_id")).cast("bigint").alias("postings")
    )
    return agg.select(
        "series_id", "period", "_n.value", "_n.posting_id", "_n.published_at", "_n.revision",
        "postings",
    )


def revision_stats(releases: DataFrame) -> DataFrame:
    """Per period: pairs, pairs revised, and mean and max relative revision."""
    valid = normalise(releases).where("valid")
    pairs = valid.groupBy("series_id", F.col("period_start").alias("period")).agg(
        F.min_by("clean_value", F.struct("published_at", "posting_id")).alias("first"),
        F.max_by("clean_value", F.struct("published_at", "posting_id")).alias("last"),
    )
    rel = F.when(
        F.col("first") != 0, F.abs(F.col("last") - F.col("first")) / F.abs(F.col("first"))
    )
    return pairs.groupBy("period").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("last") != F.col("first")).alias("revised"),
        F.avg(rel).alias("mean_rel_change"),
        F.max(rel).alias("max_rel_change"),
    )


def late_rows(releases: DataFrame, allowed: dt.timedelta) -> DataFrame:
    """Postings whose first arrival is more than `allowed` after publication."""
    postings = dedup_postings(releases).withColumnRenamed("received_at", "arrival")
    delay_us = F.unix_micros("arrival") - F.unix_micros("published_at")
    limit_us = int(allowed.total_seconds() * 1_000_000)
    return postings.where(delay_us > F.lit(limit_us)).select(
        "posting_id", "zip", "period", "published_at", "arrival",
        (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


def completeness(releases: DataFrame) -> DataFrame:
    """Per release month (UTC month of publication): postings, series reached,
    first postings (revision 0) and revisions."""
    postings = dedup_postings(releases).select(
        F.trunc(utc_date("published_at"), "month").alias("release_month"),
        series_key("zip").alias("series_id"),
        "revision",
    )
    return postings.groupBy("release_month").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("series_id").alias("series"),
        F.count_if(F.col("revision") == 0).alias("first_postings"),
        F.count_if(F.col("revision") > 0).alias("revisions"),
    )


def new_regions(releases: DataFrame, snapshot_keys: DataFrame) -> DataFrame:
    """Series with a valid posting and no snapshot row: first period,
    first publication and number of postings."""
    valid = normalise(releases).where("valid")
    fresh = valid.join(snapshot_keys.select("series_id").distinct(), "series_id", "left_anti")
    return fresh.groupBy("series_id").agg(
        F.min("period_start").alias("first_period"),
        F.min("published_at").alias("first_published"),
        F.count_distinct("posting_id").alias("postings"),
    )


def approx_series_by_state(releases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series per state (trimmed, upper case) of valid postings.

    HyperLogLog++ sketches merge map-side; `rsd` is the relative standard
    deviation of the estimate.
    """
    valid = normalise(releases).where("valid")
    return valid.groupBy(F.upper(F.trim("state")).alias("state")).agg(
        F.approx_count_distinct("series_id", rsd).alias("series_estimate")
    )


PANEL_TABLE_COLUMNS = ("series_id", "period", "target", "source", "published_at", "posting_id")


def merge_into_panel(panel: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: `PANEL_TABLE_COLUMNS` over both inputs, one row per (series_id, period).

    The newest posting wins, whichever input holds it, and any posting
    replaces a snapshot value.  Pairs only in the snapshot keep its target
    (nulls too).  `panel` may be a long panel or the result of an earlier
    merge, so feeds can be merged one after the other, in any order and again.
    """
    stored = panel.select(*[c for c in PANEL_TABLE_COLUMNS if c in panel.columns])
    released = latest.select(
        "series_id",
        "period",
        F.col("value").alias("target"),
        F.lit("release").alias("source"),
        "published_at",
        "posting_id",
    )
    # Snapshot rows have no posting, and null sorts below every posting.
    newest = F.max_by(
        F.struct("target", "source", "published_at", "posting_id"),
        F.struct("published_at", "posting_id"),
    )
    rows = stored.unionByName(released, allowMissingColumns=True)
    return rows.groupBy("series_id", "period").agg(newest.alias("_n")).select(
        "series_id",
        "period",
        "_n.target",
        F.coalesce("_n.source", F.lit("snapshot")).alias("source"),
        "_n.published_at",
        "_n.posting_id",
    )


def panel_versions(panel: DataFrame, releases: DataFrame) -> DataFrame:
    """Every value a (series_id, period) has held, with the time it was current.

    The current value is that of the newest posting that has arrived, and the
    panel's own target before any has.  A version starts when that value
    changes; postings that arrive at one instant take effect together.
    valid_from is null for a snapshot value, valid_to for the last version.
    """
    held = panel.where(F.col("target").isNotNull()).select(
        "series_id", "period", F.col("target").alias("value")
    )
    # A copy that arrives later than its posting changes no value, so copies may stay.
    posted = normalise(releases).where("valid and received_at is not null").select(
        "series_id",
        F.col("period_start").alias("period"),
        F.col("clean_value").alias("value"),
        F.col("received_at").alias("valid_from"),
        "published_at",
        "posting_id",
    )
    pair = Window.partitionBy("series_id", "period")
    in_time = pair.orderBy("valid_from")
    # Rows of one instant are peers in this frame, so they all see its newest posting.
    newest = F.max(F.struct("published_at", "posting_id", "value")).over(
        in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    steps = (
        held.unionByName(posted, allowMissingColumns=True)
        .withColumn("now", newest)
        .withColumn("before", F.lag("now").over(in_time))
        .where(F.col("before").isNull() | (F.col("now.value") != F.col("before.value")))
    )
    return steps.select(
        "series_id",
        "period",
        F.row_number().over(in_time).alias("version"),
        "now.value",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        "now.posting_id",
    )


def panel_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """series_id, period and target as the panel stood at `moment`."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))
    return versions.where(started & lasting).select(
        "series_id", "period", F.col("value").alias("target")
    )
