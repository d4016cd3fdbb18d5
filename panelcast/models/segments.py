"""Groups of series whose profiles are alike: k-means as DataFrame aggregations.

The same seed gives the same segments whatever the order or partitioning of the
rows, which a fit that sums doubles or samples per partition cannot promise.
Starting centres are drawn by k-means++, each row's draw coming from a hash of
its key, and profiles are summed exactly, as decimals.  A round is one pass
that assigns rows to the nearest centre and adds them up per segment; only the
centres, k short arrays, come to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal places that profiles keep when they are summed.
EXACT = "decimal(25,12)"
SETTLED = 1e-6


def growth_profiles(panel: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """(series_id, profile): log growth of the yearly mean target, year by year.

    Series without a mean above 0 in one of the years, or in the year before
    `first_year`, are left out.  Months are added in order of time, so that the
    order of rows does not reach the last digit.
    """
    in_years = F.year("period").between(first_year - 1, last_year)
    values = panel.where(in_years & F.col("target").isNotNull()).groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("period", "target"))).alias("months")
    )

    def mean(year: int) -> Column:
        months = F.filter("months", lambda m: F.year(m["period"]) == year)
        total = F.aggregate(months, F.lit(0.0), lambda t, m: t + m["target"])
        return F.try_divide(total, F.size(months))

    years = range(first_year - 1, last_year + 1)
    means = values.select("series_id", F.array(*map(mean, years)).alias("means"))
    complete = F.forall("means", lambda m: F.coalesce(m > 0, F.lit(False)))
    growth = [F.log(F.col("means")[i + 1] / F.col("means")[i]) for i in range(last_year - first_year + 1)]
    return means.where(complete).select("series_id", F.array(*growth).alias("profile"))


def _distance2(profile: Column, centre: Column) -> Column:
    squares = F.zip_with(profile, centre, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)


def _nearest(centres: list[list[float]]) -> Column:
    """(d2, segment) of the closest centre, the first of equally close ones."""
    return F.array_min(
        F.array(
            *[
                F.struct(
                    _distance2(F.col("profile"), F.array(*map(F.lit, c))).alias("d2"), F.lit(i).alias("segment")
                )
                for i, c in enumerate(centres)
            ]
        )
    )


def starting_centres(profiles: DataFrame, k: int, seed: int, key: str = "series_id") -> list[list[float]]:
    """Up to `k` different profiles, each drawn with a chance that grows with
    its squared distance from those drawn before it.

    The least of exponential waiting times with rates d2 belongs to a row with
    probability d2 / sum(d2), so a draw is one minimum over all rows.
    """
    centres: list[list[float]] = []
    while len(centres) < k:
        rate = _nearest(centres)["d2"] if centres else F.lit(1.0)
        uniform = (F.pmod(F.xxhash64(F.lit(seed), F.lit(len(centres)), key), F.lit(2**52)) + 0.5) / 2.0**52
        waits = profiles.select("profile", rate.alias("rate"), (-F.log(uniform)).alias("wait"), key)
        drawn = waits.where("rate > 0").agg(
            F.min_by("profile", F.struct(F.col("wait") / F.col("rate"), F.col(key))).alias("profile")
        ).first()
        if drawn["profile"] is None:
            break
        centres.append(list(drawn["profile"]))
    return centres


def segment(profiles: DataFrame, k: int, seed: int = 0, key: str = "series_id") -> DataFrame:
    """(key, segment, profile, centre, distance) for rows of (key, profile).

    Profiles are arrays of one length without nulls; the table is read once
    per round, so it should be a written one.  Segments are numbered from 0,
    the largest first.  There are fewer than `k` only if there are fewer
    different profiles; an empty table gives an empty result.
    """
    centres = starting_centres(profiles, k, seed, key)
    if not centres:
        return profiles.select(
            key, F.lit(0).alias("segment"), "profile", F.col("profile").alias("centre"), F.lit(0.0).alias("distance")
        )
    width = len(centres[0])
    moved = True
    while moved:
        near = profiles.select(key, "profile", _nearest(centres).alias("near")).select(key, "profile", "near.*")
        means = [F.avg(F.col("profile")[i].cast(EXACT)).cast("double") for i in range(width)]
        found = near.groupBy("segment").agg(
            F.count(F.lit(1)).alias("members"),
            F.array(*means).alias("mean"),
            F.max(F.struct("d2", key, "profile")).alias("farthest"),
        ).collect()
        new = {row.segment: list(row["mean"]) for row in found}
        # A centre that lost all its members starts again at the row farthest from its own.
        spare = sorted((row.farthest for row in found), key=lambda far: (far.d2, far[key]))
        for empty in set(range(len(centres))) - set(new):
            new[empty] = list(spare.pop().profile)
        shift = max(abs(a - b) for i, c in enumerate(centres) for a, b in zip(c, new[i]))
        moved = shift > SETTLED
        if moved:
            centres = [new[i] for i in range(len(centres))]
    members = {row.segment: row.members for row in found}
    centres = [centres[i] for i in sorted(members, key=lambda i: (-members[i], i))]
    own = _nearest(centres)
    placed = profiles.select(key, own["segment"].alias("segment"), "profile", F.sqrt(own["d2"]).alias("distance"))
    arrays = F.array(*[F.array(*map(F.lit, c)) for c in centres])
    return placed.select(key, "segment", "profile", F.get(arrays, F.col("segment")).alias("centre"), "distance")
