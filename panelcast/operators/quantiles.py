"""Exact percentiles of large, skewed groups without gathering a group.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer, so one hot group (a state holding a tenth or a third of
all rows) lands whole in one task.  This operator keeps each group's work
bounded instead:

1. One aggregate per group: the count and `percentile_approx` just below and
   just above each wanted rank.  Its summaries are small and merge map-side.
2. Each row is compared with its group's bounds (a join on the group key,
   which adaptive execution broadcasts when the bounds table is small, and
   whose skewed partitions it splits otherwise).  Rows between the bounds are
   counted per distinct value, all others per gap between bounds, before
   they are shuffled: a value that a million rows share is one pair.
3. The wanted order statistics are read from those few sorted (value, count)
   pairs and interpolated at position q(n - 1), as `percentile` and SQL
   `quantile_cont` / `median` do.

The bounds are set closer together for larger groups, so that the pairs of a
group stay about as many however large it grows.

If the approximation ever missed a rank, the check in step 3 sends that
group alone to Spark's exact `percentile`.  The per-group result (one row
per group) is written once, so checking for such groups costs no second
pass over the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.shipping import ship_with_tasks
from panelcast.workspace import cut_lineage

ship_with_tasks(__name__)

DEFAULT_ACCURACY = 10_000


def _slice_value(pairs: Column, below: Column, rank: Column) -> Column:
    """Value at `rank` (0-based, whole group), from the sorted (value, count) pairs.

    `below` values of the group are smaller than all of the pairs.
    """
    start = F.struct(below.cast("long").alias("seen"), F.lit(None).cast("double").alias("found"))

    def step(state, pair):
        seen = state["seen"] + pair["n"]
        here = (state["seen"] <= rank) & (rank < seen)
        return F.struct(seen.alias("seen"), F.when(here, pair["v"]).otherwise(state["found"]).alias("found"))

    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _rank_bounds(base: DataFrame, groups: list[str], quantiles: dict[str, float], accuracy: int) -> DataFrame:
    """Per group: its size and a value just below and just above each wanted rank."""
    margin, k = 3.0 / accuracy, len(quantiles)
    lows = [max(0.0, q - margin) for q in quantiles.values()]
    highs = [min(1.0, q + margin) for q in quantiles.values()]
    stats = base.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lows + highs, accuracy).alias("_b"),
    )
    bounds = stats.select(
        *groups,
        "_n",
        *[F.col("_b")[i].alias(f"_lo{i}") for i in range(k)],
        *[F.col("_b")[k + i].alias(f"_hi{i}") for i in range(k)],
    )
    return cut_lineage(bounds, "rank_bounds")


def exact_percentiles(
    df: DataFrame,
    groups: list[str],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = DEFAULT_ACCURACY,
    count_name: str | None = "n",
    max_group: int | None = None,
    target_slice: int = 20000,
) -> DataFrame:
    """Per group: the exact interpolated percentile of `value` for each name → q.

    Nulls are ignored; groups without a value give no row.  `count_name`
    adds the number of values.  The accuracy of the bounds is chosen so that
    at most about `target_slice` values lie between them, however large the
    groups grow.  A caller who knows the largest group (`max_group`) saves a
    pass over the data where `accuracy` would not do.
    """

    def needed(largest: int) -> int:
        return -(-6 * largest // target_slice)

    if max_group is not None:
        accuracy = max(1000, needed(max_group))
    base = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(
        *groups, F.col(value).cast("double").alias("_v")
    )
    bounds = _rank_bounds(base, groups, quantiles, accuracy)
    largest = bounds.agg(F.max("_n")).first()[0] or 0
    if needed(largest) > accuracy:
        bounds = _rank_bounds(base, groups, quantiles, needed(largest))

    value_, k = F.col("_v"), len(quantiles)
    lo, hi = [F.col(f"_lo{i}") for i in range(k)], [F.col(f"_hi{i}") for i in range(k)]
    inside = F.lit(False)
    # A value outside all slices counts at the closest upper bound below it.
    outside = F.lit(float("-inf"))
    for i in range(k):
        inside = inside | value_.between(lo[i], hi[i])
        outside = F.greatest(outside, F.when(hi[i] < value_, hi[i]))
    counted = (
        base.join(bounds.drop("_n"), groups, "inner")
        .select(*groups, inside.alias("_in"), F.when(inside, value_).otherwise(outside).alias("_v"))
        .groupBy(*groups, "_in", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    pair = F.struct(value_.alias("v"), F.col("_c").alias("n"))
    aggs = [F.first("_n").alias("_n")]
    for i in range(k):
        in_slice = F.col("_in") & value_.between(lo[i], hi[i])
        aggs += [
            F.coalesce(F.sum(F.when(value_ < lo[i], F.col("_c"))), F.lit(0)).alias(f"_below{i}"),
            F.array_sort(F.collect_list(F.when(in_slice, pair))).alias(f"_w{i}"),
        ]
    sliced = counted.join(bounds, groups, "inner").groupBy(*groups).agg(*aggs)

    outputs = []
    needs_fallback = F.lit(False)
    for i, (name, q) in enumerate(quantiles.items()):
        n = F.col("_n")
        pos = F.lit(q) * (n - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        below, window = F.col(f"_below{i}"), F.col(f"_w{i}")
        inside_n = F.aggregate(window, F.lit(0).cast("long"), lambda total, p: total + p["n"])
        covered = (below <= lo_rank) & (below + inside_n > hi_rank)
        needs_fallback = needs_fallback | ~covered
        lower = _slice_value(window, below, lo_rank)
        upper = _slice_value(window, below, hi_rank)
        exact = F.when(hi_rank == lo_rank, lower).otherwise(
            lower + (pos - lo_rank) * (upper - lower)
        )
        outputs.append((name, covered, exact))
    result = sliced.select(
        *groups,
        "_n",
        *[F.when(cov, ex).alias(name) for name, cov, ex in outputs],
        needs_fallback.alias("_fallback"),
    )
    # One row per group: written once, so the fallback check and the output
    # read it instead of recomputing the slices.
    result = cut_lineage(result, "percentiles")
    if result.where("_fallback").limit(1).count() > 0:
        result = _with_fallback(base, result, groups, quantiles)
    cols = [*groups]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    cols += [F.col(name) for name in quantiles]
    return result.select(*cols)


def _with_fallback(base, result, groups, quantiles):
    """Recomputes, exactly and in full, only the groups whose slice missed."""
    missed = result.where("_fallback").select(*groups)
    full = (
        base.join(missed, groups, "left_semi")
        .groupBy(*groups)
        .agg(*[F.percentile("_v", q).alias(f"_full_{name}") for name, q in quantiles.items()])
    )
    merged = result.join(full, groups, "left")
    return merged.select(
        *groups,
        "_n",
        *[F.coalesce(F.col(f"_full_{name}"), F.col(name)).alias(name) for name in quantiles],
    )


def approx_percentiles(
    df: DataFrame,
    groups: list[str],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = 10000,
    count_name: str = "n",
) -> DataFrame:
    """One-pass approximate percentiles: each value is a group member whose
    rank is within n/accuracy of ceil(q n).  Summaries merge map-side."""
    base = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    qs = list(quantiles.values())
    agg = base.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("_p"),
    )
    return agg.select(
        *groups,
        count_name,
        *[F.col("_p")[i].alias(name) for i, name in enumerate(quantiles)],
    )


BINS = 4096
# From this many bins within bins on, only equal values are left in one.
DEEPEST = 6


@dataclass(frozen=True)
class Slice:
    """Values of one group between `low` and `high`: those that fell into each of `bins` in turn."""

    group: int
    low: float
    high: float
    bins: tuple[tuple[float, float, int], ...] = ()

    @property
    def per_unit(self) -> float:
        width = self.high - self.low
        return BINS / width if width > 1e-290 else 0.0

    def part(self, place: int) -> Slice:
        """The slice of the values in one of this slice's bins."""
        width = (self.high - self.low) / BINS
        low = self.low + place * width
        return Slice(self.group, low, low + width, (*self.bins, (self.low, self.per_unit, place)))

    def among(self, values: np.ndarray) -> np.ndarray:
        for low, per_unit, place in self.bins:
            values = values[bin_places(values, low, per_unit) == place]
        return values


def bin_places(values: np.ndarray, low: float, per_unit: float) -> np.ndarray:
    """The bin of each value; a larger value never has a smaller bin."""
    return np.clip((values - low) * per_unit, 0, BINS - 1).astype(np.int32)


def _counted(source: DataFrame, values: Callable, slices: list[Slice], whole: bool) -> DataFrame:
    """slice (its number), value and n: how often each bin of a slice, or with `whole` each value, occurs."""
    of_group = defaultdict(list)
    for number, one in enumerate(slices):
        of_group[one.group].append((number, one))

    def rows(number: int, found: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        columns = {"slice": pa.array(np.full(len(n), number, np.int32)), "value": pa.array(found.astype(float))}
        return pa.RecordBatch.from_pydict(columns | {"n": pa.array(n.astype(np.int64))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, found in values(batch):
                for number, one in of_group[group]:
                    inside = one.among(found)
                    if whole and len(inside):
                        yield rows(number, *np.unique(inside, return_counts=True))
                    elif not whole:
                        n = np.bincount(bin_places(inside, one.low, one.per_unit), minlength=BINS)
                        totals[number] = totals.get(number, 0) + n
        for number, n in totals.items():
            yield rows(number, np.flatnonzero(n), n[n > 0])

    counts = source.mapInArrow(run, "slice int, value double, n long")
    return counts.groupBy("slice", "value").agg(F.sum("n").alias("n"))


def order_statistics(
    source: DataFrame,
    values: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]],
    ranges: dict[int, tuple[float, float]],
    ranks: dict[int, set[int]],
    target_slice: int = 20000,
) -> dict[tuple[int, int], float]:
    """(group, rank) -> the value at each wanted rank (from 0) of each group in sorted order.

    For values that need not exist as rows: `values` works them out of a batch
    of `source`, as (group, array) pairs, and is run again for every look at
    them.  The first looks count values per bin between the group's bounds
    (`ranges`), then per bin within the bins that hold a wanted rank, until at
    most about `target_slice` values share one.  The last look sorts only these.
    """
    spark = source.sparkSession
    wanted = {Slice(g, *ranges[g]): [(r, r) for r in sorted(found)] for g, found in ranks.items() if found}

    def look(whole: bool) -> list:
        slices = list(wanted)
        places = [(i, rank, at) for i, one in enumerate(slices) for rank, at in wanted[one]]
        asked = spark.createDataFrame(places, "slice int, rank long, at long")
        up_to = Window.partitionBy("slice").orderBy("value")
        counted = _counted(source, values, slices, whole).withColumn("seen", F.sum("n").over(up_to))
        here = (F.col("seen") - F.col("n") <= F.col("at")) & (F.col("at") < F.col("seen"))
        found = counted.join(F.broadcast(asked), "slice").where(here).collect()
        return [(slices[r["slice"]], r) for r in found]

    for _ in range(DEEPEST if wanted else 0):
        found = look(whole=False)
        wanted = defaultdict(list)
        for one, r in found:
            wanted[one.part(int(r["value"]))].append((r["rank"], r["at"] - r["seen"] + r["n"]))
        if max((r["n"] for _, r in found), default=0) <= target_slice:
            break
    return {(one.group, r["rank"]): r["value"] for one, r in look(whole=True)} if wanted else {}
