"""A count model across all series: negative-binomial regression per forecast step.

For step h, the value h months later, rounded to a whole number, has mean
exp(a + b ln(value now)) and variance mean + dispersion * mean^2.  The parameters
maximise the likelihood of all examples.  For every Newton step, tasks work the
examples out of one small row of history per series and return their sums, of
which only a row per forecast step comes back.  No example is ever written.

Steps without a finite maximum, such as those whose later values are all zero,
have no parameters and no forecasts.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.periods import lit_date, month_index
from panelcast.models.windows import never_broadcast, series_histories, series_state, value_grids
from panelcast.shipping import ship_with_tasks
from panelcast.spec import add_months
from panelcast.workspace import cut_lineage

ship_with_tasks(__name__)

PARAMETERS = "step int, intercept double, slope double, dispersion double"
LEVELS = {"q10": 0.1, "q50": 0.5, "q90": 0.9}
ROUNDS = 100
CLOSE = 1e-9
# Above this, a negative-binomial size makes no difference to a Poisson distribution.
LARGEST_SIZE = 1e9
SHIFT = 6
# From here on the series below are exact to the last digit without a shift.
LARGE = 60.0


def value_pairs(panel: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """step, z (logarithm of a value above 0) and y (the value `step` months later, as a whole number)."""
    known = panel.where((F.col("period") <= lit_date(cutoff)) & (F.col("target") >= 0)).select(
        "series_id", "target", month_index("period").alias("idx")
    )
    ahead = Window.partitionBy("series_id").orderBy("idx").rangeBetween(1, horizon)
    later = known.withColumn("later", F.collect_list(F.struct("idx", "target")).over(ahead)).where("target > 0")
    pairs = later.select("idx", F.ln("target").alias("z"), F.inline("later").alias("at", "value"))
    return pairs.select((F.col("at") - F.col("idx")).cast("int").alias("step"), "z", F.floor(F.col("value") + 0.5).cast("double").alias("y"))


def count_pairs(batch: pa.RecordBatch, last: int, horizon: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """step, z and y of the `value_pairs` of a batch of histories, up to month `last`."""
    for grid in value_grids(batch, last):
        logs = np.log(np.where(grid > 0, grid, np.nan))
        whole = np.floor(grid + 0.5)
        for now in logs:
            for later in whole:
                for step in range(1, min(horizon, grid.shape[2] - 1) + 1):
                    z, y = now[:, :-step], later[:, step:]
                    both = ~np.isnan(z + y)
                    if both.any():
                        yield step, z[both], y[both]


def step_sums(
    histories: DataFrame, last: int, horizon: int, names: list[str], sums: Callable[[int, np.ndarray, np.ndarray], list[float] | None]
) -> DataFrame:
    """What `sums` finds for parts of the examples: rows of step and `names`, several for each step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(step, *found) for step, z, y in count_pairs(batch, last, horizon) if (found := sums(step, z, y))]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], ["step", *names])

    return histories.mapInArrow(run, "step long, " + ", ".join(f"{name} double" for name in names))


def digamma(x):
    """Derivative of ln(gamma(x)), for numbers and arrays above 0."""
    shift = 0 if np.min(x) >= LARGE else SHIFT
    t = x + shift
    u = 1 / (t * t)
    series = u * (1 / 12 - u * (1 / 120 - u / 252))
    return np.log(t) - 1 / (2 * t) - series - sum(1 / (x + i) for i in range(shift))


def trigamma(x):
    """Derivative of `digamma`."""
    shift = 0 if np.min(x) >= LARGE else SHIFT
    t = x + shift
    u = 1 / (t * t)
    series = (1 / t) * u * (1 / 6 - u * (1 / 30 - u / 42))
    return 1 / t + u / 2 + series + sum(1 / ((x + i) * (x + i)) for i in range(shift))


def starting_values(histories: DataFrame, last: int, horizon: int) -> dict[int, dict]:
    """Per step a least-squares line of the logarithms, and a size from its residuals."""

    def sums(step: int, z: np.ndarray, y: np.ndarray) -> list[float]:
        logs = np.log(np.maximum(y, 0.5))
        return [float(len(y)), y.sum(), z.min(), z.max(), z.sum(), logs.sum(), z @ z, z @ logs, logs @ logs]

    names = ["n", "total", "low", "high", "z", "l", "zz", "zl", "ll"]
    parts = step_sums(histories, last, horizon, names, sums).groupBy("step")
    merge = {"low": F.min, "high": F.max}
    out = {}
    for r in parts.agg(*(merge.get(name, F.sum)(name).alias(name) for name in names)).where("total > 0").collect():
        mean_z, mean_l = r.z / r.n, r.l / r.n
        spread_z, both, left = r.zz / r.n - mean_z**2, r.zl / r.n - mean_z * mean_l, r.ll / r.n - mean_l**2
        b = both / spread_z if r.high > r.low and spread_z > 0 else 0.0
        out[r.step] = {
            "n": r.n, "varies": r.high > r.low, "mean": r.total / r.n, "a": mean_l - b * mean_z, "b": b,
            "size": 1 / min(max(left - b * both, 1e-6), 10.0), "poisson": False, "done": False,
        }
    return out


def newton_sums(histories: DataFrame, last: int, horizon: int, state: dict[int, dict]) -> dict[int, dict]:
    """First and second derivatives of each open step's likelihood, summed over its examples."""
    open_steps = {h: (s["a"], s["b"], s["size"]) for h, s in state.items() if not s["done"]}

    def sums(step: int, z: np.ndarray, y: np.ndarray) -> list[float] | None:
        if step not in open_steps:
            return None
        a, b, r = open_steps[step]
        with np.errstate(all="ignore"):
            mu = np.exp(a + b * z)
            part, over, sized = 1 / (r + mu), y - mu, y + r
            share = r * part
            slope, weight = over * share, mu * share
            first = digamma(sized) + np.log(share) - over * part
            second = trigamma(sized) + 1 / r + (sized * part - 2) * part
            weighted = weight * z
            return [
                slope.sum(), slope @ z, weight.sum(), weighted.sum(), weighted @ z,
                first.sum(), second.sum(), over @ over - y.sum(),
            ]

    names = ["g", "gz", "w", "wz", "wzz", "first", "second", "excess"]
    rows = step_sums(histories, last, horizon, names, sums).groupBy("step").agg(*(F.sum(k).alias(k) for k in names))
    return {r.step: r.asDict() for r in rows.collect()}


def advance(s: dict, sums: dict) -> None:
    """Moves one step's parameters by a Newton step; the size moves on a logarithmic scale."""
    if s["varies"]:
        det = sums["w"] * sums["wzz"] - sums["wz"] ** 2
        da = (sums["wzz"] * sums["g"] - sums["wz"] * sums["gz"]) / det
        db = (sums["w"] * sums["gz"] - sums["wz"] * sums["g"]) / det
    else:
        da, db = sums["g"] / sums["w"], 0.0
    moved = 0.0
    if not s["poisson"]:
        r = s["size"]
        first = r * (sums["first"] - s["n"] * digamma(r))
        second = r * r * (sums["second"] - s["n"] * trigamma(r)) + first
        step = -first / second if second < 0 else math.copysign(1.0, first)
        moved = min(max(step, -1.5), 1.5)
        s["size"] = r * math.exp(moved)
        if s["size"] > 1e4 * max(s["mean"], 1.0) and sums["excess"] <= 0:
            s["poisson"], s["size"], moved = True, LARGEST_SIZE * max(s["mean"], 1.0), 1.0
    s["a"], s["b"] = s["a"] + da, s["b"] + db
    s["done"] = max(abs(da), abs(db), abs(moved)) < CLOSE * max(1.0, abs(s["a"]))


def log_gamma(x: np.ndarray) -> np.ndarray:
    t = x + SHIFT
    u = 1 / (t * t)
    whole = (t - 0.5) * np.log(t) - t + 0.5 * math.log(2 * math.pi) + (1 / t) * (1 / 12 - u * (1 / 360 - u / 1260))
    return whole - np.log(np.prod([x + i for i in range(SHIFT)], axis=0))


def share_below(count: np.ndarray, mean: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Probability of at most `count`: the incomplete beta function, by its continued fraction."""
    a, b, x = size.copy(), count + 1, size / (size + mean)
    # The fraction converges quickly on one side of the mean; the other follows from symmetry.
    swap = x > (a + 1) / (a + b + 2)
    x = np.where(swap, mean / (size + mean), x)
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    front = np.exp(
        log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)
    ) / a
    tiny = 1e-300
    c = np.ones_like(x)
    d = 1 / np.where(np.abs(e := 1 - (a + b) * x / (a + 1)) < tiny, tiny, e)
    h = d.copy()
    for m in range(1, 100_000):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            d = 1 / np.where(np.abs(e := 1 + term * d) < tiny, tiny, e)
            c = np.where(np.abs(e := 1 + term / c) < tiny, tiny, e)
            h = h * d * c
        if np.all(np.abs(d * c - 1) < 1e-12):
            break
    return np.where(swap, 1 - front * h, front * h)


def share_at(count: np.ndarray, mean: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Probability of exactly `count`."""
    ways = log_gamma(count + size) - log_gamma(size) - log_gamma(count + 1)
    return np.exp(ways - size * np.log1p(mean / size) - count * np.log1p(size / mean))


def first_guess(q: float, mean: np.ndarray, size: np.ndarray) -> np.ndarray:
    """About the quantile: that of a normal distribution, corrected for skewness and kurtosis (Cornish-Fisher)."""
    z = NormalDist().inv_cdf(q)
    variance = mean + mean * mean / size
    skew = (1 + 2 * mean / size) / np.sqrt(variance)
    excess = 6 / size + 1 / variance
    at = z + (z**2 - 1) * skew / 6 + (z**3 - 3 * z) * excess / 24 - (2 * z**3 - 5 * z) * skew**2 / 36
    return np.clip(np.ceil(mean + at * np.sqrt(variance) - 0.5), 0, np.ceil(2 * mean + 4))


def count_quantile(q: float, mean: np.ndarray, dispersion: np.ndarray) -> np.ndarray:
    """The least whole number whose cumulative probability reaches q.

    Newton's steps from a close guess, kept between numbers known to be too small
    and large enough; every third step halves what lies between them.
    """
    size = 1 / np.maximum(dispersion, 1 / LARGEST_SIZE)
    low, high = np.full(len(mean), -1.0), np.full(len(mean), np.inf)
    guess = first_guess(q, mean, size)
    left, tries = np.arange(len(mean)), 0
    while len(left):
        at, tries = guess[left], tries + 1
        below, here = share_below(at, mean[left], size[left]), share_at(at, mean[left], size[left])
        reached = below >= q
        high[left] = np.where(reached, at, high[left])
        low[left] = np.where(reached, np.where(below - here < q, at - 1, low[left]), at)
        least, most = low[left] + 1, np.minimum(high[left] - 1, 2 * at + 4)
        with np.errstate(all="ignore"):
            step = np.nan_to_num(np.ceil((q - below) / here))
        middle = np.floor((least + most) / 2)
        guess[left] = np.clip(middle if tries % 3 == 0 else at + step, least, np.maximum(least, most))
        left = left[high[left] - low[left] > 1]
    return high


def with_quantiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        mean, dispersion = frame["mean"].to_numpy(), frame["dispersion"].to_numpy()
        yield frame.assign(**{name: count_quantile(q, mean, dispersion) for name, q in LEVELS.items()})


@dataclass
class CountForecaster:
    """Fitted parameters: one row per step with intercept, slope and dispersion."""

    cutoff: dt.date
    context: int
    parameters: list[tuple[int, float, float, float]]

    @classmethod
    def fit(cls, panel: DataFrame, cutoff: dt.date, context: int = 145, horizon: int = 36) -> CountForecaster:
        """Fits on targets up to `cutoff` only."""
        histories = cut_lineage(series_histories(panel.where("target >= 0"), cutoff), "histories")
        last = cutoff.year * 12 + cutoff.month - 1
        state = starting_values(histories, last, horizon)
        for _ in range(ROUNDS):
            if all(s["done"] for s in state.values()):
                break
            for h, sums in newton_sums(histories, last, horizon, state).items():
                try:
                    advance(state[h], sums)
                except (ArithmeticError, ValueError):
                    state[h]["b"] = math.nan
                if not abs(state[h]["b"]) < 1e3:
                    del state[h]  # the likelihood grows without end
        fitted = [(h, s) for h, s in sorted(state.items()) if s["done"]]
        return cls(cutoff, context, [(h, s["a"], s["b"], 0.0 if s["poisson"] else 1 / s["size"]) for h, s in fitted])

    def forecast(self, panel: DataFrame) -> DataFrame:
        """series_id, step, period, mean, dispersion, q10, q50, q90 for series whose last value is above 0."""
        columns = "series_id string, step int, period date, mean double, dispersion double, q10 double, q50 double, q90 double"
        if not self.parameters:
            return panel.sparkSession.createDataFrame([], columns)
        state = series_state(panel, self.cutoff, self.context).where("last > 0").select("series_id", "last")
        names = ("step", "intercept", "slope", "dispersion")
        steps = F.array(*(F.struct(*(F.lit(x).alias(k) for k, x in zip(names, p))) for p in self.parameters))
        first = lit_date(add_months(self.cutoff, 1))
        means = state.select("series_id", "last", F.inline(steps)).select(
            "series_id",
            "step",
            F.add_months(first, F.col("step") - 1).alias("period"),
            F.exp(F.col("intercept") + F.col("slope") * F.ln("last")).alias("mean"),
            "dispersion",
        )
        return never_broadcast(means.mapInPandas(with_quantiles, columns))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(self.cutoff, self.context, *p) for p in self.parameters]
        table = spark.createDataFrame(rows, f"cutoff date, context int, {PARAMETERS}")
        table.coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CountForecaster:
        rows = spark.read.parquet(path).orderBy("step").collect()
        return cls(rows[0].cutoff, rows[0].context, [tuple(r)[2:] for r in rows])
