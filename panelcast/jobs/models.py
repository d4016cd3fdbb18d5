"""Forecasting jobs: examples, the linear forecaster, baselines, backtests and tuning."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.models import baselines
from panelcast.models.boosted import BoostedForecaster
from panelcast.models.counts import CountForecaster
from panelcast.models.linear import LinearForecaster, fit_coefficients
from panelcast.models.search import search
from panelcast.models.segments import growth_profiles, segment
from panelcast.models.selection import best_methods, chosen_forecasts
from panelcast.models.trend import local_trend
from panelcast.models.turning_points import turning_points
from panelcast.models.windows import never_broadcast, series_histories, training_examples
from panelcast.operators import metrics
from panelcast.operators.forecasts import forecast_cells
from panelcast.plans.postprocess import COMPARISON_COLUMNS, write_comparison
from panelcast.plans.prepare import load_long_panel, reusable_panel
from panelcast.sources.tables import read_forecast_records
from panelcast.spec import DEFAULT_HORIZON, add_months
from panelcast.workspace import cut_lineage, run_dir

CUTOFF = DEFAULT_HORIZON.cutoff
CONTEXT = DEFAULT_HORIZON.context
HORIZON = DEFAULT_HORIZON.length
INNER_CUTOFF = dt.date(2014, 12, 1)


def training_windows(spark: SparkSession, root: str) -> DataFrame:
    examples = training_examples(load_long_panel(spark, root), CUTOFF, CONTEXT, HORIZON)
    return examples.drop("label_period")


def fit_global_linear(spark: SparkSession, root: str) -> DataFrame:
    examples = training_examples(load_long_panel(spark, root), CUTOFF, CONTEXT, HORIZON)
    return fit_coefficients(examples)


def forecast_quantiles(spark: SparkSession, root: str) -> DataFrame:
    panel = reusable_panel(spark, root)
    return LinearForecaster.fit(panel, CUTOFF, CONTEXT, HORIZON).forecast(panel)


def forecast_negative_binomial(spark: SparkSession, root: str) -> DataFrame:
    """36 months for every series from one count model; the fitted parameters are saved."""
    panel = reusable_panel(spark, root)
    path = f"{run_dir(spark, 'forecast_negative_binomial')}/model"
    CountForecaster.fit(panel, CUTOFF, CONTEXT, HORIZON).save(spark, path)
    return CountForecaster.load(spark, path).forecast(panel)


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fits, scores, saves, loads in a new session and scores again."""
    panel = reusable_panel(spark, root)
    model = LinearForecaster.fit(panel, CUTOFF, CONTEXT, HORIZON)
    path = f"{run_dir(spark, 'model_roundtrip')}/model"
    model.save(spark, path)
    before = model.forecast(panel).select(
        "series_id", "step", F.col("q50").alias("q50_before")
    )
    later = spark.newSession()
    loaded = LinearForecaster.load(later, path)
    after = loaded.forecast(load_long_panel(later, root)).select(
        "series_id", "step", F.col("q50").alias("q50_after")
    )
    return before.join(after, ["series_id", "step"], "full")


def _compare_with(panel: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every panel row with the prediction for its (series, period), if any."""
    preds = predictions.select("series_id", "period", "predicted")
    return panel.join(preds, ["series_id", "period"], "left").select(*COMPARISON_COLUMNS)


def _report(spark: SparkSession, comparison: DataFrame, out: str) -> DataFrame:
    """Writes the comparison table and its holdout RMSE; returns the table."""
    written = write_comparison(comparison, f"{out}/comparison")
    rmse = metrics.holdout_rmse(written).first()
    summary = json.dumps({"n": rmse["n"], "rmse": rmse["rmse"]})
    spark.createDataFrame([(summary,)], "summary string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{out}/holdout_rmse")
    return written


def backtest_linear(spark: SparkSession, root: str) -> DataFrame:
    """Panel → linear fit at the cutoff → 36-month forecasts → comparison."""
    panel = reusable_panel(spark, root)
    out = run_dir(spark, "backtest_linear")
    model = LinearForecaster.fit(panel, CUTOFF, CONTEXT, HORIZON)
    model.save(spark, f"{out}/model")
    preds = model.forecast(panel).withColumnRenamed("q50", "predicted")
    return _report(spark, _compare_with(panel, preds), out)


def naive_last_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    return baselines.naive_last_value(load_long_panel(spark, root), CUTOFF, HORIZON)


def seasonal_naive_forecast(spark: SparkSession, root: str) -> DataFrame:
    return baselines.seasonal_naive(load_long_panel(spark, root), CUTOFF, HORIZON)


def forecast_local_trend(spark: SparkSession, root: str) -> DataFrame:
    """36 months for every series from a small trend model of its own."""
    return local_trend(load_long_panel(spark, root), CUTOFF, HORIZON)


def baseline_comparison(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of four methods on their own cells and on cells all four cover."""
    panel = reusable_panel(spark, root)
    first, last = add_months(CUTOFF, 1), add_months(CUTOFF, HORIZON)
    scored = forecast_cells(panel, read_forecast_records(spark, root), first, HORIZON).select(
        "series_id", "period", "predicted"
    )
    linear = LinearForecaster.fit(panel, CUTOFF, CONTEXT, HORIZON).forecast(panel)
    methods = {
        "scored": scored,
        "linear": linear.select("series_id", "period", F.col("q50").alias("predicted")),
        "naive": baselines.naive_last_value(panel, CUTOFF, HORIZON),
        "seasonal_naive": baselines.seasonal_naive(panel, CUTOFF, HORIZON),
    }
    preds = None
    for name, df in methods.items():
        part = df.where(F.col("predicted").isNotNull()).select(
            F.lit(name).alias("method"), "series_id", "period", "predicted"
        )
        preds = part if preds is None else preds.unionByName(part)
    actuals = panel.where(
        F.col("target").isNotNull()
        & (F.col("period") >= F.lit(first))
        & (F.col("period") <= F.lit(last))
    ).select("series_id", "period", "target")
    cells = never_broadcast(preds).join(actuals, ["series_id", "period"])
    covered = F.count(F.lit(1)).over(Window.partitionBy("series_id", "period"))
    cells = cells.withColumn("_common", covered == len(methods))
    sq = (F.col("predicted") - F.col("target")) ** 2
    return cells.groupBy("method").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.count_if("_common").alias("n_common"),
        F.sqrt(F.avg(F.when(F.col("_common"), sq))).alias("rmse_common"),
    )


def _forecast_cells(panel: DataFrame, model, cutoff: dt.date, months: int) -> DataFrame:
    """Forecast rows joined to the non-null targets of the `months` after cutoff."""
    preds = model.forecast(panel, cutoff)
    last = add_months(cutoff, months)
    actual = panel.where(
        F.col("target").isNotNull()
        & (F.col("period") > F.lit(cutoff))
        & (F.col("period") <= F.lit(last))
    ).select("series_id", "period", "target")
    cells = preds.join(actual, ["series_id", "period"])
    return cells


def rolling_origin_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Linear refits at yearly cutoffs; RMSE per (cutoff, step).

    Histories are gathered once up to the last cutoff; each refit reads only
    their targets up to its own.
    """
    panel = reusable_panel(spark, root)
    cutoffs = [dt.date(y, 12, 1) for y in (2014, 2015, 2016, 2017)]
    histories = cut_lineage(series_histories(panel, cutoffs[-1]), "histories")
    out = None
    for c in cutoffs:
        model = LinearForecaster.fit(panel, c, CONTEXT, HORIZON, histories)
        cells = _forecast_cells(panel, model, c, HORIZON)
        part = cells.groupBy("step").agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg((F.col("q50") - F.col("target")) ** 2)).alias("rmse"),
        ).select(F.lit(c).alias("cutoff"), "step", "n", "rmse")
        out = part if out is None else out.unionByName(part)
    return out


def _forecasts_by_method(panel: DataFrame, cutoff: dt.date) -> dict[str, DataFrame]:
    """Forecasts of the simplest method first, as series_id, period and predicted."""
    linear = LinearForecaster.fit(panel, cutoff, CONTEXT, HORIZON).forecast(panel)
    return {
        "naive": baselines.naive_last_value(panel, cutoff, HORIZON),
        "local": local_trend(panel, cutoff, HORIZON),
        "linear": linear.withColumnRenamed("q50", "predicted"),
    }


def select_forecaster_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Each series forecast by the method that did best on its own last three training years.

    The chosen methods are written as a table of their own.
    """
    panel = reusable_panel(spark, root)
    trial = _forecasts_by_method(panel, add_months(CUTOFF, -HORIZON))
    known = panel.where((F.col("period") <= F.lit(CUTOFF)) & F.col("target").isNotNull())
    choices = cut_lineage(best_methods(known, trial), "chosen_methods")
    return chosen_forecasts(choices, _forecasts_by_method(panel, CUTOFF))


def tune_linear_context(spark: SparkSession, root: str) -> DataFrame:
    """Context length chosen by inner-cutoff RMSE; ties go to the shorter."""
    panel = reusable_panel(spark, root)
    histories = cut_lineage(series_histories(panel, CUTOFF), "histories")
    results = []
    for context in (24, 60, 145):
        model = LinearForecaster.fit(panel, INNER_CUTOFF, context, HORIZON, histories)
        cells = _forecast_cells(panel, model, INNER_CUTOFF, HORIZON)
        r = cells.agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg((F.col("q50") - F.col("target")) ** 2)).alias("rmse"),
        ).first()
        results.append((context, int(r["n"]), r["rmse"]))
    best = min(results, key=lambda t: (float("inf") if t[2] is None else t[2], t[0]))
    out = run_dir(spark, "tune_linear_context")
    chosen = LinearForecaster.fit(panel, CUTOFF, best[0], HORIZON, histories)
    chosen.save(spark, f"{out}/model")
    schema = T.StructType(
        [
            T.StructField("context", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("rmse", T.DoubleType()),
            T.StructField("is_best", T.BooleanType()),
        ]
    )
    rows = [(c, n, r, c == best[0]) for c, n, r in results]
    return spark.createDataFrame(rows, schema)


def fit_global_model(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Boosted-tree global model fitted at the cutoff; median forecasts.

    The model is saved with its dictionaries, residual quantiles and
    imputation rule.
    """
    panel = reusable_panel(spark, root)
    model = BoostedForecaster.fit(panel, CUTOFF, CONTEXT, HORIZON, seed=seed)
    model.save(spark, f"{run_dir(spark, 'fit_global_model')}/model")
    return model.forecast(panel).select("series_id", "step", "period", "q50")


def backtest_global_model(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """As backtest_linear, with the boosted-tree global model."""
    panel = reusable_panel(spark, root)
    out = run_dir(spark, "backtest_global_model")
    model = BoostedForecaster.fit(panel, CUTOFF, CONTEXT, HORIZON, seed=seed)
    model.save(spark, f"{out}/model")
    preds = model.forecast(panel).withColumnRenamed("q50", "predicted")
    return _report(spark, _compare_with(panel, preds), out)


# Ranges searched by default: trees per model, depth, learning rate, row subsample.
SEARCH_RANGES = {
    "maxIter": (10, 40),
    "maxDepth": (3, 6),
    "stepSize": (0.05, 0.3),
    "subsamplingRate": (0.5, 1.0),
}
INTEGER_SETTINGS = ("maxIter", "maxDepth")


def _median_error(cells: DataFrame) -> tuple[int, float | None]:
    """Number of forecast cells with a target, and the RMSE of their median forecasts."""
    r = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("q50") - F.col("target")) ** 2)).alias("rmse"),
    ).first()
    return int(r["n"]), r["rmse"]


def tune_forecaster(
    spark: SparkSession,
    root: str,
    trials: int = 1,
    seed: int = 7,
    ranges: dict | None = None,
    parallel: int = 1,
) -> DataFrame:
    """Bayesian search of the boosted forecaster's settings, `parallel` trials at a time.

    Trials are fitted on targets up to the inner cutoff and scored on the
    three years after it; the best setting is refitted at the cutoff and
    saved with the trials table.
    """
    panel = reusable_panel(spark, root).where(F.col("period") <= F.lit(CUTOFF))

    def trial(settings: dict) -> tuple[int, float | None]:
        model = BoostedForecaster.fit(panel, INNER_CUTOFF, CONTEXT, HORIZON, settings, seed=seed)
        return _median_error(_forecast_cells(panel, model, INNER_CUTOFF, HORIZON))

    done = search(trial, ranges or SEARCH_RANGES, trials, seed, INTEGER_SETTINGS, parallel, spark)
    best = min(done, key=lambda t: t.rank)
    out = run_dir(spark, "tune_forecaster")
    spark.createDataFrame(
        [(t.trial_id, {k: str(v) for k, v in t.settings.items()}, t.n, t.error, t is best) for t in done],
        "trial_id int, params map<string,string>, n_scored long, rmse double, is_best boolean",
    ).write.mode("errorifexists").parquet(f"{out}/trials")
    final = BoostedForecaster.fit(panel, CUTOFF, CONTEXT, HORIZON, best.settings, seed=seed)
    final.save(spark, f"{out}/model")
    return spark.read.parquet(f"{out}/trials")


def records_to_rows(records: DataFrame) -> DataFrame:
    """Long rows of series records: one per covariate position.

    target is element i of the target array (null past its end), the
    covariate element i of dynamic_feat's first array; codes come from cat.
    """
    exploded = records.select(
        "series_id", "start", "target", "cat",
        F.posexplode(F.col("dynamic_feat")[0]).alias("pos", "cnt_holidays"),
    )
    return exploded.select(
        "series_id",
        F.add_months("start", F.col("pos")).alias("period"),
        F.try_element_at("target", F.col("pos") + 1).alias("target"),
        "cnt_holidays",
        F.col("cat")[0].alias("state_code"),
        F.col("cat")[1].alias("city_code"),
    )


def score_records(records: DataFrame, model: BoostedForecaster) -> DataFrame:
    """One forecast record per input record: series_id, forecast_start and
    quantiles '0.1', '0.5', '0.9', each an array over the horizon.

    A record's forecast starts the month after its target ends; records are
    scored in groups of equal forecast start.
    """
    spark = records.sparkSession
    with_start = records.withColumn(
        "forecast_start", F.add_months("start", F.size("target"))
    )
    starts = [r[0] for r in with_start.select("forecast_start").distinct().collect()]
    out = None
    for first in starts:
        group = with_start.where(F.col("forecast_start") == F.lit(first))
        cutoff = add_months(first, -1)
        steps = model.forecast_coded(records_to_rows(group), cutoff, require_context=False)
        packed = steps.groupBy("series_id").agg(
            F.array_sort(F.collect_list(F.struct("step", "q10", "q50", "q90"))).alias("_s")
        )
        part = packed.select(
            "series_id",
            F.lit(first).cast("date").alias("forecast_start"),
            F.create_map(
                F.lit("0.1"), F.transform("_s", lambda x: x["q10"]),
                F.lit("0.5"), F.transform("_s", lambda x: x["q50"]),
                F.lit("0.9"), F.transform("_s", lambda x: x["q90"]),
            ).alias("quantiles"),
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        schema = "series_id string, forecast_start date, quantiles map<string,array<double>>"
        return spark.createDataFrame([], schema)
    return out


def batch_forecast(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Scores build_datasets' batch records with the saved global model.

    Fits and saves the model (as fit_global_model does), loads it back with
    its dictionaries, scores every batch record and writes the forecast
    records as JSON Lines.
    """
    from panelcast.jobs.datasets import build_datasets
    from panelcast.sources.files import read_jsonl, write_jsonl

    panel = reusable_panel(spark, root)
    out = run_dir(spark, "batch_forecast")
    BoostedForecaster.fit(panel, CUTOFF, CONTEXT, HORIZON, seed=seed).save(spark, f"{out}/model")
    model = BoostedForecaster.load(spark, f"{out}/model")
    batch = build_datasets(spark, root).where(F.col("dataset") == "batch")
    forecasts = score_records(batch, model)
    write_jsonl(forecasts, f"{out}/forecasts")
    schema = "series_id string, forecast_start date, quantiles map<string,array<double>>"
    return read_jsonl(spark, f"{out}/forecasts", T._parse_datatype_string(schema))


# Search ranges of the recurrent forecaster, as earlier tuning runs set
# them: learning rate, mini-batch size (series), recurrent cells, epochs.
RECURRENT_RANGES = {
    "learning_rate": (0.00015, 0.005),
    "batch_size": (175, 300),
    "cells": (30, 100),
    "epochs": (20, 60),
}


def train_recurrent_forecaster(
    spark: SparkSession, root: str, trials: int = 1, seed: int = 7, ranges: dict | None = None, parallel: int = 1
) -> DataFrame:
    """Tunes and trains the recurrent negative-binomial forecaster; returns its
    sampled 0.1 / 0.5 / 0.9 quantiles for 36 months after the cutoff.

    Each trial trains on targets up to one year before the cutoff and is
    scored by RMSE of its sampled medians over the last training year; the
    best setting of a Bayesian search is retrained up to the cutoff.  The trials
    table and the final parameters are written beside each other.
    """
    from panelcast.models.recurrent import (
        RecurrentSettings,
        fit_recurrent,
        forecast_recurrent,
        save_recurrent,
    )

    panel = reusable_panel(spark, root).where(F.col("period") <= F.lit(CUTOFF))
    inner = add_months(CUTOFF, -12)
    out = run_dir(spark, "train_recurrent_forecaster")
    held_out = panel.where((F.col("period") > F.lit(inner)) & F.col("target").isNotNull())
    actual = held_out.select("series_id", "period", "target")

    def trial(found: dict) -> tuple[int, float | None]:
        settings = RecurrentSettings(**found, seed=seed)
        theta, _ = fit_recurrent(panel.where(F.col("period") <= F.lit(inner)), inner, settings)
        medians = forecast_recurrent(panel, theta, settings, inner, 12)
        return _median_error(medians.join(actual, ["series_id", "period"]))

    whole = ("batch_size", "cells", "epochs")
    done = search(trial, ranges or RECURRENT_RANGES, trials, seed, whole, parallel, spark)
    best = min(done, key=lambda t: t.rank)
    spark.createDataFrame(
        [(t.trial_id, json.dumps(t.settings), t.n, t.error, t is best) for t in done],
        "trial_id int, settings string, n_scored long, rmse double, is_best boolean",
    ).write.mode("errorifexists").parquet(f"{out}/trials")
    settings = RecurrentSettings(**best.settings, seed=seed)
    theta, losses = fit_recurrent(panel, CUTOFF, settings)
    save_recurrent(spark, f"{out}/model", theta, settings, losses)
    return forecast_recurrent(panel, theta, settings, CUTOFF, HORIZON)


def segment_markets(spark: SparkSession, root: str, segments: int = 8, seed: int = 0) -> DataFrame:
    """Series grouped by how their values grew in each of the five years to the cutoff."""
    profiles = growth_profiles(load_long_panel(spark, root), CUTOFF.year - 4, CUTOFF.year)
    return segment(cut_lineage(profiles, "profiles"), segments, seed)


def market_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """The periods of steady growth of every series, over all its months."""
    return turning_points(load_long_panel(spark, root))
